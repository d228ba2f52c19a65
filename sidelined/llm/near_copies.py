"""Near-duplicate documents by SimHash fingerprints, linked through pivot distance tables.

A fingerprint has 64 bits, each set if more than half of the text's shingle hashes have it. Every distinct fingerprint carries
its Hamming distances to fixed reference fingerprints, the pivots. Two fingerprints that differ in k bits differ by at most k in
their distance to any pivot, so most pairs are discarded by comparing these rows, and only the rest are verified bit by bit.

Pairs are compared within buckets only. Of six blocks of bits, two at least are equal in fingerprints that differ in four
bits, so each fingerprint goes into one bucket for every two blocks. A bucket that is too full, as with thousands of near copies,
is dealt into parts, and every two parts are compared as a bucket of their own; no pair is lost.

Rows of a bucket are sorted by their distance to the first pivot, so each is compared only with those whose distance is close enough.

Defined results: null and empty texts have fingerprint zero and link like any other; a component without any ``doc_id`` has no name; rows
that share a ``doc_id`` are linked only if their texts are; repeated rows are rows of their own; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm.components import connected_components
from sidelined.llm.corpus import read_corpus
from sidelined.llm.words import mix, small_slices
from sidelined.sources.storage import write_scratch

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
PIVOTS = mix(np.arange(8, dtype=np.uint64))
FULL_BUCKET = 1000


def _shingle_digests(text: bytes, size: int) -> list[bytes]:
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_digest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(size, len(words)) - 1 :].tolist())]


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, text_key (a hash of the text), fingerprint."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", 1 << 20):
            found = [_shingle_digests(t, shingle) for t in batch["text"].fill_null("").cast(pa.binary()).to_pylist()]
            count = np.array([len(x) for x in found])
            sums = np.zeros((len(found), 64), dtype=np.int64)
            bits = np.frombuffer(b"".join([d for x in found for d in x]), dtype=np.uint8).reshape(-1, 8)
            if len(bits):
                first = (np.cumsum(count) - count)[count > 0]
                sums[count > 0] = np.add.reduceat(np.unpackbits(bits, axis=1), first, axis=0, dtype=np.int64)
            prints = np.packbits(2 * sums > count[:, None], axis=1).view(">i8").ravel().astype(np.int64)
            columns = {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "fingerprint": pa.array(prints)}
            yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(rows, "doc_id long, text_key long, fingerprint long")


def _into_buckets(most_bits: int):
    """Rows (mask, key, fingerprint, distances, node): one for every two blocks of bits, with the pivot distances."""
    blocks = [sum(1 << int(i) for i in part) for part in np.array_split(np.arange(64), most_bits + 2)]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], dtype=np.uint64)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            distances = np.ascontiguousarray(np.bitwise_count(prints[:, None] ^ PIVOTS)).view(np.int64).ravel()
            for i, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(prints), i, dtype=np.int32)),
                        pa.array((prints & mask).view(np.int64)),
                        batch["fingerprint"],
                        pa.array(distances),
                        batch["node"],
                    ],
                    names=["mask", "key", "fingerprint", "distances", "node"],
                )

    return rows


def _local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first row linked to each row, directly or through others."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, root, new)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(group: np.ndarray, prints: np.ndarray, distances: np.ndarray, most_bits: int) -> np.ndarray:
    """The first linked row for every row; rows of a group stand together, by distance to the first pivot."""
    apart = distances.view(np.uint8).reshape(-1, 8).astype(np.int8)
    left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    rows, step = np.arange(len(group)), 1
    while True:
        rows = rows[rows < len(group) - step]
        rows = rows[(group[rows] == group[rows + step]) & (apart[rows + step, 0] - apart[rows, 0] <= most_bits)]
        if not len(rows):
            return _local_roots(len(group), np.concatenate(left), np.concatenate(right))
        near = rows[np.abs(apart[rows] - apart[rows + step]).max(axis=1) <= most_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= most_bits]
        left.append(near)
        right.append(near + step)
        step += 1


def _bucket_links(most_bits: int):
    """Links of each node to the first one it is connected to within a bucket; buckets come one after another."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        first = rows["distances"].to_numpy().view(np.uint8)[::8]
        rows = rows.take(pa.array(np.lexsort((first, rows["bucket"].to_numpy()))))
        bucket = rows["bucket"].to_numpy()
        prints, distances = (rows[c].to_numpy().view(np.uint64) for c in ("fingerprint", "distances"))
        root, node = _linked(bucket, prints, distances, most_bits), rows["node"].to_numpy()
        own = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[root[own]])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch["bucket"].to_numpy()
            last = int(np.argmax(bucket == bucket[-1]))  # the last bucket may go on in the next batch
            if last or (held and held[-1]["bucket"][-1].as_py() != bucket[0]):
                yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between nodes that connect all ``prints`` (fingerprint, node) at most ``most_bits`` apart."""
    row = "mask int, key long, fingerprint long, distances long, node long"
    buckets = prints.select("fingerprint", "node").mapInArrow(_into_buckets(most_bits), row)
    buckets = write_scratch(buckets, "buckets")
    sizes = buckets.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / FULL_BUCKET)
    own = F.pmod(F.xxhash64("node"), parts)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda j: F.array(F.least(own, j), F.greatest(own, j)))
    dealt = buckets.join(sizes, ["mask", "key"]).select(
        "mask", "key", "fingerprint", "distances", "node", F.explode(pairs).alias("pair")
    )
    # Buckets whose numbers collide are compared as one, which finds the same links.
    return (
        dealt.select(F.xxhash64("mask", "key", "pair").alias("bucket"), "fingerprint", "distances", "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_bucket_links(most_bits), "a long, b long")
    )


def _components(docs: DataFrame, shingle: int, most_bits: int) -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint, component (its smallest fingerprint)."""
    prints = write_scratch(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    linked = connected_components(near_links(nodes, most_bits)).withColumnRenamed("node", "fingerprint")
    return prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id (the smallest doc_id it is linked to, or its own)."""
    rows = write_scratch(_components(docs, shingle, most_bits), "components")
    names = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component").select("doc_id", "fingerprint", "component_id")


def keep_one_of_near(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of near copies the one with the smallest ``doc_id``.

    A group without ids keeps one row too, and of two texts with the smallest id one stays.
    """
    no_id = F.lit(-(1 << 63))
    first = _components(docs, shingle, most_bits).groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("row")
    )
    keys = ["__id", "__text"]
    kept = first.select(F.coalesce("row.doc_id", no_id).alias(keys[0]), F.col("row.text_key").alias(keys[1]))
    keyed = docs.withColumns({keys[0]: F.coalesce(F.col("doc_id").cast("long"), no_id), keys[1]: F.xxhash64("text")})
    return keyed.join(kept.hint("merge"), keys, "left_semi").dropDuplicates(keys).select(docs.columns)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    grouped = group_near_copies(read_corpus(spark, tables_dir))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
