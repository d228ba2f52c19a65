"""Exact deduplication of a growing corpus against immutable snapshots.

A snapshot keeps one entry per distinct text and static binary-fuse filters over their digests, one filter per
shard of the digest space. The digests of a new batch are grouped among themselves, then screened by the filters;
only those that may be known join the snapshot's exact entries, where the texts themselves are compared byte for
byte. The document with the largest ``doc_id`` of each text stays.

Defined results: null text counts as empty; a null ``doc_id`` is the smallest; rows that repeat both ``doc_id`` and
text are one document; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm import binary_fuse
from sidelined.llm.corpus import read_corpus
from sidelined.sources.storage import write_scratch

KEYS_PER_FILTER = 100_000


@dataclass
class Snapshot:
    """Distinct texts of the documents so far (digest, newest, copies), and the filters over their digests."""

    entries: DataFrame
    filters: DataFrame
    shards: int


def digests(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and the SHA-256 digest of its text."""
    return docs.select(
        F.col("doc_id").cast("long"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    ).distinct()


def group_copies(documents: DataFrame) -> DataFrame:
    """One row per distinct text: its newest document and how many hold it."""
    return documents.groupBy("text_sha256").agg(F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("copies"))


def _keyed(entries: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return entries.select("text_sha256", key.alias("key"), F.pmod(key, F.lit(shards)).cast("int").alias("shard"))


def _build_filter(rows: pd.DataFrame) -> pd.DataFrame:
    seed, length, segments, table = binary_fuse.build(rows["key"].to_numpy().view(np.uint64))
    return pd.DataFrame(
        {"shard": rows["shard"].iloc[:1], "seed": seed, "length": length, "segments": segments, "bits": [table]}
    )


def build_snapshot(documents: DataFrame, shards: int) -> Snapshot:
    entries = write_scratch(group_copies(documents), "snapshot-entries")
    filters = (
        _keyed(entries, shards)
        .groupBy("shard")
        .applyInPandas(_build_filter, "shard int, seed long, length long, segments long, bits binary")
    )
    return Snapshot(entries, write_scratch(filters, "snapshot-filters"), shards)


def _screen(incoming: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if incoming.empty or filters.empty:
        return incoming[["text_sha256"]].iloc[:0]
    f = filters.iloc[0]
    keys = incoming["key"].to_numpy().view(np.uint64)
    return incoming.loc[binary_fuse.contains(keys, f.seed, f.length, f.segments, f.bits), ["text_sha256"]]


def maybe_known(entries: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of ``entries`` that pass the snapshot's filters."""
    keyed = _keyed(entries, snapshot.shards).groupBy("shard")
    return keyed.cogroup(snapshot.filters.groupBy("shard")).applyInPandas(_screen, "text_sha256 string")


def known_texts(new: DataFrame, snapshot: Snapshot, docs: DataFrame) -> DataFrame:
    """Texts that are, byte for byte, both in the new entries and in the snapshot, with the figures of both."""
    hits = write_scratch(
        new.select("text_sha256", F.col("newest").alias("new_newest"), F.col("copies").alias("new_copies"))
        .join(maybe_known(new, snapshot), "text_sha256")
        .join(
            snapshot.entries.select(
                "text_sha256", F.col("newest").alias("old_newest"), F.col("copies").alias("old_copies")
            ),
            "text_sha256",
        ),
        "snapshot-hits",
    )
    wanted = hits.select("text_sha256", F.explode(F.array("new_newest", "old_newest")).alias("doc_id"))
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    # The list of wanted texts grows with the corpus, so it is never sent whole to every executor.
    same = (
        texts.join(wanted.hint("merge"), ["doc_id", "text_sha256"])
        .groupBy("text_sha256")
        .agg(F.min(F.col("text").cast("binary")).alias("a"), F.max(F.col("text").cast("binary")).alias("b"))
        .where("a = b")
    )
    return hits.join(same, "text_sha256", "left_semi")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    The older half of the documents forms the snapshot, and the newer half arrives as a batch.
    """
    documents = write_scratch(digests(docs), "digests")
    rows, middle = documents.agg(F.count(F.lit(1)), F.percentile_approx("doc_id", 0.5)).first()
    documents = documents.withColumn("is_new", F.coalesce(F.col("doc_id") > F.lit(middle).cast("long"), F.lit(False)))
    snapshot = build_snapshot(documents.where("not is_new"), 1 + rows // KEYS_PER_FILTER)
    new = write_scratch(group_copies(documents.where("is_new")), "new-entries")
    known = write_scratch(known_texts(new, snapshot, docs), "known-texts")

    def groups(entries: DataFrame, is_new: bool, others: str) -> DataFrame:
        return entries.join(known, "text_sha256", "left").select(
            "text_sha256",
            F.lit(is_new).alias("is_new"),
            F.coalesce("new_newest", "newest").alias("keep_id"),
            (F.col("copies") + F.coalesce(others, F.lit(0))).alias("group_size"),
        )

    both = groups(new, True, "old_copies").unionByName(groups(snapshot.entries, False, "new_copies"))
    return documents.join(both, ["text_sha256", "is_new"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_one_of_equal(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay: one for each distinct text."""
    smallest = F.lit(-(1 << 63))
    kept = find_copies(docs).where("kept").select(F.coalesce("doc_id", smallest).alias("id"), "text_sha256")
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), smallest).alias("id"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        F.struct("*").alias("row"),
    )
    keys = ["id", "text_sha256"]
    return rows.join(kept.hint("merge"), keys, "left_semi").dropDuplicates(keys).select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many there are."""
    return find_copies(read_corpus(spark, tables_dir))
