"""Alignment of two tokenizers' tokens over the same text.

A byte-level tokenizer and a SentencePiece model cut a text differently. Where tokens of both end at the same byte, the text falls
into groups that stand for the same bytes; inside a group, tokens are linked where their bytes overlap. The character offsets
that both libraries report give coarse cuts. A token that ends inside a character, or stands for a single byte of one, is placed
by the lengths of the decoded bytes since the last coarse cut.

Neither tokenizer joins across the start of white space, so an alignment is worked out once for each unit, white space and the
word behind it, and remembered. Corpus-wide counts of linked id pairs are kept as sorted arrays that workers map into memory;
the two vocabularies bound their size.

Defined results: a null or empty text has no tokens, and neither has one that a tokenizer does not give back byte for
byte; repeated rows, and rows that share or lack a ``doc_id``, count as documents of their own; other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.llm.hash_store import BUCKETS, HashStore, mounted_path, save_bucket, whole_buckets
from sidelined.llm.tokenizing import Remembered, worker_memory
from sidelined.llm.words import small_slices
from sidelined.sources.storage import scratch_path, write_scratch

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
REMEMBERED_UNITS = 200_000
UNITS_AT_ONCE = 1000
#: Pairs of ids are packed into this many bits, which leaves room for the number of a text in its batch.
PAIR_BITS = 40

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A unit ends before a space, tab or line feed that follows anything but white space.
UNIT = rf"[{WHITE}]*[^{WHITE}]+(?:(?![ \t\n])[{WHITE}]+[^{WHITE}]*)*|[{WHITE}]+"
#: It may also end before a punctuation mark at the end of a word, if no token holds a letter and such a mark.
BEFORE_MARK = rf"[{WHITE}]*[^{WHITE}]*[0-9A-Za-z](?=[.,;:!?](?:[ \t\n]|\Z))"
LETTER_AND_MARK = re.compile(rb"[0-9A-Za-z][.,;:!?]")
SPACE_MARK = "▁"
LEAD = " a"
NO_TOKENS = ("", 0, 0, 0, b"")


def byte_level_tokens(tokenizer) -> list[bytes]:
    """Bytes of every id of a byte-level tokenizer, which writes the bytes that cannot be printed as letters from U+0100 on."""
    shown = {b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)}
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    names = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    return [bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)]


def piece_tokens(pieces) -> list[bytes]:
    """Bytes of every id of a SentencePiece model; control ids have none."""

    def value(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace(SPACE_MARK, " ").encode()

    return [value(i) for i in range(pieces.get_piece_size())]


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


def refined_ends(spans: np.ndarray, char_at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte offset at which each token ends, from its span in characters and the length of its decoded bytes."""
    begin, end = char_at[spans[:, 0]], char_at[spans[:, 1]]
    sure = end - begin == lengths
    if sure.all():
        return end
    decoded = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(sure, np.arange(len(spans)), -1))
    return np.where(sure, end, decoded + np.where(last < 0, 0, end[last] - decoded[last]))


class Aligner:
    """Alignments of units, each a tuple: groups as text, tokens of either side, groups, and id pairs as 64-bit numbers."""

    def __init__(self, byte_bpe: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
        self._a.encode_special_tokens = True
        self._a_bytes, self._b_bytes = byte_level_tokens(self._a), piece_tokens(self._b)
        self._a_lengths, self._b_lengths = (np.array([len(x) for x in t]) for t in (self._a_bytes, self._b_bytes))
        if len(self._a_bytes) * len(self._b_bytes) > 1 << PAIR_BITS:
            raise ValueError("the vocabularies are too large to pack a pair of ids")
        mixed = any(map(LETTER_AND_MARK.search, self._a_bytes + self._b_bytes))
        self.split = re.compile(UNIT if mixed else f"{BEFORE_MARK}|{UNIT}").findall
        self._memory = Remembered(self._align, REMEMBERED_UNITS)

    def of(self, units: list[str]) -> list[tuple]:
        return self._memory.recall(units)

    def _align(self, units: list[str]) -> list[tuple]:
        found = {}
        joinable = [u for u in units if u[0] in " \t\n" and SPACE_MARK not in u and not u[-1].isspace()]
        for at in range(0, len(joinable), UNITS_AT_ONCE):
            run = joinable[at : at + UNITS_AT_ONCE]
            found.update(zip(run, self._align_run(run) or []))
        for u in units:
            if u not in found:
                found[u] = NO_TOKENS if SPACE_MARK in u else (self._align_run([u]) or [NO_TOKENS])[0]
        return [found[u] for u in units]

    def _align_run(self, units: list[str]) -> list[tuple] | None:
        """Align units that follow one another; None if the decoded bytes differ from the text."""
        units = [LEAD, *units]  # the model adds a space before a text, so every run starts with one
        text = "".join(units)
        data = text.encode()
        a = self._a.encode(text, add_special_tokens=False)
        b = self._b.encode(text[1:], return_type="offset_mapping")
        if any(b"".join(map(t.__getitem__, ids)) != data for t, ids in ((self._a_bytes, a.ids), (self._b_bytes, b["ids"]))):
            return None
        a_ids, b_ids = np.array(a.ids), np.array(b["ids"])
        b_spans = _spans(b["offsets"]) + 1
        b_spans[0, 0] = 0
        char_at = np.r_[np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80), len(data)]
        a_ends = refined_ends(_spans(a.offsets), char_at, self._a_lengths[a_ids])
        b_ends = refined_ends(b_spans, char_at, self._b_lengths[b_ids])

        cuts, shared = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends)
        pairs = a_ids[np.searchsorted(a_ends, cuts)] * len(self._b_bytes) + b_ids[np.searchsorted(b_ends, cuts)]
        unit_ends = char_at[np.cumsum([len(u) for u in units])]
        a_at, b_at, group_at, cut_at = (
            np.r_[0, np.searchsorted(x, unit_ends, "right")].tolist() for x in (a_ends, b_ends, shared, cuts)
        )
        a_text, b_text = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        a_from, b_from = (np.r_[0, np.searchsorted(x, shared, "right")].tolist() for x in (a_ends, b_ends))
        groups = [
            f"{','.join(a_text[i:j])}|{','.join(b_text[k:m])}" for i, j, k, m in zip(a_from, a_from[1:], b_from, b_from[1:])
        ]
        pairs = pairs.astype(np.int64).tobytes()
        return [
            (
                ";".join(groups[group_at[n] : group_at[n + 1]]),
                a_at[n + 1] - a_at[n],
                b_at[n + 1] - b_at[n],
                group_at[n + 1] - group_at[n],
                pairs[8 * cut_at[n] : 8 * cut_at[n + 1]],
            )
            for n in range(1, len(units))
        ]


def _aligner(byte_bpe: str, pieces: str) -> Aligner:
    memory = worker_memory(f"{byte_bpe} {pieces}")
    if "aligner" not in memory:
        memory["aligner"] = Aligner(byte_bpe, pieces)
    return memory["aligner"]


def _sums(values: Sequence[int], bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(np.array(values, dtype=np.int64))][bounds])


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times.

    ``groups`` lists the ids of either side, as in ``12,7|9;5|3``. ``pairs`` holds each linked id pair once, as the first
    tokenizer's id times the size of the second vocabulary plus the second's id, and ``times`` how often it is linked.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_bpe, pieces)
        for batch in small_slices(batches, "text"):
            units, bounds = [], [0]
            for text in batch["text"].to_pylist():
                if text:
                    units += aligner.split(" " + text)
                bounds.append(len(units))
            found = aligner.of(units)
            texts, n_a, n_b, n_groups, links = zip(*found) if found else [()] * 5
            sums = [_sums(x, np.array(bounds)) for x in (n_a, n_b, n_groups, [not n for n in n_a])]
            lost = sums.pop() > 0
            n_links = sums[0] + sums[1] - sums[2]  # every token end starts a new link, or two at once
            row = np.repeat(np.arange(len(n_links)), n_links)
            links = np.frombuffer(b"".join(links), dtype=np.int64)
            keys, times = np.unique((row << PAIR_BITS | links)[~lost[row]], return_counts=True)
            starts = pa.array(np.searchsorted(keys >> PAIR_BITS, np.arange(len(n_links) + 1)).astype(np.int32))
            counts = [np.where(lost, 0, x) for x in (*sums, n_links)]
            groups = ["" if x else ";".join(texts[i:j]) for x, i, j in zip(lost, bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    *map(pa.array, counts),
                    pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(starts, pa.array(keys & ((1 << PAIR_BITS) - 1))),
                    pa.ListArray.from_arrays(starts, pa.array(times.astype(np.int32))),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>",
    )


def store_pair_counts(aligned: DataFrame, second_ids: int, folder: str) -> None:
    """Store for each id pair in how many rows of ``aligned`` it is linked, and whether no pair of its first id has more."""
    plain = mounted_path(folder)

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in whole_buckets(batches):
            values = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("n", "best")], axis=1)
            save_bucket(plain, bucket, rows["pair"].to_numpy(), values)
            yield pa.RecordBatch.from_arrays([pa.array([len(values)])], names=["pairs"])

    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy(F.floor(F.col("pair") / second_ids))  # holds at most one row per id of the second vocabulary
    ranked = counts.withColumn("best", (F.col("n") == F.max("n").over(first)).cast("int"))
    bucketed = ranked.withColumn("bucket", F.pmod("pair", F.lit(BUCKETS)).cast("int")).repartition("bucket")
    bucketed.sortWithinPartitions("bucket", "pair").mapInArrow(store, "pairs long").agg(F.sum("pairs")).first()


def add_pair_counts(aligned: DataFrame, folder: str) -> DataFrame:
    """Replace pairs and times by n_best, the links to a pair that is its first id's most frequent, and count_sum over all links."""
    plain, kept = mounted_path(folder), [c for c in aligned.columns if c not in ("pairs", "times")]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = worker_memory("pair counts")
        if plain not in memory:
            memory[plain] = HashStore(plain)
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            values = memory[plain].find(pairs % BUCKETS, pairs, 2)[1].astype(np.int64) * times[:, None]
            bounds = np.r_[0, np.cumsum(batch["pairs"].value_lengths().to_numpy())]
            sums = [np.diff(np.r_[0, np.cumsum(values[:, k])][bounds]) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.mapInArrow(rows, f"{schema}, n_best long, count_sum long")


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    from sentencepiece import SentencePieceProcessor

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_bpe, pieces = os.path.join(folder, BYTE_BPE), os.path.join(folder, PIECES)
    aligned = align_tokens(read_corpus(spark, tables_dir), byte_bpe, pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = write_scratch(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned")
    counts = scratch_path(spark, "pair-counts")
    store_pair_counts(aligned, SentencePieceProcessor(model_file=pieces).get_piece_size(), counts)
    return add_pair_counts(aligned, counts)
