"""Removal of passages that already stand in an earlier document.

Every window of ``window`` consecutive words gets a Rabin-Karp hash, and Spark counts in which documents
each hash starts. A window that also starts in a document with a smaller ``doc_id`` is repeated; repeated
windows that touch or overlap merge into maximal removal intervals.

Most windows are unique, and shuffling a hash for each would cost several times the corpus. So the count
runs in two steps. A window's anchor is the smallest hash among its eight-word runs: equal windows have
equal anchors, and neighbouring windows mostly share one, so there are about twenty times fewer. Anchors that
occur in a single document rule out all their windows; only the others have their own hashes counted. No repeated
window is lost this way.

Defined results: null text has no words; a text shorter than a window loses nothing; a null ``doc_id`` is
neither earlier nor later than any other; rows that repeat a ``doc_id`` are judged each by its own text and do
not remove one another's passages; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.llm.words import small_slices, split_words, window_hashes
from sidelined.sources.storage import write_scratch

WINDOW_WORDS = 50
ANCHOR_WORDS = 8


def _window_anchors(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and the index of each window's first word."""
    size = min(ANCHOR_WORDS, window)
    runs, run_starts = window_hashes(hashes, first, size)
    lowest = np.full(len(hashes) + 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    lowest[run_starts] = runs
    span, width = window - size + 1, 1
    while width < span:  # lowest[i] covers runs i to i + width - 1
        step = min(width, span - width)
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        width += step
    last = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= last)
    return lowest[starts], starts


def _anchor_rows(window: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            words = split_words(batch["text"])
            anchors, starts = _window_anchors(words.hashes(), words.first, window)
            text = words.text_of_word[starts]
            new = np.ones(len(anchors), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            at = pa.array(text[new])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[new].view(np.int64)), batch["doc_id"].take(at), batch["text_key"].take(at)],
                names=["anchor", "doc_id", "text_key"],
            )

    return rows


def _window_rows(window: int):
    """Hashes of the windows whose anchor is among the document's shared anchors."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            words = split_words(batch["text"])
            hashes = words.hashes()
            anchors, starts = _window_anchors(hashes, words.first, window)
            shared = np.unique(batch["anchors"].flatten().to_numpy().view(np.uint64))
            at = np.minimum(np.searchsorted(shared, anchors), len(shared) - 1)
            starts = starts[shared[at] == anchors] if len(shared) else starts[:0]
            if not len(starts):
                continue
            windows, all_starts = window_hashes(hashes, words.first, window)
            windows = windows[np.searchsorted(all_starts, starts)]
            text = words.text_of_word[starts]
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(windows.view(np.int64)),
                    batch["doc_id"].take(at),
                    batch["text_key"].take(at),
                    pa.array((starts - words.first[text]).astype(np.int32)),
                ],
                names=["window", "doc_id", "text_key", "start"],
            )

    return rows


def _cut_rows(window: int):
    """Merge the repeated windows of each text and join the words outside them by one space."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            kept, removed, n_words, n_removed = [], [], [], []
            for text, starts in zip(batch["text"].cast(pa.large_binary()), batch["starts"]):
                words = (text.as_py() or b"").split()
                at = np.unique(starts.values.to_numpy()) if starts.is_valid else np.zeros(0, dtype=np.int32)
                gaps = np.flatnonzero(np.diff(at) > window)
                begins = at[np.r_[0, gaps + 1]].tolist() if len(at) else []
                ends = (at[np.r_[gaps, len(at) - 1]] + window).tolist() if len(at) else []
                left = [w for a, b in zip([0, *ends], [*begins, len(words)]) for w in words[a:b]]
                kept.append(b" ".join(left).decode())
                removed.append([{"begin": a, "end": b} for a, b in zip(begins, ends)])
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
            interval = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(kept, pa.string()),
                    pa.array(removed, pa.list_(interval)),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text", "removed"],
            )

    return rows


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text, removed (word intervals, end exclusive)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    known = docs.where("doc_id is not null")
    anchors = write_scratch(
        known.mapInArrow(_anchor_rows(window), "anchor long, doc_id long, text_key long"), "anchors"
    )
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    suspects = (
        anchors.join(shared.select("anchor"), "anchor")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    windows = write_scratch(
        known.join(suspects, ["doc_id", "text_key"]).mapInArrow(
            _window_rows(window), "window long, doc_id long, text_key long, start int"
        ),
        "windows",
    )
    earliest = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .where("earliest < latest")
    )
    repeated = (
        windows.join(earliest, "window")
        .where("doc_id > earliest")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("start").alias("starts"))
    )
    return docs.join(repeated, ["doc_id", "text_key"], "left").mapInArrow(
        _cut_rows(window),
        "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<begin:int,end:int>>",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 or more words known from earlier ones are gone."""
    cut = remove_repeated_passages(read_corpus(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
