"""Quality rules for documents: plain counts, then the share of content lines by a line model.

Lines are labelled content or boilerplate by a conditional random field (see ``line_model``). It learns from documents of known quality.
The lines of good ones count as content. Bad ones hold lines of both kinds: a line counts as boilerplate if lines like it are commoner
in bad documents than in good ones. A document stays if it passes the base rules and at least half of its words stand
in content lines.

Defined results: null text has no words and fails; without labelled documents of both kinds every line is content; each row is judged
by itself, so repeated rows, null ids and other columns change nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.llm.line_model import (
    BOILERPLATE, CONTENT, FEATURES, LineModel, counts_between, fit, read_lines, repeated_window_words, untrained,
)
from sidelined.llm.words import SPACE, small_slices, split_words

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 1000
TRAINING_LINES = 300_000
CHAIN_LINES = 30
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def _line_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of all lines of each text, in runs of up to ``CHAIN_LINES`` lines."""
    for batch in small_slices(batches, "text"):
        words = split_words(batch["text"])
        lines = read_lines(words, words.hashes())
        place = np.arange(len(lines.text)) - np.searchsorted(lines.text, lines.text)
        first = np.flatnonzero(place % CHAIN_LINES == 0)
        bounds = pa.array((np.r_[first, len(place)] * FEATURES).astype(np.int32))
        text = pa.array(lines.text[first])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(text),
                batch["quality"].take(text),
                pa.array(place[first]),
                pa.ListArray.from_arrays(bounds, pa.array(lines.features.ravel())),
            ],
            names=["doc_id", "quality", "place", "features"],
        )


def boilerplate_lines(features: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Labels for the lines of good and ``bad`` documents.

    Each line is first judged alone by how surely it comes from a bad document. It is boilerplate if that is surer than for a line
    drawn at random, so plain text inside bad documents counts as content.
    """
    alone = fit(features, np.arange(len(bad)), np.where(bad, BOILERPLATE, CONTENT))
    odds = features @ (alone.weights[:, BOILERPLATE] - alone.weights[:, CONTENT])
    return np.where(bad & (odds > np.log(bad.sum() / (~bad).sum())), BOILERPLATE, CONTENT)


def fit_line_model(
    docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, lines: int = TRAINING_LINES
) -> LineModel:
    """Fit the field on the whole texts of at most ``documents`` good and as many bad ones, chosen by hash of their id.

    If these have more than ``lines`` lines, runs of lines are chosen by hash from all over the texts, since the features of
    the chosen lines have to fit into this process.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1)").distinct()
    chosen = known.where("quality = 0").orderBy(F.xxhash64("doc_id")).limit(documents)
    chosen = chosen.union(known.where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(documents))
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    runs = (
        rows.groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .mapInArrow(_line_runs, "doc_id long, quality int, place long, features array<double>")
        .orderBy(F.xxhash64("doc_id", "place"), "doc_id", "place", "quality")
        .limit(max(1, lines // CHAIN_LINES))
        .toArrow()
        .combine_chunks()
    )
    bad = runs["quality"].to_numpy() == 0
    if not len(bad) or bad.all() or not bad.any():
        return untrained()
    features = runs["features"].combine_chunks()
    run = np.repeat(np.arange(len(bad)), features.value_lengths().to_numpy() // FEATURES)
    features = features.flatten().to_numpy().reshape(-1, FEATURES)
    return fit(features, run, boilerplate_lines(features, bad[run]))


def judge(texts: pa.Array, model: LineModel) -> dict[str, np.ndarray]:
    """Counts and verdict for every text."""
    words = split_words(texts)
    hashes = words.hashes()
    lines = read_lines(words, hashes)
    n, start, end = len(texts), words.text_at[:-1], words.text_at[1:]
    n_words = words.per_text
    repeat = repeated_window_words(words, hashes)
    content = np.bincount(lines.text, lines.n_words * (model.label(lines) != BOILERPLATE), minlength=n)
    share = content / np.maximum(n_words, 1)
    failed = (n_words < LEAST_WORDS) | (100 * repeat > MOST_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words.astype(np.int64),
        "word_chars": counts_between(((words.data & 0xC0) != 0x80) & ~SPACE[words.data], start, end),
        "n_symbols": counts_between(_SYMBOL[words.data], start, end),
        "n_dup_lines": np.bincount(lines.text, lines.repeated, minlength=n).astype(np.int64),
        "n_repeat_words": repeat,
        "base_failed": failed,
        "kept": ~failed & (share >= LEAST_CONTENT_SHARE),
        "content_share": share,
    }


def rate_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept and the share of words in content lines."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            found = judge(batch["text"], model)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, found.values())], names=["doc_id", *found]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double",
    )


def keep_good_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            yield batch.filter(pa.array(judge(batch["text"], model)["kept"]))

    return docs.mapInArrow(rows, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_corpus(spark, tables_dir)
    return rate_documents(docs, fit_line_model(docs, read_corpus(spark, tables_dir, "labels")))
