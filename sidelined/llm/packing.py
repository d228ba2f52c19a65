"""Packing of tokenised documents into training sequences with little padding.

A document longer than a sequence is cut into full sequences and a rest. Lengths are counted in steps of a few
tokens; column generation turns that histogram into filling patterns (see ``cutting_stock``), and the pieces of each length,
ranked by document, take the places the patterns offer.

Defined results: null text is empty and still has its end token; repeated rows are packed each; a null ``doc_id`` is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.llm.cutting_stock import cut_plan
from sidelined.llm.tokenizing import WordTokenizer, word_bpe_path
from sidelined.llm.words import small_slices
from sidelined.sources.storage import write_scratch

SEQUENCE_TOKENS = 4096
END_ID = 2
STEP = 16
ROWS_PER_RANKING = 100_000


def token_pieces(docs: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and an end id, cut after each ``longest`` ids.

    Columns: doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit numbers).
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in small_slices(batches, "text"):
            row, start, total, ids = [], [], [], []
            texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
            for i, found in enumerate(tokenizer.encode(texts)):
                found += end
                for at in range(0, len(found), 4 * longest):
                    row.append(i)
                    start.append(at // 4)
                    total.append(len(found) // 4)
                    ids.append(found[at : at + 4 * longest])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row, pa.int64())),
                    pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(total, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """Number the pieces of each step count from 0, by document, without one task per step count."""
    parts = 1 + rows // ROWS_PER_RANKING
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("steps").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parted.groupBy("steps", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("steps", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("steps", "part").orderBy("doc_id", "start")
    return parted.join(offsets, ["steps", "part"]).withColumn(
        "rank", F.col("before") + F.row_number().over(within) - 1
    ).drop("part", "before")


def _places(plan: list[tuple[int, np.ndarray]]) -> dict[int, pd.DataFrame]:
    """For each step count, which ranks go to which run of equal sequences."""
    rows, sequence, used = [], 0, {}
    for times, counts in plan:
        for steps in np.flatnonzero(counts):
            first = used.get(steps, 0)
            rows.append((int(steps), first, int(counts[steps]), sequence))
            used[steps] = first + times * int(counts[steps])
        sequence += times
    table = pd.DataFrame(rows, columns=["steps", "first_rank", "each", "first_sequence"])
    return dict(list(table.groupby("steps")))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (doc_id, start, length and any other columns)."""
    step = STEP if capacity % STEP == 0 else 1
    stepped = pieces.withColumn("steps", F.ceil(F.col("length") / step).cast("int"))
    histogram = stepped.groupBy("steps").count().collect()  # at most capacity / step rows
    demand = np.zeros(capacity // step + 1, dtype=np.int64)
    for r in histogram:
        demand[r["steps"]] = r["count"]
    lengths = np.arange(len(demand))
    plan = [(n, np.r_[0, c]) for n, c in cut_plan(lengths[1:], demand[1:], capacity // step)]
    places = _places(plan)

    @F.pandas_udf("long")
    def sequence_of(steps: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(steps), dtype=np.int64)
        for value, at in steps.groupby(steps).indices.items():
            table, ranks = places[value], rank.to_numpy()[at]
            row = np.searchsorted(table["first_rank"].to_numpy(), ranks, "right") - 1
            chosen = table.iloc[row]
            inside = ranks - chosen["first_rank"].to_numpy()
            out[at] = chosen["first_sequence"].to_numpy() + inside // chosen["each"].to_numpy()
        return pd.Series(out)

    placed = _ranked(stepped, int(demand.sum())).withColumn("sequence_id", sequence_of("steps", "rank"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("steps"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("steps", "rank")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    pieces = token_pieces(read_corpus(spark, tables_dir), word_bpe_path())
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(write_scratch(pieces, "pieces"))
