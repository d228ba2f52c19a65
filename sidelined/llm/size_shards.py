"""Sharding of a corpus into ranges of near-equal size.

Row keys are sampled with a chance in proportion to the row's size, so quantiles of the sample cut the key space into
ranges of similar bytes. Ranges that are still overfull, as when many rows share a key, are subdivided by row
hash. Each piece then knows how many bytes and rows precede it, which places every row exactly: a shard ends where its
share of the bytes ends.

Defined results: null text has no bytes; a null ``doc_id`` sorts first; equal rows get slots of their own; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.sources.storage import write_scratch

SHARDS = 40
ROW_OVERHEAD = 16
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 200
ROWS_PER_PIECE = 50_000


def _locate(key: Column, splitters: Sequence[int], low: int, high: int) -> Column:
    """Number of splitters at or below ``key``, by binary search."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    below = _locate(key, splitters, low, middle)
    return F.when(key < F.lit(splitters[middle]), below).otherwise(_locate(key, splitters, middle + 1, high))


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut ``rows`` (key, size, salt) into ``ranges`` of similar size; at most ``ranges - 1`` of them."""
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    draw = F.pmod("salt", F.lit(1 << 30)) / F.lit(float(1 << 30))
    # A row larger than one sampling step would be drawn several times; it counts as often.
    times = F.floor(chance) + (draw < chance - F.floor(chance)).cast("long")
    quantiles = [i / ranges for i in range(1, ranges)]
    sample = rows.select("key", times.alias("times")).where("times > 0")
    found = sample.agg(F.expr(f"percentile(key, array({','.join(map(str, quantiles))}), times)")).first()[0]
    return sorted({int(x) for x in found or []})


def shard_by_size(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot (gapless from 0 within the shard)."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = write_scratch(
        rows.select(
            "*",
            F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"),
            F.xxhash64("doc_id", "text_crc32", "size").alias("salt"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = sampled_splitters(rows, total, shards * RANGES_PER_SHARD)
    ranged = rows.withColumn("range", _locate(F.col("key"), splitters, 0, len(splitters)))

    # One row per range: the number of ranges is fixed, so this table is small at any size of the corpus.
    parts = ranged.groupBy("range").agg(F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_PIECE)).alias("parts"))
    pieces = ranged.join(F.broadcast(parts), "range").withColumn("part", F.pmod("salt", "parts"))

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pieces.groupBy("range", "part")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select(
            "range",
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    within = Window.partitionBy("range", "part").orderBy("key", "salt").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = write_scratch(
        pieces.join(offsets, ["range", "part"]).select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(within) - 1).alias("position"),
        ),
        "placed",
    )
    starts = placed.groupBy("shard").agg(F.min("position").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot")
    )


def size_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shard_by_size(read_corpus(spark, tables_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
