"""Which injuries follow which: ordered patterns of two or three body parts with at most a year between starts.

A player's spells shrink to one row per day and body part first, so even a player with very many spells has no more rows than the
calendar has days. Each row then knows which body parts have an earlier day near enough and which a later one, from
running extremes, so no pair of spells is ever formed. Sets of body parts are kept as bits of one number, and a player's patterns are
united per body part in the middle before they are listed, so no table of players and patterns is held in memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidelined.operators.features import BODY_PARTS
from sidelined.sources import storage

MOST_DAYS = 365
ARROW = " > "


def neighbours_by_part(typed: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """One row per player and body part: the parts that came ``before`` it and, in ``after_<i>``, those that came after it when the
    i-th part came before; each set as bits."""
    epoch = F.lit("1970-01-01").cast("date")
    spells = typed.select("player_name", F.datediff("date_from_p", epoch).alias("day"), "body_part").distinct()

    def within_reach(order: Column, sign: int) -> Column:
        """Body parts with a spell on an earlier day (later, for a negative sign) that is near enough, one bit each."""
        others = Window.partitionBy("player_name").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        nearest = [F.max(F.when(F.col("body_part") == p, sign * F.col("day"))).over(others) for p in BODY_PARTS]
        bits = [F.when(d >= order - most_days, F.lit(1 << i)).otherwise(0) for i, d in enumerate(nearest)]
        return reduce(Column.bitwiseOR, bits)

    day = F.col("day")
    linked = spells.withColumn("before", within_reach(day, 1)).withColumn("after", within_reach(-day, -1))
    followed = [F.when(F.getbit("before", F.lit(i)) == 1, F.col("after")).otherwise(0) for i in range(len(BODY_PARTS))]
    return linked.groupBy("player_name", "body_part").agg(
        F.bit_or("before").alias("before"), *[F.bit_or(bits).alias(f"after_{i}") for i, bits in enumerate(followed)]
    )


def _triples(first: str, middle: Column, last: Column) -> Column:
    return F.transform(last, lambda q: F.array(F.lit(first), middle, q))


def injury_sequences(typed: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """One row per pattern: how many players show it, and what share of those who show it without its last part."""
    part = F.col("body_part")

    def parts(bits: str) -> Column:
        return F.filter(F.array(*[F.lit(p) for p in BODY_PARTS]), lambda _, i: F.getbit(bits, i) == 1)

    pairs = F.transform(parts("before"), lambda p: F.array(p, part))
    triples = [_triples(p, part, parts(f"after_{i}")) for i, p in enumerate(BODY_PARTS)]
    shown = neighbours_by_part(typed, most_days).select(F.explode(F.concat(F.array(F.array(part)), pairs, *triples)).alias("steps"))
    counts = shown.groupBy("steps").agg(F.count(F.lit(1)).alias("players"))  # a body part is one of a few, so few rows
    counts = storage.write_scratch(counts, "patterns")
    shorter = counts.select(F.col("steps").alias("start"), F.col("players").alias("starters"))
    size = F.size("steps")
    return (
        counts.filter(size > 1)
        .join(shorter, F.slice("steps", F.lit(1), size - 1) == F.col("start"))
        .select(
            F.array_join("steps", ARROW).alias("pattern"),
            size.cast("bigint").alias("parts"),
            "players",
            (F.lit(100.0) * F.col("players") / F.col("starters")).alias("followed_pct"),
        )
    )
