"""Days that players missed in a period, by club."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def absent_days(clean: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per player with an absence in the period: days covered by any spell, and whether the last day is one of them.

    Spells are cut to the period and reduced to the latest end for each start day before the shuffle, so a player has at most
    one row per day of the period. A spell without an end, or one that ends before it starts, covers no day.
    """
    start, end = F.greatest("date_from_p", F.lit(first_day)), F.least("date_until_p", F.lit(last_day))
    cut = clean.filter(F.col("date_until_p") >= F.col("date_from_p")).select(
        "player_name", start.alias("start"), end.alias("end")
    )
    spans = cut.filter(F.col("start") <= F.col("end")).groupBy("player_name", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("player_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.date_add(F.max("end").over(earlier), 1)  # greatest() skips the null of the first span
    new_days = F.greatest(F.datediff("end", F.greatest("start", "covered")) + 1, F.lit(0))
    return spans.withColumn("covered", covered).groupBy("player_name").agg(
        F.sum(new_days).alias("absent_days"), (F.max("end") == F.lit(last_day)).alias("out_now")
    )


def club_absence(profiles: DataFrame, absent: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Players, days missed, availability and players out on the last day, for every club in ``profiles``."""
    period = (last_day - first_day).days + 1
    days = F.coalesce(F.sum("absent_days"), F.lit(0).cast("bigint"))
    return profiles.join(absent, "player_name", "left").groupBy("club").agg(
        F.count(F.lit(1)).alias("players"),
        days.alias("absent_days"),
        (F.lit(100.0) * (F.lit(1.0) - days / (F.count(F.lit(1)) * F.lit(float(period))))).alias("availability_pct"),
        F.count_if("out_now").alias("out_now"),
    )


def availability(features: DataFrame, known_spells: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per club and day: players, those expected to be out, and those at hand whose risk tier is high.

    A player is out until the latest known end of their spells. ``known_spells`` are those that have started.
    """
    until = known_spells.groupBy("player_name").agg(F.max("date_until_p").alias("out_until"))
    players = features.select("player_name", "club", "risk_tier").join(until, "player_name", "left")
    at_risk = F.col("risk_tier").isin("Critical", "High")

    def on(day: dt.date) -> Column:
        out = F.coalesce(F.col("out_until") >= F.lit(day), F.lit(False))
        return F.struct(
            F.lit(day).alias("day"),
            F.count(F.lit(1)).alias("players"),
            F.count_if(out).alias("expected_out"),
            F.count_if(~out & at_risk).alias("at_risk"),
        )

    return players.groupBy("club").agg(F.array(*map(on, days)).alias("outlook")).select("club", F.inline("outlook"))
