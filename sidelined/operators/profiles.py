"""Player profiles: the first profile per name, the universe of known players, typed defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.functions.counts import parse_count
from sidelined.functions.text import text_or_default
from sidelined.schemas import RAW_PROFILE_COLUMNS

# Values a player without a readable profile gets.
PROFILE_TEXT_DEFAULT = "Unknown"
DEFAULT_AGE = 26
DEFAULT_MATCHES = 8
DEFAULT_MINUTES = 720
WORKLOAD_FULL_MINUTES = 900


def first_profile(profiles: DataFrame) -> DataFrame:
    """One row per exact player name: the one with the smallest ``seq``.

    A grouped ``min`` over a struct led by ``seq`` combines map-side, so a name with many
    profile rows never gathers them in one task.
    """
    others = [c for c in RAW_PROFILE_COLUMNS if c not in ("seq", "player_name")]
    first = profiles.groupBy("player_name").agg(F.min(F.struct("seq", *others)).alias("p"))
    return first.select(
        F.col("p.seq").alias("seq"), "player_name", *[F.col(f"p.{c}").alias(c) for c in others]
    )


def player_universe(profiles: DataFrame, clean: DataFrame) -> DataFrame:
    """Every exact name with a profile row or a clean spell, with where it was seen."""
    seen = profiles.select(
        "player_name", F.lit(True).alias("in_profiles"), F.lit(False).alias("in_spells")
    ).unionByName(
        clean.select("player_name", F.lit(False).alias("in_profiles"), F.lit(True).alias("in_spells"))
    )
    return seen.groupBy("player_name").agg(
        F.max("in_profiles").alias("in_profiles"), F.max("in_spells").alias("in_spells")
    )


def typed_profile_columns(prefix: str = "") -> dict[str, F.Column]:
    """Typed profile fields from a (possibly missing) first-profile row.

    A missing row has every column null, so the defaults cover both "no profile" and
    "unreadable field".
    """

    def col(name: str):
        return F.col(f"{prefix}{name}")

    return {
        "club": text_or_default(col("club"), PROFILE_TEXT_DEFAULT),
        "position": text_or_default(col("position"), PROFILE_TEXT_DEFAULT),
        "age": parse_count(col("age"), DEFAULT_AGE),
        "nationality": text_or_default(col("nationality"), PROFILE_TEXT_DEFAULT),
        "market_value": text_or_default(col("market_value"), PROFILE_TEXT_DEFAULT),
        "matches_last30": parse_count(col("matches_last30"), DEFAULT_MATCHES),
        "minutes_last30": parse_count(col("minutes_last30"), DEFAULT_MINUTES),
    }


def workload_pct(minutes: F.Column) -> F.Column:
    """Minutes as a share of a full month, rounded half to even and capped at 100."""
    pct = F.rint(minutes.cast("double") / F.lit(float(WORKLOAD_FULL_MINUTES)) * F.lit(100.0))
    return F.least(pct, F.lit(100.0)).cast("bigint")


def default_profiles(universe: DataFrame, first: DataFrame) -> DataFrame:
    """Typed profile fields for every player of ``universe``, defaults filled in."""
    joined = universe.select("player_name").join(first, "player_name", "left")
    return joined.select("player_name", *[e.alias(n) for n, e in typed_profile_columns().items()])
