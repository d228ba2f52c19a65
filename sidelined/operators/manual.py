"""Manual player submissions turned into raw profile and injury rows.

Every field of a submission arrives as typed text. A submission with a blank name adds nothing.
Submissions are never de-duplicated: re-submitting a player adds rows, and the earliest profile
still wins downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.functions.text import blank_to, is_blank, strip_ws
from sidelined.schemas import RAW_INJURY_COLUMNS, RAW_PROFILE_COLUMNS

MANUAL = "manual"
# Values of a hand-entered current injury when the form leaves them out.
CURRENT_SEASON_LABEL = "25/26"
DEFAULT_DAYS_MISSED = "21"
DEFAULT_GAMES_MISSED = "4"
# Placeholder spell of a past injury named only in the history list.
HISTORY_SEASON_LABEL = "historical"
HISTORY_DATE_FROM = "2022-01-01"
HISTORY_DATE_UNTIL = "2022-02-01"


def _named(submissions: DataFrame) -> DataFrame:
    return submissions.filter(~is_blank(F.col("player_name")))


def append_manual_players(submissions: DataFrame) -> DataFrame:
    """One raw profile row per submission with a name, defaults for blank fields."""
    position = F.upper(strip_ws(F.col("position")))
    return _named(submissions).select(
        "seq",
        strip_ws(F.col("player_name")).alias("player_name"),
        F.lit(None).cast("bigint").alias("tm_id"),
        blank_to(F.col("club"), "Unknown").alias("club"),
        F.when(position == "", F.lit("FW")).otherwise(position).alias("position"),
        blank_to(F.col("age"), "26").alias("age"),
        blank_to(F.col("nationality"), "Unknown").alias("nationality"),
        F.lit("Unknown").alias("market_value"),
        blank_to(F.col("matches_last30"), "8").alias("matches_last30"),
        blank_to(F.col("minutes_last30"), "720").alias("minutes_last30"),
        F.lit(MANUAL).alias("source"),
    ).select(*RAW_PROFILE_COLUMNS)


def manual_current_injuries(submissions: DataFrame) -> DataFrame:
    """One raw injury row per submission naming both a player and a current injury."""
    rows = _named(submissions).filter(~is_blank(F.col("current_injury")))
    return rows.select(
        "seq",
        strip_ws(F.col("player_name")).alias("player_name"),
        F.lit(0).cast("bigint").alias("tm_id"),
        F.lit(CURRENT_SEASON_LABEL).alias("season"),
        strip_ws(F.col("current_injury")).alias("injury"),
        strip_ws(F.col("date_from")).alias("date_from"),
        strip_ws(F.col("date_until")).alias("date_until"),
        blank_to(F.col("days_missed"), DEFAULT_DAYS_MISSED).alias("days_missed"),
        blank_to(F.col("games_missed"), DEFAULT_GAMES_MISSED).alias("games_missed"),
        F.lit(MANUAL).alias("source"),
    ).select(*RAW_INJURY_COLUMNS)


def explode_injury_history(submissions: DataFrame) -> DataFrame:
    """One placeholder spell per comma-separated item of the history, empty items included."""
    history = strip_ws(F.col("history"))
    rows = _named(submissions).filter(history != "")
    items = rows.select(
        "seq",
        strip_ws(F.col("player_name")).alias("player_name"),
        F.posexplode(F.split(history, ",", -1)).alias("item_pos", "item"),
    )
    return items.select(
        "seq",
        F.col("item_pos").cast("bigint").alias("item_pos"),
        "player_name",
        F.lit(0).cast("bigint").alias("tm_id"),
        F.lit(HISTORY_SEASON_LABEL).alias("season"),
        strip_ws(F.col("item")).alias("injury"),
        F.lit(HISTORY_DATE_FROM).alias("date_from"),
        F.lit(HISTORY_DATE_UNTIL).alias("date_until"),
        F.lit(DEFAULT_DAYS_MISSED).alias("days_missed"),
        F.lit(DEFAULT_GAMES_MISSED).alias("games_missed"),
        F.lit(MANUAL).alias("source"),
    )
