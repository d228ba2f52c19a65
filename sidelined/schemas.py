"""Declared schemas of the raw inputs, the ledger and the stage outputs.

Raw values stay text until a job types them; only ids and ingest order are numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, B, DBL = StringType(), LongType(), DateType(), BooleanType(), DoubleType()

RAW_INJURY_COLUMNS = (
    "seq", "player_name", "tm_id", "season", "injury", "date_from", "date_until",
    "days_missed", "games_missed", "source",
)
RAW_INJURIES = _s(
    ("seq", L), ("player_name", S), ("tm_id", L), ("season", S), ("injury", S),
    ("date_from", S), ("date_until", S), ("days_missed", S), ("games_missed", S), ("source", S),
)

RAW_PROFILE_COLUMNS = (
    "seq", "player_name", "tm_id", "club", "position", "age", "nationality", "market_value",
    "matches_last30", "minutes_last30", "source",
)
RAW_PROFILES = _s(
    ("seq", L), ("player_name", S), ("tm_id", L), ("club", S), ("position", S), ("age", S),
    ("nationality", S), ("market_value", S), ("matches_last30", S), ("minutes_last30", S),
    ("source", S),
)

ROSTER = _s(("seq", L), ("player_name", S), ("tm_id", L))

LEDGER_COLUMNS = (
    "seq", "player_name", "club", "risk_score", "ml_predicted_tier", "predicted_injury_window",
    "recommendation", "prediction_date", "outcome", "outcome_date",
)
LEDGER = _s(
    ("seq", L), ("player_name", S), ("club", S), ("risk_score", L), ("ml_predicted_tier", S),
    ("predicted_injury_window", S), ("recommendation", S), ("prediction_date", D),
    ("outcome", S), ("outcome_date", D),
)

VERDICTS = _s(("answer_id", L), ("seq", L), ("answer", S), ("answered_at", TimestampNTZType()))

STORED_PAGES = _s(
    ("page_id", L), ("player_name", S), ("tm_id", L), ("kind", S), ("status", IntegerType()),
    ("html", S), ("fetched_at", TimestampNTZType()),
)

SUBMISSIONS = _s(
    ("seq", L), ("player_name", S), ("club", S), ("position", S), ("age", S), ("nationality", S),
    ("matches_last30", S), ("minutes_last30", S), ("current_injury", S), ("date_from", S),
    ("date_until", S), ("days_missed", S), ("games_missed", S), ("history", S),
)

CLEAN_INJURY_COLUMNS = RAW_INJURY_COLUMNS + (
    "date_from_p", "date_until_p", "days_missed_n", "games_missed_n", "severity", "body_part",
    "is_current", "in_last_12m", "in_season",
)

PLAYER_FEATURES = _s(
    ("player_name", S), ("club", S), ("position", S), ("age", L), ("nationality", S),
    ("market_value", S), ("matches_last30", L), ("minutes_last30", L), ("load_pct", L),
    ("total_injuries", L), ("injuries_last12m", L), ("injuries_curr_season", L),
    ("severe_injuries", L), ("moderate_injuries", L), ("total_days_lost", L),
    ("total_games_lost", L), ("avg_days_per_injury", DBL), ("inj_per_season", DBL),
    ("has_recurring", B), ("recurring_parts", S), ("dominant_body_part", S),
    ("days_since_last_inj", L), ("current_injury", S), ("injury_date", D),
    ("expected_return", D), ("days_until_return", L), ("is_currently_injured", B),
    ("risk_score", L), ("risk_tier", S),
)
PLAYER_FEATURE_COLUMNS = tuple(f.name for f in PLAYER_FEATURES.fields)

PREDICTION_COLUMNS = (
    "player_name", "club", "position", "age", "risk_score", "risk_tier", "current_injury",
    "injury_date", "expected_return", "days_until_return", "injuries_last12m", "load_pct",
    "days_since_last_inj", "severe_injuries", "inj_per_season", "ml_predicted_tier",
    "prob_critical", "prob_high", "prob_moderate", "prob_low", "predicted_injury_window",
    "recommendation", "prediction_date", "outcome", "outcome_date",
)

TIER_ACCURACY = StructType(
    [StructField("total", L), StructField("correct", L), StructField("accuracy_pct", DBL)]
)
ACCURACY_DOCUMENT = _s(
    ("total", L), ("verified", L), ("correct", L), ("wrong", L), ("accuracy_pct", DBL),
    ("pending", L), ("by_tier", MapType(S, TIER_ACCURACY)), ("report_date", D),
)

FEATURE_VECTOR = ArrayType(DBL)
