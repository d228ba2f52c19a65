"""Cleaning of raw injury spells: typing, classification, period flags and the reject split.

All of it is row-local, so it is one narrow projection over the scan with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidelined.functions.counts import parse_count
from sidelined.functions.dates import normalize_date
from sidelined.functions.keywords import classify_named, lowered_text
from sidelined.functions.text import is_blank
from sidelined.operators.ordering import with_position
from sidelined.operators.parallelism import spread_narrow_input
from sidelined.schemas import CLEAN_INJURY_COLUMNS, RAW_INJURY_COLUMNS
from sidelined.settings import (
    BODY_PART_DEFAULT,
    BODY_PART_RULES,
    DEFAULT_SETTINGS,
    SEVERITY_DEFAULT,
    SEVERITY_RULES,
    Settings,
)


def type_spells(raw: DataFrame) -> DataFrame:
    """Add typed dates and counts, severity and body part; independent of the reporting day.

    The lower-cased description is computed once in its own projection and shared by the
    keyword rules.
    """
    helpers = {"_injury_text": lowered_text(F.col("injury"))}
    prepared = spread_narrow_input(raw).withColumns(helpers)
    typed = prepared.withColumns(
        {
            "date_from_p": normalize_date(F.col("date_from")),
            "date_until_p": normalize_date(F.col("date_until")),
            "days_missed_n": parse_count(F.col("days_missed")),
            "games_missed_n": parse_count(F.col("games_missed")),
            "severity": classify_named("_injury_text", SEVERITY_RULES, SEVERITY_DEFAULT),
            "body_part": classify_named("_injury_text", BODY_PART_RULES, BODY_PART_DEFAULT),
        }
    )
    return typed.drop(*helpers)


def flag_periods(
    typed: DataFrame,
    as_of: dt.date | Column,
    season_start: dt.date,
    lookback_days: int,
) -> DataFrame:
    """Flag spells as current, within the look-back window and within the season; never null."""
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return typed.withColumns(
        {
            "is_current": F.coalesce(F.col("date_until_p") >= as_of, F.lit(False)),
            "in_last_12m": F.coalesce(F.col("date_from_p") >= F.date_sub(as_of, lookback_days), F.lit(False)),
            "in_season": F.coalesce(F.col("date_from_p") >= F.lit(season_start), F.lit(False)),
        }
    )


def typed_and_flagged(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return flag_periods(type_spells(raw), settings.as_of, settings.season_start, settings.lookback_days)


def clean_injuries(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Spells whose start date parses, raw columns first; repeated rows are kept."""
    out = typed_and_flagged(raw, settings).filter(F.col("date_from_p").isNotNull())
    return out.select(*CLEAN_INJURY_COLUMNS)


def unparsed_spells(raw: DataFrame) -> DataFrame:
    """The complement of ``clean_injuries``: rows whose start date does not parse, with a reason."""
    return (
        spread_narrow_input(raw).filter(normalize_date(F.col("date_from")).isNull())
        .withColumn(
            "reason",
            F.when(is_blank(F.col("date_from")), F.lit("missing")).otherwise(F.lit("unparseable")),
        )
        .select(*RAW_INJURY_COLUMNS, "reason")
    )


def injury_timeline(clean: DataFrame) -> DataFrame:
    """Every clean spell with its position by player, newest start first, then ingest order."""
    order = [F.col("player_name").asc(), F.col("date_from_p").desc(), F.col("seq").asc()]
    narrow = clean.select("seq", "player_name", "injury", "date_from_p", "date_until_p")
    return with_position(narrow, order).select(
        "pos", "seq", "player_name", "injury", "date_from_p", "date_until_p"
    )
