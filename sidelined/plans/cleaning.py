"""Cleaning jobs over the raw injury table: typing, classification, flags, clean and rejected spells.

Each job takes a Spark session and the folder holding the tables, and returns a DataFrame. The
``*_SQL`` constants state each result in DuckDB SQL over the same tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidelined.operators import cleaning as ops
from sidelined.plans.common import report, run_folder, write_parquet
from sidelined.plans.sql_fragments import (
    body_part_sql,
    clean_spells_sql,
    count_sql,
    date_sql,
    severity_sql,
    typed_spells_sql,
)
from sidelined.settings import DEFAULT_SETTINGS, Settings
from sidelined.sources.tables import injury_rows


def _distinct_spells(raw: DataFrame) -> DataFrame:
    """One row per ``seq``; copies of a re-delivered row are identical, so any one will do."""
    return raw.dropDuplicates(["seq"])


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed start and end dates of every distinct spell."""
    typed = ops.type_spells(_distinct_spells(injury_rows(spark, tables_dir)))
    return typed.select("seq", "date_from_p", "date_until_p")


def normalize_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed days and games missed of every distinct spell, zero by default."""
    typed = ops.type_spells(_distinct_spells(injury_rows(spark, tables_dir)))
    return typed.select("seq", "days_missed_n", "games_missed_n")


def classify_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = ops.type_spells(_distinct_spells(injury_rows(spark, tables_dir)))
    return typed.select("seq", "severity")


def classify_body_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = ops.type_spells(_distinct_spells(injury_rows(spark, tables_dir)))
    return typed.select("seq", "body_part")


def flag_injury_periods(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    typed = ops.typed_and_flagged(_distinct_spells(injury_rows(spark, tables_dir)), settings)
    return typed.select("seq", "is_current", "in_last_12m", "in_season")


def clean_injuries(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the clean spell table and report how many rows were dropped for their start date."""
    run_dir = run_folder(spark, "clean_injuries", out_dir)
    raw = injury_rows(spark, tables_dir)
    clean = write_parquet(ops.clean_injuries(raw, settings), f"{run_dir}/clean_injuries")
    total = raw.count()
    kept = clean.count()
    report(spark, run_dir, "clean_injuries", {"input_rows": total, "clean_rows": kept, "dropped_rows": total - kept})
    return clean


def unparsed_spells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows whose start date cannot be read, apart from the clean spells."""
    run_dir = run_folder(spark, "unparsed_spells", out_dir)
    rejects = ops.unparsed_spells(injury_rows(spark, tables_dir))
    return write_parquet(rejects, f"{run_dir}/unparsed_spells")


def injury_timeline(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return ops.injury_timeline(ops.clean_injuries(injury_rows(spark, tables_dir), settings))


NORMALIZE_DATES_SQL = f"""
SELECT DISTINCT seq, {date_sql('date_from')} AS date_from_p, {date_sql('date_until')} AS date_until_p
FROM injury_rows
"""

NORMALIZE_COUNTS_SQL = f"""
SELECT DISTINCT seq, {count_sql('days_missed')} AS days_missed_n, {count_sql('games_missed')} AS games_missed_n
FROM injury_rows
"""

CLASSIFY_SEVERITY_SQL = f"SELECT DISTINCT seq, {severity_sql('injury')} AS severity FROM injury_rows"

CLASSIFY_BODY_PART_SQL = f"SELECT DISTINCT seq, {body_part_sql('injury')} AS body_part FROM injury_rows"

FLAG_INJURY_PERIODS_SQL = f"""
SELECT DISTINCT seq, is_current, in_last_12m, in_season FROM ({typed_spells_sql()}) typed
"""

CLEAN_INJURIES_SQL = clean_spells_sql()

UNPARSED_SPELLS_SQL = f"""
SELECT seq, player_name, tm_id, season, injury, date_from, date_until, days_missed, games_missed, source,
  CASE WHEN date_from IS NULL OR regexp_replace(date_from, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing'
       ELSE 'unparseable' END AS reason
FROM ({typed_spells_sql()}) typed
WHERE date_from_p IS NULL
"""

INJURY_TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY player_name, date_from_p DESC, seq) AS pos,
  seq, player_name, injury, date_from_p, date_until_p
FROM ({clean_spells_sql()}) clean
"""


def clean_spells(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean spells as a lazy plan (no write), for jobs that build on them."""
    return ops.clean_injuries(injury_rows(spark, tables_dir), settings)

