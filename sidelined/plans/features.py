"""Feature jobs: profiles, per-player spell figures, the feature table, score, tier and labels.

Each job takes a Spark session and the folder holding the tables. The ``*_SQL`` constants state
each result in DuckDB SQL over the same tables, for tests.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.operators import absence, scoring, spellings
from sidelined.operators import features as feat
from sidelined.operators import profiles as prof
from sidelined.operators.cleaning import clean_injuries
from sidelined.plans.cleaning import clean_spells
from sidelined.plans.common import run_folder, write_parquet
from sidelined.plans.sql_fragments import clean_spells_sql, count_sql, strip_sql
from sidelined.settings import DEFAULT_SETTINGS, Settings
from sidelined.sources.csv_io import read_features_csv, write_csv
from sidelined.sources.tables import injury_rows, player_submissions, profile_rows, roster_entries


def first_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.first_profile(profile_rows(spark, tables_dir))


def player_universe(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return prof.player_universe(profile_rows(spark, tables_dir), clean_spells(spark, tables_dir, settings))


def default_profiles(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    profiles = profile_rows(spark, tables_dir)
    universe = prof.player_universe(profiles, clean_spells(spark, tables_dir, settings))
    return prof.default_profiles(universe, prof.first_profile(profiles))


def workload_pct(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    typed = default_profiles(spark, tables_dir, settings)
    return typed.select("player_name", "minutes_last30", prof.workload_pct(F.col("minutes_last30")).alias("load_pct"))


def club_season_absence(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How much of the season each club's players missed through injury, and how many are out now."""
    period = (settings.season_start, settings.as_of)
    missed = absence.absent_days(clean_spells(spark, tables_dir, settings), *period)
    return absence.club_absence(default_profiles(spark, tables_dir, settings), missed, *period)


def availability_outlook(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, weeks: int = 13
) -> DataFrame:
    """How many players each club can count on in the coming weeks, and how many of them should be rested."""
    days = [settings.as_of + dt.timedelta(weeks=i) for i in range(weeks + 1)]
    started = clean_spells(spark, tables_dir, settings).filter(F.col("date_from_p") <= F.lit(settings.as_of))
    return absence.availability(features_frame(spark, tables_dir, settings), started, days)


def unify_player_names(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Players scored once on their full history, however their name was spelled.

    The table from each spelling to its kept name is stored as ``kept_names`` in the run's folder.
    """
    profiles, raw = profile_rows(spark, tables_dir), injury_rows(spark, tables_dir)
    run_dir = run_folder(spark, "unify_player_names", out_dir)
    names = write_parquet(spellings.kept_names(profiles, raw), f"{run_dir}/kept_names")
    clean = clean_injuries(spellings.with_kept_names(raw, names), settings)
    scored = feat.player_features_from(spellings.with_kept_names(profiles, names), clean, settings)
    per_player = names.filter(F.col("player_name") == F.col("kept_name")).select("player_name", "spellings")
    return scored.join(per_player, "player_name").select(
        "player_name", "spellings", "club", "total_injuries", "injuries_last12m", "is_currently_injured", "risk_score",
        "risk_tier",
    )


def match_misspelt_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster players within two typing errors of every name that the roster does not know."""
    roster = roster_entries(spark, tables_dir)
    tables = (injury_rows(spark, tables_dir), profile_rows(spark, tables_dir), player_submissions(spark, tables_dir))
    names = reduce(DataFrame.union, [t.select("player_name").distinct() for t in tables])
    return spellings.match_names(names.join(roster, "player_name", "left_anti"), roster)


def _figures(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    return feat.spell_figures(clean_spells(spark, tables_dir, settings), settings.as_of)


def injury_totals(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return _figures(spark, tables_dir, settings).select(
        "player_name", "total_injuries", "injuries_last12m", "injuries_curr_season", "severe_injuries",
        "moderate_injuries", "total_days_lost", "total_games_lost", "avg_days_per_injury",
    )


def body_part_recurrence(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return _figures(spark, tables_dir, settings).select(
        "player_name", "recurring_parts", "has_recurring", "dominant_body_part"
    )


def injury_frequency(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return _figures(spark, tables_dir, settings).select("player_name", "n", "span_days", "inj_per_season")


def current_injury(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return (
        _figures(spark, tables_dir, settings)
        .filter(F.col("is_currently_injured"))
        .select(
            "player_name", "current_injury", "injury_date", "expected_return", "days_until_return",
            "is_currently_injured",
        )
    )


def days_since_last_injury(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return _figures(spark, tables_dir, settings).select("player_name", "days_since_last_inj")


def features_frame(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, with_raw_score: bool = False
) -> DataFrame:
    """The feature table as a lazy plan over the raw tables."""
    return feat.player_features_from(
        profile_rows(spark, tables_dir), clean_spells(spark, tables_dir, settings), settings, with_raw_score
    )


def player_features(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return features_frame(spark, tables_dir, settings)


def write_stage_csv(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Overwrite a folder with the feature table as headered CSV and return it read back."""
    target = f"{run_folder(spark, 'write_stage_csv', out_dir)}/player_features_csv"
    write_csv(features_frame(spark, tables_dir, settings), target)
    return read_features_csv(spark, target)


def risk_score(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return features_frame(spark, tables_dir, settings, with_raw_score=True).select(
        "player_name", "score_raw", "risk_score"
    )


def risk_tier(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return features_frame(spark, tables_dir, settings).select("player_name", "risk_score", "risk_tier")


def labelled_features(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return scoring.with_labels(features_frame(spark, tables_dir, settings), settings)


def split_injured_fit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return labelled_features(spark, tables_dir, settings).select("player_name", "current_injury", "injured")


def injury_window(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return labelled_features(spark, tables_dir, settings).select(
        "player_name", "risk_score", "injured", "predicted_injury_window"
    )


def recommendation(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return labelled_features(spark, tables_dir, settings).select(
        "player_name", "risk_score", "injured", "days_until_return", "recommendation"
    )


def return_status(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return labelled_features(spark, tables_dir, settings).select(
        "player_name", "expected_return", "days_until_return", "return_info"
    )


def risk_ranking(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return scoring.risk_ranking(features_frame(spark, tables_dir, settings))


def top_at_risk(spark: SparkSession, tables_dir: str, n: int = 15, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return scoring.top_at_risk(labelled_features(spark, tables_dir, settings), n)


def top_all_players(spark: SparkSession, tables_dir: str, n: int = 10, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return scoring.top_all_players(features_frame(spark, tables_dir, settings), n)


def risk_distribution(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return scoring.risk_distribution(features_frame(spark, tables_dir, settings))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default reporting day 2026-04-01.


def _text_default(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {strip_sql(c)} = '' THEN 'Unknown' ELSE {c} END"


FIRST_PROFILE_SQL = """
SELECT seq, player_name, tm_id, club, position, age, nationality, market_value, matches_last30,
  minutes_last30, source
FROM profile_rows
QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY seq) = 1
"""

_CLEAN = clean_spells_sql()

PLAYER_UNIVERSE_SQL = f"""
SELECT player_name, bool_or(p) AS in_profiles, bool_or(s) AS in_spells
FROM (
  SELECT player_name, true AS p, false AS s FROM profile_rows
  UNION ALL
  SELECT player_name, false, true FROM ({_CLEAN}) c
) u
GROUP BY player_name
"""

FEATURES_CTE_SQL = f"""
clean AS ({_CLEAN}),
firstp AS ({FIRST_PROFILE_SQL}),
universe AS ({PLAYER_UNIVERSE_SQL}),
prof AS (
  SELECT u.player_name,
    {_text_default('f.club')} AS club,
    {_text_default('f.position')} AS position,
    {count_sql('f.age', 26)} AS age,
    {_text_default('f.nationality')} AS nationality,
    {_text_default('f.market_value')} AS market_value,
    {count_sql('f.matches_last30', 8)} AS matches_last30,
    {count_sql('f.minutes_last30', 720)} AS minutes_last30
  FROM universe u LEFT JOIN firstp f USING (player_name)
),
tot AS (
  SELECT player_name,
    count(*) AS total_injuries,
    count_if(in_last_12m) AS injuries_last12m,
    count_if(in_season) AS injuries_curr_season,
    count_if(severity = 'severe') AS severe_injuries,
    count_if(severity = 'moderate') AS moderate_injuries,
    sum(days_missed_n)::BIGINT AS total_days_lost,
    sum(games_missed_n)::BIGINT AS total_games_lost,
    round_even(avg(days_missed_n) * 10, 0) / 10 AS avg_days_per_injury,
    count(*) AS n,
    (max(date_from_p) - min(date_from_p))::BIGINT AS span_days
  FROM clean GROUP BY player_name
),
freq AS (
  SELECT player_name, n, span_days,
    printf('%.2f', n / (greatest(span_days / 30.4e0, 1.0e0) / 10.0e0))::DOUBLE AS inj_per_season
  FROM tot
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY date_from_p DESC, seq) AS rn FROM clean
),
parts AS (
  SELECT player_name, body_part, count(*) AS pn, min(rn) AS first_rn FROM ranked GROUP BY player_name, body_part
),
rec AS (
  SELECT player_name,
    coalesce(string_agg(CASE WHEN pn >= 2 THEN body_part END, ', ' ORDER BY pn DESC, first_rn), '') AS recurring_parts,
    first(body_part ORDER BY pn DESC, first_rn) AS dominant_body_part
  FROM parts GROUP BY player_name
),
cur AS (
  SELECT player_name, injury AS current_injury, date_from_p AS injury_date, date_until_p AS expected_return,
    (date_until_p - DATE '2026-04-01')::BIGINT AS days_until_return
  FROM clean WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY date_from_p DESC, seq) = 1
),
prev AS (
  SELECT player_name, (DATE '2026-04-01' - date_until_p)::BIGINT AS since
  FROM clean WHERE NOT is_current
  QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY date_from_p DESC, seq) = 1
),
base AS (
  SELECT p.player_name, p.club, p.position, p.age, p.nationality, p.market_value, p.matches_last30,
    p.minutes_last30,
    least(round_even(p.minutes_last30::DOUBLE / 900.0 * 100.0, 0), 100)::BIGINT AS load_pct,
    coalesce(t.total_injuries, 0) AS total_injuries,
    coalesce(t.injuries_last12m, 0) AS injuries_last12m,
    coalesce(t.injuries_curr_season, 0) AS injuries_curr_season,
    coalesce(t.severe_injuries, 0) AS severe_injuries,
    coalesce(t.moderate_injuries, 0) AS moderate_injuries,
    coalesce(t.total_days_lost, 0) AS total_days_lost,
    coalesce(t.total_games_lost, 0) AS total_games_lost,
    coalesce(t.avg_days_per_injury, 0.0) AS avg_days_per_injury,
    coalesce(fr.inj_per_season, 0.0) AS inj_per_season,
    coalesce(r.recurring_parts, '') <> '' AS has_recurring,
    coalesce(r.recurring_parts, '') AS recurring_parts,
    coalesce(r.dominant_body_part, 'none') AS dominant_body_part,
    CASE WHEN t.player_name IS NULL THEN 999 ELSE coalesce(pv.since, 999) END::BIGINT AS days_since_last_inj,
    c.current_injury, c.injury_date, c.expected_return, c.days_until_return,
    c.player_name IS NOT NULL AS is_currently_injured
  FROM prof p
  LEFT JOIN tot t USING (player_name)
  LEFT JOIN freq fr USING (player_name)
  LEFT JOIN rec r USING (player_name)
  LEFT JOIN cur c USING (player_name)
  LEFT JOIN prev pv USING (player_name)
),
scored AS (
  SELECT *,
    0.0e0
    + least(greatest(injuries_last12m, 0), 4)::DOUBLE / 4.0 * 30.0
    + least(greatest(total_injuries, 0), 12)::DOUBLE / 12.0 * 15.0
    + least(greatest(severe_injuries, 0), 3)::DOUBLE / 3.0 * 12.0
    + least(greatest(load_pct, 0), 100)::DOUBLE / 100.0 * 18.0
    + CASE WHEN age >= 33 THEN 10.0 WHEN age >= 30 THEN 7.0 WHEN age >= 28 THEN 4.0
           WHEN age >= 25 THEN 2.0 ELSE 1.0 END
    + CASE WHEN has_recurring THEN 8.0 ELSE 0.0 END
    + CASE WHEN days_since_last_inj < 30 THEN 7.0 ELSE 0.0 END AS score_raw
  FROM base
),
features AS (
  SELECT *,
    round_even(least(greatest(score_raw, 0.0), 99.0), 0)::BIGINT AS risk_score
  FROM scored
),
tiered AS (
  SELECT *,
    CASE WHEN risk_score >= 80 THEN 'Critical' WHEN risk_score >= 60 THEN 'High'
         WHEN risk_score >= 40 THEN 'Moderate' ELSE 'Low' END AS risk_tier,
    current_injury IS NOT NULL
      AND trim(current_injury, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) NOT IN
          ('', 'nan', 'none', 'null', 'NaN', 'None', 'NAN') AS injured
  FROM features
),
labelled AS (
  SELECT *,
    CASE WHEN injured THEN 'Currently injured'
         WHEN risk_score >= 85 THEN '0-2 weeks' WHEN risk_score >= 75 THEN '2-4 weeks'
         WHEN risk_score >= 65 THEN '1-2 months' WHEN risk_score >= 50 THEN '2-3 months'
         ELSE 'Low probability' END AS predicted_injury_window,
    CASE WHEN injured AND (days_until_return IS NULL OR days_until_return = 0)
           THEN 'Injured — return date unknown'
         WHEN injured AND days_until_return > 0 THEN 'Injured — return in ' || days_until_return || 'd'
         WHEN injured AND days_until_return < 0 THEN 'Overdue return — assess fitness'
         WHEN risk_score >= 80 THEN 'Rest 2+ matches immediately'
         WHEN risk_score >= 70 THEN 'Rotate — limit to 60% load'
         WHEN risk_score >= 60 THEN 'Monitor; avoid extra time'
         WHEN risk_score >= 40 THEN 'Standard monitoring'
         ELSE 'No action required' END AS recommendation,
    CASE WHEN expected_return IS NULL THEN 'Unknown'
         WHEN days_until_return < 0 THEN strftime(expected_return, '%Y-%m-%d') || ' (overdue ' || (-days_until_return) || 'd)'
         WHEN days_until_return >= 0 THEN strftime(expected_return, '%Y-%m-%d') || ' (in ' || days_until_return || 'd)'
         ELSE strftime(expected_return, '%Y-%m-%d') END AS return_info
  FROM tiered
)
"""

FEATURE_COLUMNS_SQL = (
    "player_name, club, position, age, nationality, market_value, matches_last30, minutes_last30, "
    "load_pct, total_injuries, injuries_last12m, injuries_curr_season, severe_injuries, "
    "moderate_injuries, total_days_lost, total_games_lost, avg_days_per_injury, inj_per_season, "
    "has_recurring, recurring_parts, dominant_body_part, days_since_last_inj, current_injury, "
    "injury_date, expected_return, days_until_return, is_currently_injured, risk_score, risk_tier"
)


def features_sql(select: str) -> str:
    """A query over the labelled feature table of the default reporting day."""
    return f"WITH {FEATURES_CTE_SQL} {select}"


DEFAULT_PROFILES_SQL = features_sql(
    "SELECT player_name, club, position, age, nationality, market_value, matches_last30, minutes_last30 FROM prof"
)
CLUB_SEASON_ABSENCE_SQL = features_sql(
    """, missed AS (
  SELECT player_name, count(DISTINCT day) AS n, bool_or(day = DATE '2026-04-01') AS out_now
  FROM (
    SELECT player_name, unnest(generate_series(
      greatest(date_from_p, DATE '2025-07-01'), least(date_until_p, DATE '2026-04-01'), INTERVAL 1 DAY)) AS day
    FROM clean WHERE date_until_p >= date_from_p
  ) d
  GROUP BY player_name
)
SELECT club, count(*) AS players, coalesce(sum(n), 0)::BIGINT AS absent_days,
  100 * (1 - coalesce(sum(n), 0) / (count(*) * 275.0::DOUBLE)) AS availability_pct,
  count(*) FILTER (out_now) AS out_now
FROM prof LEFT JOIN missed USING (player_name)
GROUP BY club"""
)
WORKLOAD_PCT_SQL = features_sql("SELECT player_name, minutes_last30, load_pct FROM base")
INJURY_TOTALS_SQL = features_sql(
    "SELECT player_name, total_injuries, injuries_last12m, injuries_curr_season, severe_injuries, "
    "moderate_injuries, total_days_lost, total_games_lost, avg_days_per_injury FROM tot"
)
BODY_PART_RECURRENCE_SQL = features_sql(
    "SELECT player_name, recurring_parts, recurring_parts <> '' AS has_recurring, dominant_body_part FROM rec"
)
INJURY_FREQUENCY_SQL = features_sql("SELECT player_name, n, span_days, inj_per_season FROM freq")
CURRENT_INJURY_SQL = features_sql(
    "SELECT player_name, current_injury, injury_date, expected_return, days_until_return, "
    "true AS is_currently_injured FROM cur"
)
DAYS_SINCE_LAST_INJURY_SQL = features_sql(
    "SELECT t.player_name, coalesce(pv.since, 999)::BIGINT AS days_since_last_inj "
    "FROM tot t LEFT JOIN prev pv USING (player_name)"
)
PLAYER_FEATURES_SQL = features_sql(f"SELECT {FEATURE_COLUMNS_SQL} FROM tiered")
# Text columns of the feature table; an empty text reads back from CSV as null.
_FEATURE_TEXT_COLUMNS = (
    "player_name", "club", "position", "nationality", "market_value", "recurring_parts",
    "dominant_body_part", "current_injury", "risk_tier",
)
WRITE_STAGE_CSV_SQL = features_sql(
    "SELECT "
    + ", ".join(
        f"nullif({c}, '') AS {c}" if c in _FEATURE_TEXT_COLUMNS else c for c in FEATURE_COLUMNS_SQL.split(", ")
    )
    + " FROM tiered"
)
RISK_SCORE_SQL = features_sql("SELECT player_name, score_raw, risk_score FROM features")
RISK_TIER_SQL = features_sql("SELECT player_name, risk_score, risk_tier FROM tiered")
SPLIT_INJURED_FIT_SQL = features_sql("SELECT player_name, current_injury, injured FROM tiered")
INJURY_WINDOW_SQL = features_sql(
    "SELECT player_name, risk_score, injured, predicted_injury_window FROM labelled"
)
RECOMMENDATION_SQL = features_sql(
    "SELECT player_name, risk_score, injured, days_until_return, recommendation FROM labelled"
)
RETURN_STATUS_SQL = features_sql(
    "SELECT player_name, expected_return, days_until_return, return_info FROM labelled"
)
RISK_RANKING_SQL = features_sql(
    "SELECT row_number() OVER (ORDER BY risk_score DESC, player_name) AS pos, player_name, risk_score, "
    "risk_tier FROM tiered"
)
TOP_AT_RISK_SQL = features_sql(
    "SELECT row_number() OVER (ORDER BY risk_score DESC, player_name) AS pos, player_name, club, position, "
    "age, risk_score, risk_tier, predicted_injury_window, recommendation, injuries_last12m, load_pct, "
    "days_since_last_inj FROM labelled WHERE NOT injured ORDER BY risk_score DESC, player_name LIMIT 15"
)
TOP_ALL_PLAYERS_SQL = features_sql(
    "SELECT row_number() OVER (ORDER BY risk_score DESC, player_name) AS pos, player_name, club, risk_score, "
    "risk_tier, is_currently_injured, injuries_last12m, load_pct FROM tiered "
    "ORDER BY risk_score DESC, player_name LIMIT 10"
)
RISK_DISTRIBUTION_SQL = features_sql(
    "SELECT count(*) AS players, count_if(is_currently_injured) AS injured, "
    "count_if(risk_score >= 80) AS critical, count_if(risk_score >= 60 AND risk_score < 80) AS high, "
    "count_if(risk_score >= 40 AND risk_score < 60) AS moderate, count_if(risk_score < 40) AS low FROM tiered"
)
