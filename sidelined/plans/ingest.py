"""Ingest jobs: page extraction, roster lookups, source merging, coverage and manual entry.

The ``*_SQL`` constants state results in DuckDB SQL for tests (page extraction has none: it is
tested against the rows its pages were rendered from).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.operators import ingest as ops
from sidelined.operators import manual
from sidelined.operators.ordering import with_position
from sidelined.plans.common import report, run_folder, write_parquet
from sidelined.functions.text import is_blank
from sidelined.plans.sql_fragments import strip_sql
from sidelined.schemas import RAW_INJURY_COLUMNS, RAW_PROFILE_COLUMNS
from sidelined.sources import pages as page_source
from sidelined.sources import storage
from sidelined.sources.tables import (
    injury_rows,
    player_submissions,
    profile_rows,
    roster_entries,
    stored_pages,
)


def extract_injury_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_source.extract_injury_rows(stored_pages(spark, tables_dir))


def extract_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_source.extract_profiles(stored_pages(spark, tables_dir))


def attach_roster_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    fallback = injury_rows(spark, tables_dir).filter(F.col("source") == ops.FALLBACK)
    return ops.attach_roster_ids(fallback, roster_entries(spark, tables_dir))


def select_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.select_roster(stored_pages(spark, tables_dir).select("tm_id"), roster_entries(spark, tables_dir))


def merge_injury_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.merge_injury_sources(injury_rows(spark, tables_dir))


def merge_profile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.merge_profile_sources(profile_rows(spark, tables_dir), injury_rows(spark, tables_dir))


def _merged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    injuries = injury_rows(spark, tables_dir)
    return ops.merge_injury_sources(injuries), ops.merge_profile_sources(profile_rows(spark, tables_dir), injuries)


def ingest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ingest_coverage(*_merged(spark, tables_dir))


def approx_ingest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_ingest_coverage(*_merged(spark, tables_dir))


def append_manual_players(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the rows of every submission to the manual tables; returns the new profile rows."""
    run_dir = run_folder(spark, "append_manual_players", out_dir)
    subs = player_submissions(spark, tables_dir)
    store_manual_rows(spark, subs, run_dir)
    return manual.append_manual_players(subs)


def manual_current_injuries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manual.manual_current_injuries(player_submissions(spark, tables_dir))


def explode_injury_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manual.explode_injury_history(player_submissions(spark, tables_dir))


def store_manual_rows(spark: SparkSession, subs: DataFrame, run_dir: str) -> None:
    """Append manual profiles and spells to ``<run_dir>/manual``, numbered after those already there.

    Each stored row names its submission, and submissions stored before are skipped, so a run that stopped halfway can be repeated.
    """
    spells = manual.manual_current_injuries(subs).select(
        F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("item_pos"), *RAW_INJURY_COLUMNS
    ).unionByName(
        manual.explode_injury_history(subs).select(F.lit(1).alias("kind"), "item_pos", *RAW_INJURY_COLUMNS)
    )
    new_rows = {
        "injuries": (spells, ["submission", "kind", "item_pos"], RAW_INJURY_COLUMNS),
        "profiles": (manual.append_manual_players(subs), ["submission"], RAW_PROFILE_COLUMNS),
    }
    for name, (rows, order, columns) in new_rows.items():
        path, last = f"{run_dir}/manual/{name}", 0
        rows = rows.withColumn("submission", F.col("seq"))
        if storage.is_complete(spark, path):
            stored = spark.read.parquet(path)
            last = stored.agg(F.max("seq")).first()[0] or 0
            rows = rows.join(stored.select("submission").distinct(), "submission", "left_anti")
        numbered = with_position(rows, [F.col(c) for c in order], "n").withColumn("seq", F.lit(last) + F.col("n"))
        numbered.select(*columns, "submission").write.mode("append").parquet(path)


def with_manual_rows(ingested: DataFrame, name: str, run_dir: str) -> DataFrame:
    """Raw rows plus the manual ``injuries`` or ``profiles`` of a run folder, which sort after all others."""
    spark, path = ingested.sparkSession, f"{run_dir}/manual/{name}"
    if not storage.is_complete(spark, path):
        return ingested
    last = ingested.agg(F.max("seq")).first()[0] or 0
    manual_rows = spark.read.parquet(path).withColumn("seq", F.col("seq") + F.lit(last))
    return ingested.unionByName(manual_rows.select(*ingested.columns))


def add_manual_players(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append submission rows to the manual tables and report what each submission added.

    Manual rows have tables of their own beside the ingested ones, so neither a later ingest nor a
    further manual run touches them; the feature stage of the same run folder reads both.
    """
    run_dir = run_folder(spark, "add_manual_players", out_dir)
    subs = player_submissions(spark, tables_dir)
    store_manual_rows(spark, subs, run_dir)
    current = manual.manual_current_injuries(subs)
    history = manual.explode_injury_history(subs)

    hist_counts = history.groupBy("seq").agg(F.count(F.lit(1)).alias("history_rows"))
    cur_counts = current.select("seq", F.lit(1).cast("bigint").alias("current_rows"))
    summary = (
        subs.select("seq", (~is_blank(F.col("player_name"))).alias("added"))
        .join(cur_counts, "seq", "left")
        .join(hist_counts, "seq", "left")
        .select(
            "seq",
            "added",
            F.coalesce("current_rows", F.lit(0).cast("bigint")).alias("current_rows"),
            F.coalesce("history_rows", F.lit(0).cast("bigint")).alias("history_rows"),
        )
    )
    return write_parquet(summary, f"{run_dir}/manual_summary")


def _numbered(live: DataFrame, order: list[str], others: DataFrame, columns: list[str]) -> DataFrame:
    """Live rows numbered in ``order``, then the other rows in their own order."""
    live = with_position(live, [F.col(c) for c in order], "n").withColumn("seq", F.col("n"))
    shifted = others.withColumn("seq", F.col("seq") + F.lit(live.count()))
    return live.select(*columns).unionByName(shifted.select(*columns))


def _latest_page_ids(pages: DataFrame, kind: str) -> DataFrame:
    """Ids of the latest page of ``kind`` per site id, by fetch time then page id."""
    latest = pages.filter(F.col("kind") == kind).groupBy("tm_id").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("k")
    )
    return latest.select(F.col("k.page_id").alias("page_id"))


def _latest_pages(pages: DataFrame, kind: str) -> DataFrame:
    """The latest page of ``kind`` per site id."""
    return pages.join(_latest_page_ids(pages, kind), "page_id", "left_semi")


def ingest_from_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest stage for all players with stored pages; see ``ingest_players``."""
    run_dir = run_folder(spark, "ingest_from_pages", out_dir)
    merged = ingest_players(spark, tables_dir, stored_pages(spark, tables_dir), run_dir, ["page_id", "row_pos"])
    return merged.select(*[c for c in RAW_INJURY_COLUMNS if c != "seq"])


def ingest_without_pages(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Write the raw tables from fallback rows, with their roster ids, and hand-entered rows alone; returns the injuries."""
    roster = roster_entries(spark, tables_dir)
    written = []
    for rows, name in ((injury_rows(spark, tables_dir), "raw_injuries"), (profile_rows(spark, tables_dir), "raw_profiles")):
        others = _other_rows(rows, roster, roster.select("player_name").limit(0)).select(*rows.columns)
        written.append(write_parquet(others, f"{run_dir}/{name}"))
    report(spark, run_dir, "ingest_coverage", ops.ingest_coverage(*written).first().asDict())
    return written[0]


def _other_rows(rows: DataFrame, roster: DataFrame, covered: DataFrame) -> DataFrame:
    """Hand-entered rows as they are, and fallback rows of names not ``covered``, with their roster ids."""
    # One lookup row per name, so that fallback rows of a busy player are shuffled for one join only.
    roster_ids = roster.select("player_name", F.col("tm_id").alias("roster_id"))
    lookup = roster_ids.join(covered.withColumn("covered", F.lit(True)), "player_name", "full")
    found = rows.filter(F.col("source") == ops.FALLBACK).join(lookup, "player_name", "left")
    fallback = found.filter(F.col("covered").isNull()).withColumn(
        "tm_id", F.coalesce(F.col("roster_id"), F.lit(0).cast("bigint"))
    )
    return fallback.select(*rows.columns).unionByName(rows.filter(F.col("source") == ops.MANUAL))


def ingest_players(
    spark: SparkSession, tables_dir: str, pages: DataFrame, run_dir: str, live_order: list[str]
) -> DataFrame:
    """Live rows from the latest of ``pages`` of each player, merged with all hand-entered rows and the fallback rows
    of players without live ones.

    Writes the raw injury and profile tables, with a stored ingest order in ``seq`` (live rows first, in ``live_order``), reports
    coverage and returns the injuries.
    """
    roster = roster_entries(spark, tables_dir)
    names = ops.select_roster(pages.select("tm_id"), roster)

    # Injury pages are parsed straight from the scan, where parsing can spread over all cores,
    # and only rows of each id's latest page are kept; a re-fetched page is parsed but dropped.
    latest_ids = _latest_page_ids(pages, "injuries")
    live_rows = (
        page_source.extract_injury_rows(pages)
        .join(latest_ids, "page_id", "left_semi")
        .drop("player_name")
        .join(names, "tm_id")
    )
    live = write_parquet(
        live_rows.select("page_id", "row_pos", *[c for c in RAW_INJURY_COLUMNS if c != "seq"]),
        f"{run_dir}/_live_injuries",
    )
    live_names = live.select("player_name").distinct()

    others = _other_rows(injury_rows(spark, tables_dir), roster, live_names)
    merged = _numbered(live, live_order, others, RAW_INJURY_COLUMNS)
    merged = write_parquet(merged, f"{run_dir}/raw_injuries")

    prof_pages = _latest_pages(pages, "profile").drop("player_name").join(names, "tm_id")
    prof_pages = prof_pages.join(live_names, "player_name", "left_semi")
    live_prof = page_source.extract_profiles(prof_pages).select(
        "page_id", "player_name", "tm_id", "club", "position", F.col("age").cast("string").alias("age"),
        "nationality", "market_value", F.col("matches_last30").cast("string").alias("matches_last30"),
        F.col("minutes_last30").cast("string").alias("minutes_last30"), "source",
    )
    live_prof = write_parquet(live_prof, f"{run_dir}/_live_profiles")
    others = _other_rows(profile_rows(spark, tables_dir), roster, live_prof.select("player_name").distinct())
    merged_prof = _numbered(live_prof, ["page_id"], others, RAW_PROFILE_COLUMNS)
    merged_prof = write_parquet(merged_prof, f"{run_dir}/raw_profiles")
    cov = ops.ingest_coverage(merged, merged_prof).first()
    report(spark, run_dir, "ingest_coverage", cov.asDict())
    return merged


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_INJ_COLS = ", ".join(RAW_INJURY_COLUMNS)
_PROF_COLS = ", ".join(RAW_PROFILE_COLUMNS)

ATTACH_ROSTER_IDS_SQL = """
SELECT i.seq, i.player_name, coalesce(r.tm_id, 0) AS tm_id, 'fallback' AS source
FROM injury_rows i LEFT JOIN roster_entries r ON i.player_name = r.player_name
WHERE i.source = 'fallback'
"""

SELECT_ROSTER_SQL = """
WITH ids AS (SELECT DISTINCT tm_id FROM stored_pages),
named AS (SELECT tm_id, arg_max(player_name, seq) AS player_name FROM roster_entries GROUP BY tm_id)
SELECT ids.tm_id, coalesce(named.player_name, 'Player_' || ids.tm_id::VARCHAR) AS player_name
FROM ids LEFT JOIN named ON ids.tm_id = named.tm_id
"""

_MERGED_INJURIES = f"""
SELECT {_INJ_COLS} FROM injury_rows WHERE source IN ('live', 'manual')
UNION ALL
SELECT {_INJ_COLS} FROM injury_rows
WHERE source = 'fallback'
  AND player_name NOT IN (SELECT player_name FROM injury_rows WHERE source = 'live')
"""

_MERGED_PROFILES = f"""
WITH counted AS (
  SELECT * FROM profile_rows
  WHERE source = 'live' AND player_name IN (SELECT player_name FROM injury_rows WHERE source = 'live')
)
SELECT {_PROF_COLS} FROM counted
UNION ALL
SELECT {_PROF_COLS} FROM profile_rows WHERE source = 'manual'
UNION ALL
SELECT {_PROF_COLS} FROM profile_rows
WHERE source = 'fallback' AND player_name NOT IN (SELECT player_name FROM counted)
"""

MERGE_INJURY_SOURCES_SQL = _MERGED_INJURIES
MERGE_PROFILE_SOURCES_SQL = _MERGED_PROFILES

INGEST_COVERAGE_SQL = f"""
SELECT (SELECT count(*) FROM ({_MERGED_INJURIES}) a) AS injury_records,
  (SELECT count(*) FROM ({_MERGED_PROFILES}) b) AS profiles,
  (SELECT count(DISTINCT player_name) FROM ({_MERGED_INJURIES}) c) AS players_covered
"""

_NAME = strip_sql("player_name")

APPEND_MANUAL_PLAYERS_SQL = f"""
SELECT seq, {_NAME} AS player_name, NULL::BIGINT AS tm_id,
  CASE WHEN {strip_sql('club')} = '' THEN 'Unknown' ELSE {strip_sql('club')} END AS club,
  CASE WHEN {strip_sql('position')} = '' THEN 'FW' ELSE upper({strip_sql('position')}) END AS position,
  CASE WHEN {strip_sql('age')} = '' THEN '26' ELSE {strip_sql('age')} END AS age,
  CASE WHEN {strip_sql('nationality')} = '' THEN 'Unknown' ELSE {strip_sql('nationality')} END AS nationality,
  'Unknown' AS market_value,
  CASE WHEN {strip_sql('matches_last30')} = '' THEN '8' ELSE {strip_sql('matches_last30')} END AS matches_last30,
  CASE WHEN {strip_sql('minutes_last30')} = '' THEN '720' ELSE {strip_sql('minutes_last30')} END AS minutes_last30,
  'manual' AS source
FROM player_submissions WHERE {_NAME} <> ''
"""

MANUAL_CURRENT_INJURIES_SQL = f"""
SELECT seq, {_NAME} AS player_name, 0::BIGINT AS tm_id, '25/26' AS season,
  {strip_sql('current_injury')} AS injury, {strip_sql('date_from')} AS date_from,
  {strip_sql('date_until')} AS date_until,
  CASE WHEN {strip_sql('days_missed')} = '' THEN '21' ELSE {strip_sql('days_missed')} END AS days_missed,
  CASE WHEN {strip_sql('games_missed')} = '' THEN '4' ELSE {strip_sql('games_missed')} END AS games_missed,
  'manual' AS source
FROM player_submissions WHERE {_NAME} <> '' AND {strip_sql('current_injury')} <> ''
"""

EXPLODE_INJURY_HISTORY_SQL = f"""
WITH s AS (
  SELECT seq, {_NAME} AS player_name, string_split({strip_sql('history')}, ',') AS items
  FROM player_submissions WHERE {_NAME} <> '' AND {strip_sql('history')} <> ''
),
e AS (SELECT seq, player_name, unnest(items) AS item, unnest(range(len(items))) AS item_pos FROM s)
SELECT seq, item_pos::BIGINT AS item_pos, player_name, 0::BIGINT AS tm_id, 'historical' AS season,
  {strip_sql('item')} AS injury, '2022-01-01' AS date_from, '2022-02-01' AS date_until,
  '21' AS days_missed, '4' AS games_missed, 'manual' AS source
FROM e
"""

ADD_MANUAL_PLAYERS_SQL = f"""
WITH h AS (
  SELECT seq, len(string_split({strip_sql('history')}, ',')) AS n
  FROM player_submissions WHERE {_NAME} <> '' AND {strip_sql('history')} <> ''
)
SELECT p.seq, {strip_sql('p.player_name')} <> '' AS added,
  CASE WHEN {strip_sql('p.player_name')} <> '' AND {strip_sql('p.current_injury')} <> '' THEN 1 ELSE 0 END::BIGINT
    AS current_rows,
  coalesce(h.n, 0)::BIGINT AS history_rows
FROM player_submissions p LEFT JOIN h ON p.seq = h.seq
"""

