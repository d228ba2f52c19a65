"""Pipeline stages: feature stage, verification and the full refresh from pages to reports.

A full refresh runs in one run folder. Each stage writes its outputs there and then a marker
``_stages/<stage>``, which records the settings and inputs. A rerun with the same folder resumes at the
first stage that is unfinished or was made from other settings or inputs. A failing stage raises, so later
stages never run on stale inputs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.operators import cleaning
from sidelined.operators import features as feat
from sidelined.operators import ledger as ledger_ops
from sidelined.operators import scoring
from sidelined.plans.common import report, run_folder, write_parquet
from sidelined.plans.features import PLAYER_FEATURES_SQL
from sidelined.plans.ingest import (
    APPEND_MANUAL_PLAYERS_SQL,
    EXPLODE_INJURY_HISTORY_SQL,
    MANUAL_CURRENT_INJURIES_SQL,
    ingest_from_pages,
    ingest_players,
    ingest_without_pages,
    store_manual_rows,
    with_manual_rows,
)
from sidelined.plans.model import ledger_stage, prediction_stage
from sidelined.plans.reports import publish, shared_model_dir
from sidelined.settings import DEFAULT_SETTINGS, Settings
from sidelined.sources import ledger_store, storage
from sidelined.sources.tables import (
    injury_rows,
    ledger_verdicts,
    player_submissions,
    prediction_log,
    profile_rows,
    roster_entries,
    stored_pages,
    table_path,
)


def cleaning_stage(spark: SparkSession, raw_injuries: DataFrame, run_dir: str, settings: Settings) -> DataFrame:
    """Write the clean spell table and report rejects."""
    clean = write_parquet(cleaning.clean_injuries(raw_injuries, settings), f"{run_dir}/clean_injuries")
    total, kept = raw_injuries.count(), clean.count()
    report(spark, run_dir, "clean", {"dropped_rows": total - kept, "clean_rows": kept})
    return clean


def scoring_stage(
    spark: SparkSession, raw_profiles: DataFrame, clean: DataFrame, run_dir: str, settings: Settings
) -> DataFrame:
    """Write the feature table and report the risk distribution."""
    features = write_parquet(feat.player_features_from(raw_profiles, clean, settings), f"{run_dir}/player_features")
    report(spark, run_dir, "score", {"distribution": scoring.risk_distribution(features).first().asDict()})
    return features


def clean_and_score(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Clean spells and score players from the raw tables and the run folder's manual rows."""
    run_dir = run_folder(spark, "clean_and_score", out_dir)
    clean = cleaning_stage(
        spark, with_manual_rows(injury_rows(spark, tables_dir), "injuries", run_dir), run_dir, settings
    )
    profiles = with_manual_rows(profile_rows(spark, tables_dir), "profiles", run_dir)
    return scoring_stage(spark, profiles, clean, run_dir, settings)


CLEAN_AND_SCORE_SQL = PLAYER_FEATURES_SQL


def refresh_with_manual_players(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Add the player submissions to the raw rows, then rebuild features, predictions and reports; returns the features.

    The submitted rows stay in the run folder, where later runs find them.
    """
    run_dir = run_folder(spark, "refresh_with_manual_players", out_dir)
    store_manual_rows(spark, player_submissions(spark, tables_dir), run_dir)
    features = clean_and_score(spark, tables_dir, settings, out_dir=run_dir)
    predictions = prediction_stage(spark, features, f"{run_dir}/model", settings, validate=False)
    ledger = ledger_store.current_ledger(spark, tables_dir, ledger_dir)
    labelled = scoring.with_labels(features, settings)
    publish(spark, labelled, predictions, ledger, f"{run_dir}/reports", settings.as_of)
    return features


_SPELL_COLUMNS = "player_name, tm_id, season, injury, date_from, date_until, days_missed, games_missed, source"
_PROFILE_COLUMNS = (
    "player_name, tm_id, club, position, age, nationality, market_value, matches_last30, minutes_last30, source"
)
REFRESH_WITH_MANUAL_PLAYERS_SQL = f"""
WITH injury_rows AS (
  SELECT seq, {_SPELL_COLUMNS} FROM main.injury_rows
  UNION ALL
  SELECT (SELECT max(seq) FROM main.injury_rows) + row_number() OVER (ORDER BY seq, kind, item_pos), {_SPELL_COLUMNS}
  FROM (
    SELECT seq, 0 AS kind, 0 AS item_pos, {_SPELL_COLUMNS} FROM ({MANUAL_CURRENT_INJURIES_SQL}) c
    UNION ALL
    SELECT seq, 1, item_pos, {_SPELL_COLUMNS} FROM ({EXPLODE_INJURY_HISTORY_SQL}) h
  ) m
),
profile_rows AS (
  SELECT seq, {_PROFILE_COLUMNS} FROM main.profile_rows
  UNION ALL
  SELECT (SELECT max(seq) FROM main.profile_rows) + seq, {_PROFILE_COLUMNS} FROM ({APPEND_MANUAL_PLAYERS_SQL}) p
),
{PLAYER_FEATURES_SQL.removeprefix("WITH ")}"""


def verify_ledger(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    bulk_outcome: str | None = None,
    pattern: str | None = None,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Apply the typed answers (or a bulk mark), store the new ledger beside the old one, refresh
    the accuracy document and return the accuracy with the number of changed entries."""
    run_dir = run_folder(spark, "verify_ledger", out_dir)
    old = ledger_store.current_ledger(spark, tables_dir, ledger_dir)
    if bulk_outcome is None:
        new = ledger_ops.record_outcomes(old, ledger_verdicts(spark, tables_dir))
    else:
        new = ledger_ops.bulk_mark_outcomes(old, bulk_outcome, settings.as_of, pattern)
    _, stored = ledger_store.write_version(new, ledger_dir or f"{run_dir}/ledger")
    ledger_ops.accuracy_document(stored, settings.as_of).coalesce(1).write.mode("overwrite").option(
        "ignoreNullFields", "false"
    ).json(f"{run_dir}/accuracy")
    changed = (
        old.select("seq", F.col("outcome").alias("before"))
        .join(stored.select("seq", F.col("outcome").alias("after")), "seq")
        .agg(F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("changed"))
    )
    acc = ledger_ops.ledger_accuracy(stored, settings.as_of)
    row = acc.first().asDict()
    row["changed"] = changed.first()["changed"]
    return spark.createDataFrame(
        [tuple(row[c] for c in ("total", "verified", "correct", "wrong", "pending", "accuracy_pct", "report_date",
                                "changed"))],
        "total bigint, verified bigint, correct bigint, wrong bigint, pending bigint, accuracy_pct double, "
        "report_date date, changed bigint",
    )


VERIFY_LEDGER_SQL = """
WITH c AS (
  SELECT seq, lower(regexp_replace(answer, '^\\s+|\\s+$', '', 'g')) AS verdict, answered_at, answer_id
  FROM ledger_verdicts
),
b AS (
  SELECT * FROM c WHERE verdict IN ('correct', 'wrong')
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY answered_at, answer_id) = 1
),
n AS (
  SELECT l.seq, l.outcome AS before,
    CASE WHEN (l.outcome IS NULL OR l.outcome = '') AND b.verdict IS NOT NULL THEN b.verdict ELSE l.outcome END AS outcome
  FROM prediction_log l LEFT JOIN b ON l.seq = b.seq
)
SELECT count(*) AS total, count_if(outcome <> '') AS verified, count_if(outcome = 'correct') AS correct,
  count_if(outcome <> '') - count_if(outcome = 'correct') AS wrong, count(*) - count_if(outcome <> '') AS pending,
  CASE WHEN count_if(outcome <> '') > 0
       THEN printf('%.1f', count_if(outcome = 'correct') / count_if(outcome <> '') * 100.0)::DOUBLE END AS accuracy_pct,
  DATE '2026-04-01' AS report_date,
  count_if(before IS DISTINCT FROM outcome) AS changed
FROM n
"""

STAGES = ("ingest", "clean", "features", "predict", "ledger", "reports")
REFRESH_INPUTS = ("stored_pages", "roster_entries", "injury_rows", "profile_rows", "prediction_log")


def full_refresh(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
    offline: bool = False,
    model_dir: str | None = None,
    retrain: bool = True,
    json_reports: bool = False,
) -> DataFrame:
    """Every stage from stored pages to reports with one reporting day; resumable in ``out_dir``.

    ``offline`` leaves out stored pages and live rows. Without ``retrain`` the model saved in ``model_dir`` is used, and one is
    trained only if there is none. ``json_reports`` writes the injured and watch reports as JSON too.
    """
    run_dir = run_folder(spark, "full_refresh", out_dir)
    options = (offline, model_dir, retrain, json_reports)
    inputs = [storage.fingerprint(spark, table_path(tables_dir, t)) for t in REFRESH_INPUTS]
    inputs += [storage.fingerprint(spark, f"{run_dir}/manual/{t}") for t in ("injuries", "profiles")]
    made_from = hashlib.sha256(f"{inputs}|{settings}|{ledger_dir}|{options}".encode()).hexdigest()

    def stored(path: str) -> DataFrame:
        return spark.read.parquet(f"{run_dir}/{path}")

    def ingest() -> int:
        if offline:
            return ingest_without_pages(spark, tables_dir, f"{run_dir}/ingest").count()
        return ingest_from_pages(spark, tables_dir, out_dir=f"{run_dir}/ingest").count()

    def clean() -> int:
        raw = with_manual_rows(stored("ingest/raw_injuries"), "injuries", run_dir)
        return cleaning_stage(spark, raw, f"{run_dir}/features", settings).count()

    def features() -> int:
        profiles = with_manual_rows(stored("ingest/raw_profiles"), "profiles", run_dir)
        spells = stored("features/clean_injuries")
        return scoring_stage(spark, profiles, spells, f"{run_dir}/features", settings).count()

    def predict() -> int:
        players = stored("features/player_features")
        return prediction_stage(
            spark, players, f"{run_dir}/model", settings, validate=retrain, model_dir=model_dir, force_retrain=retrain
        ).count()

    def ledger() -> int:
        old = ledger_store.current_ledger(spark, tables_dir, ledger_dir)
        return ledger_stage(spark, old, stored("model/predictions"), f"{run_dir}/model", settings, ledger_dir).count()

    def reports() -> int:
        entries = ledger_store.read_version(spark, ledger_dir or f"{run_dir}/model/ledger")
        labelled = scoring.with_labels(stored("features/player_features"), settings)
        written = publish(
            spark, labelled, stored("model/predictions"), entries, f"{run_dir}/reports", settings.as_of, json_reports
        )
        rows = {r["output"]: r["rows"] for r in written.collect()}
        return rows["injured"] + rows["watch"]

    work = dict(zip(STAGES, (ingest, clean, features, predict, ledger, reports)))
    markers = {stage: json.loads(storage.read_marker(spark, f"{run_dir}/_stages/{stage}") or "{}") for stage in STAGES}
    finished = 0
    while finished < len(STAGES) and markers[STAGES[finished]].get("made_from") == made_from:
        finished += 1
    for stage in STAGES[finished:]:  # outputs about to be replaced no longer count as finished
        storage.write_marker(spark, f"{run_dir}/_stages/{stage}", "{}")
    for stage in STAGES[finished:]:
        markers[stage] = {"rows": work[stage](), "made_from": made_from}
        storage.write_marker(spark, f"{run_dir}/_stages/{stage}", json.dumps(markers[stage]))
    return spark.createDataFrame([(s, int(markers[s]["rows"])) for s in STAGES], "stage string, rows bigint")


ADVICE_COLUMNS = (
    "club", "total_injuries", "current_injury", "risk_score", "risk_tier", "predicted_injury_window", "recommendation",
)


def offline_refresh(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
    model_dir: str | None = None,
    retrain: bool = False,
    json_reports: bool = False,
) -> DataFrame:
    """Every stage without live data; returns who is injured, who is at risk and what to do.

    The model is the saved one of these tables unless ``model_dir`` names another or ``retrain`` asks for a new one.
    """
    run_dir = run_folder(spark, "offline_refresh", out_dir)
    model_dir = model_dir or shared_model_dir(spark, tables_dir, settings)
    full_refresh(spark, tables_dir, settings, run_dir, ledger_dir, True, model_dir, retrain, json_reports)
    features = spark.read.parquet(f"{run_dir}/features/player_features")
    return scoring.with_labels(features, settings).select("player_name", *ADVICE_COLUMNS)


def refresh_chosen_players(
    spark: SparkSession,
    tables_dir: str,
    ids: Iterable[int] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Take live data for the players with these site ``ids`` only, and score all players anew.

    By default these are the roster players with a pending prediction, whose outcome is still open.
    """
    run_dir = run_folder(spark, "refresh_chosen_players", out_dir)
    if ids is None:
        pending = ledger_ops.pending_predictions(prediction_log(spark, tables_dir)).select("player_name")
        chosen = roster_entries(spark, tables_dir).join(pending, "player_name", "left_semi").select("tm_id").distinct()
    else:
        chosen = spark.createDataFrame([(int(i),) for i in set(ids)], "tm_id bigint")
    pages = stored_pages(spark, tables_dir).join(chosen, "tm_id", "left_semi")
    raw = ingest_players(spark, tables_dir, pages, f"{run_dir}/ingest", ["tm_id", "row_pos"])
    clean = cleaning_stage(spark, raw, f"{run_dir}/features", settings)
    profiles = spark.read.parquet(f"{run_dir}/ingest/raw_profiles")
    features = scoring_stage(spark, profiles, clean, f"{run_dir}/features", settings)
    live = raw.filter(F.col("source") == "live").select("player_name", F.lit(True).alias("live")).distinct()
    return scoring.with_labels(features, settings).join(live, "player_name", "left").select(
        "player_name", F.coalesce("live", F.lit(False)).alias("live"), *ADVICE_COLUMNS
    )
