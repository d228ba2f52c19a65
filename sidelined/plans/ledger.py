"""Ledger jobs: pending entries, accuracy figures, verdicts, bulk marks and outcome resolution.

With ``ledger_dir`` every job reads the newest ledger stored there (before the first one, the
``prediction_log`` table) and stores its own as the next version, so runs build on each other. Without
it a job starts from ``prediction_log`` and stores its version in its run folder. The ``*_SQL`` constants state each result in
DuckDB SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sidelined.operators import ledger as ops
from sidelined.plans.cleaning import clean_spells
from sidelined.plans.common import report, run_folder
from sidelined.plans.sql_fragments import clean_spells_sql, strip_sql
from sidelined.schemas import ACCURACY_DOCUMENT
from sidelined.settings import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from sidelined.sources import ledger_store
from sidelined.sources.ledger_store import current_ledger
from sidelined.sources.tables import ledger_verdicts, prediction_log


def ledger_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger as it stood after every weekly run, stored as versions that can be opened one by one."""
    root = f"{run_folder(spark, 'ledger_source', out_dir)}/ledger_history"
    ledger_store.write_history(prediction_log(spark, tables_dir), root)
    return ledger_store.read_history(spark, root)


def pending_predictions(spark: SparkSession, tables_dir: str, pattern: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    return ops.pending_predictions(current_ledger(spark, tables_dir, ledger_dir), pattern)


def ledger_accuracy(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, ledger_dir: str | None = None) -> DataFrame:
    return ops.ledger_accuracy(current_ledger(spark, tables_dir, ledger_dir), as_of)


def accuracy_by_tier(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return ops.accuracy_by_tier(current_ledger(spark, tables_dir, ledger_dir))


def cumulative_accuracy(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return ops.cumulative_accuracy(current_ledger(spark, tables_dir, ledger_dir))


def record_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Apply the typed answers to pending entries and store the result as a new ledger version."""
    run_dir = run_folder(spark, "record_outcomes", out_dir)
    updated = ops.record_outcomes(current_ledger(spark, tables_dir, ledger_dir), ledger_verdicts(spark, tables_dir))
    _, stored = ledger_store.write_version(updated, ledger_dir or f"{run_dir}/ledger")
    return stored


def bulk_mark_outcomes(
    spark: SparkSession,
    tables_dir: str,
    outcome: str = "correct",
    pattern: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Mark pending entries as ``outcome`` and store the result as a new ledger version."""
    run_dir = run_folder(spark, "bulk_mark_outcomes", out_dir)
    updated = ops.bulk_mark_outcomes(current_ledger(spark, tables_dir, ledger_dir), outcome, as_of, pattern)
    _, stored = ledger_store.write_version(updated, ledger_dir or f"{run_dir}/ledger")
    return stored


def resolve_outcomes(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Decide due pending entries from the spells and store the decided ledger as a new version."""
    run_dir = run_folder(spark, "resolve_outcomes", out_dir)
    ledger = current_ledger(spark, tables_dir, ledger_dir)
    resolved = ops.resolve_outcomes(ledger, clean_spells(spark, tables_dir, settings), settings.as_of)
    resolved = resolved.checkpoint(eager=True)
    ledger_store.write_version(ops.apply_verdicts(ledger, ops.resolved_as_verdicts(resolved)), ledger_dir or f"{run_dir}/ledger")
    return resolved


def write_accuracy_json(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Write the nested accuracy document as JSON, nulls kept, and return it as read back."""
    run_dir = run_folder(spark, "write_accuracy_json", out_dir)
    doc = ops.accuracy_document(current_ledger(spark, tables_dir, ledger_dir), as_of)
    path = f"{run_dir}/accuracy_json"
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    back = spark.read.schema(ACCURACY_DOCUMENT).option("mode", "FAILFAST").json(path)
    report(spark, run_dir, "accuracy_json", {"path": path})
    return back


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), default parameters.

_PENDING = "(outcome IS NULL OR outcome = '')"
_LEDGER_COLS = (
    "seq, player_name, club, risk_score, ml_predicted_tier, predicted_injury_window, recommendation, "
    "prediction_date, outcome, outcome_date"
)

PENDING_PREDICTIONS_SQL = f"SELECT {_LEDGER_COLS} FROM prediction_log WHERE {_PENDING}"

_SUMMARY = """
  count(*) AS total,
  count_if(outcome <> '') AS verified,
  count_if(outcome = 'correct') AS correct,
  count_if(outcome <> '') - count_if(outcome = 'correct') AS wrong,
  count(*) - count_if(outcome <> '') AS pending,
  CASE WHEN count_if(outcome <> '') > 0
       THEN printf('%.1f', count_if(outcome = 'correct') / count_if(outcome <> '') * 100.0)::DOUBLE END AS accuracy_pct
"""

LEDGER_ACCURACY_SQL = f"""
SELECT total, verified, correct, wrong, pending, accuracy_pct, DATE '2026-04-01' AS report_date
FROM (SELECT {_SUMMARY} FROM prediction_log) s
"""

ACCURACY_BY_TIER_SQL = """
SELECT ml_predicted_tier, count(*) AS total, count_if(outcome = 'correct') AS correct,
  printf('%.1f', count_if(outcome = 'correct') / count(*) * 100.0)::DOUBLE AS accuracy_pct
FROM prediction_log
WHERE outcome <> '' AND ml_predicted_tier IN ('Critical', 'High', 'Moderate', 'Low')
GROUP BY ml_predicted_tier
"""

CUMULATIVE_ACCURACY_SQL = """
WITH d AS (
  SELECT seq, outcome_date, CASE WHEN outcome = 'correct' THEN 1 ELSE 0 END AS c
  FROM prediction_log WHERE outcome <> '' AND outcome_date IS NOT NULL
),
r AS (
  SELECT row_number() OVER (ORDER BY outcome_date, seq) AS pos, seq, outcome_date,
    sum(c) OVER (ORDER BY outcome_date, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rc
  FROM d
)
SELECT pos, seq, outcome_date, rc::BIGINT AS running_correct, pos AS running_total,
  rc::DOUBLE / pos::DOUBLE * 100.0 AS running_pct
FROM r
WHERE (SELECT count(*) FROM d) >= 2
"""

RECORD_OUTCOMES_SQL = f"""
WITH c AS (
  SELECT seq, lower({strip_sql('answer')}) AS verdict, answered_at, answer_id FROM ledger_verdicts
),
b AS (
  SELECT * FROM c WHERE verdict IN ('correct', 'wrong')
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY answered_at, answer_id) = 1
)
SELECT l.seq, player_name, club, risk_score, ml_predicted_tier, predicted_injury_window, recommendation,
  prediction_date,
  CASE WHEN {_PENDING} AND b.verdict IS NOT NULL THEN b.verdict ELSE outcome END AS outcome,
  CASE WHEN {_PENDING} AND b.verdict IS NOT NULL THEN b.answered_at::DATE ELSE outcome_date END AS outcome_date
FROM prediction_log l LEFT JOIN b ON l.seq = b.seq
"""

BULK_MARK_OUTCOMES_SQL = f"""
SELECT seq, player_name, club, risk_score, ml_predicted_tier, predicted_injury_window, recommendation,
  prediction_date,
  CASE WHEN {_PENDING} THEN 'correct' ELSE outcome END AS outcome,
  CASE WHEN {_PENDING} THEN DATE '2026-04-01' ELSE outcome_date END AS outcome_date
FROM prediction_log
"""

RESOLVE_OUTCOMES_SQL = f"""
WITH clean AS ({clean_spells_sql()}),
due AS (
  SELECT seq, player_name, prediction_date,
    CASE predicted_injury_window WHEN '0-2 weeks' THEN 0 WHEN '2-4 weeks' THEN 14
         WHEN '1-2 months' THEN 30 WHEN '2-3 months' THEN 60 END AS lo,
    CASE predicted_injury_window WHEN '0-2 weeks' THEN 14 WHEN '2-4 weeks' THEN 28
         WHEN '1-2 months' THEN 60 WHEN '2-3 months' THEN 90 END AS hi
  FROM prediction_log WHERE {_PENDING}
)
SELECT seq, player_name, prediction_date + hi AS window_end,
  CASE WHEN EXISTS (
    SELECT 1 FROM clean c WHERE c.player_name = due.player_name
      AND c.date_from_p > due.prediction_date + lo AND c.date_from_p <= due.prediction_date + hi
  ) THEN 'correct' ELSE 'wrong' END AS outcome,
  DATE '2026-04-01' AS outcome_date
FROM due
WHERE lo IS NOT NULL AND prediction_date + hi < DATE '2026-04-01'
"""

WRITE_ACCURACY_JSON_SQL = f"""
WITH s AS (SELECT {_SUMMARY} FROM prediction_log),
t AS (
  SELECT ml_predicted_tier AS k, count(*) AS total, count_if(outcome = 'correct') AS correct,
    printf('%.1f', count_if(outcome = 'correct') / count(*) * 100.0)::DOUBLE AS accuracy_pct
  FROM prediction_log
  WHERE outcome <> '' AND ml_predicted_tier IN ('Critical', 'High', 'Moderate', 'Low')
  GROUP BY ml_predicted_tier
),
m AS (
  SELECT coalesce(
    map_from_entries(list({{'key': k, 'value': {{'total': total, 'correct': correct, 'accuracy_pct': accuracy_pct}}}})),
    MAP {{}}::MAP(VARCHAR, STRUCT(total BIGINT, correct BIGINT, accuracy_pct DOUBLE))) AS by_tier
  FROM t
)
SELECT total, verified, correct, wrong, accuracy_pct, pending, by_tier, DATE '2026-04-01' AS report_date
FROM s, m
"""
