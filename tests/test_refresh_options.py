"""Runs without live data, with chosen players, with a saved model and with JSON reports."""

from dataclasses import replace

from pyspark.sql import functions as F

from sidelined.operators import scoring
from sidelined.operators.cleaning import clean_injuries
from sidelined.operators.features import player_features_from
from sidelined.plans import stages
from sidelined.settings import DEFAULT_SETTINGS, ModelSettings
from sidelined.sources import ledger_store
from sidelined.sources.tables import injury_rows, profile_rows, roster_entries, stored_pages
from tests.helpers import rows_of

QUICK = replace(DEFAULT_SETTINGS, model=ModelSettings(n_estimators=3, max_depth=2))


def scored(spark, spells, profiles):
    features = player_features_from(profiles, clean_injuries(spells, DEFAULT_SETTINGS), DEFAULT_SETTINGS)
    return scoring.with_labels(features, DEFAULT_SETTINGS).select("player_name", *stages.ADVICE_COLUMNS)


def test_offline_uses_no_live_rows(spark, small, scratch):
    got = stages.offline_refresh(spark, small, QUICK, out_dir=f"{scratch}/run", model_dir=f"{scratch}/model", json_reports=True)
    others = F.col("source").isin("fallback", "manual")
    expected = scored(spark, injury_rows(spark, small).filter(others), profile_rows(spark, small).filter(others))
    assert rows_of(got) == rows_of(expected)
    raw = spark.read.parquet(f"{scratch}/run/ingest/raw_injuries")
    roster = {r.player_name: r.tm_id for r in roster_entries(spark, small).collect()}
    assert all(r.tm_id == roster.get(r.player_name, 0) for r in raw.filter("source = 'fallback'").collect())
    reports = f"{scratch}/run/reports"
    injured = spark.read.json(f"{reports}/report_injured_json")
    assert injured.count() == got.filter("predicted_injury_window = 'Currently injured'").count()
    assert spark.read.json(f"{reports}/report_risk_watch_json").count() + injured.count() == got.count()
    ledger = ledger_store.read_version(spark, f"{scratch}/run/model/ledger")

    # The live rows are gone from these tables; the saved model is used again.
    for t in ("injury_rows", "profile_rows", "roster_entries", "prediction_log", "stored_pages"):
        rows = spark.read.parquet(f"{small}/{t}.parquet")
        rows.filter(others if "source" in rows.columns else F.lit(t != "stored_pages")).write.parquet(f"{scratch}/tables/{t}.parquet")
    again = stages.offline_refresh(spark, f"{scratch}/tables", QUICK, out_dir=f"{scratch}/again", model_dir=f"{scratch}/model")
    assert rows_of(again) == rows_of(got)
    assert rows_of(ledger_store.read_version(spark, f"{scratch}/again/model/ledger")) == rows_of(ledger)
