"""Jobs that join several stages: the weekly accuracy loop, the refresh with manual players, the injury forecast."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from sidelined.plans import common, hindsight, history, stages
from sidelined.settings import DEFAULT_SETTINGS
from sidelined.sources import ledger_store
from tests.helpers import assert_same_as_sql

QUICK = replace(DEFAULT_SETTINGS, model=replace(DEFAULT_SETTINGS.model, n_estimators=3))


def test_one_ledger_through_weekly_runs(spark, small, scratch):
    rows = history.accuracy_loop(spark, small, QUICK, runs=2, out_dir=scratch).collect()
    assert [r.run_date for r in rows] == [QUICK.as_of, QUICK.as_of + timedelta(7)]
    first, second = rows
    assert first.recorded > 0 and first.appended > 0
    assert second.total == first.total + second.appended
    assert second.verified == first.verified + second.recorded + second.resolved
    for r in rows:
        assert r.total == r.verified + r.pending and r.verified == r.correct + r.wrong
    old, new = (ledger_store.read_version(spark, f"{scratch}/ledger", v) for v in (1, 2))
    verified = old.filter(F.col("outcome") != "")
    assert verified.exceptAll(new).count() == 0
    assert new.filter(F.col("outcome").isNull() | (F.col("outcome") == "")).groupBy("player_name").count().filter(
        "count > 1"
    ).join(new.filter(F.col("prediction_date") >= F.lit(QUICK.as_of)), "player_name", "left_semi").count() == 0


def test_submitted_players_count_in_the_refresh(spark, small, scratch):
    features = stages.refresh_with_manual_players(spark, small, QUICK, out_dir=scratch)
    assert_same_as_sql(features, stages.REFRESH_WITH_MANUAL_PLAYERS_SQL, small)
    assert spark.read.parquet(f"{scratch}/model/predictions").count() == features.count()


def test_forecast_ranks_injured_players_higher(spark, small, scratch):
    rows = hindsight.forecast_injuries(spark, small, out_dir=scratch)
    assert rows.select("snapshot_date", "player_name").distinct().count() == rows.count() > 0
    assert rows.filter(~F.col("probability").between(0, 1)).count() == 0
    quality = common.read_report(spark, scratch, "quality")
    assert quality["auc"] > 0.62 and abs(quality["mean_probability"] - quality["injured_share"]) < 0.05
    assert spark.read.parquet(f"{scratch}/upcoming").select("snapshot_date").distinct().collect() == [(QUICK.as_of,)]
