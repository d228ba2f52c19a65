"""The ledger as it stood on past days, and inputs that moved since the first run."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from sidelined.operators.drift import largest_gap
from sidelined.operators.model import feature_array
from sidelined.plans import hindsight, ledger
from sidelined.plans.history import prediction_days, typed_spells
from sidelined.settings import DEFAULT_SETTINGS, FEATURE_NAMES
from sidelined.sources import ledger_store
from sidelined.sources.tables import injury_rows, prediction_log
from tests.helpers import norm, rows_of


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_versions_hold_what_was_known(spark, request, scratch, tables):
    tables = request.getfixturevalue(tables)
    got = ledger.ledger_source(spark, tables, out_dir=scratch)
    entries = prediction_log(spark, tables).collect()
    expected = []
    for day in {r.prediction_date for r in entries}:
        for r in entries:
            if r.prediction_date <= day:
                hidden = {"outcome": None, "outcome_date": None} if r.outcome_date and r.outcome_date > day else {}
                expected.append(norm((day, *(r.asDict() | hidden).values())))
    assert rows_of(got) == sorted(expected, key=repr)


def test_one_version_is_opened_alone(spark, small, scratch):
    every = ledger.ledger_source(spark, small, out_dir=scratch)
    day = prediction_days(prediction_log(spark, small))[3]
    one = ledger_store.read_history(spark, f"{scratch}/ledger_history", day)
    assert rows_of(one) == rows_of(every.filter(F.col("version") == F.lit(day)))
    plan = one.filter("risk_score > 90")._jdf.queryExecution().executedPlan().toString()
    assert "(version" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "GreaterThan(risk_score,90)" in plan


def test_drift_is_close_to_the_exact_distance(spark, small, scratch):
    got = {r.input: r for r in hindsight.input_drift(spark, small, out_dir=scratch).collect()}
    assert list(got) == list(FEATURE_NAMES)
    days = [prediction_days(prediction_log(spark, small))[0], DEFAULT_SETTINGS.as_of]
    _, features = hindsight._features_as_known(spark, small, days, DEFAULT_SETTINGS)
    rows = features.select("snapshot_date", feature_array().alias("x")).collect()
    values = [np.array([r.x for r in rows if r.snapshot_date == day]) for day in days]
    for i, name in enumerate(FEATURE_NAMES):
        exact = largest_gap(*[np.sort(v[:, i]) for v in values])
        assert (got[name].players_then, got[name].players_now) == tuple(map(len, values))
        assert abs(got[name].drift - exact) <= 0.01
    assert max(r.drift for r in got.values()) > 0.02


def test_gap_between_samples():
    assert largest_gap(np.array([0.0, 0, 1, 1]), np.array([0.0, 1, 1, 1])) == 0.25
    assert largest_gap(np.array([1.0]), np.array([2.0])) == 1
    assert largest_gap(np.array([]), np.array([])) == 0


def test_spells_are_stored_player_by_player(spark, small):
    typed = typed_spells(injury_rows(spark, small).repartition(8))
    players = typed.select("player_name").distinct().count()
    assert typed.select("player_name", F.input_file_name()).distinct().count() == players
