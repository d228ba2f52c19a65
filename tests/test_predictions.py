"""Values of the prediction table, and the training rows drawn from verified predictions."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sidelined.operators.model import PROB_COLUMNS, TIERS, feature_vectors
from sidelined.plans.features import player_features
from sidelined.plans.history import outcome_training_set
from sidelined.plans.model import predict_risk
from sidelined.settings import DEFAULT_SETTINGS, ModelSettings
from sidelined.sources.tables import prediction_log

FOREST = replace(DEFAULT_SETTINGS, model=ModelSettings(algorithm="random_forest", n_estimators=20))


WINDOWS = ((85, "0-2 weeks"), (75, "2-4 weeks"), (65, "1-2 months"), (50, "2-3 months"), (0, "Low probability"))


def test_every_player_has_a_tier_probabilities_window_and_action(spark, small):
    got = {r.player_name: r for r in predict_risk(spark, small, FOREST).collect()}
    known = {r.player_name: r for r in player_features(spark, small).collect()}
    assert got.keys() == known.keys()
    right = 0
    for name, r in got.items():
        f = known[name]
        chances = [r[c] for c in PROB_COLUMNS]
        assert sum(chances) == pytest.approx(1, abs=0.003) and all(round(c, 3) == c for c in chances)
        assert chances[TIERS.index(r.ml_predicted_tier)] == max(chances)
        right += r.ml_predicted_tier == f.risk_tier
        assert (r.risk_score, r.risk_tier, r.load_pct) == (f.risk_score, f.risk_tier, f.load_pct)
        by_rule = next(window for least, window in WINDOWS if r.risk_score >= least)
        assert r.predicted_injury_window == ("Currently injured" if f.current_injury else by_rule)
        assert r.recommendation and (r.outcome, r.outcome_date, r.prediction_date) == (None, None, DEFAULT_SETTINGS.as_of)
    assert right / len(got) > 0.8
    by_score = {}
    for r in got.values():  # fit players with equal scores get equal advice
        if r.predicted_injury_window != "Currently injured":
            by_score.setdefault(r.risk_score, set()).add(r.recommendation)
    assert len(by_score) > 20 and all(len(actions) == 1 for actions in by_score.values())


def test_outcome_rows_hold_labels_and_inputs_of_their_day(spark, small, scratch):
    rows = outcome_training_set(spark, small).collect()
    ledger = {r.seq: r for r in prediction_log(spark, small).collect()}
    assert {r.seq for r in rows} <= {s for s, e in ledger.items() if e.outcome}
    assert all(r.label == (ledger[r.seq].outcome == "correct") for r in rows) and len({r.label for r in rows}) == 2
    day = max(r.prediction_date for r in rows)
    vectors = feature_vectors(player_features(spark, small, DEFAULT_SETTINGS.at(day)))
    inputs = {r.player_name: r.features for r in vectors.collect()}
    of_day = [r for r in rows if r.prediction_date == day]
    assert of_day and all(r.features == inputs[r.player_name] for r in of_day)

    for t in ("injury_rows", "profile_rows"):
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    for kept in (49, 50):  # one row fewer than enough, and just enough
        wanted = F.col("seq").isin([r.seq for r in rows[:kept]])
        prediction_log(spark, small).filter(wanted).write.mode("overwrite").parquet(f"{scratch}/prediction_log.parquet")
        assert outcome_training_set(spark, scratch).count() == (0 if kept == 49 else 50)
