"""Contributions of a small forest against the definition of Shapley values, over every set of known inputs."""

from dataclasses import replace
from itertools import combinations
from math import factorial

import pytest

from sidelined.operators import explain
from sidelined.operators import model as ml
from sidelined.plans.features import player_features
from sidelined.plans.model import explain_risk_predictions
from sidelined.settings import DEFAULT_SETTINGS, FEATURE_NAMES, ModelSettings

SMALL = ModelSettings(algorithm="random_forest", n_estimators=3, max_depth=3)


def chance(nodes, tree, node, values, known):
    row = nodes[tree, node]
    if row["left"] < 0:
        return sum(row["shares"][ml.TIER_INDEX[t]] for t in ("Critical", "High") if ml.TIER_INDEX[t] < len(row["shares"]))
    sides = [(row[s], nodes[tree, row[s]]["rows"] / row["rows"]) for s in ("left", "right")]
    if row["input"] in known:
        return chance(nodes, tree, sides[values[row["input"]] > row["threshold"]][0], values, known)
    return sum(share * chance(nodes, tree, child, values, known) for child, share in sides)


def test_equals_the_definition(spark, small, scratch):
    features = player_features(spark, small).checkpoint()
    model = ml.fit_tier_model(ml.augment_training_set(features, SMALL), SMALL)
    table = explain.tree_table(spark, model, scratch)
    nodes = {(r.tree, r.node): r.asDict() for r in table.collect()}
    used = sorted({r["input"] for r in nodes.values() if r["input"] is not None})
    got = {}
    for r in explain.explain_players(features, table).collect():
        got.setdefault(r.player_name, {})[r.input] = r
    given = {r.player_name: r.prob_critical + r.prob_high for r in ml.score_players(model, features).collect()}
    assert {p: rows["age"].probability for p, rows in got.items()} == pytest.approx(given)

    for player in sorted(got)[:12]:
        rows = got[player]
        values = [rows[name].value for name in FEATURE_NAMES]

        def worth(known):
            return sum(chance(nodes, t, 0, values, known) for t in range(3)) / 3

        worths = {known: worth(known) for n in range(len(used) + 1) for known in combinations(used, n)}
        assert rows["age"].base == pytest.approx(worths[()])
        for i, name in enumerate(FEATURE_NAMES):
            expected = sum(
                factorial(len(s)) * factorial(len(used) - len(s) - 1) / factorial(len(used))
                * (worths[tuple(sorted((*s, i)))] - worths[s])
                for s in worths if i not in s
            ) if i in used else 0
            assert rows[name].contribution == pytest.approx(expected, abs=1e-9)


def test_contributions_add_up_for_every_player(spark, small, scratch):
    settings = replace(DEFAULT_SETTINGS, model=replace(SMALL, n_estimators=20, max_depth=4))
    rows = explain_risk_predictions(spark, small, settings, out_dir=scratch)
    sums = rows.groupBy("player_name").agg({"contribution": "sum", "base": "max", "probability": "max", "input": "count"}).collect()
    assert len(sums) == player_features(spark, small).count()
    for r in sums:
        assert r["count(input)"] == 16
        assert r["sum(contribution)"] + r["max(base)"] == pytest.approx(r["max(probability)"], abs=1e-6)
    assert rows.select("base").distinct().count() == 1
