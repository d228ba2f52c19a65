"""Availability of squads in the coming weeks, and tuned weights of the risk score."""

import datetime as dt
from collections import defaultdict
from dataclasses import asdict, replace

import pytest

from sidelined.operators.cleaning import clean_injuries
from sidelined.plans import hindsight
from sidelined.plans.features import availability_outlook, club_season_absence, player_features
from sidelined.settings import DEFAULT_SETTINGS
from sidelined.sources.tables import injury_rows

TODAY = DEFAULT_SETTINGS.as_of


def test_outlook_equals_a_count_per_club(spark, small):
    until = defaultdict(list)
    for r in clean_injuries(injury_rows(spark, small), DEFAULT_SETTINGS).collect():
        if r.date_from_p <= TODAY and r.date_until_p:
            until[r.player_name].append(r.date_until_p)
    expected = defaultdict(lambda: [0, 0, 0])
    for r in player_features(spark, small).collect():
        for week in range(14):
            day = TODAY + dt.timedelta(weeks=week)
            out = any(end >= day for end in until[r.player_name])
            row = expected[r.club, day]
            row[0] += 1
            row[1] += out
            row[2] += not out and r.risk_tier in ("Critical", "High")
    got = {(r.club, r.day): [r.players, r.expected_out, r.at_risk] for r in availability_outlook(spark, small).collect()}
    assert got == expected
    out_now = {r.club: r.out_now for r in club_season_absence(spark, small).collect()}
    assert {club: row[1] for (club, day), row in got.items() if day == TODAY} == out_now


def test_tuned_weights_keep_their_total_and_can_be_used(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    rows = {r.factor: r for r in hindsight.tune_risk_weights(spark, tables, out_dir=scratch).collect()}
    assert {n: r.old_weight for n, r in rows.items()} == asdict(DEFAULT_SETTINGS.weights)
    assert sum(r.new_weight for r in rows.values()) == pytest.approx(100) and min(r.new_weight for r in rows.values()) >= 0
    assert all(r.new_auc > r.old_auc - 0.01 for r in rows.values())
    weights = hindsight.read_weights(spark, scratch)
    assert asdict(weights) == {n: r.new_weight for n, r in rows.items()}
    assert player_features(spark, tables, replace(DEFAULT_SETTINGS, weights=weights)).count() > 0
