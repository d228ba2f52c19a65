"""A five-player case whose every feature, score and label was worked out by hand."""

import datetime as dt

import pytest

from sidelined.operators import cleaning, features, scoring
from sidelined.schemas import RAW_INJURIES, RAW_PROFILES
from sidelined.settings import DEFAULT_SETTINGS

D = dt.date
PROFILES = [
    (1, "Ada", None, "North", "FW", "34", None, None, "10", "990", "live"),
    (2, "Bo", None, "North", "MF", "30", None, None, "5", "450", "live"),
    (3, "Cy", None, "South", "GK", "25", None, None, "3", "225", "live"),
    (4, "Bo", None, "East", "DF", "19", None, None, "1", "90", "live"),
    (5, "Eve", None, "South", "Centre-Back", "?", None, None, "-", "900+", "live"),
]
SPELLS = [
    (1, "Ada", "ACL rupture", "2026-03-01", "2026-04-11", "41", "8"),
    (2, "Ada", "Knee ligament", "10/11/2025", "10/12/2025", "30+", "6"),
    (3, "Ada", "Stress fracture", "Aug 1, 2025", "21 Aug 2025", "20", "-"),
    (4, "Ada", "Hamstring strain", "April 1, 2025", "2025-04-11", "10", "2"),
    (5, "Bo", "Calf", "2026-03-20", "2026-04-01", "12 days", "3"),
    (6, "Bo", "Whiplash", "2024-01-05", "-", "-5", "3-4"),
    (7, "Di", "Foot injury", "2026-02-20", "2026-03-03", "11", "2"),
    (8, "Di", "Knock", "soon", "2026-05-01", "4", "1"),
    (9, "Eve", "Ankle ligament", "2026-02-01", "2026-03-02", "29", "5"),
    (10, "Eve", "Ankle sprain", "2025-07-01", "2025-07-15", "14", "0"),
    (11, "Eve", "Knock", "2025-06-30", "2025-07-02", "2", "0"),
]

EXPECTED = {
    "Ada": dict(age=34, load_pct=100, total_injuries=4, injuries_last12m=4, injuries_curr_season=3,
                severe_injuries=3, moderate_injuries=1, total_days_lost=101, total_games_lost=16,
                avg_days_per_injury=25.2, inj_per_season=3.64, recurring_parts="knee", dominant_body_part="knee",
                days_since_last_inj=112, current_injury="ACL rupture", days_until_return=10, risk_score=83,
                risk_tier="Critical", window="Currently injured", rec="Injured — return in 10d",
                ret="2026-04-11 (in 10d)"),
    "Bo": dict(age=30, load_pct=50, total_injuries=2, injuries_last12m=1, injuries_curr_season=1,
               severe_injuries=0, moderate_injuries=2, total_days_lost=5, total_games_lost=307,
               avg_days_per_injury=2.5, inj_per_season=0.76, recurring_parts="", dominant_body_part="calf",
               days_since_last_inj=999, current_injury="Calf", days_until_return=0, risk_score=26,
               risk_tier="Low", window="Currently injured", rec="Injured — return date unknown",
               ret="2026-04-01 (in 0d)"),
    "Cy": dict(age=25, load_pct=25, total_injuries=0, injuries_last12m=0, injuries_curr_season=0,
               severe_injuries=0, moderate_injuries=0, total_days_lost=0, total_games_lost=0,
               avg_days_per_injury=0.0, inj_per_season=0.0, recurring_parts="", dominant_body_part="none",
               days_since_last_inj=999, current_injury=None, days_until_return=None, risk_score=6,
               risk_tier="Low", window="Low probability", rec="No action required", ret="Unknown"),
    "Di": dict(age=26, load_pct=80, total_injuries=1, injuries_last12m=1, injuries_curr_season=1,
               severe_injuries=0, moderate_injuries=0, total_days_lost=11, total_games_lost=2,
               avg_days_per_injury=11.0, inj_per_season=10.0, recurring_parts="", dominant_body_part="foot",
               days_since_last_inj=29, current_injury=None, days_until_return=None, risk_score=32,
               risk_tier="Low", window="Low probability", rec="No action required", ret="Unknown"),
    "Eve": dict(age=26, load_pct=100, total_injuries=3, injuries_last12m=3, injuries_curr_season=2,
                severe_injuries=1, moderate_injuries=1, total_days_lost=45, total_games_lost=5,
                avg_days_per_injury=15.0, inj_per_season=4.22, recurring_parts="ankle",
                dominant_body_part="ankle", days_since_last_inj=30, current_injury=None, days_until_return=None,
                risk_score=58, risk_tier="Moderate", window="2-3 months", rec="Standard monitoring", ret="Unknown"),
}


@pytest.fixture(scope="module")
def golden(spark):
    profiles = spark.createDataFrame(PROFILES, RAW_PROFILES)
    raw = spark.createDataFrame(
        [(s, n, 0, "25/26", inj, f, u, d, g, "live") for s, n, inj, f, u, d, g in SPELLS], RAW_INJURIES
    )
    clean = cleaning.clean_injuries(raw, DEFAULT_SETTINGS)
    feats = features.player_features_from(profiles, clean, DEFAULT_SETTINGS, with_raw_score=True)
    return raw, clean, scoring.with_labels(feats)


def test_clean_spells(golden):
    raw, clean, _ = golden
    rows = {r["seq"]: r for r in clean.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 9, 10, 11]
    assert rows[2]["date_from_p"] == dt.date(2025, 11, 10)
    assert (rows[6]["days_missed_n"], rows[6]["games_missed_n"]) == (5, 304)
    assert (rows[5]["days_missed_n"], rows[3]["games_missed_n"]) == (0, 0)
    assert rows[6]["severity"] == "moderate" and rows[6]["body_part"] == "groin/hip"
    assert rows[7]["severity"] == "unknown" and rows[7]["body_part"] == "foot"
    assert (rows[1]["is_current"], rows[1]["in_last_12m"], rows[1]["in_season"]) == (True, True, True)
    assert (rows[4]["is_current"], rows[4]["in_last_12m"], rows[4]["in_season"]) == (False, True, False)
    assert (rows[10]["in_season"], rows[11]["in_season"]) == (True, False)
    assert rows[11]["body_part"] == "other" and rows[11]["severity"] == "mild"
    rejects = cleaning.unparsed_spells(raw).collect()
    assert [(r["seq"], r["reason"]) for r in rejects] == [(8, "unparseable")]


def test_features_scores_and_labels(golden):
    _, _, labelled = golden
    got = {r["player_name"]: r for r in labelled.collect()}
    assert sorted(got) == sorted(EXPECTED)
    for name, exp in EXPECTED.items():
        r = got[name]
        for k, v in exp.items():
            col = {"window": "predicted_injury_window", "rec": "recommendation", "ret": "return_info"}.get(k, k)
            assert r[col] == v, (name, k, r[col], v)
    assert got["Eve"]["position"] == "Centre-Back" and got["Di"]["club"] == "Unknown"
    assert got["Cy"]["score_raw"] == 6.5
