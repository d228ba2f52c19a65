"""Scores from the profile page and the spells known on each day, against a calculation page by page."""

import datetime as dt

from sidelined.operators.cleaning import clean_injuries
from sidelined.operators.features import player_features_from
from sidelined.plans.hindsight import profiles_as_known, profiles_known_on
from sidelined.schemas import RAW_PROFILES

COLUMNS = ["player_name", "club", "position", "age", "load_pct", "total_injuries", "is_currently_injured", "risk_score", "risk_tier"]


def test_latest_readable_page_wins(spark):
    """Pages made up for the test."""
    html = '<span class="data-header__club"><a>{}</a></span>'
    at = dt.datetime(2026, 3, 5, 23, 59)
    rows = [
        (1, "A", 1, "profile", 200, html.format("old"), at),
        (2, "A", 1, "profile", 200, html.format("new"), at),
        (3, "A", 1, "profile", 200, None, at + dt.timedelta(hours=1)),
        (4, "A", 1, "profile", 403, html.format("blocked"), at + dt.timedelta(hours=1)),
        (5, "A", 1, "profile", 200, html.format("tomorrow"), at + dt.timedelta(minutes=1)),
    ]
    schema = "page_id bigint, player_name string, tm_id bigint, kind string, status int, html string, fetched_at timestamp_ntz"
    profiles = spark.createDataFrame([(1, "A", 1, "first", *[None] * 6, "live")], RAW_PROFILES)
    days = [dt.date(2026, 3, d) for d in (4, 5, 6)]
    got = profiles_known_on(spark.createDataFrame(rows, schema), profiles, days).collect()
    assert {r.snapshot_date.day: (r.page_id, r.club) for r in got} == {4: (None, "first"), 5: (2, "new"), 6: (5, "tomorrow")}
