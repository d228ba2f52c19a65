"""Properties that must hold for any input: score range, partitions of players, independence of layout."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sidelined.functions.counts import parse_count
from sidelined.functions.dates import normalize_date
from sidelined.operators import cleaning, features, scoring
from sidelined.plans import ingest
from sidelined.settings import DEFAULT_SETTINGS
from tests.helpers import rows_of
from tests.test_rules import python_count, python_date


def _features(spark, tables, parts=None):
    raw = spark.read.parquet(f"{tables}/injury_rows.parquet")
    prof = spark.read.parquet(f"{tables}/profile_rows.parquet")
    if parts:
        raw, prof = raw.repartition(parts), prof.repartition(parts)
    clean = cleaning.clean_injuries(raw, DEFAULT_SETTINGS)
    return features.player_features_from(prof, clean, DEFAULT_SETTINGS)


def test_scores_tiers_and_player_split(spark, odd):
    feats = scoring.with_labels(_features(spark, odd)).cache()
    bad = feats.filter(
        (F.col("risk_score") < 0) | (F.col("risk_score") > 99)
        | ((F.col("risk_score") >= 80) != (F.col("risk_tier") == "Critical"))
        | (F.col("injured") & ~F.col("is_currently_injured"))
    )
    assert bad.count() == 0
    total = feats.count()
    assert feats.filter("injured").count() + feats.filter("not injured").count() == total
    assert feats.select("player_name").distinct().count() == total


def test_layout_does_not_change_results(spark, odd):
    assert rows_of(_features(spark, odd)) == rows_of(_features(spark, odd, parts=13))


_DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=4)
_MONTH = st.sampled_from(["Jan", "feb", "MAR", "April", "may", "June", "Sept", "Dec", "december", "Foo"])
_SEP = st.sampled_from([" ", "  ", "\t", ""])
# White space here is ASCII; the rules strip ASCII white space only.
_ASCII = st.text(alphabet=st.characters(min_codepoint=9, max_codepoint=126), max_size=12)


@st.composite
def date_texts(draw):
    d, m, y = draw(_DIGITS), draw(_DIGITS), draw(_DIGITS)
    sep = draw(_SEP)
    form = draw(st.integers(0, 5))
    if form == 0:
        return f"{y}-{m}-{d}"
    if form == 1:
        return f"{d}/{m}/{y}"
    if form == 2:
        return f"{draw(_MONTH)}{sep}{d},{sep}{y}"
    if form == 3:
        return f"{d}{sep}{draw(_MONTH)}{sep}{y}"
    if form == 4:
        return f"{sep}{y}-{m}-{d}{sep}"
    return draw(_ASCII)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(date_texts(), min_size=200, max_size=200), st.lists(_ASCII, min_size=200, max_size=200))
def test_generated_texts_match_python(spark, dates, counts):
    df = spark.createDataFrame([(a, b) for a, b in zip(dates, counts)], "d string, c string")
    out = df.select("d", "c", normalize_date(F.col("d")).alias("dp"), parse_count(F.col("c"), 7).alias("cn")).collect()
    for r in out:
        assert r["dp"] == python_date(r["d"]), r["d"]
        assert r["cn"] == python_count(r["c"], 7), r["c"]
    assert all(isinstance(r["dp"], (dt.date, type(None))) for r in out)


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_approximate_players_within_two_percent(spark, data_root, which):
    tables = f"{data_root}/{which}"
    exact = ingest.ingest_coverage(spark, tables).first()
    approx = ingest.approx_ingest_coverage(spark, tables).first()
    assert (approx["injury_records"], approx["profiles"]) == (exact["injury_records"], exact["profiles"])
    assert abs(approx["players_covered_est"] - exact["players_covered"]) <= 0.02 * exact["players_covered"]
