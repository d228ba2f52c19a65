"""Figures about past predictions equal plain loops over the collected rows."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sidelined.operators import cleaning, hindsight, scoring
from sidelined.operators import features as feat
from sidelined.operators.spellings import kept_names, with_kept_names
from sidelined.plans.hindsight import known_snapshots
from sidelined.plans.history import prediction_days
from sidelined.schemas import RAW_PROFILES
from sidelined.settings import DEFAULT_SETTINGS, WINDOW_DAYS
from sidelined.sources.tables import injury_rows, prediction_log, profile_rows

UNTIL = DEFAULT_SETTINGS.as_of


@pytest.fixture(scope="module")
def known(spark, small):
    days = prediction_days(prediction_log(spark, small))
    snaps, typed = known_snapshots(spark, small, days, DEFAULT_SETTINGS)
    starts = {}
    for r in typed.select("player_name", "date_from_p").collect():
        starts.setdefault(r[0], []).append(r[1])
    fit = snaps.filter(~scoring.injured(F.col("current_injury"))).select(
        "snapshot_date", "player_name", "risk_score",
        scoring.injury_window(F.col("risk_score"), F.lit(False)).alias("label"),
    )
    return days, snaps, typed, starts, fit.collect()


def started(starts, player, day, after, until):
    return any(day + timedelta(after) < s <= day + timedelta(until) for s in starts.get(player, []))


def test_a_day_knows_only_spells_that_had_started(spark, small, known):
    days, snaps, *_ = known
    day = days[len(days) // 2]
    rules = DEFAULT_SETTINGS.at(day)
    clean = cleaning.clean_injuries(injury_rows(spark, small), rules).filter(F.col("date_from_p") <= F.lit(day))
    direct = feat.player_features_from(profile_rows(spark, small), clean, rules)
    stored = snaps.filter(F.col("snapshot_date") == F.lit(day)).select(*direct.columns)
    assert sorted(map(repr, direct.collect())) == sorted(map(repr, stored.collect()))


def test_windows_against_a_loop(known):
    days, snaps, typed, starts, fit = known
    got = {r[0]: tuple(r)[1:] for r in hindsight.window_hits(snaps, typed, days, UNTIL).collect()}
    assert list(got) == list(WINDOW_DAYS)
    for label, (after, until) in WINDOW_DAYS.items():
        base = [r for r in fit if r.snapshot_date + timedelta(until) < UNTIL]
        hit = {id(r): started(starts, r.player_name, r.snapshot_date, after, until) for r in base}
        named = [r for r in base if r.label == label]
        true = sum(hit[id(r)] for r in named)
        share = 100 * true / len(named) if named else None
        assert got[label] == pytest.approx((len(named), true, share, 100 * sum(hit.values()) / len(base)))


def test_score_separation_against_all_pairs(known):
    days, snaps, typed, starts, fit = known
    cases = hindsight.fit_cases(snaps, typed, days, 28)
    rows = {r.dropped_factor: r for r in hindsight.weight_comparison(cases).collect()}
    assert len(rows) == 8 and len({(r.cases, r.injured) for r in rows.values()}) == 1
    hurt = [r.risk_score for r in fit if started(starts, r.player_name, r.snapshot_date, 0, 28)]
    well = [r.risk_score for r in fit if not started(starts, r.player_name, r.snapshot_date, 0, 28)]
    won = sum((a > b) + (a == b) / 2 for a in hurt for b in well)
    assert (rows["none"].cases, rows["none"].injured) == (len(fit), len(hurt))
    assert rows["none"].auc == pytest.approx(won / len(hurt) / len(well))
    none = hindsight.weight_comparison(cases.limit(0)).collect()
    assert len(none) == 8 and all((r.cases, r.injured, r.auc) == (0, 0, None) for r in none)


def test_tier_changes_against_a_loop(known):
    days, snaps, _, starts, _ = known
    at = {(r.snapshot_date, r.player_name): r for r in snaps.collect()}
    expected = []
    for old, new in zip(days, days[1:]):
        for (day, name), r in at.items():
            before = at.get((old, name))
            if day == new and before and before.risk_tier != r.risk_tier:
                spells = sum(old < s <= new for s in starts.get(name, []))
                expected.append((new, name, before.risk_tier, r.risk_tier, before.risk_score, r.risk_score, spells))
    assert expected and sorted(map(tuple, hindsight.tier_changes(snaps, days).collect())) == sorted(expected)
    assert hindsight.tier_changes(snaps.limit(0), []).collect() == []


def test_spellings_of_one_player_are_joined(spark):
    # Names made up for the test: spaces, case and composed or separate accents differ.
    profiles = spark.createDataFrame(
        [("Zoé  Ar ", 5), ("zoé ar", 3), ("Zoe Ar", 1), ("Kim Jr", 2)], "player_name string, seq long"
    )
    spells = spark.createDataFrame(
        [("ZOÉ\tAR", 1), ("ZOÉ\tAR", 1), ("kim", 9), (" KIM", 4)], "player_name string, seq long"
    )
    names = kept_names(profiles, spells)
    assert {r[0]: (r[1], r[2]) for r in names.collect()} == {
        "Zoé  Ar ": ("zoé ar", 3), "zoé ar": ("zoé ar", 3), "ZOÉ\tAR": ("zoé ar", 3),
        "Zoe Ar": ("Zoe Ar", 1), "Kim Jr": ("Kim Jr", 1), "kim": (" KIM", 2), " KIM": (" KIM", 2),
    }
    kept = with_kept_names(spells, names)
    assert sorted(map(tuple, kept.collect())) == [(" KIM", 4), (" KIM", 9), ("zoé ar", 1), ("zoé ar", 1)]


def test_rows_without_a_name_belong_to_no_player(spark):
    profiles = spark.createDataFrame([(1, None), (2, "Ada Made-Up"), (3, "ada  made-up")], "seq long, player_name string")
    injuries = spark.createDataFrame([(1, None), (2, "ADA MADE-UP")], "seq long, player_name string")
    names = kept_names(profiles, injuries)
    assert {tuple(r) for r in names.collect()} == {(n, "Ada Made-Up", 3) for n in ("Ada Made-Up", "ada  made-up", "ADA MADE-UP")}
    assert {r.player_name for r in with_kept_names(injuries, names).collect()} == {None, "Ada Made-Up"}


def test_days_are_multiplied_after_the_shuffle_and_a_busy_player_stays_small(spark):
    """Spells made up for the test: 3000 of one player, one of another, two without a name beside a profile without one."""
    days = [date(2026, 3, d) for d in (2, 9, 16)]
    schema = ("seq bigint, player_name string, injury string, date_from_p date, date_until_p date, days_missed_n bigint, "
              "games_missed_n bigint, severity string, body_part string")
    rows = [(i, "Busy", f"knee {i}", date(2015, 1, 1) + timedelta(i), date(2015, 1, 9) + timedelta(i), 8, 1, "moderate", "knee")
            for i in range(3000)]
    rows += [(4000, "Late", "knock", days[2], None, 2, 0, "mild", "other")]
    rows += [(4001 + i, None, "knock", days[0], None, 2, 0, "mild", "other") for i in range(2)]
    typed = spark.createDataFrame(rows, schema)
    profiles = spark.createDataFrame([(1, n, 1, "Club", *[None] * 6, "live") for n in ("Fit", None)], RAW_PROFILES)
    assert feat._spells_alike(typed, days, DEFAULT_SETTINGS, True).filter("player_name = 'Busy'").count() < 10
    table = feat.player_features_by_day(profiles, typed, days, known_only=True)
    moved = [line for line in table._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert moved and not any("snapshot_date" in line for line in moved)
    got = sorted((r.snapshot_date.day, r.player_name or "", r.club, r.total_injuries, r.total_days_lost) for r in table.collect())
    each_day = [("", "Club", 0, 0), ("", "Unknown", 2, 4), ("Busy", "Unknown", 3000, 24000), ("Fit", "Club", 0, 0)]
    assert got == sorted([(d.day, *r) for d in days for r in each_day] + [(16, "Late", "Unknown", 1, 2)])
