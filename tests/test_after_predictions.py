"""Survival curves, calibrated chances, injury sequences and misspelt names against plain calculations."""

import datetime as dt
import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from sidelined.operators import hindsight
from sidelined.operators.sequences import injury_sequences, neighbours_by_part
from sidelined.operators.spellings import match_names
from sidelined.plans import hindsight as plans
from sidelined.plans.common import read_report
from sidelined.plans.features import match_misspelt_names
from sidelined.plans.history import prediction_days, typed_spells
from sidelined.settings import DEFAULT_SETTINGS
from sidelined.sources.tables import injury_rows, prediction_log, roster_entries

UNTIL = DEFAULT_SETTINGS.as_of


def test_survival_equals_a_plain_estimate(spark, small):
    days = [d for d in prediction_days(prediction_log(spark, small)) if d < UNTIL]
    snaps, typed = plans.known_snapshots(spark, small, days, DEFAULT_SETTINGS)
    starts = defaultdict(set)
    for r in typed.collect():
        starts[r.player_name].add(r.date_from_p)
    cases = defaultdict(list)
    for r in hindsight.fit_players(snaps).collect():
        later = min((s for s in starts[r.player_name] if r.snapshot_date < s <= UNTIL), default=None)
        cases[r.risk_tier].append((((later or UNTIL) - r.snapshot_date).days, later is not None))
    expected = {}
    for tier, ended in cases.items():
        free = 1.0
        for day in sorted({t for t, hit in ended if hit}):
            at_risk, hits = sum(t >= day for t, _ in ended), sum(t == day and hit for t, hit in ended)
            free *= 1 - hits / at_risk
            expected[tier, day] = (at_risk, hits, pytest.approx(free))
    got = {(r.risk_tier, r.day): tuple(r)[2:] for r in plans.time_to_next_injury(spark, small).collect()}
    assert len(got) > 20 and got == expected


def test_pooled_shares_are_the_best_that_never_fall():
    pick = random.Random(4)
    for _ in range(50):
        cases = [pick.randrange(1, 9) for _ in range(7)]
        hits = [pick.randrange(n + 1) for n in cases]
        got = hindsight.pooled_shares(hits, cases)
        for i, share in enumerate(got):  # the known closed form: highest start, lowest end
            means = [[sum(hits[a:b]) / sum(cases[a:b]) for b in range(i + 1, 8)] for a in range(i + 1)]
            assert share == pytest.approx(max(map(min, means)))


def test_calibrated_chances_beat_the_bare_score(spark, small, scratch):
    table = plans.calibrate_forecasts(spark, small, out_dir=scratch).orderBy("risk_score").collect()
    assert all(a.chance <= b.chance for a, b in itertools.pairwise(table))
    assert sum(r.chance * r.cases for r in table) == pytest.approx(sum(r.injured for r in table))
    errors = read_report(spark, scratch, "quality")
    assert errors["error_of_chance"] < errors["error_of_score"]
    upcoming = spark.read.parquet(f"{scratch}/upcoming")
    assert upcoming.filter("chance is null").count() == 0 < upcoming.count()


def test_sequences_equal_a_search_over_all_spells(spark, small):
    typed = typed_spells(injury_rows(spark, small)).filter("length(player_name) % 3 = 0")
    spells = defaultdict(set)
    for r in typed.collect():
        spells[r.player_name].add((r.date_from_p, r.body_part))
    shown = Counter()
    for own in spells.values():
        later = {a: [b for b in own if 1 <= (b[0] - a[0]).days <= 365] for a in own}
        patterns = {(a[1],) for a in own} | {(a[1], b[1]) for a in own for b in later[a]}
        shown.update(patterns | {(a[1], b[1], c[1]) for a in own for b in later[a] for c in later[b]})
    expected = {" > ".join(p): (len(p), n, pytest.approx(100 * n / shown[p[:-1]])) for p, n in shown.items() if len(p) > 1}
    assert {r.pattern: tuple(r)[1:] for r in injury_sequences(typed).collect()} == expected
    assert len(expected) > 50


def test_a_player_with_very_many_patterns_has_one_row_per_body_part(spark):
    parts = ["knee", "calf", "ankle", "foot"]
    spells = [("Ann", dt.date(2025, 1, 1) + dt.timedelta(days=i), p) for i in range(60) for p in parts]
    typed = spark.createDataFrame(spells, "player_name string, date_from_p date, body_part string")
    assert neighbours_by_part(typed).count() == len(parts)
    assert injury_sequences(typed).count() == len(parts) ** 2 + len(parts) ** 3


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_every_name_within_two_edits(spark):
    """Made-up names, some very short, with typing errors of all kinds."""
    pick = random.Random(8)
    roster = ["a", "bo", "Ann Bee", "Zoé Ar", "Kim Kimson", "kim kimsen", "\U0001f9a9 Li", " ", "Otto Otto"]
    names = {"", " ", "ab", "Anne  Bees", "ZOÉ AR", "imK Kimson", "xyz", "Otto", None, "q" * 500}
    for _ in range(150):
        name = list(pick.choice(roster))
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(name) + 1)
            name[at : at + pick.randrange(2)] = pick.choice(["", "x", "o", " "])
        names.add("".join(name))
    got = match_names(
        spark.createDataFrame([(n,) for n in names], "player_name string"),
        spark.createDataFrame([(n, i) for i, n in enumerate(roster)], "player_name string, tm_id bigint"),
    ).collect()

    def key(name):
        return " ".join(unicodedata.normalize("NFC", name).split()).lower()

    pairs = {(n, r, i, edits(key(n), key(r))) for n in names if n and key(n) for i, r in enumerate(roster) if key(r)}
    assert sorted(map(tuple, got)) == sorted(p for p in pairs if p[3] <= 2)


def test_known_names_are_not_looked_up(spark, small):
    got = match_misspelt_names(spark, small)
    assert got.count() > 0
    assert got.join(roster_entries(spark, small), "player_name", "left_semi").count() == 0


def test_no_list_of_remains_is_broadcast(spark):
    """The rosters of the made-up names are tiny, so that Spark would broadcast them if it went by their size before the remains are listed."""
    names = spark.createDataFrame([("Ann Bee",), ("Kim Kimson",)], "player_name string")
    roster = spark.createDataFrame([("Anne Bee", 1), ("Kim Kimsen", 2)], "player_name string, tm_id bigint")
    plan = match_names(names, roster)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "remains" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
