"""Distributed positions and running totals, and the ledger's update rules."""

import datetime as dt

from pyspark.sql import functions as F

from sidelined.operators import ledger
from sidelined.operators.ordering import with_position, with_running_sums
from sidelined.schemas import LEDGER

D = dt.date


def test_positions_match_a_sorted_list_whatever_the_partitioning(spark):
    rows = [(i % 7, f"n{(i * 37) % 101}", i % 2) for i in range(500)]
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "k int, name string, flag int").repartition(parts)
        out = with_running_sums(df, [F.col("k").desc(), F.col("name").asc()], ["flag"]).orderBy("pos").collect()
        assert [r["pos"] for r in out] == list(range(1, 501))
        assert [(r["k"], r["name"]) for r in out] == [(r[0], r[1]) for r in expected]
        running = 0
        for r in out:
            running += r["flag"]
            assert r["running_flag"] == running
        assert with_position(df, [F.col("k")]).select("pos").distinct().count() == 500


def _golden_ledger(spark):
    rows = [
        (1, "Ada", "North", 83, "Critical", "Currently injured", "x", D(2026, 1, 5), "correct", D(2026, 3, 1)),
        (2, "Bo", "North", 26, "High", "Currently injured", "x", D(2026, 1, 5), "wrong", D(2026, 3, 1)),
        (3, "Eve", "South", 58, "High", "2-3 months", "x", D(2026, 1, 5), "correct", D(2026, 2, 2)),
        (4, "Di", "Unknown", 32, "Low", "Low probability", "x", D(2026, 1, 5), None, None),
    ]
    return spark.createDataFrame(rows, LEDGER)


def test_accuracy_figures(spark):
    log = _golden_ledger(spark)
    acc = ledger.ledger_accuracy(log, D(2026, 4, 1)).first()
    assert (acc["total"], acc["verified"], acc["correct"], acc["wrong"], acc["pending"]) == (4, 3, 2, 1, 1)
    assert acc["accuracy_pct"] == 66.7
    tiers = {r["ml_predicted_tier"]: (r["total"], r["correct"], r["accuracy_pct"])
             for r in ledger.accuracy_by_tier(log).collect()}
    assert tiers == {"Critical": (1, 1, 100.0), "High": (2, 1, 50.0)}
    points = ledger.cumulative_accuracy(log).orderBy("pos").collect()
    assert [(r["seq"], r["running_correct"], r["running_total"]) for r in points] == [(3, 1, 1), (1, 2, 2), (2, 2, 3)]
    doc = ledger.accuracy_document(log, D(2026, 4, 1)).first()
    assert doc["by_tier"]["High"]["accuracy_pct"] == 50.0 and "Low" not in doc["by_tier"]
    empty = ledger.accuracy_document(log.filter("outcome is null"), D(2026, 4, 1)).first()
    assert empty["accuracy_pct"] is None and empty["by_tier"] == {}


def test_append_is_blocked_by_pending_and_idempotent(spark):
    log = _golden_ledger(spark)
    preds = spark.createDataFrame(
        [(n, "C", 50, "Moderate", "2-3 months", "Standard monitoring") for n in ["Ada", "Bo", "Cy", "Di", "Eve"]],
        "player_name string, club string, risk_score bigint, ml_predicted_tier string, "
        "predicted_injury_window string, recommendation string",
    )
    once = ledger.append_ledger(log, preds, D(2026, 4, 1)).checkpoint()
    added = once.filter(F.col("seq") > 4).collect()
    assert sorted(r["player_name"] for r in added) == ["Ada", "Bo", "Cy", "Eve"]
    assert sorted(r["seq"] for r in added) == [5, 6, 7, 8]
    twice = ledger.append_ledger(once, preds, D(2026, 4, 1))
    assert twice.count() == once.count()


def test_answers_and_bulk_marks_never_touch_verified_entries(spark):
    log = _golden_ledger(spark)
    # Made-up answers for the test: two for the pending entry (the earlier one must win), one for a
    # verified entry (must be ignored) and one that does not count.
    answers = spark.createDataFrame(
        [(1, 4, " WRONG ", dt.datetime(2026, 3, 2, 10)), (2, 4, "correct", dt.datetime(2026, 3, 3, 9)),
         (3, 1, "wrong", dt.datetime(2026, 3, 1, 8)), (4, 4, "skip", dt.datetime(2026, 3, 1, 8))],
        "answer_id bigint, seq bigint, answer string, answered_at timestamp_ntz",
    )
    new = {r["seq"]: r for r in ledger.record_outcomes(log, answers).collect()}
    assert (new[4]["outcome"], new[4]["outcome_date"]) == ("wrong", D(2026, 3, 2))
    assert new[1]["outcome"] == "correct"
    again = {r["seq"]: r for r in ledger.record_outcomes(ledger.record_outcomes(log, answers), answers).collect()}
    assert again == new
    marked = {r["seq"]: r for r in ledger.bulk_mark_outcomes(log, "correct", D(2026, 4, 1), "d").collect()}
    assert marked[4]["outcome"] == "correct" and marked[2]["outcome"] == "wrong"
    untouched = {r["seq"]: r for r in ledger.bulk_mark_outcomes(log, "wrong", D(2026, 4, 1), "zz").collect()}
    assert untouched[4]["outcome"] is None


def test_resolve_outcomes_window_edges(spark):
    day = D(2026, 1, 1)
    rows = [
        (1, "P", None, 1, None, "0-2 weeks", None, day, None, None),
        (2, "Q", None, 1, None, "0-2 weeks", None, day, None, None),
        (3, "R", None, 1, None, "1-2 months", None, day, None, None),
        (4, "S", None, 1, None, "Low probability", None, day, None, None),
        (5, "T", None, 1, None, "2-3 months", None, day, None, None),
    ]
    log = spark.createDataFrame(rows, LEDGER)
    spells = spark.createDataFrame(
        [("P", D(2026, 1, 15)), ("Q", D(2026, 1, 1)), ("R", D(2026, 1, 31)), ("S", D(2026, 1, 2)),
         ("T", D(2026, 3, 5))],
        "player_name string, date_from_p date",
    )
    out = {r["seq"]: r["outcome"] for r in ledger.resolve_outcomes(log, spells, D(2026, 3, 15)).collect()}
    assert out == {1: "correct", 2: "wrong", 3: "wrong"}
