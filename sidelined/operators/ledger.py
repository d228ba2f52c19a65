"""The prediction ledger: pending entries, verdicts, appends, outcome resolution and accuracy.

An entry is pending while its outcome is null or empty; any other text is a verified outcome
and never changes again. Updates never modify a ledger in place: they return the next version
as a new DataFrame for the caller to store beside the old one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidelined.functions.rounding import decimal_round
from sidelined.functions.text import contains_ci, strip_ws
from sidelined.operators.ordering import with_position, with_running_sums
from sidelined.schemas import LEDGER_COLUMNS
from sidelined.settings import TIERS, WINDOW_DAYS

VALID_OUTCOMES = ("correct", "wrong")
SPELL_BUCKET_DAYS = 30


def is_pending(outcome: Column) -> Column:
    return outcome.isNull() | (outcome == "")


def pending_predictions(ledger: DataFrame, pattern: str | None = None) -> DataFrame:
    """Entries still awaiting an outcome, optionally only names containing ``pattern`` (any case)."""
    return ledger.filter(is_pending(F.col("outcome")) & contains_ci(F.col("player_name"), pattern)).select(
        *LEDGER_COLUMNS
    )


def percent(num: Column, den: Column) -> Column:
    """``num / den * 100`` rounded to one decimal; null when ``den`` is 0."""
    return decimal_round(F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0), 1)


def _accuracy_aggs() -> list[Column]:
    verified = ~is_pending(F.col("outcome"))
    correct = F.col("outcome") == "correct"
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(verified).alias("verified"),
        F.count_if(F.coalesce(correct, F.lit(False))).alias("correct"),
    ]
    for i, tier in enumerate(TIERS):
        in_tier = verified & (F.col("ml_predicted_tier") == tier)
        aggs.append(F.count_if(F.coalesce(in_tier, F.lit(False))).alias(f"tier_total{i}"))
        aggs.append(F.count_if(F.coalesce(in_tier & correct, F.lit(False))).alias(f"tier_correct{i}"))
    return aggs


def _summary_columns(as_of: dt.date) -> dict[str, Column]:
    return {
        "total": F.col("total"),
        "verified": F.col("verified"),
        "correct": F.col("correct"),
        "wrong": F.col("verified") - F.col("correct"),
        "pending": F.col("total") - F.col("verified"),
        "accuracy_pct": F.when(F.col("verified") > 0, percent(F.col("correct"), F.col("verified"))),
        "report_date": F.lit(as_of),
    }


def ledger_accuracy(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: total, verified, correct, wrong, pending, accuracy and the report day."""
    cols = _summary_columns(as_of)
    order = ["total", "verified", "correct", "wrong", "pending", "accuracy_pct", "report_date"]
    return ledger.agg(*_accuracy_aggs()).select(*[cols[c].alias(c) for c in order])


def accuracy_by_tier(ledger: DataFrame) -> DataFrame:
    """Accuracy of verified entries per predicted model tier (the four tiers only)."""
    verified = ledger.filter(~is_pending(F.col("outcome")) & F.col("ml_predicted_tier").isin(*TIERS))
    return verified.groupBy("ml_predicted_tier").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("outcome") == "correct").alias("correct"),
    ).select(
        "ml_predicted_tier", "total", "correct", percent(F.col("correct"), F.col("total")).alias("accuracy_pct")
    )


def accuracy_document(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """The nested accuracy row: summary figures plus a map from tier to its figures.

    The four tiers are a closed set, so their figures come out of the same single aggregation.
    """
    cols = _summary_columns(as_of)
    entries = F.array(
        *[
            F.struct(
                F.lit(tier).alias("key"),
                F.struct(
                    F.col(f"tier_total{i}").alias("total"),
                    F.col(f"tier_correct{i}").alias("correct"),
                    percent(F.col(f"tier_correct{i}"), F.col(f"tier_total{i}")).alias("accuracy_pct"),
                ).alias("value"),
            )
            for i, tier in enumerate(TIERS)
        ]
    )
    by_tier = F.map_from_entries(F.filter(entries, lambda e: e["value"]["total"] > 0))
    order = ["total", "verified", "correct", "wrong", "accuracy_pct", "pending"]
    return ledger.agg(*_accuracy_aggs()).select(
        *[cols[c].alias(c) for c in order], by_tier.alias("by_tier"), cols["report_date"].alias("report_date")
    )


def cumulative_accuracy(ledger: DataFrame) -> DataFrame:
    """Running accuracy over verified entries with an outcome date, by date then ledger order."""
    done = ledger.filter(~is_pending(F.col("outcome")) & F.col("outcome_date").isNotNull()).select(
        "seq", "outcome_date", (F.col("outcome") == "correct").cast("bigint").alias("is_correct")
    )
    empty = done.select(
        F.lit(0).cast("bigint").alias("pos"), "seq", "outcome_date",
        F.lit(0).cast("bigint").alias("running_correct"), F.lit(0).cast("bigint").alias("running_total"),
        F.lit(0.0).alias("running_pct"),
    ).limit(0)
    if done.count() < 2:
        return empty
    order = [F.col("outcome_date").asc(), F.col("seq").asc()]
    running = with_running_sums(done, order, ["is_correct"])
    return running.select(
        "pos",
        "seq",
        "outcome_date",
        F.col("running_is_correct").cast("bigint").alias("running_correct"),
        F.col("pos").alias("running_total"),
        (F.col("running_is_correct").cast("double") / F.col("pos").cast("double") * F.lit(100.0)).alias(
            "running_pct"
        ),
    )


def earliest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Per ledger entry, the earliest counting answer by time then answer id.

    Answers count when, stripped and lower-cased, they are exactly ``correct`` or ``wrong``.
    """
    answer = F.lower(strip_ws(F.col("answer")))
    counting = verdicts.withColumn("verdict", answer).filter(F.col("verdict").isin(*VALID_OUTCOMES))
    return counting.groupBy("seq").agg(
        F.min(F.struct("answered_at", "answer_id", "verdict")).alias("v")
    ).select("seq", F.col("v.verdict").alias("verdict"), F.to_date(F.col("v.answered_at")).alias("verdict_date"))


def apply_verdicts(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Next ledger version: pending entries with a verdict take it; all others are unchanged.

    ``verdicts`` has one row per entry: ``seq``, ``verdict``, ``verdict_date``.
    """
    joined = ledger.join(verdicts.select("seq", "verdict", "verdict_date"), "seq", "left")
    take = is_pending(F.col("outcome")) & F.col("verdict").isNotNull()
    return joined.withColumns(
        {
            "outcome": F.when(take, F.col("verdict")).otherwise(F.col("outcome")),
            "outcome_date": F.when(take, F.col("verdict_date")).otherwise(F.col("outcome_date")),
        }
    ).select(*LEDGER_COLUMNS)


def record_outcomes(ledger: DataFrame, answers: DataFrame) -> DataFrame:
    """Apply typed answers: the earliest counting answer of each pending entry wins."""
    return apply_verdicts(ledger, earliest_verdicts(answers))


def bulk_mark_outcomes(ledger: DataFrame, outcome: str, as_of: dt.date, pattern: str | None = None) -> DataFrame:
    """Mark pending entries (optionally only names containing ``pattern``) as ``outcome`` on ``as_of``."""
    if outcome not in VALID_OUTCOMES:
        raise ValueError(f"outcome must be one of {VALID_OUTCOMES}, not {outcome!r}")
    take = is_pending(F.col("outcome")) & contains_ci(F.col("player_name"), pattern)
    return ledger.withColumns(
        {
            "outcome_date": F.when(take, F.lit(as_of)).otherwise(F.col("outcome_date")),
            "outcome": F.when(take, F.lit(outcome)).otherwise(F.col("outcome")),
        }
    ).select(*LEDGER_COLUMNS)


def append_ledger(ledger: DataFrame, predictions: DataFrame, as_of: dt.date) -> DataFrame:
    """Next ledger version: old entries plus one new entry per player without a pending entry.

    New entries take ``seq`` values above every old one, in player-name order.
    """
    pending_names = ledger.filter(is_pending(F.col("outcome"))).select("player_name").distinct()
    new = predictions.join(pending_names, "player_name", "left_anti").select(
        "player_name", "club", "risk_score", "ml_predicted_tier", "predicted_injury_window", "recommendation"
    )
    top = ledger.agg(F.max("seq").alias("m")).first()
    base = int(top["m"]) if top and top["m"] is not None else 0
    numbered = with_position(new, [F.col("player_name").asc()], "rank")
    entries = numbered.select(
        (F.lit(base) + F.col("rank")).alias("seq"),
        "player_name", "club", "risk_score", "ml_predicted_tier", "predicted_injury_window", "recommendation",
        F.lit(as_of).alias("prediction_date"),
        F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("date").alias("outcome_date"),
    )
    return ledger.select(*LEDGER_COLUMNS).unionByName(entries)


def window_bounds(label: Column) -> tuple[Column, Column]:
    lo = hi = None
    for name, (a, b) in WINDOW_DAYS.items():
        lo = F.when(label == name, F.lit(a)) if lo is None else lo.when(label == name, F.lit(a))
        hi = F.when(label == name, F.lit(b)) if hi is None else hi.when(label == name, F.lit(b))
    return lo, hi


def resolve_outcomes(ledger: DataFrame, clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Decide pending entries whose window has passed by whether an injury started inside it.

    The range join is bucketed: spell start days are grouped into 30-day buckets per player and
    each entry visits only the few buckets its window overlaps, so no player's entries are ever
    paired with all of that player's spells.
    """
    lo, hi = window_bounds(F.col("predicted_injury_window"))
    epoch = F.lit(dt.date(1970, 1, 1))
    due = (
        ledger.filter(is_pending(F.col("outcome")))
        .withColumn("lo", lo)
        .withColumn("hi", hi)
        .filter(F.col("lo").isNotNull())
        .withColumn("window_end", F.date_add(F.col("prediction_date"), F.col("hi")))
        .filter(F.col("window_end") < F.lit(as_of))
        .withColumn("start_day", F.datediff(F.date_add(F.col("prediction_date"), F.col("lo")), epoch))
        .withColumn("end_day", F.datediff(F.col("window_end"), epoch))
        .select("seq", "player_name", "window_end", "start_day", "end_day")
    )
    bucket = F.lit(SPELL_BUCKET_DAYS)
    probes = due.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor((F.col("start_day") + 1) / bucket), F.floor(F.col("end_day") / bucket))),
    )
    spell_days = (
        clean.select("player_name", F.datediff(F.col("date_from_p"), epoch).alias("day"))
        .distinct()
        .withColumn("bucket", F.floor(F.col("day") / bucket))
    )
    hits = (
        probes.join(spell_days, ["player_name", "bucket"])
        .filter((F.col("day") > F.col("start_day")) & (F.col("day") <= F.col("end_day")))
        .select("seq")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return due.join(hits, "seq", "left").select(
        "seq",
        "player_name",
        "window_end",
        F.when(F.col("hit"), F.lit("correct")).otherwise(F.lit("wrong")).alias("outcome"),
        F.lit(as_of).alias("outcome_date"),
    )


def resolved_as_verdicts(resolved: DataFrame) -> DataFrame:
    """Outcomes of ``resolve_outcomes`` in the shape ``apply_verdicts`` takes."""
    return resolved.select("seq", F.col("outcome").alias("verdict"), F.col("outcome_date").alias("verdict_date"))
