"""What followed a prediction: injuries that started within some days after each reporting day.

``snapshots`` are feature rows per ``snapshot_date`` and player that know only the spells started by that day. Spells meet
reporting days by the few days they can fall behind, so there is no range join, and a player's many spells shrink to
one row per reporting day before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import fields, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidelined.operators.features import risk_score, risk_score_raw
from sidelined.operators.scoring import injured, injury_window
from sidelined.settings import DEFAULT_SETTINGS, WINDOW_DAYS, RiskWeights, Settings

KEYS = ["snapshot_date", "player_name"]


def injuries_after(typed: DataFrame, days: list[dt.date], spans: dict[str, tuple[int, int]]) -> DataFrame:
    """Per reporting day and player with a spell soon after it: one flag per span of days (exclusive start)."""
    furthest = max(end for _, end in spans.values())
    gap = F.datediff(F.col("date_from_p"), F.col("snapshot_date"))
    behind = F.filter(
        F.array(*[F.lit(d) for d in days]).cast("array<date>"),
        lambda d: (d < F.col("date_from_p")) & (F.date_add(d, furthest) >= F.col("date_from_p")),
    )
    return (
        typed.select("player_name", "date_from_p", F.explode(behind).alias("snapshot_date"))
        .groupBy(*KEYS)
        .agg(*[F.bool_or((gap > start) & (gap <= end)).alias(name) for name, (start, end) in spans.items()])
    )


def fit_players(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(~injured(F.col("current_injury")))


def fit_cases(snapshots: DataFrame, typed: DataFrame, days: list[dt.date], within: int) -> DataFrame:
    """Fit players of each reporting day, with ``injured``: whether a spell started at most ``within`` days later."""
    after = injuries_after(typed, days, {"injured": (0, within)})
    return fit_players(snapshots).join(after, KEYS, "left").withColumn("injured", F.coalesce("injured", F.lit(False)))


def window_hits(
    snapshots: DataFrame, typed: DataFrame, days: list[dt.date], known_until: dt.date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per predicted injury window: how often it came true, and how often any fit player was injured in it.

    A window counts only on days after which it had ended before ``known_until``.
    """
    flags = {label: f"hit_{i}" for i, label in enumerate(WINDOW_DAYS)}
    after = injuries_after(typed, days, {flags[label]: span for label, span in WINDOW_DAYS.items()})
    cases = fit_players(snapshots).join(after, KEYS, "left").withColumn(
        "label", injury_window(F.col("risk_score"), F.lit(False), settings)
    )
    figures = []
    for label, (_, end) in WINDOW_DAYS.items():
        ended = F.date_add("snapshot_date", end) < F.lit(known_until)
        hit, predicted = F.coalesce(F.col(flags[label]), F.lit(False)), F.col("label") == label
        figures.append(
            F.struct(
                F.lit(label).alias("predicted_injury_window"),
                F.count_if(ended & predicted).alias("predictions"),
                F.count_if(ended & predicted & hit).alias("came_true"),
                F.count_if(ended).alias("base"),
                F.count_if(ended & hit).alias("base_hits"),
            )
        )
    return cases.agg(F.array(*figures).alias("windows")).select(F.inline("windows")).select(
        "predicted_injury_window", "predictions", "came_true",
        F.try_divide(F.lit(100.0) * F.col("came_true"), F.col("predictions")).alias("hit_pct"),
        F.try_divide(F.lit(100.0) * F.col("base_hits"), F.col("base")).alias("base_pct"),
    )


def separation(scored: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Per group: cases, injured ones, and the share of (injured, other) pairs in which the injured case scores higher.

    Equal scores count half. ``scored`` has ``key``, ``score`` and ``injured``; ``groups`` lists every ``key`` to report.
    The pairs are counted from one row per group and distinct score, so scores must be whole numbers of a small range.
    """
    counts = scored.groupBy(key, "score").agg(
        F.count_if("injured").alias("hits"), F.count_if(~F.col("injured")).alias("others")
    )
    below = F.sum("others").over(Window.partitionBy(key).orderBy("score")) - F.col("others")
    won = counts.withColumn("won", F.col("hits") * (below + F.col("others") / F.lit(2.0)))
    totals = won.groupBy(key).agg(F.sum("hits").alias("hits"), F.sum("others").alias("others"), F.sum("won").alias("won"))
    hits, others = (F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("hits", "others"))
    return groups.join(totals, key, "left").select(
        key,
        (hits + others).alias("cases"),
        hits.alias("injured"),
        F.try_divide(F.col("won"), F.col("hits").cast("double") * F.col("others")).alias("auc"),
    )


def weight_comparison(cases: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How well the risk score singles out players injured soon after, with each factor's weight removed in turn."""
    variants = {"none": settings} | {
        f.name: replace(settings, weights=replace(settings.weights, **{f.name: 0.0})) for f in fields(RiskWeights)
    }
    scores = F.array(
        *[F.struct(F.lit(n).alias("dropped_factor"), risk_score(risk_score_raw(s)).alias("score")) for n, s in variants.items()]
    )
    scored = cases.select("injured", F.inline(scores))
    names = cases.sparkSession.createDataFrame([(n,) for n in variants], "dropped_factor string")
    return separation(scored, names, "dropped_factor")


def tier_changes(snapshots: DataFrame, days: list[dt.date]) -> DataFrame:
    """Players whose tier differs from the run before, with scores and the spells that started in between."""
    before = F.lag(F.struct("snapshot_date", "risk_tier", "risk_score", "total_injuries")).over(
        Window.partitionBy("player_name").orderBy("snapshot_date")
    )
    run_before = F.array_max(
        F.filter(F.array(*[F.lit(d) for d in days]).cast("array<date>"), lambda d: d < F.col("snapshot_date"))
    )
    changed = (F.col("old.snapshot_date") == run_before) & (F.col("old.risk_tier") != F.col("risk_tier"))
    return snapshots.withColumn("old", before).filter(changed).select(
        F.col("snapshot_date").alias("run_date"),
        "player_name",
        F.col("old.risk_tier").alias("old_tier"),
        F.col("risk_tier").alias("new_tier"),
        F.col("old.risk_score").alias("old_score"),
        F.col("risk_score").alias("new_score"),
        (F.col("total_injuries") - F.col("old.total_injuries")).alias("new_spells"),
    )


def survival_curves(snapshots: DataFrame, typed: DataFrame, days: list[dt.date], known_until: dt.date) -> DataFrame:
    """Kaplan-Meier estimate per risk tier of how long fit players stay free of injury.

    A case is a fit player on a reporting day, followed until their next spell or until ``known_until``. One row per tier and day
    on which a case was injured.
    """
    ahead = F.filter(F.array(*[F.lit(d) for d in days]).cast("array<date>"), lambda d: d < F.col("date_from_p"))
    known = typed.filter(F.col("date_from_p") <= F.lit(known_until))
    following = (
        known.select("player_name", "date_from_p", F.explode(ahead).alias("snapshot_date"))
        .groupBy(*KEYS)
        .agg(F.min("date_from_p").alias("next_start"))
    )
    end = F.coalesce("next_start", F.lit(known_until))
    ended = (
        fit_players(snapshots)
        .join(following, KEYS, "left")
        .groupBy("risk_tier", F.datediff(end, "snapshot_date").cast("bigint").alias("day"))
        .agg(F.count(F.lit(1)).alias("cases"), F.count("next_start").alias("injured"))
    )
    # From here on there is one row per tier and number of days.
    by_day = Window.partitionBy("risk_tier").orderBy("day")
    at_risk = F.sum("cases").over(Window.partitionBy("risk_tier").orderBy(F.desc("day")))
    kept = ended.withColumn("at_risk", at_risk).filter(F.col("injured") > 0)
    stay_free = F.lit(1.0) - F.col("injured") / F.col("at_risk")
    return kept.select("risk_tier", "day", "at_risk", "injured", F.product(stay_free).over(by_day).alias("free_share"))


def pooled_shares(hits: list[int], cases: list[int]) -> list[float]:
    """The never falling shares closest to ``hits / cases``, by pooling neighbours that are out of order."""
    pools: list[list[int]] = []  # hits, cases, number of entries
    for pool in zip(hits, cases, [1] * len(hits)):
        pools.append(list(pool))
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [h / n for h, n, size in pools for _ in range(size)]


def calibration(cases: DataFrame) -> DataFrame:
    """Chance of injury for each risk score among ``cases`` (risk_score, injured); it never falls as the score rises."""
    counts = cases.groupBy("risk_score").agg(F.count(F.lit(1)).alias("cases"), F.count_if("injured").alias("injured"))
    rows = sorted(tuple(r) for r in counts.collect())  # at most one row per whole score from 0 to 99
    chances = pooled_shares([r[2] for r in rows], [r[1] for r in rows])
    return cases.sparkSession.createDataFrame(
        [(*r, c) for r, c in zip(rows, chances)], "risk_score bigint, cases bigint, injured bigint, chance double"
    )


def with_chances(scored: DataFrame, table: DataFrame) -> DataFrame:
    """Add the calibrated ``chance``; a score that was never seen has that of the next lower one, or of the lowest."""
    known = sorted((r["risk_score"], r["chance"]) for r in table.collect())
    chance = F.lit(known[0][1] if known else None).cast("double")
    for score, value in known:
        chance = F.when(F.col("risk_score") >= score, F.lit(value)).otherwise(chance)
    return scored.withColumn("chance", chance)


def factor_shares(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """How much of each factor's weight a player's score gets, from 0 to 1."""
    names = [f.name for f in fields(RiskWeights)]
    alone = {n: RiskWeights(**{m: float(m == n) for m in names}) for n in names}
    return {n: risk_score_raw(replace(settings, weights=w)) for n, w in alone.items()}


def fitted_weights(cases: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> RiskWeights:
    """Weights that single out the injured ``cases`` best: those of a logistic model without negative ones, scaled to the old total.

    Without injured and other cases, or if no factor helps, the weights stay as they are.
    """
    shares = factor_shares(settings)
    rows = cases.select(F.col("injured").cast("double").alias("label"), array_to_vector(F.array(*shares.values())).alias("shares"))
    if rows.select("label").distinct().count() < 2:
        return settings.weights
    bounds = Matrices.dense(1, len(shares), [0.0] * len(shares))
    model = LogisticRegression(featuresCol="shares", lowerBoundsOnCoefficients=bounds, maxIter=200).fit(rows)
    found = [max(float(c), 0.0) for c in model.coefficients]
    if not sum(found):
        return settings.weights
    total = sum(getattr(settings.weights, n) for n in shares)
    return RiskWeights(**{n: total * c / sum(found) for n, c in zip(shares, found)})


def compare_weights(cases: DataFrame, variants: dict[str, RiskWeights], settings: Settings = DEFAULT_SETTINGS) -> dict[str, float | None]:
    """For each set of weights, the share of (injured, other) pairs in which the injured case scores higher."""
    scores = F.array(*[
        F.struct(F.lit(n).alias("weights"), risk_score(risk_score_raw(replace(settings, weights=w))).alias("score"))
        for n, w in variants.items()
    ])
    names = cases.sparkSession.createDataFrame([(n,) for n in variants], "weights string")
    return {r["weights"]: r["auc"] for r in separation(cases.select("injured", F.inline(scores)), names, "weights").collect()}
