"""Labels and rankings derived from the feature table: injured or fit, window, action, reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidelined.functions.text import strip_ws
from sidelined.operators.ordering import top_n, with_position
from sidelined.settings import DEFAULT_SETTINGS, NOT_INJURED_TEXTS, Settings

DASH = "—"

# Action texts for fit players by rule score; these cut-offs do not follow the tier settings.
RECOMMENDATION_BANDS = (
    (80, "Rest 2+ matches immediately"),
    (70, f"Rotate {DASH} limit to 60% load"),
    (60, "Monitor; avoid extra time"),
    (40, "Standard monitoring"),
)
RECOMMENDATION_OTHERWISE = "No action required"
RETURN_UNKNOWN = f"Injured {DASH} return date unknown"
RETURN_OVERDUE = f"Overdue return {DASH} assess fitness"

# Fixed score bands of the distribution summary.
DISTRIBUTION_BANDS = (("critical", 80, None), ("high", 60, 80), ("moderate", 40, 60), ("low", None, 40))


def injured(current_injury: Column) -> Column:
    """True when the current-injury text names an injury (null and null-like words do not)."""
    return current_injury.isNotNull() & ~strip_ws(current_injury).isin(*NOT_INJURED_TEXTS)


def injury_window(score: Column, is_injured: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    w = settings.windows
    expr = F.when(is_injured, F.lit(w.injured))
    for min_score, label in w.bands:
        expr = expr.when(score >= min_score, F.lit(label))
    return expr.otherwise(F.lit(w.otherwise))


def recommendation(score: Column, is_injured: Column, days_until_return: Column) -> Column:
    expr = (
        F.when(is_injured & (days_until_return.isNull() | (days_until_return == 0)), F.lit(RETURN_UNKNOWN))
        .when(
            is_injured & (days_until_return > 0),
            F.format_string(f"Injured {DASH} return in %dd", days_until_return),
        )
        .when(is_injured & (days_until_return < 0), F.lit(RETURN_OVERDUE))
    )
    for min_score, text in RECOMMENDATION_BANDS:
        expr = expr.when(score >= min_score, F.lit(text))
    return expr.otherwise(F.lit(RECOMMENDATION_OTHERWISE))


def return_status(expected_return: Column, days_until_return: Column) -> Column:
    day = F.date_format(expected_return, "yyyy-MM-dd")
    return (
        F.when(expected_return.isNull(), F.lit("Unknown"))
        .when(days_until_return < 0, F.format_string("%s (overdue %dd)", day, -days_until_return))
        .when(days_until_return >= 0, F.format_string("%s (in %dd)", day, days_until_return))
        .otherwise(day)
    )


def with_labels(features: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``injured``, ``predicted_injury_window``, ``recommendation`` and ``return_info``."""
    inj = injured(F.col("current_injury"))
    return features.withColumn("injured", inj).withColumns(
        {
            "predicted_injury_window": injury_window(F.col("risk_score"), F.col("injured"), settings),
            "recommendation": recommendation(
                F.col("risk_score"), F.col("injured"), F.col("days_until_return")
            ),
            "return_info": return_status(F.col("expected_return"), F.col("days_until_return")),
        }
    )


def risk_order() -> list[Column]:
    """Highest score first; equal scores by name in code-point order."""
    return [F.col("risk_score").desc(), F.col("player_name").asc()]


def risk_ranking(features: DataFrame) -> DataFrame:
    narrow = features.select("player_name", "risk_score", "risk_tier")
    return with_position(narrow, risk_order()).select("pos", "player_name", "risk_score", "risk_tier")


def top_at_risk(labelled: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` fit players with the highest scores and what to do about each."""
    fit = labelled.filter(~F.col("injured"))
    cols = [
        "player_name", "club", "position", "age", "risk_score", "risk_tier", "predicted_injury_window",
        "recommendation", "injuries_last12m", "load_pct", "days_since_last_inj",
    ]
    if n <= 0:
        return _empty_top(fit, cols)
    return top_n(fit.select(*cols), risk_order(), n).select("pos", *cols)


def _empty_top(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(F.lit(0).cast("bigint").alias("pos"), *cols).limit(0)


def top_all_players(features: DataFrame, n: int = 10) -> DataFrame:
    cols = [
        "player_name", "club", "risk_score", "risk_tier", "is_currently_injured", "injuries_last12m",
        "load_pct",
    ]
    if n <= 0:
        return _empty_top(features, cols)
    return top_n(features.select(*cols), risk_order(), n).select("pos", *cols)


def risk_distribution(features: DataFrame) -> DataFrame:
    """Players, injured players and counts per fixed score band, in one pass."""
    score = F.col("risk_score")
    bands = []
    for name, lo, hi in DISTRIBUTION_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (score >= lo)
        if hi is not None:
            cond = cond & (score < hi)
        bands.append(F.count_if(cond).alias(name))
    return features.agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("is_currently_injured")).alias("injured"),
        *bands,
    )
