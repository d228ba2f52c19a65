"""Jobs that hold past predictions against what followed: window back-test, weight comparison, weekly tier changes.

All of them rebuild the weekly runs named in the ledger from only the spells that had started by then.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.operators import drift, hindsight, sequences
from sidelined.operators.features import features_of_daily_profiles, player_features_by_day
from sidelined.operators.model import feature_array
from sidelined.operators.profiles import first_profile, typed_profile_columns
from sidelined.plans.common import read_report, report, run_folder, write_parquet
from sidelined.plans.history import prediction_days, typed_spells
from sidelined.settings import DEFAULT_SETTINGS, FEATURE_NAMES, RiskWeights, Settings
from sidelined.sources import storage
from sidelined.sources.pages import extract_profiles
from sidelined.sources.tables import injury_rows, prediction_log, profile_rows, stored_pages

SOON_DAYS = 28
FORECAST_FROM = dt.date(2026, 1, 1)


def profiles_known_on(pages: DataFrame, profiles: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each player's typed profiles as they became known on ``days``: snapshot_date, player_name, page_id and the profile fields.

    A profile holds from its day until the player's next one. It is the latest readable profile page fetched by that day; before the
    first page it is the player's first profile row. A grouped maximum, which combines before the shuffle, finds the
    latest page, so it does not matter how often a player's page was fetched.
    """
    fields = list(typed_profile_columns())
    text = [F.col(f).cast("string").alias(f) for f in fields]
    all_days = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    readable = pages.filter((F.col("kind") == "profile") & (F.col("status") == 200) & F.col("html").isNotNull())
    fetched = readable.select("page_id", "fetched_at")
    from_pages = extract_profiles(readable).select("page_id", "player_name", *text).join(fetched, "page_id").withColumn(
        "snapshot_date", F.array_min(F.filter(all_days, lambda d: d >= F.to_date("fetched_at")))
    )
    from_rows = first_profile(profiles).select(
        F.lit(None).cast("bigint").alias("page_id"), "player_name", *text, F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(min(days)).alias("snapshot_date"),
    )
    latest = (
        from_pages.filter(F.col("snapshot_date").isNotNull())
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
        .unionByName(from_rows)
        .groupBy("snapshot_date", "player_name")
        .agg(F.max(F.struct("fetched_at", "page_id", *fields)).alias("p"))  # nulls, as in profile rows, come first
    )
    typed = [e.alias(n) for n, e in typed_profile_columns("p.").items()]
    return latest.select("snapshot_date", "player_name", F.col("p.page_id").alias("page_id"), *typed)


def _features_as_known(
    spark: SparkSession, tables_dir: str, days: list[dt.date], settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """The profiles as they became known on ``days``, and each day's features of these profiles, with their ``page_id``, and of the
    spells known then."""
    if not days:
        raise ValueError("the ledger has no prediction days")
    known = profiles_known_on(stored_pages(spark, tables_dir), profile_rows(spark, tables_dir), days)
    known = storage.write_scratch(known, "known-profiles")
    typed = typed_spells(injury_rows(spark, tables_dir))
    return known, features_of_daily_profiles(known, typed, days, settings, known_only=True)


def input_drift(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """How far each model input has moved from the season's first run to the reporting day.

    Every day's inputs are kept as a small summary in the run folder, so later days can be compared without the old rows.
    """
    run_dir = run_folder(spark, "input_drift", out_dir)
    first = prediction_days(prediction_log(spark, tables_dir))[:1]
    _, features = _features_as_known(spark, tables_dir, sorted({*first, settings.as_of}) if first else [], settings)
    summaries = write_parquet(drift.summarise_inputs(features), f"{run_dir}/input_summaries", ["snapshot_date"])
    return drift.compare_inputs(summaries, first[0], settings.as_of)


def profiles_as_known(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Every player's score on each prediction day, from the profile page and the spells known on that day.

    The rows are stored as ``profiles_as_known`` in the run's folder, partitioned by day.
    """
    run_dir = run_folder(spark, "profiles_as_known", out_dir)
    days = prediction_days(prediction_log(spark, tables_dir))
    _, scored = _features_as_known(spark, tables_dir, days, settings)
    rows = scored.select(
        "snapshot_date", "player_name", F.when(F.col("player_name").isNotNull(), F.col("page_id")).alias("page_id"), "club", "position", "age", "load_pct", "total_injuries",
        "is_currently_injured", "risk_score", "risk_tier",
    )
    stored = write_parquet(rows, f"{run_dir}/profiles_as_known", ["snapshot_date"])
    return stored.select(*rows.columns)


def known_snapshots(
    spark: SparkSession, tables_dir: str, days: list[dt.date], settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Features of each day as they were known on it, and the typed spells behind them.

    All days are read together later on, so they are stored as they come, not moved into one folder per day.
    """
    typed = typed_spells(injury_rows(spark, tables_dir))
    features = player_features_by_day(profile_rows(spark, tables_dir), typed, days, settings, known_only=True)
    return storage.write_scratch(features, "known-features"), typed


def backtest_injury_windows(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How often each predicted injury window came true, against how often any fit player was injured in it."""
    days = prediction_days(prediction_log(spark, tables_dir))
    snaps, typed = known_snapshots(spark, tables_dir, days, settings)
    return hindsight.window_hits(snaps, typed, days, settings.as_of, settings)


def compare_risk_weights(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How well the score singles out players injured within 28 days, with each factor's weight removed in turn."""
    seen_out = settings.as_of - dt.timedelta(days=SOON_DAYS)
    days = [d for d in prediction_days(prediction_log(spark, tables_dir)) if d < seen_out]
    snaps, typed = known_snapshots(spark, tables_dir, days, settings)
    return hindsight.weight_comparison(hindsight.fit_cases(snaps, typed, days, SOON_DAYS), settings)


def time_to_next_injury(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How long fit players of each risk tier stay free of injury, counting those not injured so far."""
    days = [d for d in prediction_days(prediction_log(spark, tables_dir)) if d < settings.as_of]
    snaps, typed = known_snapshots(spark, tables_dir, days, settings)
    return hindsight.survival_curves(snaps, typed, days, settings.as_of)


def calibrate_forecasts(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    forecast_from: dt.date = FORECAST_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """The chance of an injury within 28 days for each risk score, learned from runs whose 28 days had passed by ``forecast_from``.

    The run folder gets the squared error on later runs, for the chance and for the bare score, and ``upcoming``: every player's
    chance on the reporting day.
    """
    run_dir = run_folder(spark, "calibrate_forecasts", out_dir)
    soon = dt.timedelta(days=SOON_DAYS)
    days = [d for d in prediction_days(prediction_log(spark, tables_dir)) if d + soon < settings.as_of]
    snaps, typed = known_snapshots(spark, tables_dir, sorted({*days, settings.as_of}), settings)
    cases = write_parquet(
        hindsight.fit_cases(snaps, typed, days, SOON_DAYS).select("snapshot_date", "player_name", "risk_score", "injured"),
        f"{run_dir}/cases",
    )
    run_day = F.col("snapshot_date")
    learned = (F.date_add(run_day, SOON_DAYS) < F.lit(forecast_from)) & (run_day < F.lit(settings.as_of))
    table = write_parquet(hindsight.calibration(cases.filter(learned)), f"{run_dir}/chances")
    later = cases.filter((run_day >= F.lit(forecast_from)) & (run_day < F.lit(settings.as_of)))
    outcome = F.col("injured").cast("double")
    errors = hindsight.with_chances(later, table).agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg((F.col("chance") - outcome) ** 2).alias("error_of_chance"),
        F.avg((F.col("risk_score") / 100 - outcome) ** 2).alias("error_of_score"),
    )
    report(spark, run_dir, "quality", errors.first().asDict())
    today = snaps.filter(run_day == F.lit(settings.as_of)).select("player_name", "risk_score")
    write_parquet(hindsight.with_chances(today, table), f"{run_dir}/upcoming")
    return table


def tune_risk_weights(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    forecast_from: dt.date = FORECAST_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """Better weights for the risk score, learned from runs whose 28 days had passed by ``forecast_from`` and judged on later ones.

    The run folder gets the weights; ``read_weights`` brings them into the settings of a scoring run.
    """
    run_dir = run_folder(spark, "tune_risk_weights", out_dir)
    soon = dt.timedelta(days=SOON_DAYS)
    days = [d for d in prediction_days(prediction_log(spark, tables_dir)) if d + soon < settings.as_of]
    snaps, typed = known_snapshots(spark, tables_dir, days, settings)
    cases = storage.write_scratch(hindsight.fit_cases(snaps, typed, days, SOON_DAYS), "cases")
    run_day = F.col("snapshot_date")
    new = hindsight.fitted_weights(cases.filter(F.date_add(run_day, SOON_DAYS) < F.lit(forecast_from)), settings)
    report(spark, run_dir, "risk_weights", asdict(new))
    judged = cases.filter(run_day >= F.lit(forecast_from))
    auc = hindsight.compare_weights(judged, {"old": settings.weights, "new": new}, settings)
    rows = [(n, float(w), float(asdict(new)[n]), auc["old"], auc["new"]) for n, w in asdict(settings.weights).items()]
    return spark.createDataFrame(rows, "factor string, old_weight double, new_weight double, old_auc double, new_auc double")


def read_weights(spark: SparkSession, run_dir: str) -> RiskWeights:
    """The weights stored by ``tune_risk_weights``."""
    return RiskWeights(**read_report(spark, run_dir, "risk_weights"))


def injury_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which injuries tend to follow which within a year."""
    return sequences.injury_sequences(typed_spells(injury_rows(spark, tables_dir)))


def weekly_tier_changes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Players whose risk tier changed from one weekly run to the next."""
    days = prediction_days(prediction_log(spark, tables_dir))
    snaps, _ = known_snapshots(spark, tables_dir, days, settings)
    return hindsight.tier_changes(snaps, days)


def forecast_injuries(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    forecast_from: dt.date = FORECAST_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """Each fit player's chance of an injury within 28 days, from a model of injuries that really followed.

    The model learns from weekly runs whose 28 days had passed before ``forecast_from`` and is tried on later ones, whose
    rows are returned. The run folder gets the model, its inputs and training period, the quality
    figures, and ``upcoming``: the chances of every player fit on the reporting day.
    """
    run_dir = run_folder(spark, "forecast_injuries", out_dir)
    soon = dt.timedelta(days=SOON_DAYS)
    days = [d for d in prediction_days(prediction_log(spark, tables_dir)) if d + soon < settings.as_of]
    learned = [d for d in days if d + soon < forecast_from]
    if not learned:
        raise ValueError(f"no weekly run lies {SOON_DAYS} days before {forecast_from}")
    snaps, typed = known_snapshots(spark, tables_dir, sorted({*days, settings.as_of}), settings)
    cases = hindsight.fit_cases(snaps, typed, days, SOON_DAYS).select(
        "snapshot_date", "player_name", "injured", F.col("injured").cast("double").alias("label"),
        array_to_vector(F.transform(feature_array(), F.log1p)).alias("inputs"),
    )
    cases = write_parquet(cases, f"{run_dir}/cases")
    train = cases.filter(F.col("snapshot_date") <= F.lit(learned[-1]))
    model = LogisticRegression(featuresCol="inputs", regParam=0.001, maxIter=200).fit(train)
    model.write().overwrite().save(f"{run_dir}/model")
    report(spark, run_dir, "model", {
        "inputs": [f"log1p({name})" for name in FEATURE_NAMES], "first_day": learned[0], "last_day": learned[-1],
    })
    chances = model.transform(cases).withColumn("probability", vector_to_array("probability")[1])
    columns = ["snapshot_date", "player_name", "probability"]
    write_parquet(chances.filter(F.col("snapshot_date") == F.lit(settings.as_of)).select(*columns), f"{run_dir}/upcoming")
    tried = chances.filter(
        (F.col("snapshot_date") >= F.lit(forecast_from)) & (F.date_add("snapshot_date", SOON_DAYS) < F.lit(settings.as_of))
    )
    tried = write_parquet(tried.select(*columns, "injured"), f"{run_dir}/forecasts")
    means = tried.agg(F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
                      F.avg(F.col("injured").cast("double")).alias("injured_share")).first().asDict()
    if 0 < (means["injured_share"] or 0) < 1:
        ranked = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
        means["auc"] = ranked.evaluate(tried.withColumn("label", F.col("injured").cast("double")))
    report(spark, run_dir, "quality", means)
    return tried
