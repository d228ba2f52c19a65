"""Jobs over time: feature snapshots per prediction day, weekly ledger replay, outcome training.

Snapshots of all reporting days come out of one pass over the spells and are stored partitioned by day. The days come
from the ledger and are few (one per weekly run).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sidelined.operators import cleaning
from sidelined.operators import features as feat
from sidelined.operators import ledger as ledger_ops
from sidelined.operators import model as ml
from sidelined.operators import scoring
from sidelined.plans.common import run_folder, write_parquet
from sidelined.plans.model import ledger_stage, prediction_stage
from sidelined.schemas import PLAYER_FEATURE_COLUMNS, PLAYER_FEATURES
from sidelined.settings import DEFAULT_SETTINGS, WINDOW_DAYS, Settings
from sidelined.sources import ledger_store, storage
from sidelined.sources.tables import injury_rows, ledger_verdicts, prediction_log, profile_rows

SNAPSHOT_COLUMNS = (
    "snapshot_date", "player_name", "load_pct", "total_injuries", "injuries_last12m", "injuries_curr_season",
    "days_since_last_inj", "is_currently_injured", "days_until_return", "risk_score", "risk_tier",
)
TYPED_COLUMNS = (
    "seq", "player_name", "injury", "date_from_p", "date_until_p", "days_missed_n", "games_missed_n", "severity",
    "body_part",
)
MIN_OUTCOME_ROWS = 50


def prediction_days(ledger: DataFrame) -> list[dt.date]:
    """Distinct prediction days of the ledger, ascending (one per run, so a short list)."""
    return [r["prediction_date"] for r in ledger.select("prediction_date").distinct().orderBy("prediction_date").collect()]


def typed_spells(raw_injuries: DataFrame) -> DataFrame:
    """Spells with a readable start date, typed once and stored, since every reporting day uses them.

    They are stored player by player, so that spells that count alike become one row before they are sent on; a player with very many
    spells may still fill several files.
    """
    typed = cleaning.type_spells(raw_injuries).filter(F.col("date_from_p").isNotNull())
    return storage.write_scratch(typed.select(*TYPED_COLUMNS).hint("rebalance", "player_name"), "typed-spells")


def build_snapshots(
    spark: SparkSession,
    typed: DataFrame,
    raw_profiles: DataFrame,
    days: list[dt.date],
    out_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store ``player_features`` of each day in ``days`` under ``out_path/snapshot_date=<day>``."""
    if not days:
        return spark.createDataFrame([], StructType([StructField("snapshot_date", DateType())] + PLAYER_FEATURES.fields))
    snaps = feat.player_features_by_day(raw_profiles, typed, days, settings)
    return write_parquet(snaps, out_path, partition_by=["snapshot_date"])


def feature_snapshots(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Player features as they stood on every prediction day of the ledger."""
    run_dir = run_folder(spark, "feature_snapshots", out_dir)
    days = prediction_days(prediction_log(spark, tables_dir))
    snaps = build_snapshots(
        spark, typed_spells(injury_rows(spark, tables_dir)), profile_rows(spark, tables_dir), days,
        f"{run_dir}/feature_snapshots", settings,
    )
    return snaps.select(*SNAPSHOT_COLUMNS)


def weekly_ledger_replay(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ledger by replaying the weekly runs in order from an empty ledger.

    Each run resolves due predictions with the spells, then appends new predictions from that
    day's features, with the rule tier standing in for the model's tier. Every weekly ledger is
    kept as its own version, and each run reads the version the previous run wrote.
    """
    run_dir = run_folder(spark, "weekly_ledger_replay", out_dir)
    days = prediction_days(prediction_log(spark, tables_dir))
    raw = injury_rows(spark, tables_dir)
    snaps = build_snapshots(
        spark, typed_spells(raw), profile_rows(spark, tables_dir), days, f"{run_dir}/snapshots", settings
    )
    clean = write_parquet(cleaning.clean_injuries(raw, settings), f"{run_dir}/clean_spells")
    root = f"{run_dir}/ledger"
    ledger = ledger_store.empty_ledger(spark)
    longest = max(end - start for start, end in WINDOW_DAYS.values())
    for i, (before, day) in enumerate(zip(days[:1] + days, days), start=1):
        # What fell due by the run before is decided, so only spells inside windows that ended since then matter.
        started = F.col("date_from_p")
        recent = clean.filter((started > F.lit(before - dt.timedelta(longest))) & (started < F.lit(day)))
        resolved = ledger_ops.resolve_outcomes(ledger, recent, day)
        decided = ledger_ops.apply_verdicts(ledger, ledger_ops.resolved_as_verdicts(resolved))
        features = snaps.filter(F.col("snapshot_date") == F.lit(day)).select(*PLAYER_FEATURE_COLUMNS)
        labelled = scoring.with_labels(features, settings.at(day)).withColumn(
            "ml_predicted_tier", F.col("risk_tier")
        )
        _, ledger = ledger_store.write_version(ledger_ops.append_ledger(decided, labelled, day), root, i)
    return ledger


def accuracy_loop(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    runs: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Carry one ledger through weekly runs from the reporting day on; one row of accuracy figures per run.

    Each run records the answers given by its day, resolves due predictions and appends new ones. The first run trains and
    saves the tier model, later ones load it. Answers count only for entries of the stored ledger, since an
    entry appended here may take a number that a stray answer names.
    """
    run_dir = run_folder(spark, "accuracy_loop", out_dir)
    days = [settings.as_of + dt.timedelta(weeks=i) for i in range(runs)]
    typed, ledger = typed_spells(injury_rows(spark, tables_dir)), prediction_log(spark, tables_dir)
    answers = ledger_verdicts(spark, tables_dir).join(ledger.select("seq"), "seq", "left_semi")
    snaps = build_snapshots(spark, typed, profile_rows(spark, tables_dir), days, f"{run_dir}/snapshots", settings)

    def figures(entries: DataFrame, day: dt.date) -> dict:
        return ledger_ops.ledger_accuracy(entries, day).first().asDict()

    rows = []
    for day in days:
        given = answers.filter(F.to_date("answered_at") <= F.lit(day))
        recorded = ledger_ops.record_outcomes(ledger, given).checkpoint(eager=True)
        due = ledger_ops.resolved_as_verdicts(ledger_ops.resolve_outcomes(recorded, typed, day))
        resolved = ledger_ops.apply_verdicts(recorded, due).checkpoint(eager=True)
        steps = [figures(entries, day)["pending"] for entries in (ledger, recorded, resolved)]
        features = snaps.filter(F.col("snapshot_date") == F.lit(day)).select(*PLAYER_FEATURE_COLUMNS)
        week = f"{run_dir}/{day.isoformat()}"
        predictions = prediction_stage(
            spark, features, week, settings.at(day), validate=False, model_dir=f"{run_dir}/model", force_retrain=False
        )
        before = resolved.count()
        ledger = ledger_stage(spark, resolved, predictions, week, settings.at(day), f"{run_dir}/ledger")
        ledger_ops.accuracy_document(ledger, day).coalesce(1).write.mode("overwrite").option(
            "ignoreNullFields", "false"
        ).json(f"{week}/accuracy")
        now = figures(ledger, day)
        rows.append((
            day, steps[0] - steps[1], steps[1] - steps[2], now["total"] - before, now["total"], now["verified"],
            now["correct"], now["wrong"], now["pending"], now["accuracy_pct"],
        ))
    return spark.createDataFrame(
        rows,
        "run_date date, recorded bigint, resolved bigint, appended bigint, total bigint, verified bigint, "
        "correct bigint, wrong bigint, pending bigint, accuracy_pct double",
    )


def outcome_rows(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Verified entries joined to the features of their prediction day, labelled 1 if correct."""
    verified = ledger.filter(~ledger_ops.is_pending(F.col("outcome")))
    snap = snapshots.select(
        F.col("snapshot_date").alias("prediction_date"), "player_name", ml.feature_array().alias("features")
    )
    return verified.join(snap, ["player_name", "prediction_date"]).select(
        "seq", "player_name", "prediction_date", "features",
        (F.col("outcome") == "correct").cast("bigint").alias("label"),
    )


def outcome_training_set(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Training rows for an outcome model; empty when fewer than 50 verified entries match."""
    run_dir = run_folder(spark, "outcome_training_set", out_dir)
    ledger = prediction_log(spark, tables_dir)
    snaps = build_snapshots(
        spark, typed_spells(injury_rows(spark, tables_dir)), profile_rows(spark, tables_dir), prediction_days(ledger),
        f"{run_dir}/feature_snapshots", settings,
    )
    rows = write_parquet(outcome_rows(ledger, snaps), f"{run_dir}/outcome_rows")
    if rows.count() < MIN_OUTCOME_ROWS:
        return rows.limit(0)
    return rows


def train_outcome_model(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Train a forest on verified outcomes and report held-out accuracy against the majority class.

    Entries are split by a hash of ``seq`` (about one in five held out), so the split does not
    depend on partitioning.
    """
    run_dir = run_folder(spark, "train_outcome_model", out_dir)
    rows = outcome_training_set(spark, tables_dir, settings, out_dir=f"{run_dir}/data")
    data = rows.withColumn("fvec", array_to_vector("features")).withColumn(
        "held_out", (F.abs(F.xxhash64(F.lit(settings.model.seed), F.col("seq"))) % 5) == 0
    ).withColumn("label_d", F.col("label").cast("double"))
    train, test = data.filter(~F.col("held_out")), data.filter(F.col("held_out"))
    schema = "split string, rows bigint, accuracy double, majority_share double"
    if train.limit(1).count() == 0 or test.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    model = RandomForestClassifier(
        featuresCol="fvec", labelCol="label_d", numTrees=settings.model.n_estimators,
        maxDepth=settings.model.max_depth, seed=settings.model.seed, featureSubsetStrategy="sqrt",
    ).fit(train)
    model.write().overwrite().save(f"{run_dir}/outcome_model")
    out = []
    for name, part in (("train", train), ("held_out", test)):
        scored = model.transform(part)
        r = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("prediction") == F.col("label_d")).cast("double")).alias("acc"),
            F.avg(F.col("label_d")).alias("pos"),
        ).first()
        out.append((name, int(r["n"]), float(r["acc"]), float(max(r["pos"], 1 - r["pos"]))))
    return spark.createDataFrame(out, schema)
