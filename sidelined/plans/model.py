"""Model jobs: inputs, augmented set, training, validation, importances, scoring and stages.

Models are saved under the run folder (or a given model folder) with their input names and
training day.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sidelined.operators import explain
from sidelined.operators import ledger as ledger_ops
from sidelined.operators import model as ml
from sidelined.operators import scoring
from sidelined.plans.common import report, run_folder, write_parquet
from sidelined.plans.features import features_frame, features_sql
from sidelined.settings import DEFAULT_SETTINGS, FEATURE_NAMES, Settings
from sidelined.sources import ledger_store
from sidelined.sources.ledger_store import current_ledger


def feature_vectors(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return ml.feature_vectors(features_frame(spark, tables_dir, settings))


def augment_training_set(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return ml.augment_training_set(features_frame(spark, tables_dir, settings), settings.model)


def _training(spark: SparkSession, tables_dir: str, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Materialised features and augmented training rows, shared by training and scoring."""
    features = features_frame(spark, tables_dir, settings).checkpoint(eager=True)
    train = ml.augment_training_set(features, settings.model).checkpoint(eager=True)
    return features, train


def _train_and_score(
    spark: SparkSession, tables_dir: str, settings: Settings, out_dir: str | None, job: str
) -> DataFrame:
    run_dir = run_folder(spark, job, out_dir)
    features, train = _training(spark, tables_dir, settings)
    model = ml.fit_tier_model(train, settings.model, trained_on=settings.as_of)
    ml.save_model(spark, model, f"{run_dir}/model")
    return write_parquet(ml.score_players(model, features), f"{run_dir}/scores")


def train_boosted_trees(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Fit the boosted trees on the augmented set, save it, and score every player."""
    s = replace(settings, model=replace(settings.model, algorithm="gradient_boosting"))
    return _train_and_score(spark, tables_dir, s, out_dir, "train_boosted_trees")


def train_random_forest(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Fit the random forest on the augmented set, save it, and score every player."""
    s = replace(settings, model=replace(settings.model, algorithm="random_forest"))
    return _train_and_score(spark, tables_dir, s, out_dir, "train_random_forest")


def explain_risk_predictions(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """How much each input raised or lowered the forest's chance of each player being at high risk.

    The run folder gets the forest's ``trees`` as a table.
    """
    run_dir = run_folder(spark, "explain_risk_predictions", out_dir)
    forest = replace(settings, model=replace(settings.model, algorithm="random_forest"))
    features, train = _training(spark, tables_dir, forest)
    model = ml.fit_tier_model(train, forest.model, trained_on=settings.as_of)
    trees = write_parquet(explain.tree_table(spark, model, f"{run_dir}/forest"), f"{run_dir}/trees")
    return write_parquet(explain.explain_players(features, trees), f"{run_dir}/contributions")


def cross_validate(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    _, train = _training(spark, tables_dir, settings)
    return ml.cross_validate(train, settings.model)


def training_accuracy(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    _, train = _training(spark, tables_dir, settings)
    model = ml.fit_tier_model(train, settings.model, trained_on=settings.as_of)
    return ml.training_accuracy(model, train)


def feature_importance(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    _, train = _training(spark, tables_dir, settings)
    model = ml.fit_tier_model(train, settings.model, trained_on=settings.as_of)
    return ml.feature_importance(spark, model)


def load_or_train_model(
    spark: SparkSession,
    features: DataFrame,
    model_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    force_retrain: bool = False,
) -> tuple[ml.TierModel, str]:
    """The saved model unless there is none or retraining is forced; returns it and its source."""
    meta = ml.read_metadata(spark, model_dir)
    if meta is not None and not force_retrain:
        return ml.load_model(spark, model_dir), "loaded"
    train = ml.augment_training_set(features, settings.model).checkpoint(eager=True)
    model = ml.fit_tier_model(train, settings.model, trained_on=settings.as_of)
    ml.save_model(spark, model, model_dir)
    return model, "trained"


def load_or_train(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    force_retrain: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """One row describing the model used: loaded or trained, training day and input names."""
    model_dir = model_dir or f"{run_folder(spark, 'load_or_train', None)}/model"
    features = features_frame(spark, tables_dir, settings).checkpoint(eager=True)
    model, source = load_or_train_model(spark, features, model_dir, settings, force_retrain)
    return spark.createDataFrame(
        [(source, model.trained_on, list(FEATURE_NAMES))],
        "model_source string, trained_on date, feature_names array<string>",
    )


def predict_risk(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Score every player with a freshly trained tier model and attach the rule labels."""
    run_dir = run_folder(spark, "predict_risk", out_dir)
    features, train = _training(spark, tables_dir, settings)
    model = ml.fit_tier_model(train, settings.model, trained_on=settings.as_of)
    labelled = scoring.with_labels(features, settings)
    preds = ml.prediction_rows(model, features, labelled, settings.as_of)
    return write_parquet(preds, f"{run_dir}/predictions")


def train_and_predict(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    validate: bool = True,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Model stage: train, validate, save, score, write predictions and extend the ledger."""
    run_dir = run_folder(spark, "train_and_predict", out_dir)
    return model_stage(spark, features_frame(spark, tables_dir, settings), current_ledger(spark, tables_dir, ledger_dir),
                       run_dir, settings, validate=validate, ledger_dir=ledger_dir)


def model_stage(
    spark: SparkSession,
    features: DataFrame,
    ledger: DataFrame,
    run_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    validate: bool = True,
    model_dir: str | None = None,
    force_retrain: bool = True,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Train (or load) the tier model, write predictions and append them to the ledger."""
    preds = prediction_stage(spark, features, run_dir, settings, validate, model_dir, force_retrain)
    ledger_stage(spark, ledger, preds, run_dir, settings, ledger_dir)
    return preds


def ledger_stage(
    spark: SparkSession, ledger: DataFrame, predictions: DataFrame, run_dir: str, settings: Settings,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Append predictions to the ledger and store it as the next version."""
    extended = ledger_ops.append_ledger(ledger, predictions, settings.as_of)
    version, stored = ledger_store.write_version(extended, ledger_dir or f"{run_dir}/ledger")
    report(spark, run_dir, "ledger", {"version": version, "entries": stored.count()})
    return stored


def prediction_stage(
    spark: SparkSession,
    features: DataFrame,
    run_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    validate: bool = True,
    model_dir: str | None = None,
    force_retrain: bool = True,
) -> DataFrame:
    """Train (or load) the tier model and write a prediction for every player."""
    features = features.checkpoint(eager=True)
    model_dir = model_dir or f"{run_dir}/model"
    if force_retrain or ml.read_metadata(spark, model_dir) is None:
        train = ml.augment_training_set(features, settings.model).checkpoint(eager=True)
        if validate:
            model, folds = ml.fit_and_validate(train, settings.model, trained_on=settings.as_of)
        else:
            model, folds = ml.fit_tier_model(train, settings.model, trained_on=settings.as_of), None
        ml.save_model(spark, model, model_dir)
        if folds is not None:
            cv = folds.collect()
            acc = ml.training_accuracy(model, train).first()
            report(spark, run_dir, "validation", {
                "folds": [r.asDict() for r in cv],
                "training_accuracy": acc["accuracy"],
                "training_rows": acc["training_rows"],
            })
        top = ml.feature_importance(spark, model).collect()
        report(spark, run_dir, "feature_importance", {"top": [r.asDict() for r in top]})
    else:
        model = ml.load_model(spark, model_dir)
    labelled = scoring.with_labels(features, settings)
    return write_parquet(ml.prediction_rows(model, features, labelled, settings.as_of), f"{run_dir}/predictions")


def predict_with_saved_model(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Score with the saved model (training one only when none exists), write predictions and
    extend the ledger; reports are not refreshed."""
    run_dir = run_folder(spark, "predict_with_saved_model", out_dir)
    model_dir = model_dir or f"{run_dir}/model"
    preds = model_stage(
        spark, features_frame(spark, tables_dir, settings), current_ledger(spark, tables_dir, ledger_dir), run_dir,
        settings, validate=False, model_dir=model_dir, force_retrain=False,
        ledger_dir=ledger_dir,
    )
    return preds.select(
        "player_name", "risk_score", "risk_tier", "ml_predicted_tier", "prob_critical", "prob_high",
        "prob_moderate", "prob_low", "predicted_injury_window", "recommendation", "prediction_date",
    )



# Reference SQL (DuckDB): the sixteen inputs of every player for the default reporting day.
FEATURE_VECTORS_SQL = features_sql(
    "SELECT player_name, [age::DOUBLE, load_pct::DOUBLE, injuries_last12m::DOUBLE, total_injuries::DOUBLE, "
    "severe_injuries::DOUBLE, moderate_injuries::DOUBLE, total_days_lost::DOUBLE, avg_days_per_injury, "
    "inj_per_season, CASE WHEN has_recurring THEN 1.0 ELSE 0.0 END, "
    "least(greatest(days_since_last_inj, 0), 365)::DOUBLE, CASE WHEN is_currently_injured THEN 1.0 ELSE 0.0 END, "
    "matches_last30::DOUBLE, minutes_last30::DOUBLE, injuries_curr_season::DOUBLE, "
    "CASE position WHEN 'FW' THEN 3.0 WHEN 'MF' THEN 2.0 WHEN 'DF' THEN 1.0 WHEN 'GK' THEN 0.0 ELSE 1.0 END"
    "] AS features FROM tiered"
)
