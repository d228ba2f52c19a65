"""Tier classifiers on MLlib: inputs, augmented training set, training, folds, scoring, storage.

Labels are the rule tiers, so the classifiers learn to imitate the rule score; their accuracy
measures that imitation, not injury prediction.

Gradient boosting in MLlib is binary, so the multiclass booster is the library's own
(``sidelined.operators.boosting``); it grows the validation models together with the final one.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.functions.rounding import scale_round
from sidelined.operators import boosting
from sidelined.operators.ordering import with_position
from sidelined.settings import (
    FEATURE_NAMES,
    POSITION_CODES,
    POSITION_DEFAULT_CODE,
    TIERS,
    ModelSettings,
)
from sidelined.sources import storage

TIER_INDEX = {t: i for i, t in enumerate(TIERS)}
PROB_COLUMNS = tuple(f"prob_{t.lower()}" for t in TIERS)
DAYS_SINCE_CAP = 365
FOREST_PARTITION_ROWS = 262144


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _flag(c: str) -> Column:
    return F.when(F.col(c), F.lit(1.0)).otherwise(F.lit(0.0))


def position_code(position: Column) -> Column:
    expr = None
    for code, value in POSITION_CODES.items():
        cond = position == code
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    return F.coalesce(expr.otherwise(F.lit(float(POSITION_DEFAULT_CODE))), F.lit(float(POSITION_DEFAULT_CODE)))


def feature_array() -> Column:
    """The sixteen model inputs of a feature row, in ``FEATURE_NAMES`` order; nulls become 0."""
    days = F.least(F.greatest(_num("days_since_last_inj"), F.lit(0.0)), F.lit(float(DAYS_SINCE_CAP)))
    parts = {
        "has_recurring": _flag("has_recurring"),
        "days_since_last_inj": days,
        "is_currently_injured": _flag("is_currently_injured"),
        "position_enc": position_code(F.col("position")),
    }
    return F.array(*[parts.get(n, _num(n)) for n in FEATURE_NAMES])


def feature_vectors(features: DataFrame) -> DataFrame:
    return features.select("player_name", feature_array().alias("features"))


def _uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in (0, 1] from a 64-bit hash; the same inputs always give the same value."""
    h = F.xxhash64(F.lit(seed), *cols)
    bits = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") + F.lit(1.0)) / F.lit(float(1 << 53))


def augment_training_set(features: DataFrame, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Each player labelled with the rule tier, plus noisy copies of the inputs.

    Copy 0 is exact. Copies 1.. add independent N(0, noise_std^2) noise to every input (Box-Muller
    on hashes of seed, player, copy and input index), floored at 0, so the rows depend only on
    the seed and the data, never on partitioning.
    """
    base = features.select("player_name", F.col("risk_tier").alias("label"), feature_array().alias("features"))
    copies = base.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(settings.augment_copies))))
    copies = copies.withColumn("copy", F.col("copy").cast("bigint"))
    seed = settings.noise_seed
    std = float(settings.noise_std)

    def noisy(x: Column, i: Column) -> Column:
        u1 = _uniform(seed, F.col("player_name"), F.col("copy"), i, F.lit(1))
        u2 = _uniform(seed, F.col("player_name"), F.col("copy"), i, F.lit(2))
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
        return F.greatest(x + F.lit(std) * z, F.lit(0.0))

    values = F.when(F.col("copy") == 0, F.col("features")).otherwise(F.transform(F.col("features"), noisy))
    return copies.select("player_name", "copy", "label", values.alias("features"))


def _prepared(train: DataFrame) -> DataFrame:
    return train.select(
        "*",
        array_to_vector(F.col("features")).alias("fvec"),
        F.coalesce(
            *[F.when(F.col("label") == t, F.lit(float(i))) for t, i in TIER_INDEX.items()], F.lit(-1.0)
        ).alias("label_idx"),
    )


@dataclass
class TierModel:
    """A fitted tier classifier: boosted trees or a random forest."""

    algorithm: str
    trees: boosting.Ensemble | None = None
    forest: RandomForestClassificationModel | None = None
    trained_on: dt.date | None = None

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Add ``prob_<tier>`` (summing to 1) and ``ml_predicted_tier`` to rows with ``features``."""
        if self.forest is not None:
            data = rows.withColumn("fvec", array_to_vector(F.col("features")))
            out = self.forest.setFeaturesCol("fvec").transform(data)
            out = out.select(*rows.columns, vector_to_array(F.col("probability")).alias("_probs"))
        else:
            out = rows.withColumn("_probs", boosting.probability_column(self.trees, F.col("features")))
        probs = F.col("_probs")
        out = out.select(*rows.columns, *[
            F.when(F.size(probs) > i, probs.getItem(i)).otherwise(F.lit(0.0)).alias(f"_p{i}") for i in range(len(TIERS))
        ])
        best = F.greatest(*[F.col(f"_p{i}") for i in range(len(TIERS))])
        tier = None
        for i, t in enumerate(TIERS):
            cond = F.col(f"_p{i}") == best
            tier = F.when(cond, F.lit(t)) if tier is None else tier.when(cond, F.lit(t))
        return out.select(
            *rows.columns,
            tier.alias("ml_predicted_tier"),
            *[F.col(f"_p{i}").alias(PROB_COLUMNS[i]) for i in range(len(TIERS))],
        )

    def importances(self) -> list[float]:
        """Input importances summing to 1."""
        if self.forest is not None:
            return list(self.forest.featureImportances.toArray())
        return self.trees.importances(len(FEATURE_NAMES))


def _boosted(train: DataFrame, left_out: list[int], settings: ModelSettings) -> list[boosting.Ensemble]:
    """Boosted trees trained without each fold of ``left_out``; -1 leaves nothing out."""
    fold = F.col("fold") if "fold" in train.columns else F.lit(0)
    rows = _prepared(train).filter(F.col("label_idx") >= 0).select(
        "features", F.col("label_idx").cast("int").alias("label"), fold.cast("int").alias("fold"),
        F.xxhash64("player_name", "copy").alias("key"),
    )
    return boosting.grow(
        rows, len(TIERS), left_out, stages=settings.n_estimators, depth=settings.max_depth,
        rate=settings.learning_rate, min_rows=settings.min_samples_leaf, share=settings.subsample, seed=settings.seed,
        min_split=settings.min_samples_split,
    )


def _split_for_forest(rows: DataFrame) -> DataFrame:
    """``rows`` in more partitions if these would hold over ``FOREST_PARTITION_ROWS`` on average.

    A forest keeps a weight per tree with each row, and one task reads a whole partition of them for every level.
    """
    needed = -(-rows.count() // FOREST_PARTITION_ROWS)
    return rows.repartition(needed) if needed > rows.rdd.getNumPartitions() else rows


def fit_tier_model(
    train: DataFrame,
    settings: ModelSettings = ModelSettings(),
    trained_on: dt.date | None = None,
) -> TierModel:
    """Fit the configured classifier on an augmented training set."""
    if settings.algorithm != "random_forest":
        return TierModel("gradient_boosting", trees=_boosted(train, [-1], settings)[0], trained_on=trained_on)
    data = _split_for_forest(_prepared(train).filter(F.col("label_idx") >= 0).select("fvec", "label_idx")).persist()
    try:
        forest = RandomForestClassifier(
            featuresCol="fvec",
            labelCol="label_idx",
            numTrees=settings.n_estimators,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            featureSubsetStrategy="sqrt",
        ).fit(data)
        return TierModel("random_forest", forest=forest, trained_on=trained_on)
    finally:
        data.unpersist()


def assign_folds(train: DataFrame, folds: int, seed: int) -> DataFrame:
    """Stratified player folds: within each tier, players in a seeded shuffled order are dealt
    round-robin, so fold sizes per tier differ by at most one and a player's copies stay together.
    """
    players = train.select("player_name", "label").distinct().withColumn(
        "shuffle", F.xxhash64(F.lit(seed), F.col("player_name"))
    )
    ranked = with_position(players, [F.col("label"), F.col("shuffle"), F.col("player_name")], "gpos")
    firsts = ranked.groupBy("label").agg(F.min("gpos").alias("first"))
    fold = ((F.col("gpos") - F.col("first")) % F.lit(folds)).cast("bigint")
    assigned = ranked.join(F.broadcast(firsts), "label").select("player_name", fold.alias("fold"))
    return train.join(assigned, "player_name")


def cross_validate(train: DataFrame, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Accuracy per fold of a model trained on the other folds, with mean and population std."""
    with_folds = assign_folds(train, settings.cv_folds, settings.seed).checkpoint(eager=True)
    return _fold_accuracy(with_folds, _fold_models(with_folds, settings), settings.cv_folds)


def fit_and_validate(
    train: DataFrame, settings: ModelSettings = ModelSettings(), trained_on: dt.date | None = None
) -> tuple[TierModel, DataFrame]:
    """The model of all rows and its validation figures, as ``fit_tier_model`` and ``cross_validate`` give them."""
    with_folds = assign_folds(train, settings.cv_folds, settings.seed).checkpoint(eager=True)
    if settings.algorithm == "random_forest":
        final, held_out = fit_tier_model(train, settings, trained_on), _fold_models(with_folds, settings)
    else:
        grown = _boosted(with_folds, [-1, *range(settings.cv_folds)], settings)
        final, *held_out = [TierModel("gradient_boosting", trees=t, trained_on=trained_on) for t in grown]
    return final, _fold_accuracy(with_folds, held_out, settings.cv_folds)


def _fold_models(with_folds: DataFrame, settings: ModelSettings) -> list[TierModel]:
    """For each fold, the model of all other folds."""
    folds = range(settings.cv_folds)
    if settings.algorithm != "random_forest":
        return [TierModel("gradient_boosting", trees=t) for t in _boosted(with_folds, list(folds), settings)]
    with ThreadPoolExecutor(max_workers=settings.cv_folds) as pool:
        return list(pool.map(lambda k: fit_tier_model(with_folds.filter(F.col("fold") != k), settings), folds))


def _fold_accuracy(with_folds: DataFrame, models: list[TierModel], folds: int) -> DataFrame:
    spark = with_folds.sparkSession

    def run(k: int) -> tuple[int, int, int, float]:
        row = models[k].probabilities(with_folds.filter(F.col("fold") == k)).agg(
            F.count_distinct("player_name").alias("players"),
            F.count(F.lit(1)).alias("rows"),
            F.avg((F.col("ml_predicted_tier") == F.col("label")).cast("double")).alias("acc"),
        ).first()
        return k, int(row["players"]), int(row["rows"]), float(row["acc"] or 0.0)

    results = [run(k) for k in range(folds)]
    accs = [r[3] for r in results]
    mean = sum(accs) / len(accs)
    std = math.sqrt(sum((a - mean) ** 2 for a in accs) / len(accs))
    return spark.createDataFrame(
        [(k, p, n, a, mean, std) for k, p, n, a in results],
        "fold bigint, test_players bigint, test_rows bigint, accuracy double, mean_accuracy double, "
        "std_accuracy double",
    )


def training_accuracy(model: TierModel, train: DataFrame) -> DataFrame:
    scored = model.probabilities(train)
    return scored.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.avg((F.col("ml_predicted_tier") == F.col("label")).cast("double")).alias("accuracy"),
    )


def feature_importance(spark: SparkSession, model: TierModel, top: int = 10) -> DataFrame:
    ranked = sorted(zip(FEATURE_NAMES, model.importances()), key=lambda x: (-x[1], FEATURE_NAMES.index(x[0])))
    rows = [(i + 1, name, float(imp)) for i, (name, imp) in enumerate(ranked[:top])]
    return spark.createDataFrame(rows, "rank bigint, feature string, importance double")


def score_players(model: TierModel, features: DataFrame) -> DataFrame:
    """``player_name``, the predicted tier and the four probabilities for every feature row."""
    rows = features.select("player_name", feature_array().alias("features"))
    return model.probabilities(rows).drop("features")


# -- storage ------------------------------------------------------------------------------------


def save_model(spark: SparkSession, model: TierModel, path: str) -> None:
    """Save the classifier with its input names and training day, replacing any earlier model.

    Each save goes to a folder of its own and takes effect when the metadata names it, so a save that
    stops halfway leaves the earlier model in use.
    """
    path = path.rstrip("/")
    version = uuid.uuid4().hex
    if model.forest is not None:
        model.forest.write().save(f"{path}/{version}")
    else:
        boosting.save_trees(spark, model.trees, f"{path}/{version}")
    meta = {
        "algorithm": model.algorithm,
        "feature_names": list(FEATURE_NAMES),
        "trained_on": model.trained_on.isoformat() if model.trained_on else None,
        "version": version,
    }
    storage.write_marker(spark, f"{path}/metadata.json", json.dumps(meta))


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    text = storage.read_marker(spark, f"{path.rstrip('/')}/metadata.json")
    return json.loads(text) if text else None


def load_model(spark: SparkSession, path: str) -> TierModel:
    """Load a saved classifier; its stored input names must equal the current ones."""
    meta = read_metadata(spark, path)
    if meta is None:
        raise FileNotFoundError(f"no saved tier model at {path}")
    if list(meta.get("feature_names") or []) != list(FEATURE_NAMES):
        raise ValueError("saved tier model was trained on other inputs than the current feature list")
    trained_on = dt.date.fromisoformat(meta["trained_on"]) if meta.get("trained_on") else None
    saved = f"{path.rstrip('/')}/{meta['version']}"
    if meta["algorithm"] == "random_forest":
        forest = RandomForestClassificationModel.load(saved)
        return TierModel("random_forest", forest=forest, trained_on=trained_on)
    return TierModel("gradient_boosting", trees=boosting.load_trees(spark, saved), trained_on=trained_on)


def prediction_rows(model: TierModel, features: DataFrame, labelled: DataFrame, as_of: dt.date) -> DataFrame:
    """Prediction table: feature columns, model tier and rounded probabilities, rule window and
    action, prediction day and an open outcome."""
    scored = score_players(model, features)
    base = labelled.select(
        "player_name", "club", "position", "age", "risk_score", "risk_tier", "current_injury",
        "injury_date", "expected_return", "days_until_return", "injuries_last12m", "load_pct",
        "days_since_last_inj", "severe_injuries", "inj_per_season", "predicted_injury_window",
        "recommendation",
    )
    joined = base.join(scored, "player_name")
    return joined.select(
        "player_name", "club", "position", "age", "risk_score", "risk_tier", "current_injury",
        "injury_date", "expected_return", "days_until_return", "injuries_last12m", "load_pct",
        "days_since_last_inj", "severe_injuries", "inj_per_season", "ml_predicted_tier",
        *[scale_round(F.col(c), 3).alias(c) for c in PROB_COLUMNS],
        "predicted_injury_window", "recommendation",
        F.lit(as_of).alias("prediction_date"),
        F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("date").alias("outcome_date"),
    )
