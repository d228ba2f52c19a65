"""Tier-model invariants with the documented settings, and resumable stages."""

import math
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sidelined.operators import model as ml
from sidelined.plans import features, history, model, stages
from sidelined.settings import DEFAULT_SETTINGS, FEATURE_NAMES, TIERS

FOREST = replace(DEFAULT_SETTINGS, model=replace(DEFAULT_SETTINGS.model, algorithm="random_forest"))
QUICK = replace(DEFAULT_SETTINGS, model=replace(DEFAULT_SETTINGS.model, n_estimators=5))


@pytest.fixture(scope="module")
def prepared(spark, small):
    feats = features.features_frame(spark, small).checkpoint()
    train = ml.augment_training_set(feats).checkpoint()
    return feats, train


def test_augmented_noise_and_partitioning(spark, prepared):
    feats, train = prepared
    assert train.count() == 4 * feats.count()
    exact = train.filter("copy = 0").select("player_name", F.col("features").alias("f0"))
    noisy = train.filter("copy > 0").join(exact, "player_name")
    diffs = noisy.select(F.explode(F.arrays_zip("features", "f0")).alias("z")).filter("z.f0 >= 1")
    stats = diffs.select((F.col("z.features") - F.col("z.f0")).alias("d")).agg(
        F.avg("d").alias("m"), F.stddev_pop("d").alias("s")
    ).first()
    assert abs(stats["m"]) < 0.005 and abs(stats["s"] - 0.05) < 0.005
    again = ml.augment_training_set(feats.repartition(7))
    assert train.exceptAll(again).count() == 0


def test_forest_probabilities_and_quality(spark, prepared):
    feats, train = prepared
    m = ml.fit_tier_model(train, FOREST.model)
    scored = ml.score_players(m, feats).join(feats.select("player_name", "risk_tier"), "player_name").collect()
    for r in scored:
        probs = [r[c] for c in ml.PROB_COLUMNS]
        assert math.isclose(sum(probs), 1.0, abs_tol=1e-3) and all(0 <= p <= 1 for p in probs)
        assert r["ml_predicted_tier"] == TIERS[probs.index(max(probs))]
    agree = sum(r["ml_predicted_tier"] == r["risk_tier"] for r in scored) / len(scored)
    shares = [sum(r["risk_tier"] == t for r in scored) / len(scored) for t in TIERS]
    assert agree >= max(shares) + 0.10
    importances = m.importances()
    assert len(importances) == len(FEATURE_NAMES) and math.isclose(sum(importances), 1.0, abs_tol=1e-3)


def test_saved_model_predicts_the_same_and_checks_inputs(spark, prepared, scratch):
    feats, train = prepared
    m = ml.fit_tier_model(train, FOREST.model)
    ml.save_model(spark, m, f"{scratch}/m")
    back = ml.load_model(spark, f"{scratch}/m")
    a = ml.score_players(m, feats).orderBy("player_name").collect()
    b = ml.score_players(back, feats).orderBy("player_name").collect()
    assert a == b
    from sidelined.sources import storage
    storage.write_marker(spark, f"{scratch}/m/metadata.json",
                         '{"algorithm": "random_forest", "feature_names": ["age"], "trained_on": null}')
    with pytest.raises(ValueError):
        ml.load_model(spark, f"{scratch}/m")


def test_boosted_model_is_saved_whole_and_loaded_the_second_time(spark, small, prepared, scratch):
    feats, train = prepared
    fitted = ml.fit_tier_model(train, QUICK.model, QUICK.as_of)
    ml.save_model(spark, fitted, f"{scratch}/m")
    back = ml.load_model(spark, f"{scratch}/m")
    assert sorted(ml.score_players(back, feats).collect()) == sorted(ml.score_players(fitted, feats).collect())
    sources = [model.load_or_train(spark, small, QUICK, model_dir=f"{scratch}/other").first() for _ in range(2)]
    assert [r["model_source"] for r in sources] == ["trained", "loaded"]
    assert sources[0]["trained_on"] == sources[1]["trained_on"] == QUICK.as_of


def test_folds_are_stratified_by_player(spark, prepared):
    _, train = prepared
    folds = ml.assign_folds(train, 5, 42)
    per_player = folds.groupBy("player_name").agg(F.countDistinct("fold").alias("k")).filter("k > 1")
    assert per_player.count() == 0
    sizes = folds.select("player_name", "label", "fold").distinct().groupBy("label", "fold").count().collect()
    for tier in {r["label"] for r in sizes}:
        counts = [r["count"] for r in sizes if r["label"] == tier]
        assert max(counts) - min(counts) <= 1


def test_boosted_trees_with_documented_settings(spark, small):
    scores = model.train_boosted_trees(spark, small).join(
        features.features_frame(spark, small).select("player_name", "risk_tier"), "player_name"
    ).collect()
    agree = sum(r["ml_predicted_tier"] == r["risk_tier"] for r in scores) / len(scores)
    assert agree >= 0.85
    for r in scores:
        assert math.isclose(sum(r[c] for c in ml.PROB_COLUMNS), 1.0, abs_tol=1e-3)


def test_full_refresh_stopped_before_the_ledger_does_not_train_again(spark, small, scratch, monkeypatch):
    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(stages, "ledger_stage", stop)
        with pytest.raises(RuntimeError):
            stages.full_refresh(spark, small, QUICK, out_dir=scratch)
    before = sorted(spark.read.parquet(f"{scratch}/model/predictions").collect())

    with monkeypatch.context() as broken:
        broken.setattr(stages, "prediction_stage", stop)
        first = {r["stage"]: r["rows"] for r in stages.full_refresh(spark, small, QUICK, out_dir=scratch).collect()}
        again = {r["stage"]: r["rows"] for r in stages.full_refresh(spark, small, QUICK, out_dir=scratch).collect()}
        with pytest.raises(RuntimeError):  # another reporting day makes every stage run again
            stages.full_refresh(spark, small, QUICK.at(QUICK.as_of - timedelta(days=7)), out_dir=scratch)
    assert first == again and first["features"] == first["predict"]
    assert sorted(spark.read.parquet(f"{scratch}/model/predictions").collect()) == before


def test_snapshots_match_features_of_each_day(spark, small, scratch):
    snaps = history.feature_snapshots(spark, small, out_dir=scratch)
    days = sorted({r[0] for r in snaps.select("snapshot_date").distinct().collect()})
    day = days[len(days) // 2]
    direct = features.features_frame(spark, small, DEFAULT_SETTINGS.at(day)).select(
        "player_name", "risk_score", "days_since_last_inj", "is_currently_injured"
    )
    from_snap = snaps.filter(F.col("snapshot_date") == day).select(
        "player_name", "risk_score", "days_since_last_inj", "is_currently_injured"
    )
    assert sorted(direct.collect()) == sorted(from_snap.collect())


def test_validation_accuracy_and_importances_with_documented_settings(spark, prepared):
    _, train = prepared
    folds = ml.cross_validate(train, DEFAULT_SETTINGS.model).collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r["test_players"] for r in folds) * 4 == train.count()
    labels = [r["label"] for r in train.select("label").collect()]
    majority = max(labels.count(t) for t in set(labels)) / len(labels)
    assert folds[0]["mean_accuracy"] > majority
    assert all(r["test_rows"] == 4 * r["test_players"] for r in folds)
    booster = ml.fit_tier_model(train, DEFAULT_SETTINGS.model)
    assert ml.training_accuracy(booster, train).first()["accuracy"] >= 0.9
    top = ml.feature_importance(spark, booster).orderBy("rank").collect()
    assert len(top) == 10 and len({r["feature"] for r in top}) == 10
    assert [r["importance"] for r in top] == sorted((r["importance"] for r in top), reverse=True)
    assert {"injuries_last12m", "load_pct"} & {r["feature"] for r in top[:3]}


def test_forest_reads_large_tables_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(ml, "FOREST_PARTITION_ROWS", 100)
    rows = spark.range(0, 950, 1, 2)
    split = ml._split_for_forest(rows)
    assert split.rdd.getNumPartitions() == 10 and split.distinct().count() == 950
    assert ml._split_for_forest(spark.range(0, 150, 1, 3)).rdd.getNumPartitions() == 3
