"""Manual entries, one ledger across jobs, merged ingest rows and written reports."""

from dataclasses import replace

from pyspark.sql import functions as F
from sidelined.operators import features as feat
from sidelined.plans import features, ingest, ledger, stages
from sidelined.settings import DEFAULT_SETTINGS
from sidelined.sources.tables import injury_rows, player_submissions, profile_rows
from tests.helpers import rows_of


def test_manual_entries_survive_an_ingest_and_a_second_run(spark, small, scratch):
    ingest.add_manual_players(spark, small, out_dir=scratch)
    once = {t: rows_of(spark.read.parquet(f"{scratch}/manual/{t}")) for t in ("profiles", "injuries")}
    ingest.ingest_from_pages(spark, small, out_dir=scratch)
    ingest.add_manual_players(spark, small, out_dir=scratch)
    assert {t: rows_of(spark.read.parquet(f"{scratch}/manual/{t}")) for t in once} == once

    later = player_submissions(spark, small).limit(3).withColumn("seq", F.col("seq") + 1_000_000)
    ingest.store_manual_rows(spark, later.withColumn("player_name", F.lit("New Player")), scratch)
    manual = spark.read.parquet(f"{scratch}/manual/profiles")
    assert manual.count() == len(once["profiles"]) + 3 == manual.select("seq").distinct().count()

    both = feat.first_profile(ingest.with_manual_rows(profile_rows(spark, small), "profiles", scratch))
    known = feat.first_profile(profile_rows(spark, small))
    assert known.exceptAll(both.join(known.select("player_name"), "player_name", "left_semi")
                           .select(*known.columns)).count() == 0
    players = {r[0] for r in stages.clean_and_score(spark, small, out_dir=scratch).select("player_name").collect()}
    entered = {r[0].strip() for r in player_submissions(spark, small).select("player_name").collect() if r[0]}
    assert entered - {""} <= players


def test_ingest_numbers_rows_once_and_drops_fallback_rows_of_live_players(spark, small, scratch):
    ingest.ingest_from_pages(spark, small, out_dir=scratch)
    for table in ("raw_injuries", "raw_profiles"):
        rows = spark.read.parquet(f"{scratch}/{table}")
        fetched = rows.filter("source != 'manual'")  # hand-entered rows stay beside any others
        sources = fetched.groupBy("player_name").agg(F.count_distinct("source").alias("n"))
        assert sources.filter("n > 1").count() == 0
        live = rows.filter("source = 'live'")
        assert live.count() == live.select("seq").distinct().count() > 0
        assert live.agg(F.max("seq")).first()[0] < rows.filter("source = 'fallback'").agg(F.min("seq")).first()[0]


def test_jobs_with_one_ledger_folder_build_on_each_other(spark, small, scratch):
    before = ledger.ledger_accuracy(spark, small).first()
    assert ledger.ledger_accuracy(spark, small, ledger_dir=scratch).first() == before
    ledger.record_outcomes(spark, small, ledger_dir=scratch)
    typed = ledger.ledger_accuracy(spark, small, ledger_dir=scratch).first()
    assert typed["verified"] > before["verified"]
    ledger.bulk_mark_outcomes(spark, small, "correct", ledger_dir=scratch)
    marked = ledger.ledger_accuracy(spark, small, ledger_dir=scratch).first()
    assert marked["pending"] == 0 and marked["wrong"] == typed["wrong"]
    assert ledger.ledger_accuracy(spark, small).first() == before


def test_age_weight_scales_the_age_points(spark, small):
    doubled = replace(DEFAULT_SETTINGS, weights=replace(DEFAULT_SETTINGS.weights, age=20.0))
    rows = features.features_frame(spark, small).select(
        "age", feat.risk_score_raw().alias("a"), feat.risk_score_raw(doubled).alias("b")
    ).collect()
    bands = {33: 10, 30: 7, 28: 4, 25: 2}
    for r in rows:
        assert abs(r["b"] - r["a"] - next((p for low, p in bands.items() if r["age"] >= low), 1)) < 1e-9


def test_ingest_keeps_all_hand_entered_rows(spark, small, scratch):
    merged = ingest.ingest_from_pages(spark, small, out_dir=scratch)
    profiles = spark.read.parquet(f"{scratch}/raw_profiles")
    for rows, raw in ((merged, injury_rows(spark, small)), (profiles, profile_rows(spark, small))):
        columns = [c for c in raw.columns if c != "seq"]
        by_hand = rows_of(raw.filter("source = 'manual'").select(*columns))
        assert by_hand and rows_of(rows.filter("source = 'manual'").select(*columns)) == by_hand
        live = rows.filter("source = 'live'").select("player_name")
        assert rows.filter("source = 'fallback'").join(live, "player_name", "left_semi").count() == 0
