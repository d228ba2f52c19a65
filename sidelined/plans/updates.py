"""A stored feature table that new spells bring up to date, player by player.

The store keeps each delivery's spells only as aggregates, one row per player. A delivery adds its own aggregates, merges those
of the players it concerns, and writes their new feature rows as the next version; nothing else is computed and no old
spell is read. Counts, sums and extremes can be merged in any order, so the order of deliveries does not matter.

``<store>/aggregates/delivery=<name>`` holds the aggregates, ``<store>/features/version=<n>`` the feature rows written by one update,
and ``<store>/deliveries/<name>`` marks a delivery as finished and names its version. A delivery that stopped halfway is done
again from the start in the same folders, and a finished one is not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.operators import features as feat
from sidelined.operators.cleaning import clean_injuries
from sidelined.plans.common import run_folder, write_parquet
from sidelined.schemas import PLAYER_FEATURE_COLUMNS
from sidelined.settings import DEFAULT_SETTINGS, Settings
from sidelined.sources import storage
from sidelined.sources.tables import injury_rows, profile_rows

BASE = "base"
UPDATE_COLUMNS = (
    "risk_score", "risk_tier", "total_injuries", "injuries_last12m", "total_days_lost", "avg_days_per_injury", "inj_per_season",
    "recurring_parts", "dominant_body_part", "days_since_last_inj", "current_injury",
)


def read_features(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The stored feature table, optionally as it stood before version ``before``."""
    rows = spark.read.parquet(f"{store}/features")
    if before is not None:
        rows = rows.filter(F.col("version") < before)
    columns = [c for c in PLAYER_FEATURE_COLUMNS if c != "player_name"]
    latest = rows.groupBy("player_name").agg(F.max_by(F.struct(*columns), "version").alias("row"))
    return latest.select("player_name", "row.*").select(*PLAYER_FEATURE_COLUMNS)


def _aggregates(raw_spells: DataFrame, store: str, delivery: str, settings: Settings) -> DataFrame:
    aggregates = feat.spell_aggregates(clean_injuries(raw_spells, settings), ["player_name"])
    return write_parquet(aggregates, f"{store}/aggregates/delivery={delivery}")


def create_store(profiles: DataFrame, raw_spells: DataFrame, store: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Store the feature table of all players for later updates, which use the same ``settings``."""
    spark = profiles.sparkSession
    if storage.exists(spark, f"{store}/deliveries/{BASE}"):
        return
    typed = write_parquet(feat.typed_first_profiles(profiles), f"{store}/profiles")
    aggregates = _aggregates(raw_spells, store, BASE, settings)
    figures = feat.figures_from_aggregates(aggregates, settings.as_of, ["player_name"])
    features = feat.scored_players(typed, figures, ["player_name"], settings)
    write_parquet(features.select(*PLAYER_FEATURE_COLUMNS), f"{store}/features/version=0")
    storage.write_marker(spark, f"{store}/deliveries/{BASE}", "0")


def add_spells(raw_spells: DataFrame, store: str, delivery: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring the players of new spells up to date; one row per such player with the number of new spells and the old score."""
    spark = raw_spells.sparkSession
    marker = f"{store}/deliveries/{delivery}"
    if storage.exists(spark, marker):
        version = int(storage.read_marker(spark, marker))
        new = spark.read.parquet(f"{store}/aggregates/delivery={delivery}")
    else:
        version = len(storage.list_children(spark, f"{store}/deliveries"))
        new = _aggregates(raw_spells, store, delivery, settings)
        # Aggregates of a delivery that has not finished are left out: it will add them when it is done again.
        finished = storage.list_children(spark, f"{store}/deliveries")
        stored = spark.read.schema(new.schema).option("basePath", f"{store}/aggregates").parquet(
            *[f"{store}/aggregates/delivery={d}" for d in [*finished, delivery]]
        )
        players = new.select("player_name")
        concerned = stored.select(*new.columns).join(players, "player_name", "left_semi")
        merged = feat.merge_aggregates(concerned, ["player_name"])
        figures = feat.figures_from_aggregates(merged, settings.as_of, ["player_name"])
        profiles = spark.read.parquet(f"{store}/profiles").join(players, "player_name", "left_semi")
        features = feat.scored_players(profiles, figures, ["player_name"], settings)
        write_parquet(features.select(*PLAYER_FEATURE_COLUMNS), f"{store}/features/version={version}")
        storage.write_marker(spark, marker, str(version))
    before = read_features(spark, store, version).select("player_name", F.col("risk_score").alias("old_score"))
    counts = new.select("player_name", F.col("total_injuries").alias("new_spells"))
    updated = spark.read.parquet(f"{store}/features/version={version}").select("player_name", *UPDATE_COLUMNS)
    return updated.join(counts, "player_name").join(before, "player_name", "left").select(
        "player_name", "new_spells", "old_score", *UPDATE_COLUMNS
    )


def update_player_features(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Store the features known without hand-entered spells, then add those spells as one delivery."""
    store = f"{run_folder(spark, 'update_player_features', out_dir)}/feature_store"
    raw, by_hand = injury_rows(spark, tables_dir), F.coalesce(F.col("source") == "manual", F.lit(False))
    create_store(profile_rows(spark, tables_dir), raw.filter(~by_hand), store, settings)
    return add_spells(raw.filter(by_hand), store, "manual", settings)
