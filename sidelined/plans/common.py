"""Shared plumbing of the jobs: run folders, committed writes and stage reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from sidelined.sources import storage

log = logging.getLogger("sidelined")


def run_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` if given, else a fresh folder for this run in the shared workspace."""
    storage.checkpoint_dir(spark)
    return out_dir.rstrip("/") if out_dir else storage.new_run_dir(spark, job)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the committed table as read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def report(spark: SparkSession, run_dir: str, name: str, figures: dict) -> dict:
    """Log a stage's figures and keep them beside its outputs as ``<name>.json``."""
    text = json.dumps(figures, sort_keys=True, default=str)
    log.info("%s: %s", name, text)
    storage.write_marker(spark, f"{run_dir}/_reports/{name}.json", text)
    return figures


def read_report(spark: SparkSession, run_dir: str, name: str) -> dict | None:
    text = storage.read_marker(spark, f"{run_dir}/_reports/{name}.json")
    return json.loads(text) if text else None
