"""Reading the corpus tables by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One table of the corpus: ``documents``, ``labels``, ``conversations`` and so on."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
