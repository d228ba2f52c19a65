"""Reading the service's Parquet tables from a folder holding one ``<name>.parquet`` per table.

Each table is read with its declared schema, so a file with an extra or re-ordered column still
yields the expected columns, and Parquet's column pruning and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidelined import schemas

TABLE_SCHEMAS = {
    "injury_rows": schemas.RAW_INJURIES,
    "profile_rows": schemas.RAW_PROFILES,
    "roster_entries": schemas.ROSTER,
    "prediction_log": schemas.LEDGER,
    "ledger_verdicts": schemas.VERDICTS,
    "stored_pages": schemas.STORED_PAGES,
    "player_submissions": schemas.SUBMISSIONS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*schema.fieldNames())


def injury_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "injury_rows")


def profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_rows")


def roster_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster_entries")


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def ledger_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_verdicts")


def stored_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_pages")


def player_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_submissions")
