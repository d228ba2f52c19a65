"""Versioned storage of the prediction ledger, and its JSON import and export.

Each update writes a complete new version to ``<root>/version=<n>`` and never touches the
version it read. The current ledger is the highest committed version (one holding
``_SUCCESS``); an interrupted write leaves an uncommitted folder that readers skip and the next
writer of that number overwrites. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sidelined import schemas
from sidelined.sources import storage
from sidelined.sources.tables import prediction_log

_PREFIX = "version="


def _version_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:06d}"


def versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in storage.list_children(spark, root):
        if name.startswith(_PREFIX) and storage.is_complete(spark, f"{root.rstrip('/')}/{name}"):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = versions(spark, root)
    return v[-1] if v else None


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.LEDGER)


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The given version, or the latest committed one; an empty ledger if there is none."""
    v = latest_version(spark, root) if version is None else version
    if v is None:
        return empty_ledger(spark)
    return spark.read.schema(schemas.LEDGER).parquet(_version_dir(root, v)).select(*schemas.LEDGER_COLUMNS)


def current_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The latest version stored under ``root``; before the first one, the ``prediction_log`` table."""
    if root is not None and latest_version(spark, root) is not None:
        return read_version(spark, root)
    return prediction_log(spark, tables_dir)


def write_version(ledger: DataFrame, root: str, version: int | None = None) -> tuple[int, DataFrame]:
    """Store ``ledger`` as the next version (or as ``version``) and return it as read back."""
    spark = ledger.sparkSession
    if version is None:
        current = latest_version(spark, root)
        version = 1 if current is None else current + 1
    path = _version_dir(root, version)
    ledger.select(*schemas.LEDGER_COLUMNS).write.mode("overwrite").parquet(path)
    return version, read_version(spark, root, version)


def write_history(ledger: DataFrame, root: str) -> None:
    """Store the ledger as it stood after each run: one version per prediction day.

    A version holds the entries made by its day, and only the outcomes known by then. Versions are partitions, sorted by prediction
    day and ``seq``, so a reader opens only the versions it asks for and skips files and row groups that its conditions rule out.
    """
    days = [r[0] for r in ledger.select("prediction_date").distinct().collect() if r[0]]  # one per weekly run
    if not days:
        raise ValueError("the ledger has no prediction days")
    since = F.filter(F.array(*[F.lit(d) for d in sorted(days)]), lambda d: d >= F.col("prediction_date"))
    rows = ledger.select(F.explode(since).alias("version"), *schemas.LEDGER_COLUMNS)
    still_open = F.coalesce(F.col("outcome_date") > F.col("version"), F.lit(False))
    known = rows.withColumn("outcome", F.when(~still_open, F.col("outcome"))).withColumn(
        "outcome_date", F.when(~still_open, F.col("outcome_date"))
    )
    ordered = known.hint("rebalance", "version").sortWithinPartitions("version", "prediction_date", "seq")
    ordered.write.mode("overwrite").partitionBy("version").parquet(root)


def read_history(spark: SparkSession, root: str, version: dt.date | None = None) -> DataFrame:
    """All versions stored by ``write_history``, or the one of a given day."""
    schema = StructType([*schemas.LEDGER.fields, StructField("version", DateType())])
    rows = spark.read.schema(schema).parquet(root).select("version", *schemas.LEDGER_COLUMNS)
    return rows if version is None else rows.filter(F.col("version") == F.lit(version))


def read_ledger_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger written as one JSON array or as one object per line.

    A missing path is an empty ledger. A malformed document raises an error instead of being
    read as an empty ledger. Keys missing from an object read as null.
    """
    if not storage.exists(spark, path):
        return empty_ledger(spark)
    first = spark.read.text(path).filter(F.trim(F.col("value")) != "").limit(1).collect()
    if not first:
        return empty_ledger(spark)
    is_array = first[0]["value"].lstrip().startswith("[")
    reader = spark.read.schema(schemas.LEDGER).option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
    df = reader.option("multiLine", is_array).json(path)
    return df.select(*schemas.LEDGER_COLUMNS)


def write_ledger_json(ledger: DataFrame, path: str) -> None:
    """Write the ledger as JSON Lines with nulls kept as JSON null."""
    (
        ledger.select(*schemas.LEDGER_COLUMNS)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )
