"""Where jobs keep their outputs, and how they tell finished outputs from partial ones.

Outputs go under a shared folder that every executor can reach: the session setting
``spark.sidelined.workspace`` if present, else the cluster's checkpoint folder
(``spark.checkpoint.dir``). Only a local-mode session with neither gets a private temporary
folder, since there the driver's disk is the only disk.

A Spark write commits by writing ``_SUCCESS`` last, so a folder holding ``_SUCCESS`` is a
finished output and anything else is an interrupted one that may be overwritten.
"""

from __future__ import annotations

import atexit
import datetime as dt
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.sidelined.workspace"


def _local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _local_master(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.sidelined.workspace) to a shared folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sidelined-checkpoints-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    base = spark.conf.get(WORKSPACE_CONF, None)
    if base:
        return base.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/sidelined"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


_SCRATCH: dict[str, str] = {}


def _remove_scratch(spark: SparkSession, path: str) -> None:
    try:
        fs, p = _path(spark, path)
        fs.delete(p, True)
    except Exception as error:  # the JVM may be gone by now; the folder is only left-over scratch
        logging.getLogger("sidelined").debug("scratch folder %s stays: %s", path, error)


def scratch_dir(spark: SparkSession) -> str:
    """This application's own folder for intermediate tables, removed when the Python process ends."""
    app = spark.sparkContext.applicationId
    if app not in _SCRATCH:
        _SCRATCH[app] = f"{workspace(spark)}/_scratch/{app}-{uuid.uuid4().hex[:10]}"
        atexit.register(_remove_scratch, spark, _SCRATCH[app])
    return _SCRATCH[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for one new intermediate table."""
    return f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:10]}"


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to shared storage and return it as read back.

    This cuts the lineage: what follows survives a lost executor without computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a committed Spark output."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when the files at ``path`` do: their number, total size and the path's modification time."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return f"{path}: none"
    summary = fs.getContentSummary(p)
    return f"{path}: {summary.getFileCount()} {summary.getLength()} {fs.getFileStatus(p).getModificationTime()}"


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file in one step (used for stage markers and settings)."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
