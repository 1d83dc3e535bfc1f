"""Where jobs write their tables, models and checkpoints.

Everything goes under one shared folder that every executor can reach.
It is taken from the session: ``tabclassify.output.dir`` when set, else a
``tabclassify`` folder beside the session's ``spark.checkpoint.dir``. Only
a local session with neither set gets a fresh private folder; a cluster
session without a shared folder is an error, because a machine-local
folder would lose data when an executor goes away.

Results of a job go to a new folder for each run, so that a frame that an
earlier run returned stays readable. ``latest_run`` finds the newest.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tabclassify.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set for a local session when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="tabclassify-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return f"{root.rstrip('/')}/tabclassify"
    return f"{checkpoint_root(spark).rstrip('/')}/tabclassify"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def source_key(root: str) -> str:
    """A short name for a folder of tables, the same in every session."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def new_run(path: str) -> str:
    return f"{path}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_result(df: DataFrame, path: str) -> str:
    """Writes ``df`` as a new run under ``path`` and returns where."""
    return write_table(df, new_run(path), mode="errorifexists")


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _hadoop_path(spark, path)
    return fs.exists(found)


def latest_run(spark: SparkSession, path: str) -> str | None:
    """The newest finished run of a table or model under ``path``, None if there is none."""
    found, fs = _hadoop_path(spark, path)
    if not fs.exists(found):
        return None
    runs = sorted((s.getPath().getName() for s in fs.listStatus(found) if s.getPath().getName().startswith("run-")), reverse=True)
    done = (f"{path}/{run}" for run in runs
            if path_exists(spark, f"{path}/{run}/_SUCCESS") or path_exists(spark, f"{path}/{run}/data/_SUCCESS"))
    return next(done, None)


def remove_run(spark: SparkSession, path: str) -> None:
    """Removes a table that the caller itself wrote with ``write_result``."""
    found, fs = _hadoop_path(spark, path)
    fs.delete(found, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cuts lineage with a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
