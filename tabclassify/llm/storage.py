"""Tables and files that a corpus job keeps between its steps.

They lie in the session's shared output folder, in a new folder for each
run, so that any executor can read them and a lost one costs nothing that
was already written.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tabclassify.sources.sinks import output_path


# Lets Spark remove the shuffle files of a query as soon as it ends.
_SHUFFLE_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Workspace:
    """The folder of one run of a job. Only what the run itself wrote is ever removed."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = output_path(spark, "llm", job, uuid.uuid4().hex)
        self._written: set[str] = set()

    def folder(self, name: str) -> str:
        self._written.add(name)
        return f"{self.path}/{name}"

    def keep(self, df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
        """Writes ``df`` and returns it read back, which cuts its lineage. What was shuffled
        for it is not needed again and goes at once. Python functions in ``df`` get their rows
        ``rows_at_once``, or as many as the session says."""
        path = self.folder(name)
        settings = {_SHUFFLE_CLEAN_UP: "true"} | ({_ARROW_ROWS: str(rows_at_once)} if rows_at_once else {})
        before = {k: self.spark.conf.get(k) for k in settings}
        try:
            for k, v in settings.items():
                self.spark.conf.set(k, v)
            df.write.parquet(path)
        finally:
            for k, v in before.items():
                self.spark.conf.set(k, v)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Removes a table that this run wrote and no longer needs."""
        if name in self._written:
            self._written.discard(name)
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system and plain path of a folder or file that tasks read or write."""
    return pafs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")
