"""Streaming ingest of CSV deliveries landing as files.

Each landed file holds one delivery: its ``file_id``, ``site_id``,
``file_name``, ``received_at`` and its text lines (``line_no``, ``line``).
Every micro-batch parses its lines with the same rules as the batch ingest,
after dropping re-sent copies: a registry keeps each loaded file's name and a
digest of its lines, and a file that matches one adds no rows. A file that is
already loaded always counts as the original; of files that land together,
the one received first does.

Lines already loaded add nothing, so landing the same files again is harmless,
and a delivery may land in parts, as long as its header comes first. The
registry tells which batches brought earlier parts of a file; only their lines
are read again, so a batch of new files costs the same however many were
loaded before, but for one registry row per file. Every
write of batch ``e`` goes to an ``epoch=e`` partition with overwrite, and
reads of earlier state take only epochs before ``e``; a batch replayed after a
failure or restart therefore rewrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabclassify.operators import delivery
from tabclassify.sources.sinks import path_exists, write_table
from tabclassify.streaming.jobs import read_stream

DELIVERY_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("site_id", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


FILES = "file_id long, file_name string, n_lines long, h1 long, h2 long, epoch int"
LINES = "file_id long, line_no int, line string, epoch int"


def _known_files(spark: SparkSession, location: str, epoch: int) -> DataFrame:
    """The registry as batches before ``epoch`` left it; empty if none has written yet."""
    path = f"{location}/files"
    if not path_exists(spark, path):
        # The filter tells Spark at planning time that there are no rows, so joins with them fall away.
        return spark.createDataFrame([], FILES).where(F.lit(False))
    return spark.read.schema(FILES).parquet(path).where(F.col("epoch") < epoch)


def _loaded_lines(spark: SparkSession, location: str, files: DataFrame, known: DataFrame) -> DataFrame | None:
    """Lines of ``files`` that earlier batches loaded, read from the folders of those batches alone;
    None if no part of them was loaded."""
    epochs = [r["epoch"] for r in known.join(files, "file_id", "left_semi").select("epoch").distinct().collect()]
    if not epochs:
        return None
    path = f"{location}/lines"
    return (spark.read.schema(LINES).option("basePath", path).parquet(*[f"{path}/epoch={e}" for e in sorted(epochs)])
            .join(files, "file_id", "left_semi"))


def _resent(meta: DataFrame, known: DataFrame) -> DataFrame:
    """Files of this batch whose name and lines equal those of a loaded file, or of one that
    landed with them and was received earlier."""
    same = ["file_name", "n_lines", "h1", "h2"]
    loaded = meta.join(known.select(*same).distinct(), same, "left_semi").select("file_id")
    firsts = meta.groupBy(*same).agg(F.min_by("file_id", F.struct("received_at", "file_id")).alias("original"))
    return loaded.unionAll(meta.join(firsts, same).where("file_id <> original").select("file_id")).distinct()


def _ingest_batch(location: str):
    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = _known_files(spark, location, epoch)
        # Each use of the batch would read the landed files again.
        fresh = arrived = batch.dropDuplicates(["file_id", "line_no"]).persist()
        # Only headers keep their text; of other lines the place is enough.
        loaded = _loaded_lines(spark, location, arrived.select("file_id").distinct(), known)
        if loaded is not None:
            fresh = arrived.join(loaded.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti").persist()
        files = fresh.select("file_id", "file_name", "received_at").dropDuplicates(["file_id"])
        lines = fresh.select("file_id", "line_no", "line")
        meta = delivery.file_meta(files, lines).persist()
        kept = lines.join(_resent(meta, known), "file_id", "left_anti")
        headers = kept.where("line_no = 1")
        if loaded is not None:
            headers = headers.unionByName(loaded.where("line_no = 1").select(*kept.columns))
        parsed = delivery.parse_lines(kept, delivery.header_positions(headers)).persist()
        part = f"epoch={epoch}"
        write_table(delivery.accepted_rows(parsed), f"{location}/samples/{part}")
        write_table(delivery.rejected_lines(parsed), f"{location}/quarantine/{part}")
        write_table(lines.withColumn("line", F.when(F.col("line_no") == 1, F.col("line"))), f"{location}/lines/{part}")
        write_table(meta.drop("received_at"), f"{location}/files/{part}")
        for table in (parsed, meta, fresh, arrived):
            table.unpersist()
    return run


def start_delivery_ingest(spark: SparkSession, landing: str, location: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Starts (or resumes from ``location``) the ingest of deliveries landing in ``landing``."""
    stream = read_stream(spark, landing, DELIVERY_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", f"{location}/checkpoint")
              .foreachBatch(_ingest_batch(location)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingested_samples(spark: SparkSession, location: str) -> DataFrame:
    """All accepted rows written so far, keyed by (file_id, line_no)."""
    return spark.read.parquet(f"{location}/samples").drop("epoch")


def quarantined_lines(spark: SparkSession, location: str) -> DataFrame:
    """All rejected lines written so far, with the reason."""
    return spark.read.parquet(f"{location}/quarantine").drop("epoch")
