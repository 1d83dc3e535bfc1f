"""Loading CSV sample deliveries from sites into the typed sample table.

Each ``export_files`` row is one delivered file; its text lines are the
``export_lines`` rows. The job drops files re-sent with identical content,
matches each file's header to the wanted columns by name, parses every data
line, appends the accepted rows to the samples table and writes the rejected
lines, with a reason, to a quarantine table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES
from tabclassify.operators import delivery, prepare
from tabclassify.operators.classify import classify
from tabclassify.sources.sinks import materialize, output_path, write_result
from tabclassify.sources.tables import EXPORT_FILES, EXPORT_LINES, SAMPLES, read_table


def parse_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parsed data lines of every file that is not a re-sent copy of an earlier one."""
    resent = delivery.resent_files(files, lines)
    kept = lines.join(files.select("file_id"), "file_id", "left_semi").join(resent, "file_id", "left_anti")
    return delivery.parse_lines(kept, delivery.header_positions(kept))


def sample_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sample rows keyed by (file_id, line_no); rejected lines go to quarantine."""
    files = read_table(spark, root, EXPORT_FILES)
    lines = read_table(spark, root, EXPORT_LINES).select("file_id", "line_no", "line")
    parsed = parse_deliveries(files, lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_result(delivery.rejected_lines(parsed), output_path(spark, "ingest", "quarantine"))
        path = write_result(delivery.accepted_rows(parsed), output_path(spark, "ingest", "samples"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(path)


def delivered_samples(spark: SparkSession, root: str, valid_only: bool = False) -> DataFrame:
    """One row per delivered sample id, from the file received earliest, with the file's site
    and arrival time. ``valid_only`` looks only at rows with a clear class and finite measures."""
    files = read_table(spark, root, EXPORT_FILES)
    lines = read_table(spark, root, EXPORT_LINES).select("file_id", "line_no", "line")
    rows = delivery.accepted_rows(parse_deliveries(files, lines))
    if valid_only:
        rows = prepare.with_class(rows).where(prepare.validity())
    placed = rows.join(files.select("file_id", "site_id", "received_at"), "file_id")
    first = F.min_by(F.struct(*placed.columns), F.struct("received_at", "file_id", "line_no"))
    return placed.groupBy("id").agg(first.alias("first")).select("first.*")


def delivery_svm_report(spark: SparkSession, root: str) -> DataFrame:
    """From delivered CSV files to a held-out evaluation of the linear SVM, in one run."""
    # The fit passes over the samples dozens of times; its tasks need not know how files are parsed.
    samples = materialize(delivered_samples(spark, root, valid_only=True).select("id", "class", *MEASURES))
    return classify(samples, target="class", id_col="id").report


def sample_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The stored samples and the new ones from deliveries, one row per id; stored rows win."""
    stored = prepare.dedup_samples(read_table(spark, root, SAMPLES))
    new = delivered_samples(spark, root).join(stored.select("id"), "id", "left_anti")
    new = new.withColumn("collected_at", F.lit(None).cast("timestamp")).select(*stored.columns)
    both = stored.withColumn("origin", F.lit("stored")).unionByName(new.withColumn("origin", F.lit("delivered")))
    return spark.read.parquet(write_result(both, output_path(spark, "sample_table")))
