"""Structured Streaming versions of the evaluation, profiling and scoring jobs.

Each job reads a table as a file stream, so new files landing in the table's
folder are picked up in later micro-batches. Copies of a key (a re-logged
score, a re-sent sample) are dropped by streaming deduplication, whose state
of seen keys lives in the checkpoint, so a copy arriving in a later batch or
after a restart still counts once. Aggregates are kept as streaming state
too; after each batch the complete aggregate is written as a new table beside
the ones before, so readers always find one, and a replayed batch after a
failure writes the same table again. ``read_result`` reads the newest.

Seen-key state grows with the number of distinct keys. Where the session has
not chosen a state store, the RocksDB store is used so that state lives on
local disk with checkpointed changes rather than in executor memory.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabclassify.functions.columns import MEASURES, all_finite, vector_score
from tabclassify.functions.metrics import outcome_aggs, with_metrics
from tabclassify.operators import curves, prepare
from tabclassify.sources.sinks import latest_run, output_path, remove_run, write_result
from tabclassify.sources.tables import SAMPLES, SAMPLES_SCHEMA, SCORES, SCORES_SCHEMA

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEPT_RESULTS = 3

# A model's first days set its usual share of errors; later days are compared with it.
BASELINE_DAYS = 180
SLACK, ALARM_ABOVE = 0.5, 5.0


def table_stream_path(root: str, name: str) -> str:
    """A path pattern for ``<root>/<name>.parquet`` that a file stream accepts whether
    the table is one file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _use_disk_state(spark: SparkSession) -> None:
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STORE)


def _publish_each_batch(transform, result_path: str):
    """Writes a new table for each batch. Of those that this query wrote, the last ones stay."""
    own = []

    def write(batch: DataFrame, _epoch: int) -> None:
        own.append(write_result(transform(batch), result_path))
        while len(own) > KEPT_RESULTS:
            remove_run(batch.sparkSession, own.pop(0))
    return write


def read_result(spark: SparkSession, location: str) -> DataFrame:
    """The newest result of the stream job at ``location``."""
    result = f"{location}/result"
    return spark.read.parquet(latest_run(spark, result) or result)


def stream_location(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint and result folder of a stream job, one per source."""
    return output_path(spark, "streams", name, hashlib.sha1(source.encode()).hexdigest()[:12])


# Score log ----------------------------------------------------------------

def start_score_log_metrics(spark: SparkSession, source: str, location: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Per-model confusion counts and smoothed metrics over the score log stream."""
    _use_disk_state(spark)
    log = read_stream(spark, source, SCORES_SCHEMA, max_files_per_trigger)
    counts = (log.select("score_id", "model", "label", "prediction")
              .dropDuplicates(["score_id"])
              .groupBy("model").agg(*outcome_aggs()))
    report = lambda batch: with_metrics(batch).select(
        "model", "n", "tp", "fp", "fn", "tn", "precision", "recall", "accuracy", "f1")
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{location}/checkpoint")
              .foreachBatch(_publish_each_batch(report, f"{location}/result")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_model_auc(spark: SparkSession, source: str, location: str,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Each model's exact score AUC over the score log stream.

    State holds seen score_ids and, per model and distinct score, the positive
    and negative counts; after each batch the exact area is recomputed from those
    counts with the distributed curve operator.
    """
    _use_disk_state(spark)
    log = read_stream(spark, source, SCORES_SCHEMA, max_files_per_trigger)
    scored = (log.select("score_id", "model", "label", "prediction", "probability", "raw_prediction")
              .dropDuplicates(["score_id"])
              .where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
              .select("model", "label", vector_score().alias("score")))
    counts = curves.score_counts(scored, ["model"])

    def report(batch: DataFrame) -> DataFrame:
        aucs = curves.trapezoid_auc(curves.cumulative_counts(batch, ["model"]), ["model"])
        return aucs.select("model", F.col("n_scored").cast("bigint"), "auc")

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{location}/checkpoint")
              .foreachBatch(_publish_each_batch(report, f"{location}/result")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def decline_alarms(days: pd.DataFrame) -> pd.DataFrame:
    """One model's days after its first ``BASELINE_DAYS``, with the errors above its usual share summed
    up. Each day adds its excess in standard deviations, less some slack; an alarm starts anew."""
    days = days.sort_values("day")
    age = (pd.to_datetime(days["day"]) - pd.to_datetime(days["day"].iloc[0])).dt.days
    base, later = days[age < BASELINE_DAYS], days[age >= BASELINE_DAYS]
    usual = (base["n_wrong"].sum() + 1) / (base["n"].sum() + 2)
    above, excess = (later["n_wrong"] - later["n"] * usual) / np.sqrt(later["n"] * usual * (1 - usual)), []
    for x in above:
        before = excess[-1] if excess and excess[-1] <= ALARM_ABOVE else 0.0
        excess.append(max(0.0, before + x - SLACK))
    return later.assign(excess=excess, alarm=[x > ALARM_ABOVE for x in excess])


def start_model_decline_alarm(spark: SparkSession, source: str, location: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Alarms for models that err more than in their first months, over the score log stream.

    State holds seen score_ids and two counts for each model and day. After each batch the days are
    gone through again, so a late row changes its own day and all that follow.
    """
    _use_disk_state(spark)
    log = read_stream(spark, source, SCORES_SCHEMA, max_files_per_trigger)
    day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / F.lit(86_400_000_000)).cast("int"))
    counts = (log.select("score_id", "model", "scored_at", "label", "prediction")
              .dropDuplicates(["score_id"])
              .where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
              .groupBy("model", day.alias("day"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("label") != F.col("prediction")).alias("n_wrong")))
    report = lambda batch: batch.groupBy("model").applyInPandas(
        decline_alarms, "model string, day date, n bigint, n_wrong bigint, excess double, alarm boolean")
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{location}/checkpoint")
              .foreachBatch(_publish_each_batch(report, f"{location}/result")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Samples ------------------------------------------------------------------

def start_site_class_counts(spark: SparkSession, source: str, location: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Running per-site counts of distinct samples: benign, malignant and invalid."""
    _use_disk_state(spark)
    samples = read_stream(spark, source, SAMPLES_SCHEMA, max_files_per_trigger)
    rows = prepare.with_class(samples.select("id", "diagnosis", *MEASURES, "site_id").dropDuplicates(["id"]))
    valid = prepare.validity()
    counts = rows.groupBy("site_id").agg(
        F.count("*").alias("n_samples"),
        F.count_if(valid & (F.col("class") == "B")).alias("n_b"),
        F.count_if(valid & (F.col("class") == "M")).alias("n_m"),
        F.count_if(~valid).alias("n_invalid"))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{location}/checkpoint")
              .foreachBatch(_publish_each_batch(lambda b: b, f"{location}/result")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_sample_scoring(spark: SparkSession, source: str, location: str, model: LinearSVCModel,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Scores every arriving distinct sample with finite measures using a fitted SVM,
    appending (id, site_id, received_at, margin, prediction) to a Parquet table.

    The file sink commits each batch once, and the seen-id state makes a re-sent
    sample produce no second row, also after a restart.
    """
    _use_disk_state(spark)
    samples = read_stream(spark, source, SAMPLES_SCHEMA, max_files_per_trigger)
    rows = (samples.select("id", *MEASURES, "site_id", "received_at")
            .dropDuplicates(["id"])
            .where(all_finite()))
    scored = (model.transform(prepare.assemble(rows))
              .withColumn("margin", vector_to_array("rawPrediction")[1])
              .select("id", "site_id", "received_at", "margin",
                      F.when(F.col("margin") > F.lit(model.getThreshold()), 1.0).otherwise(0.0)
                      .alias("prediction")))
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", f"{location}/checkpoint")
              .option("path", f"{location}/result"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Jobs over a table folder ---------------------------------------------------

def _run(spark: SparkSession, start, name: str, root: str, table: str, **kwargs) -> DataFrame:
    source = table_stream_path(root, table)
    location = stream_location(spark, name, source)
    query = start(spark, source, location, **kwargs)
    query.awaitTermination()
    return read_result(spark, location)


def stream_score_log_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-model counts and metrics, kept current while the score log streams in."""
    return _run(spark, start_score_log_metrics, "score_log_metrics", root, SCORES)


def stream_model_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per-model exact score AUC, kept current while the score log streams in."""
    return _run(spark, start_model_auc, "model_auc", root, SCORES)


def stream_model_decline_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Days on which deployed models erred more than they used to, kept current while the log streams in."""
    return _run(spark, start_model_decline_alarm, "model_decline_alarm", root, SCORES)


def stream_site_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-site benign, malignant and invalid sample counts while samples stream in."""
    return _run(spark, start_site_class_counts, "site_class_counts", root, SAMPLES)


def stream_sample_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every arriving sample scored by the SVM that ``svm_diagnosis_report`` saved."""
    from tabclassify.plans.diagnosis import load_svm
    return _run(spark, start_sample_scoring, "sample_scoring", root, SAMPLES, model=load_svm(spark, root))
