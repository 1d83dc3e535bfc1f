"""The classification workflow applied to text documents with a quality label.

Documents joined to their quality labels become samples: ``poor`` (the rarer
grade) is the positive class, and simple measures of the text are the
features. Two jobs: a linear SVM trained on the hash split, and a fixed
repetition rule that needs no training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.functions.metrics import auc_hard_col
from tabclassify.operators import curves, evaluation as ev, models, prepare
from tabclassify.sources.sinks import output_path, write_result
from tabclassify.sources.tables import DOC_LABELS, DOCUMENTS, read_table

DOC_FEATURES = ("log_chars", "log_words", "alpha_ratio", "digit_ratio")
METRICS = ["precision", "recall", "accuracy", "f1"]


def _pieces() -> Column:
    """The text split at single spaces, empty pieces kept."""
    return F.split(F.col("text"), " ")


def _share(pattern: str) -> Column:
    kept = F.length(F.regexp_replace(F.col("text"), pattern, ""))
    return kept / F.greatest(F.length(F.col("text")), F.lit(1))


def document_samples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents with a grade and the four text measures."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text", "n_chars")
    labels = read_table(spark, root, DOC_LABELS).select("doc_id", "quality")
    joined = docs.join(labels, "doc_id").where(
        F.col("text").isNotNull() & F.col("n_chars").isNotNull() & F.col("quality").isNotNull())
    return joined.select(
        F.col("doc_id").alias("id"), "text", "quality",
        F.when(F.col("quality") == 1, "good").otherwise("poor").alias("class"),
        F.log1p(F.col("n_chars").cast("double")).alias("log_chars"),
        F.log1p(F.size(_pieces()).cast("double")).alias("log_words"),
        _share("[^A-Za-z]").alias("alpha_ratio"),
        _share("[^0-9]").alias("digit_ratio"))


def doc_quality_svm_report(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM on document measures to find poor documents: held-out counts and metrics."""
    samples = document_samples(spark, root).drop("text")
    labelled = prepare.encode_labels(samples, prepare.label_index(samples))
    table = prepare.assemble(prepare.with_split(labelled), DOC_FEATURES).persist()
    try:
        train = table.where(F.col("split") == "train")
        model = models.fit_linear_svm(train)
        n_train = train.count()
        scored = models.svm_scores(model, table.where(F.col("split") == "test"))
        counts = ev.outcome_counts(scored, []).withColumnRenamed("n", "n_test")
        report = ev.metrics_table(counts.withColumn("n", F.col("n_test"))).select(
            F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
            "tp", "fp", "fn", "tn", *METRICS, "auc_hard")
        path = write_result(report, output_path(spark, "doc_quality_svm_report"))
    finally:
        table.unpersist()
    return spark.read.parquet(path)


def doc_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    """A fixed rule flags documents whose words repeat: score = 1 - distinct / all pieces,
    flagged when above 0.5. Reports counts, smoothed metrics, hard AUC and score AUC."""
    pieces = _pieces()
    rows = document_samples(spark, root).select(
        F.lit("all").alias("scope"),
        (F.lit(1) - F.col("quality")).cast("double").alias("label"),
        (F.lit(1.0) - F.size(F.array_distinct(pieces)) / F.size(pieces)).alias("score"))
    rows = rows.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    counts = ev.outcome_counts(rows, ["scope"])
    cum = curves.cumulative_counts(curves.score_counts(rows, ["scope"]), ["scope"])
    auc = curves.trapezoid_auc(cum, ["scope"]).select("scope", F.col("auc").alias("auc_score"))
    return (ev.metrics_table(counts).join(auc, "scope", "left")
            .select("tp", "fp", "fn", "tn", *METRICS, auc_hard_col().alias("auc_hard"), "auc_score"))
