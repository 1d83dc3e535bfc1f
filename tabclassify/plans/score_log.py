"""Jobs over the score log of deployed screening models.

The log (``screening_scores``) holds one row per scoring of a sample by a
model, with the model's own 0/1 decision, its raw prediction and, for
forests, its class probabilities, plus the confirmed label once pathology
has spoken. Entries can be logged twice; every job counts a ``score_id``
once. A row is *counted* when it has both a label and a prediction, and
*scored* when it is counted and its class-1 score is a number.

Each job takes the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclassify.functions.columns import utc_month, vector_score
from tabclassify.functions.metrics import auc_hard_col, precision_col, recall_col
from tabclassify.operators import curves
from tabclassify.operators import evaluation as ev
from tabclassify.sources.sinks import output_path, write_result
from tabclassify.sources.tables import CONFIRMATIONS, SAMPLES, SCORES, SITES, read_table

MODEL = ["model"]
METRICS = ["precision", "recall", "accuracy", "f1"]


def _log(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The score log, one row per score_id, with only the needed columns."""
    return ev.dedup_by_key(read_table(spark, root, SCORES), "score_id", columns)


def _counted(spark: SparkSession, root: str, columns: list[str], where=None) -> DataFrame:
    """Counted entries, one per score_id. Copies of a score_id are exact, so filters
    on their values run before the deduplicating shuffle and reach the scan."""
    log = ev.counted(read_table(spark, root, SCORES))
    if where is not None:
        log = log.where(where)
    return ev.dedup_by_key(log, "score_id", ["label", "prediction", *columns])


def _scored(spark: SparkSession, root: str) -> DataFrame:
    """Counted rows with their class-1 score (probability[1], else raw_prediction[1])."""
    log = ev.counted(read_table(spark, root, SCORES)).withColumn("score", vector_score())
    return ev.dedup_by_key(log, "score_id", ["model", "label", "score"]).select("model", "label", "score")


def _model_counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.outcome_counts(_counted(spark, root, ["model"]), MODEL)


def _model_cumulative(spark: SparkSession, root: str) -> DataFrame:
    return curves.cumulative_counts(curves.score_counts(_scored(spark, root), MODEL), MODEL)


def score_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The score log with double-logged copies removed, one row per score_id, values unchanged.

    Writes the result as a table and returns it read back.
    """
    log = read_table(spark, root, SCORES)
    path = write_result(log.dropDuplicates(["score_id"]), output_path(spark, "score_log_dedup"))
    return spark.read.parquet(path).select(*log.columns)


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """n, tp, fp, fn, tn of each model over its counted log entries."""
    return _model_counts(spark, root).select("model", "n", "tp", "fp", "fn", "tn")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed precision, recall, accuracy and f1 of each model."""
    return ev.metrics_table(_model_counts(spark, root)).select("model", *METRICS)


def auc_hard(spark: SparkSession, root: str) -> DataFrame:
    """ROC area of each model's 0/1 decisions (balanced accuracy), null without both classes."""
    return _model_counts(spark, root).select("model", auc_hard_col().alias("auc_hard"))


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-model report in the reporting order: hard AUC, precision, recall, accuracy, f1.

    Writes the report table and returns it read back.
    """
    report = ev.metrics_table(_model_counts(spark, root)).select("model", "auc_hard", *METRICS)
    path = write_result(report, output_path(spark, "metrics_report"))
    return spark.read.parquet(path)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Four (label, prediction, n) cells per model, zero cells included."""
    return ev.confusion_cells(_model_counts(spark, root), MODEL)


def confusion_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per model and true label: counts predicted 0 and predicted 1."""
    return ev.confusion_wide(_model_counts(spark, root), MODEL)


def prediction_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(prediction, label) of every counted log entry, the input of a confusion matrix."""
    return _counted(spark, root, ["model"]).select(
        "score_id", "model", F.col("prediction").cast("double"), F.col("label").cast("double"))


def filter_outcome(spark: SparkSession, root: str, label: float = 1.0,
                   prediction: float = 0.0) -> DataFrame:
    """Counted log entries in one outcome cell; by default the false negatives."""
    cell = (F.col("label") == label) & (F.col("prediction") == prediction)
    rows = _counted(spark, root, ["sample_id", "model", "scored_at"], where=cell)
    return rows.select("score_id", "sample_id", "model", "scored_at", "label", "prediction")


def positive_score(spark: SparkSession, root: str) -> DataFrame:
    """True label and class-1 probability of each counted forest entry."""
    rows = _counted(spark, root, ["model", "probability"], where=F.col("probability").isNotNull())
    return rows.select("score_id", "model", "label",
                       F.try_element_at("probability", F.lit(2)).alias("score"))


def paired_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of models, how often both, one or neither were right on the samples that
    both have scored, to decide whether one can replace the other.

    A model's latest counted entry for a sample counts. Samples on which the same models
    gave the same outcomes are counted together before any pairs are formed.
    """
    right = F.max_by(F.col("prediction") == F.col("label"), F.struct("scored_at", "score_id")).alias("right")
    latest = (_counted(spark, root, ["model", "sample_id", "scored_at"], where="sample_id is not null and model is not null")
              .groupBy("sample_id", "model").agg(right))
    outcomes = (latest.groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct("model", "right"))).alias("models"))
                .groupBy("models").agg(F.count("*").alias("samples")))
    later = lambda i: F.slice("models", i + 2, F.size("models"))
    pairs = F.flatten(F.transform("models", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    total = lambda where: F.sum(F.when(where, F.col("samples")).otherwise(0)).cast("bigint")
    a, b = F.col("pair.a.right"), F.col("pair.b.right")
    return (outcomes.select(F.explode(pairs).alias("pair"), "samples")
            .groupBy(F.col("pair.a.model").alias("model_a"), F.col("pair.b.model").alias("model_b"))
            .agg(F.sum("samples").cast("bigint").alias("n_shared"), total(a & b).alias("both_right"),
                 total(a & ~b).alias("only_a_right"), total(~a & b).alias("only_b_right"), total(~a & ~b).alias("both_wrong")))


def score_sample_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per model: entries, entries matching a delivered sample, orphans, unlabelled,
    failed and NaN-score entries, and distinct matched samples.

    Entries are first folded to one row per (model, sample), so the join to the
    sample ids moves one row per scored sample instead of one per entry.
    """
    log = _log(spark, root, ["sample_id", "model", "label", "prediction", "probability", "raw_prediction"])
    per_sample = log.groupBy("model", "sample_id").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
        F.count_if(F.col("prediction").isNull()).alias("failed"),
        F.count_if(F.isnan(vector_score())).alias("nan_score"))
    ids = read_table(spark, root, SAMPLES).select(F.col("id").alias("sample_id")).distinct()
    ids = ids.withColumn("matched", F.lit(True))
    joined = per_sample.join(ids, "sample_id", "left")
    is_matched = F.coalesce(F.col("matched"), F.lit(False))
    return (joined.groupBy("model").agg(
        F.sum("entries").alias("n_entries"),
        F.sum(F.when(is_matched, F.col("entries")).otherwise(0)).alias("n_matched"),
        F.sum(F.when(~is_matched, F.col("entries")).otherwise(0)).alias("n_orphan"),
        F.sum("unlabelled").alias("n_unlabelled"),
        F.sum("failed").alias("n_failed"),
        F.sum("nan_score").alias("n_nan_score"),
        F.count_if(is_matched).alias("n_samples"))
        .select("model", *[F.col(c).cast("bigint") for c in (
            "n_entries", "n_matched", "n_orphan", "n_unlabelled", "n_failed", "n_nan_score", "n_samples")]))


def site_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sending site and model: counts and smoothed metrics of the counted entries.

    Entries are pre-aggregated per (sample, model) before the join to samples,
    and sites (a fixed reference list) join last on the aggregated rows.
    """
    per_sample = ev.outcome_counts(_counted(spark, root, ["sample_id", "model"]), ["sample_id", "model"])
    sample_site = ev.dedup_by_key(read_table(spark, root, SAMPLES), "id", ["site_id"]).withColumnRenamed(
        "id", "sample_id")
    sites = read_table(spark, root, SITES).select("site_id", "site_code")
    joined = per_sample.join(sample_site, "sample_id").join(sites, "site_id")
    counts = joined.groupBy("site_id", "site_code", "model").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n", "tp", "fp", "fn", "tn")])
    return ev.metrics_table(counts).select(
        "site_id", "site_code", "model", "n", "tp", "fp", "fn", "tn", *METRICS)


def monthly_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model and UTC calendar month of scoring: counts and smoothed metrics."""
    rows = _counted(spark, root, ["model", "scored_at"]).withColumn("month", utc_month("scored_at"))
    counts = ev.outcome_counts(rows, ["model", "month"])
    return ev.metrics_table(counts).select("model", "month", "n", "tp", "fp", "fn", "tn", *METRICS)


def score_log_late_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per model and month of scoring, how many days confirmed labels take to arrive.

    An entry's label arrives with its latest confirmation, as corrections change the metrics
    too. The delays are whole days, rounded up, so each group first becomes a small histogram
    from which the exact percentiles are read.
    """
    log = read_table(spark, root, SCORES).where(F.col("prediction").isNotNull())
    entries = ev.dedup_by_key(log, "score_id", ["model", "scored_at"])
    arrived = read_table(spark, root, CONFIRMATIONS).groupBy("score_id").agg(F.max("confirmed_at").alias("confirmed_at"))
    waited = F.unix_micros("confirmed_at") - F.unix_micros("scored_at")
    days = F.when(waited.isNotNull(), F.greatest(F.ceil(waited / F.lit(86_400_000_000)), F.lit(0)).cast("int"))
    delays = (entries.join(arrived, "score_id", "left")
              .groupBy("model", utc_month("scored_at").alias("month"), days.alias("days")).agg(F.count("*").alias("n")))
    up_to = Window.partitionBy("model", "month").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    confirmed = F.when(F.col("days").isNotNull(), F.col("n")).otherwise(0)
    ranked = delays.withColumn("so_far", F.sum(confirmed).over(up_to)).withColumn(
        "confirmed", F.sum(confirmed).over(Window.partitionBy("model", "month")))
    reached = lambda percent: F.min(F.when(100 * F.col("so_far") >= percent * F.col("confirmed"), F.col("days")))
    return ranked.groupBy("model", "month").agg(
        F.sum("n").alias("n"), F.max("confirmed").alias("n_confirmed"), reached(50).alias("median_days"),
        reached(95).alias("p95_days"), F.max("days").alias("max_days"))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Per model and distinct score t: the confusion counts, precision and recall of
    predicting malignant when score >= t."""
    cum = _model_cumulative(spark, root)
    totals = cum.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    rows = cum.join(F.broadcast(totals), "model").select(
        "model", F.col("score").alias("threshold"),
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
        (F.col("P") - F.col("cum_pos")).alias("fn"), (F.col("N") - F.col("cum_neg")).alias("tn"))
    return rows.select("model", "threshold", "tp", "fp", "fn", "tn",
                       precision_col().alias("precision"), recall_col().alias("recall"))


def roc_points(spark: SparkSession, root: str) -> DataFrame:
    """Every point of each model's ROC curve, origin first. Writes the points table."""
    points = curves.roc_curve(_model_cumulative(spark, root), MODEL)
    path = write_result(points, output_path(spark, "roc_points"))
    return spark.read.parquet(path)


def roc_points_reduced(spark: SparkSession, root: str) -> DataFrame:
    """Each model's ROC curve without interior points whose step the next point repeats."""
    return ev.reduced_points(_model_cumulative(spark, root), MODEL)


def roc_points_binned(spark: SparkSession, root: str, num_bins: int = 1000) -> DataFrame:
    """At most about ``num_bins`` points per model, each exactly on the full curve."""
    return curves.roc_curve(curves.binned_counts(_scored(spark, root), MODEL, num_bins), MODEL).drop("rank")


def auc_trapezoid(spark: SparkSession, root: str) -> DataFrame:
    """Exact trapezoid ROC area of each model's score, ties as one diagonal step."""
    return curves.trapezoid_auc(_model_cumulative(spark, root), MODEL).select(
        "model", F.col("n_scored").cast("bigint"), "auc")


def auc_margin(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of the logged margin of each linear model (entries without probability)."""
    rows = (_counted(spark, root, ["model", "probability", "raw_prediction"])
            .where(F.col("probability").isNull())
            .select("model", "label", F.try_element_at("raw_prediction", F.lit(2)).alias("score")))
    cum = curves.cumulative_counts(curves.score_counts(rows, MODEL), MODEL)
    return curves.trapezoid_auc(cum, MODEL).select(
        "model", F.col("n_scored").cast("bigint"), F.col("auc").alias("auc_margin"))


def auc_margin_binned(spark: SparkSession, root: str, num_bins: int = 1000) -> DataFrame:
    """ROC area of each model's score over at most ``num_bins`` thresholds."""
    area = curves.trapezoid_auc(curves.binned_counts(_scored(spark, root), MODEL, num_bins), MODEL)
    return area.where(F.col("auc").isNotNull()).select("model", F.col("n_scored").cast("bigint"), "auc")


def model_auc_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked by exact score AUC, 1 for the best, ties by model name."""
    aucs = curves.trapezoid_auc(_model_cumulative(spark, root), MODEL).where(F.col("auc").isNotNull())
    order = Window.orderBy(F.col("auc").desc(), F.col("model").asc())
    return aucs.select("model", F.col("n_scored").cast("bigint"), "auc",
                       F.row_number().over(order).cast("int").alias("rank"))


def score_log_evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model: confusion counts, smoothed metrics, hard AUC and exact score AUC.

    Also writes the report, the four-cell confusion matrices and the ROC points.
    """
    counts = _model_counts(spark, root)
    cum = _model_cumulative(spark, root)
    aucs = curves.trapezoid_auc(cum, MODEL).select("model", "n_scored", F.col("auc").alias("auc_score"))
    report = (ev.metrics_table(counts).join(aucs, "model", "left")
              .select("model", "n", "tp", "fp", "fn", "tn", *METRICS, "auc_hard",
                      F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
                      "auc_score"))
    base = "score_log_evaluation"
    write_result(ev.confusion_cells(counts, MODEL), output_path(spark, base, "confusion_matrix"))
    write_result(curves.roc_curve(cum, MODEL), output_path(spark, base, "roc_points"))
    path = write_result(report, output_path(spark, base, "report"))
    return spark.read.parquet(path)
