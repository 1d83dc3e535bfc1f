"""Jobs that watch deployed screening models and compare them.

They read the score log and the labels that pathology sent back, count each
``score_id`` once, and say how sure one can be of what the log shows: whether
metrics still move, whether a difference may be chance, and whether a model
meets other samples than before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclassify.functions.columns import EPSILON, utc_month, vector_score
from tabclassify.operators import curves, evaluation as ev, isotonic, resampling
from tabclassify.operators.groups import join_groups
from tabclassify.sources.sinks import materialize, output_path, write_result
from tabclassify.sources.tables import CONFIRMATIONS, SCORES, read_table

DAY_MICROS = 86_400_000_000
CELLS = ["tp", "fp", "fn", "tn"]
METRICS = ["precision", "recall", "accuracy", "f1"]


def _log(spark: SparkSession, root: str, columns: list[str], where: str | Column = "true") -> DataFrame:
    """The log with its score, one row per score_id. Copies are exact, so filters come first."""
    log = read_table(spark, root, SCORES).withColumn("score", vector_score() + 0.0)
    return ev.dedup_by_key(log.where(where), "score_id", columns)


def _has_score() -> Column:
    return F.col("score").isNotNull() & ~F.isnan("score")


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int"))


def _smoothed(cells: list[Column], suffix: str = "") -> list[Column]:
    tp, fp, fn, tn = cells
    precision, recall = tp / (tp + fp + F.lit(EPSILON)), tp / (tp + fn + F.lit(EPSILON))
    values = [precision, recall, (tp + tn) / (tp + fp + fn + tn + F.lit(EPSILON)), 2.0 * precision * recall / (precision + recall + F.lit(EPSILON))]
    return [v.alias(f"{m}{suffix}") for m, v in zip(METRICS, values)]


def score_log_label_corrections(spark: SparkSession, root: str) -> DataFrame:
    """How often and how far the metrics of a month of scoring moved when labels were corrected.

    One row for each model, month and day on which a known label changed: the counts and metrics
    as known at the end of that day, and the metrics without that day's corrections. An entry's
    history is reduced to the days on which its known label may have changed; what they add to
    and take from the counts is summed per day, and running totals over the days give any past
    state. Also writes, per model and month, the days with corrections and the largest moves.
    """
    log = _log(spark, root, ["model", "scored_at", "prediction"], "prediction is not null")
    arrived = read_table(spark, root, CONFIRMATIONS).select("score_id", "confirmation_id", "confirmed_at", F.col("label").alias("known"))
    day = F.greatest(_utc_day("confirmed_at"), _utc_day("scored_at"))
    by_day = (log.join(arrived, "score_id").groupBy("score_id", "model", "prediction", utc_month("scored_at").alias("month"), day.alias("day"))
              .agg(F.max_by("known", F.struct("confirmed_at", "confirmation_id")).alias("known")))
    earlier = by_day.withColumn("before", F.lag("known").over(Window.partitionBy("score_id").orderBy("day")))
    changed = F.coalesce(F.col("before") != F.col("known"), F.lit(False))

    def cell(label: str, name: str) -> Column:
        y, p = {"tp": (1.0, 1.0), "fp": (0.0, 1.0), "fn": (1.0, 0.0), "tn": (0.0, 0.0)}[name]
        return F.coalesce(((F.col(label) == y) & (F.col("prediction") == p)).cast("long"), F.lit(0))

    moves = earlier.groupBy("model", "month", "day").agg(
        F.count_if(changed).alias("n_corrected"), *[F.sum(cell("known", c) - cell("before", c)).alias(c) for c in CELLS],
        *[F.sum(F.when(changed, cell("before", c) - cell("known", c)).otherwise(0)).alias(f"back_{c}") for c in CELLS])
    # One row per model, month and day: small whatever the size of the log.
    so_far = Window.partitionBy("model", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    state = moves.select("model", "month", "day", "n_corrected", *[F.sum(c).over(so_far).alias(c) for c in CELLS], *[f"back_{c}" for c in CELLS])
    rows = state.where("n_corrected > 0").select(
        "model", "month", "day", "n_corrected", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"), *CELLS,
        *_smoothed([F.col(c) for c in CELLS]), *_smoothed([F.col(c) + F.col(f"back_{c}") for c in CELLS], "_before"))
    result = spark.read.parquet(write_result(rows, output_path(spark, "score_log_label_corrections", "days")))
    write_result(result.groupBy("model", "month").agg(
        F.count("*").alias("n_days"), *[F.max(F.abs(F.col(m) - F.col(f"{m}_before"))).alias(f"largest_{m}_move") for m in METRICS]),
        output_path(spark, "score_log_label_corrections", "months"))
    return result


def model_auc_difference(spark: SparkSession, root: str) -> DataFrame:
    """The areas under the ROC curves of two models over the samples that both scored, and the
    standard error of their difference.

    A sample's rank under a model is the share of the other class that the model puts on the right
    side of it. The ranks come from running counts over each model's scores, so no model's samples
    meet in one task; the area is the mean rank of the positives, and the variance of a sample's
    two ranks' difference tells how far the areas' difference may be chance.
    """
    log = _log(spark, root, ["model", "sample_id", "scored_at", "label", "score"], F.col("label").isNotNull() & _has_score())
    latest = log.groupBy("sample_id", "model").agg(F.max_by(F.struct("label", "score"), F.struct("scored_at", "score_id")).alias("x"))
    of_sample = latest.groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct("model", "x.label", "x.score"))).alias("models"))
    later = lambda i: F.slice("models", i + 2, F.size("models"))
    pair = F.explode(F.flatten(F.transform("models", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("a"), b.alias("b"))))))
    pairs = of_sample.select("sample_id", pair.alias("p")).where("p.a.label = p.b.label").select(
        "sample_id", F.col("p.a.model").alias("model_a"), F.col("p.b.model").alias("model_b"), F.col("p.a.label").alias("label"),
        F.explode(F.array(F.struct(F.lit("a").alias("side"), F.col("p.a.score").alias("score")),
                          F.struct(F.lit("b").alias("side"), F.col("p.b.score").alias("score")))).alias("s"))
    keys = ["model_a", "model_b", "side"]
    scored = materialize(pairs.select("sample_id", "model_a", "model_b", "label", "s.side", "s.score"))
    running = materialize(curves.cumulative_counts(curves.score_counts(scored, keys), keys))
    classes = F.broadcast(running.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")))  # one row per pair and side
    better = lambda cum, own, total: F.try_divide(F.col(cum) - F.col(own) / 2, F.col(total))
    ranks = running.join(classes, keys).select(
        *keys, "score", (F.col("pos") + F.col("neg")).alias("n"), (1 - better("cum_neg", "neg", "N")).alias("of_positive"),
        better("cum_pos", "pos", "P").alias("of_negative"))
    placed = join_groups(scored, materialize(ranks), [*keys, "score"]).select(
        "sample_id", "model_a", "model_b", "label", "side", F.when(F.col("label") == 1.0, F.col("of_positive")).otherwise(F.col("of_negative")).alias("rank"))
    side = lambda s: F.sum(F.when(F.col("side") == s, F.col("rank"))).alias(s)
    both = placed.groupBy("sample_id", "model_a", "model_b", "label").agg(side("a"), side("b"))
    positive = F.col("label") == 1.0
    spread = lambda cond: F.var_samp(F.when(cond, F.col("a") - F.col("b")))
    error = F.sqrt(spread(positive) / F.count_if(positive) + spread(~positive) / F.count_if(~positive))
    area = lambda c: F.avg(F.when(positive, F.col(c)))
    return both.groupBy("model_a", "model_b").agg(
        F.count_if(positive).alias("n_pos"), F.count_if(~positive).alias("n_neg"), area("a").alias("auc_a"), area("b").alias("auc_b"), error.alias("std_error"))


def calibrated_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every logged score with the probability of malignancy that fits the confirmed labels best
    among all functions that never fall as the model's score rises."""
    log = _log(spark, root, ["model", "label", "score"], _has_score())
    counts = curves.score_counts(log, ["model"]).select(F.col("model").alias("key"), "score", "pos", (F.col("pos") + F.col("neg")).alias("n"))
    blocks = isotonic.fit_blocks(counts)
    rows = isotonic.calibrate(log.select("score_id", F.col("model").alias("key"), "score"), blocks)
    return rows.select("score_id", F.col("key").alias("model"), "score", "calibrated")


def metrics_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each metric of the evaluation report with a 95% confidence interval, per model. The draws
    are seeded by the model's name and depend on counts alone, so each run gives the same bounds."""
    counted = _log(spark, root, ["model", "label", "prediction", "score"], "label is not null and prediction is not null")
    found = resampling.metric_intervals(counted.select(F.col("model").alias("key"), "label", "prediction", "score"))
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return found.select(F.col("key").alias("model"), "metric", "n", *map(number, ("estimate", "low", "high")))


# Values kept by a sketch, whose ranks are then off by about 0.25%, and the steps in which sketches are compared.
SKETCH_SIZE = 2000
STEPS = 500


def monthly_score_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each month's scores of a model are spread, and how far that differs from all months before.

    The log is read once, into one mergeable quantile sketch for each model and month. The sketches
    are written as a table; those of earlier months are merged and compared with the month's own at
    the values of both.
    """
    log = _log(spark, root, ["model", "scored_at", "score"], _has_score())
    sketches = log.groupBy("model", utc_month("scored_at").alias("month")).agg(
        F.count("*").alias("n_scored"), F.kll_sketch_agg_double("score", F.lit(SKETCH_SIZE)).alias("sketch"))
    kept = spark.read.parquet(write_result(sketches, output_path(spark, "monthly_score_drift", "sketches")))
    past = kept.select("model", F.col("month").alias("past_month"), F.col("sketch").alias("past"))
    merged = kept.join(past, "model").where("past_month < month").groupBy("model", "month").agg(
        F.kll_merge_agg_double("past", F.lit(SKETCH_SIZE)).alias("past"))
    values = lambda sketch: F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)]))
    compared = kept.join(merged, ["model", "month"]).select("model", "month", values("sketch").alias("own"), values("past").alias("past"))
    rank = lambda of, x: F.greatest(F.size(F.filter(of, lambda v: v <= x)) - 1, F.lit(0)) / STEPS
    shift = F.array_max(F.transform(F.array_distinct(F.concat("own", "past")), lambda x: F.abs(rank("own", x) - rank("past", x))))
    shifts = compared.select("model", "month", shift.alias("shift"))
    point = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(f"p{round(100 * share)}")
    return kept.join(shifts, ["model", "month"], "left").select("model", "month", "n_scored", point(0.1), point(0.5), point(0.9), "shift")
