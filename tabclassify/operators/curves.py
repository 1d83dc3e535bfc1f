"""Exact ROC curves and areas, computed without a single-task window.

A ROC curve needs, for every distinct score ``t`` of a group (a model, a
fold...), the positives and negatives scored at or above ``t``: a running
sum in descending score order. A window partitioned by the group alone
would send a whole model's scores to one task. Instead:

1. one aggregate collapses rows to ``(group, score, pos, neg)``, with
   partial aggregation on the map side;
2. ``repartitionByRange`` on ``(group, score desc)`` spreads the distinct
   scores over balanced, ordered ranges (Spark samples the bounds), even
   when one group holds most of them;
3. each range computes local running sums over Arrow batches;
4. the per-range totals (one row per range and group) give each range the
   counts of all ranges before it, added back by a join on the small
   offsets table.

The ranged rows are checkpointed in the session's shared folder before the
offsets are taken, so both uses see the same partitioning even if tasks are
retried or executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclassify.sources.sinks import materialize


def score_counts(scored: DataFrame, keys: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """One row per group and distinct score: ``pos`` rows with label 1.0, ``neg`` the rest.

    Rows with a null label or a null or NaN score are not counted.
    """
    s, y = F.col(score), F.col(label)
    usable = s.isNotNull() & ~F.isnan(s) & y.isNotNull()
    return (scored.where(usable)
            .groupBy(*keys, s.alias("score"))
            .agg(F.count_if(y == 1.0).alias("pos"), F.count_if(y != 1.0).alias("neg")))


def _running_sums(keys: list[str], values: list[str]):
    """Per-partition running sums for rows sorted by keys, then score descending."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        carry_key = None
        carry = np.zeros(len(values), dtype=np.int64)
        carry_rank = 0
        for pdf in batches:
            if pdf.empty:
                continue
            key_frame = pdf[keys]
            starts = (key_frame != key_frame.shift()).any(axis=1)
            groups = starts.cumsum()
            cums = pdf[values].astype("int64").groupby(groups).cumsum().to_numpy()
            ranks = pdf.groupby(groups).cumcount().to_numpy(dtype=np.int64) + 1
            first_key = tuple(key_frame.iloc[0])
            if carry_key is not None and first_key == carry_key:
                first_run = (groups == groups.iloc[0]).to_numpy()
                cums[first_run] += carry
                ranks[first_run] += carry_rank
            out = pdf[keys + ["score"] + values].copy()
            out["pid"] = np.int32(pid)
            out["lrank"] = ranks
            for i, v in enumerate(values):
                out[f"lcum_{v}"] = cums[:, i]
            carry_key = tuple(key_frame.iloc[-1])
            carry = cums[-1].copy()
            carry_rank = int(ranks[-1])
            yield out

    return run


def cumulative_counts(counts: DataFrame, keys: Sequence[str], values: Sequence[str] = ("pos", "neg"),
                      num_partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` (1 for the highest score of a group) and ``cum_<v>``, the sum of
    ``v`` over the group's scores at or above each score.

    ``counts`` holds one row per group and distinct ``score`` (see ``score_counts``);
    group keys must be non-null.
    """
    keys, values = list(keys), list(values)
    spark = counts.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc() for k in keys] + [F.col("score").desc()]
    ranged = (counts.select(*keys, "score", *[F.col(v).cast("bigint").alias(v) for v in values])
              .repartitionByRange(n, *order)
              .sortWithinPartitions(*order))
    fields = [counts.schema[k] for k in keys] + [
        T.StructField("score", T.DoubleType()),
        *[T.StructField(v, T.LongType()) for v in values],
        T.StructField("pid", T.IntegerType()),
        T.StructField("lrank", T.LongType()),
        *[T.StructField(f"lcum_{v}", T.LongType()) for v in values],
    ]
    local = materialize(ranged.mapInPandas(_running_sums(keys, values), T.StructType(fields)))

    before = Window.partitionBy(*keys).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = local.groupBy("pid", *keys).agg(
        F.count("*").alias("t_n"), *[F.sum(f"{v}").alias(f"t_{v}") for v in values])
    offsets = totals.select(
        "pid", *keys,
        F.coalesce(F.sum("t_n").over(before), F.lit(0)).alias("o_n"),
        *[F.coalesce(F.sum(f"t_{v}").over(before), F.lit(0)).alias(f"o_{v}") for v in values])
    return (local.join(offsets, ["pid", *keys])
            .select(*keys, "score", *values,
                    (F.col("lrank") + F.col("o_n")).cast("int").alias("rank"),
                    *[(F.col(f"lcum_{v}") + F.col(f"o_{v}")).alias(f"cum_{v}") for v in values]))


def _rate(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def roc_curve(cum: DataFrame, keys: Sequence[str], kept: DataFrame | None = None) -> DataFrame:
    """ROC points of each group: the origin (rank 0, null threshold), then one point
    per distinct score by descending score; only the ``kept`` rows of ``cum`` when given."""
    keys = list(keys)
    totals = cum.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    points = (cum if kept is None else kept).select(
        *keys, "rank", F.col("score").alias("threshold"),
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))
    origin = totals.select(*keys, F.lit(0).alias("rank"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"))
    # One row per group, so the points never move.
    return (points.unionByName(origin).join(F.broadcast(totals), keys)
            .select(*keys, "rank", "threshold", "tp", "fp",
                    _rate("tp", "P").alias("tpr"), _rate("fp", "N").alias("fpr")))


def trapezoid_auc(cum: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact area under each group's ROC curve, tied scores forming one diagonal step:
    sum of neg_t * (2 * tp_t - pos_t) / (2 * P * N). Null when P or N is 0."""
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    return (cum.groupBy(*keys).agg(
        (F.sum("pos") + F.sum("neg")).alias("n_scored"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(neg * (F.lit(2.0) * F.col("cum_pos").cast("double") - pos)).alias("area2"))
        .withColumn("auc", F.try_divide(
            F.col("area2"), F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double")))
        .drop("area2"))


def _last_start(most: int) -> Column:
    """Place of the last of at most ``most`` sorted ``starts`` at or below ``score``, 0 if none is; by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda i, step: F.when(
        F.coalesce(F.get("starts", i + step) <= F.col("score"), F.lit(False)), i + step).otherwise(i))


def with_ranges(counts: DataFrame, keys: Sequence[str], num_ranges: int | None = None) -> DataFrame:
    """Adds ``range``, which numbers up to ``num_ranges`` score ranges of each group in ascending order.

    Ranges hold about equal numbers of rows, by a sketch of the scores, and equal scores share one. There
    should be few groups, since the starts of their ranges are sent to all tasks. Scores must not be null or NaN.
    """
    keys = list(keys)
    n = num_ranges or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = F.percentile_approx("score", [i / n for i in range(n)], 20 * n)
    # Sketches can differ from run to run, so they are kept: every use of the result has the same ranges.
    starts = materialize(counts.groupBy(*keys).agg(F.array_distinct(quantiles).alias("starts")))
    return counts.join(F.broadcast(starts), keys).withColumn("range", _last_start(n)).drop("starts")


def binned_counts(scored: DataFrame, keys: Sequence[str], num_bins: int = 1000) -> DataFrame:
    """``cumulative_counts`` over at most ``num_bins`` score ranges of each group, without its whole curve.

    ``scored`` holds ``keys``, ``label`` and ``score``. A range starts at a score of the group, given as
    ``score``, so its sums are exactly those of the full curve at that score. Ranges hold about equal
    numbers of rows, by a sketch of the scores, and a group with ``num_bins`` or fewer distinct scores
    has one for each. Only sketches and counts per range move between machines.
    """
    keys, score = list(keys), F.col("score")
    usable = score.isNotNull() & ~F.isnan(score) & F.col("label").isNotNull()
    # Adding 0.0 makes the two zeros one.
    rows = scored.where(usable).select(*keys, "label", (score + F.lit(0.0)).alias("score")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shares = [i / num_bins for i in range(1, num_bins)]
        sketches = rows.groupBy(*keys).agg(
            F.min("score").alias("lowest"), F.approx_count_distinct("score").alias("n_distinct"),
            F.percentile_approx("score", shares, 20 * num_bins).alias("quantiles"))
        # The distinct count is itself a sketch, so groups near the limit are looked at as well.
        few = sketches.where(F.col("n_distinct") <= 2 * num_bins).select(*keys)
        every = rows.join(F.broadcast(few), keys, "left_semi").groupBy(*keys).agg(F.collect_set("score").alias("every"))
        starts = F.when(F.size("every") <= num_bins, F.col("every")).otherwise(
            F.array_distinct(F.concat(F.array("lowest"), "quantiles")))
        ranges = sketches.join(every, keys, "left").select(*keys, F.array_sort(starts).alias("starts"))
        placed = rows.join(F.broadcast(ranges), keys).select(*keys, "label", F.get("starts", _last_start(num_bins)).alias("score"))
        counts = materialize(score_counts(placed, keys))
    finally:
        rows.unpersist()
    # At most num_bins rows per group from here on.
    above = Window.partitionBy(*keys).orderBy(F.col("score").desc())
    return counts.select(*keys, "score", "pos", "neg", F.row_number().over(above).alias("rank"),
                         F.sum("pos").over(above).alias("cum_pos"), F.sum("neg").over(above).alias("cum_neg"))
