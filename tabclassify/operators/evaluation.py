"""Evaluation of scored rows: confusion counts, smoothed metrics and ROC areas.

These take any DataFrame with ``label`` and ``prediction`` (and, for curves, a
``score``) plus grouping keys, so they serve the score log of deployed models
and the held-out rows of a freshly trained one alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclassify.functions.metrics import auc_hard_col, outcome_aggs, with_metrics
from tabclassify.operators import curves


def dedup_by_key(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key. Rows sharing a key are exact copies, so with few columns wanted it is
    enough to keep distinct rows, which collapse before the shuffle and need no sort."""
    if columns is not None:
        return df.select(key, *[c for c in columns if c != key]).distinct()
    return df.dropDuplicates([key])


def counted(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def outcome_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, tp, fp, fn, tn per group, counting only rows with a label and a prediction."""
    return df.groupBy(*keys).agg(*outcome_aggs())


def metrics_table(counts: DataFrame) -> DataFrame:
    """Counts plus smoothed precision, recall, accuracy, f1 and the hard AUC."""
    return with_metrics(counts).withColumn("auc_hard", auc_hard_col())


def confusion_cells(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Four rows per group, (label, prediction, n), zero cells included."""
    cell = lambda y, p, n: F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"),
                                    F.col(n).alias("n"))
    cells = F.array(cell(0.0, 0.0, "tn"), cell(0.0, 1.0, "fp"), cell(1.0, 0.0, "fn"), cell(1.0, 1.0, "tp"))
    return (counts.select(*keys, F.explode(cells).alias("c"))
            .select(*keys, "c.label", "c.prediction", "c.n"))


def confusion_wide(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Two rows per group, one per true label, with a column per predicted label."""
    row = lambda y, p0, p1: F.struct(F.lit(y).alias("label"), F.col(p0).alias("predicted_0"),
                                     F.col(p1).alias("predicted_1"))
    return (counts.select(*keys, F.explode(F.array(row(0.0, "tn", "fp"), row(1.0, "fn", "tp"))).alias("r"))
            .select(*keys, "r.label", "r.predicted_0", "r.predicted_1"))


def score_auc(df: DataFrame, keys: Sequence[str], score: str = "score") -> DataFrame:
    """(keys, n_scored, P, N, auc): exact trapezoid ROC area of ``score`` per group."""
    cum = curves.cumulative_counts(curves.score_counts(df, keys, score=score), keys)
    return curves.trapezoid_auc(cum, keys)


def reduced_points(cum: DataFrame, keys: Sequence[str]) -> DataFrame:
    """ROC points without those after which the curve repeats the step that led to them.

    A point's step from the point before is exactly the (pos, neg) counted at its score. It is
    dropped when the next point's step is the same; the first and last points always stay. The
    next point's counts come from an equi-join on (group, rank + 1), which shuffles on a unique
    key and never gathers a group in one task.
    """
    keys = list(keys)
    nxt = cum.select(*keys, (F.col("rank") - 1).alias("rank"),
                     F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    same = F.coalesce((F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg")), F.lit(False))
    kept = cum.join(nxt, [*keys, "rank"], "left").where((F.col("rank") == 1) | ~same).drop("next_pos", "next_neg")
    return curves.roc_curve(cum, keys, kept=kept)
