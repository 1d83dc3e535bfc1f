"""Confusion counts and the smoothed ratios derived from them.

The counts are one aggregate per group (partial aggregation happens on the
map side, so a hot group costs nothing extra); the ratios are plain column
arithmetic on the aggregated row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclassify.functions.columns import EPSILON, col_of


def outcome_aggs(label: str | Column = "label", prediction: str | Column = "prediction",
                 n_name: str = "n") -> list[Column]:
    """n, tp, fp, fn, tn over rows with a non-null label and prediction; 1.0 is positive."""
    y, p = col_of(label), col_of(prediction)
    counted = y.isNotNull() & p.isNotNull()
    return [
        F.count_if(counted).alias(n_name),
        F.count_if(counted & (y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if(counted & (y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if(counted & (y == 1.0) & (p == 0.0)).alias("fn"),
        F.count_if(counted & (y == 0.0) & (p == 0.0)).alias("tn"),
    ]


def precision_col() -> Column:
    return F.col("tp") / (F.col("tp") + F.col("fp") + F.lit(EPSILON))


def recall_col() -> Column:
    return F.col("tp") / (F.col("tp") + F.col("fn") + F.lit(EPSILON))


def accuracy_col(n: str | Column | None = None) -> Column:
    total = (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")) if n is None else col_of(n)
    return (F.col("tp") + F.col("tn")) / (total + F.lit(EPSILON))


def f1_col(precision: str | Column = "precision", recall: str | Column = "recall") -> Column:
    p, r = col_of(precision), col_of(recall)
    return F.lit(2.0) * p * r / (p + r + F.lit(EPSILON))


def auc_hard_col() -> Column:
    """ROC area of a 0/1 prediction: balanced accuracy, null when a class is absent."""
    tpr = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    tnr = F.try_divide(F.col("tn").cast("double"), (F.col("tn") + F.col("fp")).cast("double"))
    return (tpr + tnr) / F.lit(2.0)


def with_metrics(counts: DataFrame, n: str | None = "n") -> DataFrame:
    """Adds precision, recall, accuracy and f1 (smoothed) to a row of confusion counts."""
    return (counts
            .withColumn("precision", precision_col())
            .withColumn("recall", recall_col())
            .withColumn("accuracy", accuracy_col(n))
            .withColumn("f1", f1_col()))
