"""How far the metrics of a 0/1 classifier may move by chance.

Drawing as many rows again as there are, with replacement, only changes how
many come from each cell of label, prediction and score. So a group's rows are
first counted into at most ``BINS`` ranges of scores with four cells each, and
the draws are made from these counts. The exact area under the curve is moved
by what the draws change in the area over the ranges.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclassify.functions.columns import EPSILON
from tabclassify.operators import curves

CELLS = ["tp", "fp", "fn", "tn"]
METRICS = ["precision", "recall", "accuracy", "f1", "auc_hard", "auc_score"]
BINS = 250
DRAWS = 4000


def _metrics(cells: np.ndarray) -> np.ndarray:
    """The metrics, one row each, of draws with counts for (draw, range of falling scores, cell).
    The first range holds the rows without a score."""
    tp, fp, fn, tn = cells.sum(axis=1).T.astype(float)
    precision, recall = tp / (tp + fp + EPSILON), tp / (tp + fn + EPSILON)
    with np.errstate(divide="ignore", invalid="ignore"):
        hard = (tp / (tp + fn) + tn / (fp + tn)) / 2
        pos, neg = (cells[:, 1:, a] + cells[:, 1:, b] for a, b in ((0, 2), (1, 3)))
        area = (neg * (pos.cumsum(axis=1) - pos / 2)).sum(axis=1) / (pos.sum(axis=1).astype(float) * neg.sum(axis=1))
    return np.stack([precision, recall, (tp + tn) / (tp + fp + fn + tn + EPSILON), 2 * precision * recall / (precision + recall + EPSILON), hard, area])


def _intervals(rows: pd.DataFrame) -> pd.DataFrame:
    group = rows["key"].iloc[0]
    cells = np.zeros((int(rows["bin"].max()) + 2, 4), np.int64)
    cells[rows["bin"].to_numpy() + 1] = rows[CELLS].to_numpy()
    n = int(cells.sum())
    draw = np.random.default_rng(zlib.crc32(str(group).encode()))
    some = [_metrics(draw.multinomial(n, cells.ravel() / n, DRAWS // 20).reshape(-1, *cells.shape)) for _ in range(20)]
    found, own = np.concatenate(some, axis=1), _metrics(cells[None])[:, 0]
    exact = own.copy()
    exact[-1] = rows["auc"].max()
    bounds = np.full((len(METRICS), 2), np.nan)
    for i, values in enumerate(found):
        values = values[~np.isnan(values)]
        if len(values) and not np.isnan(exact[i]):
            bounds[i] = np.clip(np.quantile(values, [0.025, 0.975]) + exact[i] - own[i], 0, 1)
    return pd.DataFrame({"key": group, "metric": METRICS, "n": n, "estimate": exact, "low": bounds[:, 0], "high": bounds[:, 1]})


def metric_intervals(counted: DataFrame) -> DataFrame:
    """(key, metric, n, estimate, low, high): each metric of a group with the bounds that hold 95% of
    all draws, from rows of (key, label, prediction, score)."""
    y, p = F.col("label"), F.col("prediction")
    outcome = [F.count_if((y == a) & (p == b)).alias(c) for c, a, b in zip(CELLS, (1.0, 0.0, 1.0, 0.0), (1.0, 1.0, 0.0, 0.0))]
    has_score = F.col("score").isNotNull() & ~F.isnan("score")
    counts = counted.where(has_score).groupBy("key", "score").agg(*outcome)
    running = curves.cumulative_counts(counts, ["key"], values=CELLS)
    so_far, here = (sum((F.col(f"{prefix}{c}") for c in CELLS), F.lit(0)) for prefix in ("cum_", ""))
    pos, neg = F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn")
    area = F.sum(neg.cast("double") * (F.col("cum_tp") + F.col("cum_fn") - pos / 2))
    totals = running.groupBy("key").agg(F.sum(here).alias("rows"), F.try_divide(area, F.sum(pos).cast("double") * F.sum(neg)).alias("auc"))
    # One row for each group, whatever the size of the log.
    binned = running.join(F.broadcast(totals), "key").withColumn("bin", F.floor((so_far - 1) * BINS / F.col("rows")).cast("int"))
    sums = [F.sum(c).cast("long").alias(c) for c in CELLS]
    cells = binned.groupBy("key", "bin").agg(*sums, F.max("auc").alias("auc"))
    rest = counted.where(~has_score).groupBy("key").agg(F.lit(-1).alias("bin"), *outcome, F.lit(None).cast("double").alias("auc"))
    return cells.unionByName(rest).groupBy("key").applyInPandas(
        _intervals, "key string, metric string, n long, estimate double, low double, high double")
