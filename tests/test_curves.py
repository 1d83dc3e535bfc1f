"""The distributed ROC operator against hand-checked values and a brute-force computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclassify.operators import curves, evaluation as ev

TINY = [  # id, label, score; predicted 1 when score > 0.5
    (1, 1.0, 0.9), (2, 1.0, 0.8), (3, 1.0, 0.7), (4, 0.0, 0.6), (5, 1.0, 0.5), (6, 0.0, 0.5),
    (7, 0.0, 0.4), (8, 1.0, 0.3), (9, 0.0, 0.2), (10, 0.0, 0.1), (11, 0.0, 0.05)]


def tiny(spark):
    df = spark.createDataFrame(TINY, "id int, label double, score double")
    return (df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
            .withColumn("g", F.lit("m")).repartition(3))


def cum_of(df, keys=("g",), n=None):
    return curves.cumulative_counts(curves.score_counts(df, list(keys)), list(keys), num_partitions=n)


def test_tiny_roc_points(spark):
    points = curves.roc_curve(cum_of(tiny(spark)), ["g"]).orderBy("rank").collect()
    assert [r.tp for r in points] == [0, 1, 2, 3, 3, 4, 4, 5, 5, 5, 5]
    assert [r.fp for r in points] == [0, 0, 0, 0, 1, 2, 3, 3, 4, 5, 6]
    assert points[0].threshold is None and points[0].rank == 0
    assert [r.threshold for r in points[1:]] == [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05]


def test_tiny_metrics(spark):
    counts = ev.metrics_table(ev.outcome_counts(tiny(spark), ["g"])).first()
    assert (counts.tp, counts.fp, counts.fn, counts.tn) == (3, 1, 2, 5)
    assert counts.precision == pytest.approx(0.75)
    assert counts.recall == pytest.approx(0.6)
    assert counts.accuracy == pytest.approx(0.727273, abs=1e-6)
    assert counts.f1 == pytest.approx(0.666667, abs=1e-6)
    assert counts.auc_hard == pytest.approx(0.716667, abs=1e-6)


def test_tiny_auc(spark):
    auc = curves.trapezoid_auc(cum_of(tiny(spark)), ["g"]).first()
    assert auc.auc == pytest.approx(0.85)
    assert auc.n_scored == 11


def test_reduced_points_drop_collinear(spark):
    kept = ev.reduced_points(cum_of(tiny(spark)), ["g"]).orderBy("rank").collect()
    thresholds = [r.threshold for r in kept]
    # 0.9, 0.8 and 0.7 make the same step, as do 0.2, 0.1 and 0.05; the first point always stays.
    assert thresholds == [None, 0.9, 0.7, 0.6, 0.5, 0.4, 0.3, 0.05]


def test_published_counts_give_published_metrics(spark):
    # Confusion counts that reproduce the reference project's printed figures.
    for (tp, fp, fn, tn), expected in [((32, 0, 3, 51), (0.999, 0.914, 0.965, 0.955)),
                                        ((32, 2, 3, 49), (0.941, 0.914, 0.942, 0.928))]:
        df = spark.createDataFrame([(tp, fp, fn, tn, tp + fp + fn + tn)], "tp long, fp long, fn long, tn long, n long")
        row = ev.metrics_table(df).first()
        got = (row.precision, row.recall, row.accuracy, row.f1)
        assert all(abs(g - e) < 1e-3 for g, e in zip(got, expected)), got


def brute_auc(labels, scores):
    pos = scores[labels == 1]
    neg = scores[labels != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    greater = (pos[:, None] > neg[None, :]).sum()
    ties = (pos[:, None] == neg[None, :]).sum()
    return (greater + 0.5 * ties) / (len(pos) * len(neg))


@pytest.mark.parametrize("seed,distinct", [(1, 5), (2, 50), (3, 5000)])
def test_auc_matches_brute_force_across_partitions(spark, seed, distinct):
    rng = np.random.default_rng(seed)
    rows = []
    for g, n in (("hot", 3000), ("a", 200), ("b", 7)):
        labels = (rng.random(n) < 0.3).astype(float)
        scores = np.round(rng.random(n) * distinct) / distinct + labels * 0.1
        rows += [(g, float(y), float(s)) for y, s in zip(labels, scores)]
    df = spark.createDataFrame(rows, "g string, label double, score double").repartition(5)
    got = {r.g: r.auc for r in curves.trapezoid_auc(cum_of(df, n=7), ["g"]).collect()}
    for g in ("hot", "a", "b"):
        sub = [(y, s) for gg, y, s in rows if gg == g]
        labels = np.array([y for y, _ in sub])
        scores = np.array([s for _, s in sub])
        expected = brute_auc(labels, scores)
        assert (got[g] is None) == (expected is None)
        if expected is not None:
            assert got[g] == pytest.approx(expected, abs=1e-12)


def test_cumulative_counts_are_exact_running_sums(spark):
    rng = np.random.default_rng(7)
    rows = [("x", float(rng.random() < 0.4), float(rng.integers(0, 300))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    cum = cum_of(df, n=6).orderBy("rank").collect()
    scores = sorted({s for _, _, s in rows}, reverse=True)
    assert [r.score for r in cum] == scores
    for r in cum:
        assert r.cum_pos == sum(1 for _, y, s in rows if s >= r.score and y == 1.0)
        assert r.cum_neg == sum(1 for _, y, s in rows if s >= r.score and y != 1.0)


def test_negated_scores_give_complement(spark):
    rng = np.random.default_rng(11)
    rows = [("m", float(rng.random() < 0.5), float(rng.normal())) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    a = curves.trapezoid_auc(cum_of(df), ["g"]).first().auc
    b = curves.trapezoid_auc(cum_of(df.withColumn("score", -F.col("score"))), ["g"]).first().auc
    assert a + b == pytest.approx(1.0)


def test_equal_scores_give_half_and_one_class_gives_null(spark):
    df = spark.createDataFrame([("m", 1.0, 0.3), ("m", 0.0, 0.3), ("n", 1.0, 0.2)],
                               "g string, label double, score double")
    got = {r.g: r.auc for r in curves.trapezoid_auc(cum_of(df), ["g"]).collect()}
    assert got == {"m": 0.5, "n": None}


def test_nan_and_null_scores_are_left_out(spark):
    df = spark.createDataFrame([("m", 1.0, 0.9), ("m", 0.0, float("nan")), ("m", 0.0, None), ("m", 0.0, 0.1)],
                               "g string, label double, score double")
    row = curves.trapezoid_auc(cum_of(df), ["g"]).first()
    assert row.n_scored == 2 and row.auc == 1.0


def test_binned_points_lie_on_curve_and_keep_area(spark):
    rng = np.random.default_rng(5)
    rows = [("m", float(rng.random() < 0.3), float(rng.random())) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    cum = cum_of(df)
    full = {r.score: (r.cum_pos, r.cum_neg) for r in cum.collect()}
    binned = curves.binned_counts(df, ["g"], num_bins=100)
    kept = binned.collect()
    assert 95 <= len(kept) <= 101
    assert all(full[r.score] == (r.cum_pos, r.cum_neg) for r in kept)
    rows_at = [0, *sorted(r.cum_pos + r.cum_neg for r in kept)]
    assert rows_at[-1] == 5000 and max(b - a for a, b in zip(rows_at, rows_at[1:])) <= 5000 / 100 + 10
    exact, approx = (curves.trapezoid_auc(c, ["g"]).first().auc for c in (cum, binned))
    assert abs(approx - exact) < 1e-2


def test_groups_with_few_scores_keep_their_whole_curve(spark):
    # One score makes up nearly all rows; others occur once. Both zeros are one score.
    few = [("few", float(i % 3 == 0), 0.5) for i in range(3000)] + [("few", 1.0, x) for x in (0.0, -0.0, 0.9, float("inf"))]
    odd = [("few", 1.0, float("nan")), ("few", None, 0.1), ("one", 0.0, 2.0), ("none", 1.0, None)]
    crowd = [("crowd", float(i % 2), float(i % 150)) for i in range(1500)]
    df = spark.createDataFrame(few + odd + crowd, "g string, label double, score double")
    cols = ["g", "score", "rank", "pos", "neg", "cum_pos", "cum_neg"]
    row_set = lambda c, g: sorted(map(tuple, c.where(F.col("g").isin(*g)).select(*cols).collect()))
    binned, cum = curves.binned_counts(df, ["g"], num_bins=100), cum_of(df)
    assert row_set(binned, ["few", "one", "none"]) == row_set(cum, ["few", "one", "none"])
    assert len(row_set(binned, ["crowd"])) <= 101
