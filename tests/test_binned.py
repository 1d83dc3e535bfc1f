"""Binned ROC jobs stay within their allowed error of the exact ones."""

from pyspark.sql import functions as F

from tabclassify.plans import score_log


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r.model: (r.n_scored, r.auc) for r in score_log.auc_trapezoid(spark, sf001).collect()}
    binned = {r.model: (r.n_scored, r.auc) for r in score_log.auc_margin_binned(spark, sf001, num_bins=50).collect()}
    assert set(binned) == {m for m, (_, a) in exact.items() if a is not None}
    for m, (n, a) in binned.items():
        assert n == exact[m][0]
        assert abs(a - exact[m][1]) <= 1e-2
    full = {r.model: (r.n_scored, r.auc) for r in score_log.auc_margin_binned(spark, sf001).collect()}
    for m, (n, a) in full.items():
        assert abs(a - exact[m][1]) <= 1e-3
        if m.startswith("rforest"):
            assert abs(a - exact[m][1]) <= 1e-12


def test_binned_points_are_points_of_the_full_curve(spark, sf001):
    full = score_log.roc_points(spark, sf001).where(F.col("threshold").isNotNull())
    kept = score_log.roc_points_binned(spark, sf001, num_bins=100).where(F.col("threshold").isNotNull())
    per_model = {r.model: r["count"] for r in kept.groupBy("model").count().collect()}
    assert all(n <= 101 for n in per_model.values())
    cols = ["model", "threshold", "tp", "fp"]
    assert kept.select(*cols).subtract(full.select(*cols)).count() == 0
    lowest = full.groupBy("model").agg(F.max("rank").alias("rank")).join(full, ["model", "rank"])
    assert lowest.select(*cols).subtract(kept.select(*cols)).count() == 0
