"""Calibration, intervals and drift against plain computations over the same log."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabclassify.operators import isotonic, resampling
from tabclassify.plans import monitoring, score_log


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def log(root):
    log = pd.read_parquet(os.path.join(root, "screening_scores.parquet")).drop_duplicates("score_id")
    one = lambda v: v[1] if v is not None and len(v) > 1 else None
    log["score"] = [one(p if p is not None else r) for p, r in zip(log["probability"], log["raw_prediction"])]
    log["score"] = log["score"].astype(float)
    return log


def rising(values, weights):
    """The best rising fit: at each place the largest, over all starts, of the least mean up to any end."""
    sums, sizes = (np.concatenate([[0], np.cumsum(x)]) for x in (values, weights))
    out = []
    for i in range(len(values)):
        ends, starts = np.arange(i, len(values)) + 1, np.arange(i + 1)
        means = (sums[ends][None] - sums[starts][:, None]) / (sizes[ends][None] - sizes[starts][:, None])
        out.append(means.min(axis=1).max())
    return np.array(out)


def test_merged_blocks_are_the_best_rising_fit(spark):
    draw = random.Random(2)
    rows = [(k, float(s), draw.randint(0, m), m) for k in ("x", "y") for s in range(60) for m in [draw.randint(1, 4)]]
    got = isotonic.fit_blocks(spark.createDataFrame(rows, "key string, score double, pos long, n long")).toPandas()
    for key in ("x", "y"):
        mine, blocks = [r for r in rows if r[0] == key], got[got["key"] == key].sort_values("score")
        want = rising(np.array([r[2] for r in mine]), np.array([r[3] for r in mine]))
        place = np.searchsorted(blocks["score"], [r[1] for r in mine], "right") - 1
        assert np.allclose(blocks["value"].to_numpy()[place], want)


def test_calibrated_probabilities(spark, root, log):
    got = monitoring.calibrated_probabilities(spark, root).toPandas()
    scored = log[log["score"].notna()]
    assert sorted(got["score_id"]) == sorted(scored["score_id"])
    both = got.merge(scored[["score_id", "label"]], on="score_id")
    for _, rows in both.groupby("model"):
        known = rows[rows["label"].notna()]
        if len(known):
            assert abs(known["calibrated"].sum() - (known["label"] == 1).sum()) < 1e-6
            assert (np.diff(rows.sort_values("score")["calibrated"]) >= 0).all()
        else:
            assert rows["calibrated"].isna().all()


def test_intervals_repeat_and_fit_drawn_rows(spark, root, log):
    job = lambda: monitoring.metrics_confidence_intervals(spark, root).toPandas().sort_values(["model", "metric"]).reset_index(drop=True)
    got = job()
    pd.testing.assert_frame_equal(got, job())
    report = score_log.score_log_evaluation_report(spark, root).toPandas().set_index("model")
    counted = log[log["label"].notna() & log["prediction"].notna()]
    draw = np.random.default_rng(1)
    for model, rows in counted.groupby("model"):
        mine = got[got["model"] == model].set_index("metric")
        assert set(mine.index) == set(resampling.METRICS) and (mine["n"] == len(rows)).all()
        y, p = rows["label"].to_numpy() == 1, rows["prediction"].to_numpy() == 1
        for metric in resampling.METRICS:
            want = report.loc[model, metric]
            assert (np.isnan(want) and np.isnan(mine.loc[metric, "low"])) or abs(mine.loc[metric, "estimate"] - want) < 1e-9
        if min((y & p).sum(), (~y & p).sum(), (y & ~p).sum(), (~y & ~p).sum()) >= 20:
            s = rows["score"].to_numpy()
            drawn = [area(s[i], y[i]) for i in (draw.integers(0, len(y), len(y)) for _ in range(1500))]
            recall = [(y[i] & p[i]).sum() / y[i].sum() for i in (draw.integers(0, len(y), len(y)) for _ in range(3000))]
            for metric, values in (("auc_score", drawn), ("recall", recall)):
                low, high = np.quantile(values, [0.025, 0.975])
                assert abs(mine.loc[metric, "low"] - low) < 0.15 * (high - low) and abs(mine.loc[metric, "high"] - high) < 0.15 * (high - low)


def area(score, y):
    score, y = score[~np.isnan(score)], y[~np.isnan(score)]
    ranks = pd.Series(score).rank().to_numpy()
    return (ranks[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())


def test_drift_is_within_its_error(spark, root, log):
    got = monitoring.monthly_score_drift(spark, root).toPandas()
    scored = log[log["score"].notna()].copy()
    scored["month"] = pd.to_datetime(scored["scored_at"], utc=True).dt.strftime("%Y-%m-01")
    assert len(got) == len(scored.groupby(["model", "month"]))
    for r in got.itertuples():
        own = np.sort(scored[(scored["model"] == r.model) & (scored["month"] == str(r.month))]["score"])
        past = np.sort(scored[(scored["model"] == r.model) & (scored["month"] < str(r.month))]["score"])
        assert r.n_scored == len(own) and r.p10 <= r.p50 <= r.p90
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert (own < value).mean() <= share + 0.01 and (own <= value).mean() >= share - 0.01
        at = np.concatenate([own, past])
        shift = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(past, at, "right") / max(len(past), 1)).max()
        assert (np.isnan(r.shift) and not len(past)) or abs(r.shift - shift) <= 0.02


def test_corrections_know_only_the_past(spark, root, tmp_path):
    whole = monitoring.score_log_label_corrections(spark, root)
    day = sorted(r.day for r in whole.select("day").collect())
    if day:
        cut = day[len(day) // 2]
        for name in ("screening_scores", "label_confirmations"):
            table = spark.read.parquet(f"{root}/{name}.parquet")
            part = table.where(F.to_date("confirmed_at") <= F.lit(cut)) if name == "label_confirmations" else table
            part.write.parquet(str(tmp_path / f"{name}.parquet"))
        early = monitoring.score_log_label_corrections(spark, str(tmp_path))
        assert sorted(map(str, early.collect())) == sorted(map(str, whole.where(F.col("day") <= F.lit(cut)).collect()))
