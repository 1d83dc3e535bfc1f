"""Laws that the explanations of deployed and trained models must obey."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES
from tabclassify.operators import evaluation as ev, models
from tabclassify.operators.classify import classify
from tabclassify.plans import diagnosis
from tabclassify.sources.sinks import latest_run, output_path


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_surrogates_agree_with_deployed_models(spark, root):
    rows = diagnosis.deployed_model_surrogate(spark, root).collect()
    log = pd.read_parquet(os.path.join(root, "screening_scores.parquet"))
    assert {r.model for r in rows} == set(log["model"])
    samples = pd.read_parquet(os.path.join(root, "tumor_samples.parquet")).drop_duplicates("id")
    usable = set(samples[samples[list(MEASURES)].notna().all(axis=1)]["id"])
    for r in rows:
        scored = log[(log["model"] == r.model) & log["prediction"].notna() & log["sample_id"].isin(usable)]
        assert r.n_train + r.n_test == scored["sample_id"].nunique()
        assert r.agreement == r.n_agree / r.n_test and (r.n_test < 100 or r.agreement >= 0.8)
    weights = spark.read.parquet(latest_run(spark, output_path(spark, "deployed_model_surrogate", "weights")))
    assert weights.count() == 21 * len(rows)


def test_triage_finds_misjudged_samples(spark, root):
    rows = diagnosis.second_reading_triage(spark, root)
    known = rows.where("misjudged is not null").select(F.lit("all").alias("key"), F.col("misjudged").alias("label"), "risk")
    assert rows.where("misjudged is null").count() > 0 and rows.where("risk < 0 or risk > 1").count() == 0
    area = ev.score_auc(known, ["key"], "risk").first()
    assert area["n_scored"] < 1000 or area["auc"] >= 0.65


def test_importance_sums_the_gains_of_each_tree(spark):
    # Two made-up trees: the first splits twice, the second once; a third has no split.
    nodes = [(0, False, "texture_mean", 0.2, 100), (0, False, "area_se", 0.5, 20), (0, True, None, -1.0, 80), (1, False, "area_se", 0.1, 90), (2, True, None, -1.0, 90)]
    table = spark.createDataFrame(nodes, "tree int, is_leaf boolean, feature string, gain double, n_rows long")
    got = {r.measure: (round(r.importance, 9), r["rank"]) for r in models.feature_importance(table).collect()}
    assert got["area_se"] == (round((10 / 30 + 1) / 2, 9), 1) and got["texture_mean"] == (round(20 / 30 / 2, 9), 2)
    assert got["radius_mean"] == (0.0, 3) and sorted(v[1] for v in got.values()) == list(range(1, 21))
    assert {r.importance for r in models.feature_importance(table.where("is_leaf")).collect()} == {0.0}


def test_importance_of_the_fitted_forest(spark, root):
    rows = diagnosis.forest_feature_importance(spark, root).collect()
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9 and len(rows) == 20
    used = {r.feature for r in diagnosis.forest_tree_structure(spark, root).collect() if r.feature}
    assert {r.measure for r in rows if r.importance > 0} <= used


def test_samples_are_joined_with_the_log_once_to_learn_and_to_score(spark, root, monkeypatch):
    kept = []

    def watched(table, *args, **options):
        kept.append(table.is_cached)
        return classify(table, *args, **options)

    monkeypatch.setattr(diagnosis, "classify", watched)
    assert diagnosis.second_reading_triage(spark, root).count() > 0 and kept == [True]
