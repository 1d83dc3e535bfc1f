"""Model jobs: the laws their results must obey, and agreement between related jobs."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES
from tabclassify.operators import models
from tabclassify.plans import diagnosis, documents, samples
from tabclassify.sources.sinks import latest_run, output_path


def test_svm_terms_reproduce_margins(spark, sf001):
    terms = {r.term: r.coefficient for r in diagnosis.fit_linear_svm(spark, sf001).collect()}
    assert len(terms) == 21 and all(np.isfinite(v) for v in terms.values())
    scored = diagnosis.score_linear_svm(spark, sf001)
    table = samples.split_train_test(spark, sf001).where("split = 'test'")
    assert scored.count() == table.count()
    raw = spark.read.parquet(f"{sf001}/tumor_samples.parquet").dropDuplicates(["id"])
    joined = scored.join(raw, "id").limit(50).collect()
    for r in joined:
        margin = terms["intercept"] + sum(terms[m] * r[m] for m in MEASURES)
        assert margin == pytest.approx(r.margin, rel=1e-9, abs=1e-9)
        assert r.prediction == (1.0 if r.margin > 0 else 0.0)


def test_svm_report_meets_quality_floor(spark, sf001):
    row = diagnosis.svm_diagnosis_report(spark, sf001).first()
    assert row.tp + row.fp + row.fn + row.tn == row.n_test
    assert row.accuracy >= 0.90 and row.f1 >= 0.85
    wrong = diagnosis.svm_misclassified_samples(spark, sf001)
    by_outcome = {r.outcome: r["count"] for r in wrong.groupBy("outcome").count().collect()}
    assert by_outcome.get("FN", 0) == row.fn and by_outcome.get("FP", 0) == row.fp
    assert wrong.where((F.col("outcome") == "FP") != (F.col("margin") > 0)).count() == 0
    sites = diagnosis.svm_site_holdout_metrics(spark, sf001)
    totals = sites.agg(*[F.sum(c).alias(c) for c in ("n_test", "tp", "fp", "fn", "tn")]).first()
    assert (totals.n_test, totals.tp, totals.fp, totals.fn, totals.tn) == (
        row.n_test, row.tp, row.fp, row.fn, row.tn)


def test_forest_laws(spark, sf001):
    trees = diagnosis.fit_random_forest(spark, sf001).collect()
    assert len(trees) == 20
    for t in trees:
        assert 0 <= t.depth <= 5 and t.n_nodes % 2 == 1 and t.n_nodes <= 63
        assert t.root_feature in MEASURES or (t.root_feature is None and t.n_nodes == 1)
    row = diagnosis.forest_diagnosis_report(spark, sf001).first()
    assert row.tp + row.fp + row.fn + row.tn == row.n_test
    assert row.accuracy >= 0.88 and row.auc_score >= 0.93
    scored = diagnosis.score_random_forest(spark, sf001)
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0


def test_svm_scores_threshold_edge(spark):
    # A margin exactly at the threshold predicts 0.
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0)], "id long, label double, x double")
    df = df.withColumn("y", F.when(F.col("id") == 1, 1.0).otherwise(-1.0))
    table = models.prepare.assemble(df, ["x", "y"])
    model = models.fit_linear_svm(table, max_iter=5)
    scored = models.svm_scores(model, table)
    assert all((r.margin > 0) == (r.prediction == 1.0) for r in scored.collect())


def test_sites_are_tested_by_models_that_never_saw_them(spark, sf001):
    rows = diagnosis.unseen_site_validation(spark, sf001).collect()
    total = sum(r.n_test for r in rows)
    assert total > 0 and len({r.fold for r in rows}) == len(rows) <= 5
    for r in rows:
        assert r.n_train + r.n_test == total and r.tp + r.fp + r.fn + r.tn == r.n_test
        assert r.accuracy >= 0.85 and r.n_sites >= 1


def test_exported_trees_give_the_forests_probabilities(spark, sf001):
    nodes = {(r.tree, r.node_id): r for r in diagnosis.forest_tree_structure(spark, sf001).collect()}

    def malignant_share(tree, row):
        node = nodes[(tree, 0)]
        while not node.is_leaf:
            node = nodes[(tree, node.left_child if row[node.feature] <= node.threshold else node.right_child)]
        # A leaf keeps its Gini impurity 2p(1 - p) and the larger class.
        larger = (1 + max(0.0, 1 - 2 * node.impurity) ** 0.5) / 2
        return larger if node.prediction == 1.0 else 1 - larger

    raw = spark.read.parquet(f"{sf001}/tumor_samples.parquet").dropDuplicates(["id"])
    scored = diagnosis.score_random_forest(spark, sf001).join(raw, "id").collect()
    trees = {tree for tree, _ in nodes}
    assert len(trees) == 20 and scored
    for r in scored:
        assert r.probability == pytest.approx(np.mean([malignant_share(t, r) for t in trees]), abs=1e-6)


def test_tuned_svm_and_its_scored_rows(spark, sf001):
    rows = diagnosis.tuned_svm_diagnosis_report(spark, sf001).orderBy("candidate").collect()
    assert [(r.reg_param, r.threshold) for r in rows] == [(0.1, 0.0), (0.1, 0.1), (0.01, 0.0), (0.01, 0.1)]
    assert rows[0].mean_auc == rows[1].mean_auc and rows[2].mean_auc == rows[3].mean_auc
    best, = [r for r in rows if r.is_best]
    assert best.threshold == 0.0 and best.mean_auc == max(r.mean_auc for r in rows) and best.mean_auc >= 0.93
    scored = diagnosis.score_best_model(spark, sf001).collect()
    split = {r.id: r.label for r in samples.split_train_test(spark, sf001).where("split = 'test'").collect()}
    assert {r.id: r.label for r in scored} == split and len(scored) == len(split)
    assert {(r.reg_param, r.threshold) for r in scored} == {(best.reg_param, 0.0)}
    assert all(r.prediction == float(r.margin > 0) for r in scored)
    report = spark.read.parquet(latest_run(spark, output_path(spark, "diagnosis", "tuned_linear_svm", "report"))).first()
    cell = lambda label, prediction: sum((r.label, r.prediction) == (label, prediction) for r in scored)
    assert (report.n_test, report.tp, report.fp, report.fn, report.tn) == (
        len(scored), cell(1.0, 1.0), cell(0.0, 1.0), cell(1.0, 0.0), cell(0.0, 0.0)) and report.accuracy >= 0.9
    preview = spark.read.parquet(latest_run(spark, output_path(spark, "diagnosis", "tuned_linear_svm", "preview")))
    assert sorted(r.id for r in preview.collect()) == sorted(split)[:20]


def test_both_models_meet_the_same_test_rows(spark, sf001):
    rows = {r.model: r for r in diagnosis.diagnosis_model_comparison(spark, sf001).collect()}
    assert set(rows) == {diagnosis.SVM, diagnosis.FOREST}
    assert len({(r.n_test, r.tp + r.fn, r.fp + r.tn) for r in rows.values()}) == 1
    alone = diagnosis.svm_diagnosis_report(spark, sf001).first()
    assert all(rows[diagnosis.SVM][c] == alone[c] for c in ("n_test", "tp", "fp", "fn", "tn"))
    assert all(r.accuracy >= 0.88 and r.auc_score >= 0.93 for r in rows.values())


def test_poor_documents_are_found(spark, sf001):
    row = documents.doc_quality_svm_report(spark, sf001).first()
    ids = documents.document_samples(spark, sf001).select("id", "class").collect()
    test = [r for r in ids if int(hashlib.md5(f"42:{r.id}".encode()).hexdigest()[:8], 16) % 100 >= 80]
    assert (row.n_train, row.n_test) == (len(ids) - len(test), len(test))
    assert row.tp + row.fn == sum(r["class"] == "poor" for r in test) and row.tp + row.fp + row.fn + row.tn == row.n_test
    assert row.accuracy >= 0.9
