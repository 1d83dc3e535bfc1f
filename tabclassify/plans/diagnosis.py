"""Diagnosis models: train on valid samples, evaluate on held-out ones.

The workflow of each job: drop re-sent copies; keep valid samples (class B
or M after trimming and upper-casing, all twenty measures finite); number the
classes so the rarer one (malignant) is 1.0; split 80/20 by a hash of the id;
pack the measures into a vector; fit a linear SVM or a 20-tree random forest
on the training share; score the held-out share and report confusion counts,
smoothed metrics and ROC areas.

The prepared table is persisted for the length of a job because training
passes over it many times; the reports are written as tables under the
session's output folder and returned read back.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVCModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES, all_finite
from tabclassify.operators import curves, evaluation as ev, models, prepare, tuning
from tabclassify.operators.classify import classify
from tabclassify.sources.sinks import latest_run, new_run, output_path, source_key, write_result
from tabclassify.sources.tables import SAMPLES, SCORES, SITES, read_table

REPORT_METRICS = ["precision", "recall", "accuracy", "f1"]
SVM = "linear_svm"
FOREST = "random_forest"


@contextmanager
def prepared(spark: SparkSession, root: str, extra=("site_id",), columns=("*",)):
    """The valid, labelled, split and assembled samples, persisted while in use.

    Jobs that fit many models name the ``columns`` they need, to leave memory to the fits."""
    table = models.training_table(read_table(spark, root, SAMPLES), extra=extra).select(*columns)
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield table
    finally:
        table.unpersist()


def _train(table: DataFrame) -> DataFrame:
    return table.where(F.col("split") == "train")


def _test(table: DataFrame) -> DataFrame:
    return table.where(F.col("split") == "test")


def _held_out_report(scored: DataFrame, keys=()) -> DataFrame:
    """Counts over held-out rows, smoothed metrics and the hard AUC."""
    counts = ev.outcome_counts(scored, list(keys)).withColumnRenamed("n", "n_test")
    return ev.metrics_table(counts.withColumn("n", F.col("n_test"))).drop("n")


def _write_rejects(spark: SparkSession, root: str, name: str) -> None:
    """Rows that are not valid samples, with the reason, one per id."""
    rows = prepare.with_class(prepare.dedup_samples(read_table(spark, root, SAMPLES), ["diagnosis", *MEASURES]))
    rejects = rows.select("id", prepare.reject_reason().alias("reason")).where(F.col("reason").isNotNull())
    write_result(rejects, output_path(spark, "diagnosis", name, "rejected"))


def _write_scored(spark: SparkSession, scored: DataFrame, name: str) -> str:
    return write_result(scored, output_path(spark, "diagnosis", "scored", name))


def model_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the models fitted on one folder of tables lie."""
    return output_path(spark, "diagnosis", "models", name, source_key(root))


def _save_model(spark: SparkSession, root: str, model, name: str) -> str:
    path = new_run(model_path(spark, root, name))
    model.save(path)
    return path


# Linear SVM ---------------------------------------------------------------

def fit_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """Fits the SVM on the training share; returns its weights (original scale) and intercept.

    The fitted model is saved for later scoring.
    """
    with prepared(spark, root) as table:
        model = models.fit_linear_svm(_train(table))
    _save_model(spark, root, model, SVM)
    return models.svm_terms(spark, model)


def score_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """Held-out samples with the SVM's margin and 0/1 prediction."""
    with prepared(spark, root) as table:
        model = models.fit_linear_svm(_train(table))
        path = write_result(models.svm_scores(model, _test(table)), output_path(spark, "score_linear_svm"))
    return spark.read.parquet(path)


def svm_diagnosis_report(spark: SparkSession, root: str) -> DataFrame:
    """Trains the SVM and reports held-out counts, hard AUC and smoothed metrics in one row.

    Also writes the rejected rows, the label mapping, this model's scored test
    rows, and the fitted model.
    """
    _write_rejects(spark, root, SVM)
    with prepared(spark, root) as table:
        write_result(prepare.label_index(table.select("class")), output_path(spark, "diagnosis", "label_index"))
        train = _train(table)
        model = models.fit_linear_svm(train)
        n_train = train.count()
        scored_path = _write_scored(spark, models.svm_scores(model, _test(table)), SVM)
    _save_model(spark, root, model, SVM)
    scored = spark.read.parquet(scored_path)
    report = _held_out_report(scored).select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
        "tp", "fp", "fn", "tn", "auc_hard", *REPORT_METRICS)
    path = write_result(report, output_path(spark, "diagnosis", SVM, "report"))
    return spark.read.parquet(path)


def svm_misclassified_samples(spark: SparkSession, root: str) -> DataFrame:
    """Held-out samples the SVM gets wrong, with site, margin and two key measures, for review."""
    with prepared(spark, root) as table:
        model = models.fit_linear_svm(_train(table))
        scored = models.svm_scores(model, _test(table),
                                   keep=("id", "site_id", "label", "radius_mean", "concavity_mean"))
        wrong = scored.where(F.col("prediction") != F.col("label")).select(
            "id", "site_id", "label", "margin",
            F.when(F.col("label") == 1.0, "FN").otherwise("FP").alias("outcome"),
            "radius_mean", "concavity_mean")
        path = write_result(wrong, output_path(spark, "svm_misclassified_samples"))
    return spark.read.parquet(path)


def svm_site_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The SVM's held-out counts and accuracy per sending site."""
    with prepared(spark, root) as table:
        model = models.fit_linear_svm(_train(table))
        scored = models.svm_scores(model, _test(table), keep=("id", "site_id", "label"))
        counts = ev.outcome_counts(scored, ["site_id"]).withColumnRenamed("n", "n_test")
        sites = read_table(spark, root, SITES).select("site_id", "site_code")
        out = counts.join(sites, "site_id").select(
            "site_id", "site_code", "n_test", "tp", "fp", "fn", "tn",
            ((F.col("tp") + F.col("tn")) / (F.col("n_test") + F.lit(1e-10))).alias("accuracy"))
        path = write_result(out, output_path(spark, "svm_site_holdout_metrics"))
    return spark.read.parquet(path)


def unseen_site_validation(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """How the SVM does at sites that it has never seen, one row per fold of sites.

    A site's fold is its id modulo ``folds``; each fold is tested with a model trained on
    all the others, so samples from at least two folds are needed.
    """
    with prepared(spark, root, columns=("site_id", "label", "features")) as table:
        table = table.withColumn("site_fold", F.pmod("site_id", F.lit(folds)).cast("int"))
        present = sorted(r.site_fold for r in table.where("site_fold is not null").select("site_fold").distinct().collect())
        n_samples = table.count()
        scored = None
        for fold in present:
            model = models.fit_linear_svm(table.where(~F.col("site_fold").eqNullSafe(fold)))
            rows = models.svm_scores(model, table.where(F.col("site_fold") == fold), keep=("site_fold", "site_id", "label"))
            scored = rows if scored is None else scored.unionByName(rows)
        by_site = ev.outcome_counts(scored, ["site_fold", "site_id"])
        counts = by_site.groupBy(F.col("site_fold").alias("fold")).agg(
            F.count("*").alias("n_sites"), *[F.sum(c).alias(c) for c in ("n", "tp", "fp", "fn", "tn")])
        out = ev.metrics_table(counts.withColumn("n_test", F.col("n"))).select(
            "fold", "n_sites", (F.lit(n_samples) - F.col("n_test")).cast("bigint").alias("n_train"), "n_test",
            "tp", "fp", "fn", "tn", *REPORT_METRICS)
        path = write_result(out, output_path(spark, "unseen_site_validation"))
    return spark.read.parquet(path)


def load_svm(spark: SparkSession, root: str) -> LinearSVCModel:
    """The SVM that ``svm_diagnosis_report`` saved for these tables, fitting it first if absent."""
    path = model_path(spark, root, SVM)
    if latest_run(spark, path) is None:
        svm_diagnosis_report(spark, root)
    return LinearSVCModel.load(latest_run(spark, path))


# Random forest ------------------------------------------------------------

def _fit_and_save_forest(spark: SparkSession, root: str, table: DataFrame):
    model = models.fit_random_forest(_train(table))
    return model, _save_model(spark, root, model, FOREST)


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fits the 20-tree forest and describes each tree: depth, node count, root split.

    The fitted model is saved; the description is read from the saved node table.
    """
    with prepared(spark, root) as table:
        _, path = _fit_and_save_forest(spark, root, table)
    return models.tree_summary(models.forest_nodes(spark, path))


def forest_tree_structure(spark: SparkSession, root: str) -> DataFrame:
    """Every split and leaf of the fitted forest as a table of nodes, for review."""
    with prepared(spark, root) as table:
        _, path = _fit_and_save_forest(spark, root, table)
    nodes = models.forest_nodes(spark, path)
    out = write_result(nodes, output_path(spark, "forest_tree_structure"))
    return spark.read.parquet(out)


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The twenty measures, ranked by how much the fitted forest relies on them."""
    with prepared(spark, root) as table:
        _, path = _fit_and_save_forest(spark, root, table)
    return models.feature_importance(models.forest_nodes(spark, path))


def score_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out samples with the forest's class-1 probability and prediction."""
    with prepared(spark, root) as table:
        model = models.fit_random_forest(_train(table))
        path = write_result(models.forest_scores(model, _test(table)), output_path(spark, "score_random_forest"))
    return spark.read.parquet(path)


def forest_diagnosis_report(spark: SparkSession, root: str) -> DataFrame:
    """Trains the forest and reports held-out counts, metrics, hard AUC and probability AUC.

    Also writes the rejected rows, the four-cell confusion matrix, the ROC
    points of the probability, the scored test rows and the fitted model.
    """
    _write_rejects(spark, root, FOREST)
    with prepared(spark, root) as table:
        model, _ = _fit_and_save_forest(spark, root, table)
        scored_path = _write_scored(spark, models.forest_scores(model, _test(table))
                                    .withColumnRenamed("probability", "score"), FOREST)
    scored = spark.read.parquet(scored_path).withColumn("model", F.lit(FOREST))
    counts = ev.outcome_counts(scored, ["model"])
    cum = curves.cumulative_counts(curves.score_counts(scored, ["model"]), ["model"])
    base = ["diagnosis", FOREST]
    write_result(ev.confusion_cells(counts, ["model"]).drop("model"), output_path(spark, *base, "confusion_matrix"))
    write_result(curves.roc_curve(cum, ["model"]).drop("model"), output_path(spark, *base, "roc_points"))
    auc = curves.trapezoid_auc(cum, ["model"]).select("model", F.col("auc").alias("auc_score"))
    report = (_held_out_report(scored, ["model"]).join(auc, "model", "left")
              .select(F.col("n_test").cast("bigint"), "tp", "fp", "fn", "tn", *REPORT_METRICS,
                      "auc_hard", "auc_score"))
    path = write_result(report, output_path(spark, *base, "report"))
    return spark.read.parquet(path)


# Both models --------------------------------------------------------------

def diagnosis_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The SVM and the forest trained on the same split, held-out metrics side by side."""
    with prepared(spark, root) as table:
        train, test = _train(table), _test(table)
        svm = models.svm_scores(models.fit_linear_svm(train), test).select(
            F.lit(SVM).alias("model"), "label", F.col("margin").alias("score"), "prediction")
        forest = models.forest_scores(models.fit_random_forest(train), test).select(
            F.lit(FOREST).alias("model"), "label", F.col("probability").alias("score"), "prediction")
        scored_path = write_result(svm.unionByName(forest), output_path(spark, "diagnosis_model_comparison", "scored"))
    scored = spark.read.parquet(scored_path)
    cum = curves.cumulative_counts(curves.score_counts(scored, ["model"]), ["model"])
    auc = curves.trapezoid_auc(cum, ["model"]).select("model", F.col("auc").alias("auc_score"))
    report = (_held_out_report(scored, ["model"]).join(auc, "model", "left")
              .select("model", F.col("n_test").cast("bigint"), "tp", "fp", "fn", "tn", *REPORT_METRICS,
                      "auc_hard", "auc_score"))
    path = write_result(report, output_path(spark, "diagnosis_model_comparison", "report"))
    return spark.read.parquet(path)


# Deployed models ----------------------------------------------------------

def _measured(spark: SparkSession, root: str) -> DataFrame:
    """Samples with twenty finite measures, whatever their diagnosis, one row per id."""
    return prepare.dedup_samples(read_table(spark, root, SAMPLES), MEASURES).where(all_finite())


def deployed_model_surrogate(spark: SparkSession, root: str) -> DataFrame:
    """How well a linear SVM imitates each deployed model, whose weights are not at hand.

    It learns from the model's logged decisions, the latest for each sample. Its weights, written
    as a table, then explain the deployed model as far as both agree on held-out samples.
    """
    log = ev.dedup_by_key(read_table(spark, root, SCORES).where("prediction is not null"), "score_id", ["model", "sample_id", "scored_at", "prediction"])
    decided = log.groupBy("model", F.col("sample_id").alias("id")).agg(F.max_by("prediction", F.struct("scored_at", "score_id")).alias("label"))
    table = prepare.assemble(prepare.with_split(decided.join(_measured(spark, root), "id"))).select("model", "id", "label", "split", "features")
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A handful of deployed models, each with its own fit.
        counts = _train(table).groupBy("model").agg(F.count("*").alias("n"), F.countDistinct("label").alias("classes")).where("classes = 2").collect()
        reports, weights = [], []
        for name, n_train in sorted((r["model"], r["n"]) for r in counts):
            own = table.where(F.col("model") == name)
            model = models.fit_linear_svm(_train(own))
            weights.append(models.svm_terms(spark, model).withColumn("model", F.lit(name)))
            agrees = F.count_if(F.col("prediction") == F.col("label"))
            reports.append(models.svm_scores(model, _test(own)).agg(F.count("*").alias("n_test"), agrees.alias("n_agree")).select(
                F.lit(name).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "n_agree",
                F.try_divide("n_agree", "n_test").alias("agreement")))
        if not reports:
            return spark.createDataFrame([], "model string, n_train bigint, n_test bigint, n_agree bigint, agreement double")
        base = "deployed_model_surrogate"
        write_result(reduce(DataFrame.unionByName, weights).select("model", "term", "position", "coefficient"), output_path(spark, base, "weights"))
        return spark.read.parquet(write_result(reduce(DataFrame.unionByName, reports), output_path(spark, base, "report")))
    finally:
        table.unpersist()


def second_reading_triage(spark: SparkSession, root: str) -> DataFrame:
    """The risk that a deployed model misjudges a sample, for all samples that did not teach it.

    A forest learns from the measures which samples some model got wrong. Samples without a judged
    entry are scored too. Without both kinds among the training samples there is nothing to learn,
    and the result is empty.
    """
    log = ev.counted(read_table(spark, root, SCORES)).select(F.col("sample_id").alias("id"), (F.col("label") != F.col("prediction")).alias("wrong"))
    judged = log.groupBy("id").agg(F.max("wrong").cast("double").alias("misjudged"))
    measured = read_table(spark, root, SAMPLES).where(all_finite()).select("id")
    known = prepare.with_split(judged.where("misjudged is not null").join(measured, "id", "left_semi")).where("split = 'train'") \
        .select("misjudged").distinct().count()
    if known < 2:
        return spark.createDataFrame([], "id bigint, misjudged double, risk double")
    # Read again to score the samples, so that dropping copies and joining them happens once.
    table = _measured(spark, root).join(judged, "id", "left").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = classify(table, "misjudged", "id", models.random_forest(), features=MEASURES, positive_label=1.0)
        rows = result.scored.select("id", F.col("label").alias("misjudged"), F.col("score").alias("risk"))
        return spark.read.parquet(write_result(rows, output_path(spark, "second_reading_triage")))
    finally:
        table.unpersist()


# Cross-validated SVM ------------------------------------------------------

CV_COLUMNS = ("id", "label", "split", "fold", "features")


def _cv_folds(spark: SparkSession, table: DataFrame) -> DataFrame:
    folds = tuning.cross_validate(_train(table))
    path = write_result(folds, output_path(spark, "diagnosis", "cross_validation", "folds"))
    return spark.read.parquet(path)


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validation of the four SVM candidates: margin ROC area per fold."""
    with prepared(spark, root, extra=(), columns=CV_COLUMNS) as table:
        return _cv_folds(spark, table)


def _score_winner(spark: SparkSession, table: DataFrame, summary: DataFrame) -> DataFrame:
    _, reg, threshold = tuning.best_candidate(summary)
    model = models.fit_linear_svm(_train(table), reg_param=reg, threshold=threshold)
    scored = models.svm_scores(model, _test(table)).select(
        "id", "label", F.lit(reg).alias("reg_param"), F.lit(threshold).alias("threshold"),
        "margin", "prediction")
    path = _write_scored(spark, scored, "tuned_linear_svm")
    return spark.read.parquet(path)


def score_best_model(spark: SparkSession, root: str) -> DataFrame:
    """The best cross-validated candidate refitted on all training rows, scoring the test rows."""
    with prepared(spark, root, extra=(), columns=CV_COLUMNS) as table:
        summary = tuning.summarize(_cv_folds(spark, table))
        return _score_winner(spark, table, summary)


def tuned_svm_diagnosis_report(spark: SparkSession, root: str) -> DataFrame:
    """Chooses the SVM's regularization and threshold by five-fold cross-validation.

    Returns one row per candidate with its mean fold AUC and the winner marked;
    refits the winner on all training rows, writes its scored test rows, a
    preview of the first 20 by id, and its held-out metrics report.
    """
    with prepared(spark, root, extra=(), columns=CV_COLUMNS) as table:
        n_train = _train(table).count()
        summary_path = write_result(tuning.summarize(_cv_folds(spark, table)),
                                   output_path(spark, "diagnosis", "cross_validation", "candidates"))
        summary = spark.read.parquet(summary_path)
        scored = _score_winner(spark, table, summary)
    base = ["diagnosis", "tuned_linear_svm"]
    write_result(models.first_by_key(scored, "id"), output_path(spark, *base, "preview"))
    report = _held_out_report(scored).select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
        "tp", "fp", "fn", "tn", "auc_hard", *REPORT_METRICS)
    write_result(report, output_path(spark, *base, "report"))
    return summary.select("candidate", "reg_param", "threshold", "mean_auc", "is_best")



# The seeded random split --------------------------------------------------

# Precision, recall, accuracy and F1 that this experiment was first reported with, on other samples.
PUBLISHED = {SVM: (0.999, 0.914, 0.965, 0.955), FOREST: (0.941, 0.914, 0.942, 0.928)}


def project_random_split_replay(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Both models trained on a seeded random 80/20 split, held-out metrics per model beside
    the published ones. The draw depends on a sample's id alone, so both see the same split."""
    with prepared(spark, root) as table:
        drawn = prepare.random_split(table.select("id", "label", "features"), seed=seed)
        train, test = _train(drawn), _test(drawn)
        n_train = train.count()
        svm = models.svm_scores(models.fit_linear_svm(train), test).select(
            F.lit(SVM).alias("model"), "label", "prediction")
        forest = models.forest_scores(models.fit_random_forest(train, seed=seed), test).select(
            F.lit(FOREST).alias("model"), "label", "prediction")
        known = F.create_map(*[x for name, values in PUBLISHED.items() for x in (F.lit(name), F.array(*map(F.lit, values)))])
        report = _held_out_report(svm.unionByName(forest), ["model"]).select(
            "model", F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
            "tp", "fp", "fn", "tn", "auc_hard", *REPORT_METRICS,
            *[known[F.col("model")][i].alias(f"published_{m}") for i, m in enumerate(REPORT_METRICS)])
        path = write_result(report, output_path(spark, "project_random_split_replay"))
    return spark.read.parquet(path)
