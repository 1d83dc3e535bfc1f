"""Training and scoring the two classifiers, and describing a fitted forest.

Both models are Spark ML estimators, so fitting is distributed: each
iteration of the linear SVM is one pass over the training rows with
partial sums combined in a tree, and the forest collects split statistics
per node from all partitions. Only model parameters reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    LinearSVC, LinearSVCModel, RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES
from tabclassify.operators import prepare

ROWS_PER_TASK = 250_000


def training_table(samples: DataFrame, extra: Sequence[str] = (), measures: Sequence[str] = MEASURES,
                   train_percent: int = 80, num_folds: int = 5) -> DataFrame:
    """Valid, labelled, split samples with their feature vector.

    Columns: id, class, label, h, split, fold (training rows only), features,
    the measures and any ``extra`` columns.
    """
    valid = prepare.valid_samples(samples, extra=extra, measures=measures)
    labelled = prepare.encode_labels(valid, prepare.label_index(valid))
    return prepare.assemble(prepare.with_split(labelled, train_percent, num_folds), measures)


def linear_svm(reg_param: float = 0.0, max_iter: int = 50, tol: float = 1e-6,
               threshold: float = 0.0) -> LinearSVC:
    """Hinge-loss linear classifier with intercept and standardized features."""
    return LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                     tol=tol, threshold=threshold, fitIntercept=True, standardization=True)


def in_full_partitions(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of about ``ROWS_PER_TASK`` rows, never more than they have.

    An iterative fit passes over its rows dozens of times, and on small partitions each pass
    mostly starts tasks. Counting also fills the cache of a persisted table in parallel first.
    """
    return rows.coalesce(max(1, -(-rows.count() // ROWS_PER_TASK)))


def fit_linear_svm(train: DataFrame, reg_param: float = 0.0, max_iter: int = 50,
                   threshold: float = 0.0) -> LinearSVCModel:
    """Fits the SVM on ``train``, which should be persisted."""
    return linear_svm(reg_param, max_iter, threshold=threshold).fit(in_full_partitions(train))


def svm_scores(model: LinearSVCModel, rows: DataFrame, keep: Sequence[str] = ("id", "label"),
               threshold: float | None = None) -> DataFrame:
    """``keep`` columns plus margin = w.x + b and prediction = 1.0 when margin > threshold."""
    t = model.getThreshold() if threshold is None else threshold
    scored = model.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])
    return scored.select(*keep, "margin",
                         F.when(F.col("margin") > F.lit(t), 1.0).otherwise(0.0).alias("prediction"))


def svm_terms(spark: SparkSession, model: LinearSVCModel, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per term: each measure's weight on the original scale, and the intercept."""
    rows = [(m, i, float(w)) for i, (m, w) in enumerate(zip(measures, model.coefficients.toArray()), 1)]
    rows.append(("intercept", 0, float(model.intercept)))
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def random_forest(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
                  seed: int = 42) -> RandomForestClassifier:
    """Bootstrapped Gini trees trying the square root of the feature count per split."""
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                  featureSubsetStrategy="sqrt", subsamplingRate=1.0, bootstrap=True,
                                  seed=seed)


def fit_random_forest(train: DataFrame, seed: int = 42) -> RandomForestClassificationModel:
    return random_forest(seed=seed).fit(train)


def forest_scores(model: RandomForestClassificationModel, rows: DataFrame,
                  keep: Sequence[str] = ("id", "label")) -> DataFrame:
    """``keep`` columns plus the averaged class-1 probability and prediction (> 0.5)."""
    scored = model.transform(rows).withColumn("probability_1", vector_to_array("probability")[1])
    return scored.select(*keep, F.col("probability_1").alias("probability"),
                         F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def forest_nodes(spark: SparkSession, model_path: str, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Every node of a saved forest: tree, node id, depth, split or leaf values.

    Reads the node table that Spark ML writes when a forest is saved, so the
    description comes from the persisted model itself. Depth is found by
    walking parent links one level at a time (at most the forest's depth).
    """
    raw = spark.read.parquet(f"{model_path}/data")
    nodes = raw.select(F.col("treeID").cast("int").alias("tree"), "nodeData.*")
    feature_names = F.array(*[F.lit(m) for m in measures])
    nodes = nodes.select(
        "tree", F.col("id").cast("int").alias("node_id"),
        (F.col("leftChild") < 0).alias("is_leaf"),
        F.when(F.col("leftChild") >= 0, F.col("split.featureIndex")).alias("feature_index"),
        F.when(F.col("leftChild") >= 0,
               F.element_at(feature_names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(F.col("leftChild") >= 0,
               F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)).alias("threshold"),
        F.when(F.col("leftChild") >= 0, F.col("leftChild").cast("int")).alias("left_child"),
        F.when(F.col("leftChild") >= 0, F.col("rightChild").cast("int")).alias("right_child"),
        F.col("prediction"), F.col("impurity"), F.col("gain"),
        F.col("rawCount").alias("n_rows"))
    children = nodes.where(~F.col("is_leaf")).select(
        "tree", F.explode(F.array("left_child", "right_child")).alias("node_id"),
        F.col("node_id").alias("parent_id"))
    linked = nodes.join(children, ["tree", "node_id"], "left")
    # Depth: the root has no parent; each level below adds one.
    level = linked.where(F.col("parent_id").isNull()).select("tree", "node_id", F.lit(0).alias("depth"))
    frontier = level
    for d in range(1, 64):
        frontier = (linked.join(frontier.select("tree", F.col("node_id").alias("parent_id")),
                                ["tree", "parent_id"])
                    .select("tree", "node_id", F.lit(d).alias("depth")))
        if frontier.isEmpty():
            break
        level = level.unionByName(frontier)
    return nodes.join(level, ["tree", "node_id"])


def feature_importance(nodes: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(measure, importance, rank): how much of the trees' impurity the splits on each measure remove.

    A split's gain counts for each row of its node. Each tree's gains are shares of its total, and
    the trees' shares are averaged. Measures that no tree uses have importance 0.
    """
    gains = nodes.where(~F.col("is_leaf")).groupBy("tree", "feature").agg(F.sum(F.col("gain") * F.col("n_rows")).alias("gain"))
    shares = gains.withColumn("share", F.try_divide("gain", F.sum("gain").over(Window.partitionBy("tree"))))
    found = shares.groupBy(F.col("feature").alias("measure")).agg(F.sum("share").alias("share"))
    every = nodes.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, measures))).alias("place", "measure"))
    # One row per measure from here on.
    share = F.coalesce("share", F.lit(0.0))
    total = every.join(found, "measure", "left").withColumn("importance", F.coalesce(
        F.try_divide(share, F.sum(share).over(Window.partitionBy())), F.lit(0.0)))
    order = Window.orderBy(F.col("importance").desc(), "place")
    return total.select("measure", "importance", F.row_number().over(order).alias("rank"))


def tree_summary(nodes: DataFrame) -> DataFrame:
    """One row per tree: its depth, node count and the measure split at its root."""
    return nodes.groupBy("tree").agg(
        F.max("depth").cast("int").alias("depth"), F.count("*").cast("int").alias("n_nodes"),
        F.max(F.when(F.col("depth") == 0, F.col("feature"))).alias("root_feature"))


def first_by_key(rows: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest key, in order (a top-n, never a full sort)."""
    return rows.orderBy(F.col(key).asc()).limit(n)

