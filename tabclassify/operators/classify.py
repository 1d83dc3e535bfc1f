"""Training and testing a two-class model on any table with a class column."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclassify.functions.columns import is_finite, split_hash, split_side
from tabclassify.operators import evaluation as ev, models
from tabclassify.operators.prepare import resolve_column


class Classified(NamedTuple):
    """A fitted model, the rows that it did not learn from with its verdicts, and how good these are."""

    model: Model
    scored: DataFrame
    report: DataFrame


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def positive_class(table: DataFrame, target: str, positive_label=None):
    """The class to find: the one named, else the rarer one, the later in order if they tie.

    Raises ValueError unless the column holds exactly two classes, the named one among them.
    """
    found = table.where(F.col(target).isNotNull()).groupBy(target).agg(F.count("*").alias("n")).limit(3).collect()
    counts = {row[target]: row["n"] for row in found}
    if len(counts) != 2:
        raise ValueError(f"column {target!r} must hold exactly two classes, found {sorted(map(str, counts))}"
                         + (" and perhaps more" if len(counts) > 2 else ""))
    if positive_label is not None and positive_label not in counts:
        raise ValueError(f"{positive_label!r} is not a class of {target!r}: {sorted(map(str, counts))}")
    rarest = sorted(sorted(counts, reverse=True), key=counts.get)[0]
    return rarest if positive_label is None else positive_label


def _check_features(rows: DataFrame, features: Sequence[str]) -> None:
    """Raises ValueError if a feature has a value that is no finite number, naming all such columns."""
    bad = rows.agg(*[F.count_if(~is_finite(F.col("features")[i])).alias(f"n{i}") for i in range(len(features))]).first()
    if found := [f"{name} ({n} rows)" for name, n in zip(features, bad) if n]:
        raise ValueError(f"features must be finite numbers in every row: {', '.join(found)}")


def classify(table: DataFrame, target: str, id_col: str | None = None, estimator: Estimator | None = None,
             features: Sequence[str] | None = None, positive_label=None, train_percent: int = 80) -> Classified:
    """Trains on a repeatable share of the rows and tests on the others.

    ``features`` are by default all numeric columns but the id and the target; names match in any
    case. A feature that is null, NaN or infinite in some row raises ValueError. The split hashes
    the id, or the whole row in a table without one. Rows without a class are scored, but neither
    learned from nor tested. The default model is a linear SVM.

    ``scored`` has the id (without one, ``key``), label (1.0 for the positive class), score and
    prediction. ``report`` has one row: positive_class, n_train, n_test, the confusion counts and
    the metrics.
    """
    target = resolve_column(table, target)
    id_col = id_col and resolve_column(table, id_col)
    if features is None:
        features = [f.name for f in table.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in (target, id_col)]
    features = [resolve_column(table, f) for f in features]
    key = _quoted(id_col) if id_col else F.xxhash64(*map(_quoted, table.columns))
    rows = table.select(key.alias("key"), _quoted(target).alias("class"), F.array(*[_quoted(c).cast("double") for c in features]).alias("features"))
    rows = rows.withColumn("split", split_side(split_hash("key"), train_percent)).persist()
    try:
        _check_features(rows, features)
        positive = positive_class(rows, "class", positive_label)
        # Plain names, so that the table's own may have dots.
        spread = rows.select("key", "split", (F.col("class") == F.lit(positive)).cast("double").alias("label"),
                             *[F.col("features")[i].alias(f"f{i}") for i in range(len(features))])
        packed = VectorAssembler(inputCols=[f"f{i}" for i in range(len(features))], outputCol="features").transform(spread)
        packed = packed.select("key", "split", "label", "features")
        train = packed.where("split = 'train' and label is not null")
        model, n_train = (estimator or models.linear_svm()).fit(models.in_full_partitions(train)), train.count()
        judged = model.transform(packed.where("split <> 'train' or label is null"))
        values = "probability" if "probability" in judged.columns else "rawPrediction"
        scored = judged.select(F.col("key").alias(id_col or "key"), "label", vector_to_array(values)[1].alias("score"), "prediction")
        report = ev.metrics_table(ev.outcome_counts(scored, [])).select(
            F.lit(str(positive)).alias("positive_class"), F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
            "tp", "fp", "fn", "tn", "auc_hard", "precision", "recall", "accuracy", "f1")
        # One row, computed while the rows are at hand.
        return Classified(model, scored, table.sparkSession.createDataFrame(report.collect(), report.schema))
    finally:
        rows.unpersist()
