"""Preparing the sample table for training: copies, classes, validity, labels, splits.

A sample is *valid* when its diagnosis, trimmed of Unicode white space and
upper-cased, is exactly B or M and all its measures are finite. Rows that
share an id are re-sent copies and count once. Labels number the classes by
falling frequency (ties alphabetical), so the rarer class is the positive 1.0.
Splits and folds come from a hash of the id, so they are repeatable and do
not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclassify.functions.columns import (
    MEASURES, all_finite, clean_class, fold_of, is_finite, split_hash, split_side)


def resolve_column(df: DataFrame, name: str) -> str:
    """The table's own spelling of a column name, matched case-insensitively."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"column {name!r} not found; columns are {df.columns}")
    return matches[0]


def dedup_samples(samples: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per sample id. Rows sharing an id are exact copies, so with few columns wanted
    it is enough to keep distinct rows, which needs no sort."""
    if columns is not None:
        return samples.select("id", *[c for c in columns if c != "id"]).distinct()
    return samples.dropDuplicates(["id"])


def with_class(samples: DataFrame, diagnosis: str = "diagnosis") -> DataFrame:
    return samples.withColumn("class", clean_class(diagnosis))


def validity(measures: Sequence[str] = MEASURES) -> Column:
    return F.col("class").isNotNull() & all_finite(measures)


def reject_reason(measures: Sequence[str] = MEASURES) -> Column:
    """Why a sample is not valid: its diagnosis, then the names of non-finite measures."""
    bad = F.concat_ws(",", *[F.when(~is_finite(m), F.lit(m)) for m in measures])
    return (F.when(F.col("class").isNull(), F.lit("invalid diagnosis"))
            .when(bad != "", F.concat(F.lit("non-finite measure: "), bad)))


def valid_samples(samples: DataFrame, extra: Sequence[str] = (),
                  measures: Sequence[str] = MEASURES) -> DataFrame:
    """Distinct valid samples: id, class, the measures and any ``extra`` columns."""
    rows = with_class(dedup_samples(samples, ["diagnosis", *measures, *extra]))
    return rows.where(validity(measures)).select("id", "class", *measures, *extra)


def label_index(valid: DataFrame) -> DataFrame:
    """(class, label, n): classes numbered 0.0, 1.0, ... by falling count, ties by class.

    One row per class present; the input holds at most the two valid classes, so
    the ordering window runs over at most two rows.
    """
    counts = valid.groupBy("class").agg(F.count("*").alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("class").asc())
    return counts.select("class", (F.row_number().over(order) - 1).cast("double").alias("label"), "n")


def encode_labels(valid: DataFrame, index: DataFrame) -> DataFrame:
    """Attaches each sample's label; the index has one row per valid class (at most two)."""
    return valid.join(F.broadcast(index.select("class", "label")), "class")


def with_split(df: DataFrame, train_percent: int = 80, num_folds: int = 5) -> DataFrame:
    """Adds h, split ('train'/'test') and, for training rows, fold."""
    h = split_hash("id")
    return (df.withColumn("h", h)
            .withColumn("split", split_side("h", train_percent))
            .withColumn("fold", F.when(F.col("split") == "train", fold_of("h", num_folds))))


def random_split(df: DataFrame, test_weight: float = 0.2, seed: int = 42) -> DataFrame:
    """Tags each row 'test' with probability ``test_weight``, by a seeded hash of its id, so
    that reading the table again never moves a sample to the other side."""
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    return df.withColumn("split", F.when(draw < 1.0 - test_weight, F.lit("train")).otherwise(F.lit("test")))


def assemble(df: DataFrame, measures: Sequence[str] = MEASURES, output: str = "features") -> DataFrame:
    """Packs the measures, unscaled and in order, into one feature vector."""
    return VectorAssembler(inputCols=list(measures), outputCol=output, handleInvalid="error").transform(df)
