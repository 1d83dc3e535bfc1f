"""Cleaning, validity, labels and the hash split."""

import pytest

from tabclassify.functions.columns import MEASURES, clean_class, split_hash
from tabclassify.operators import prepare


def test_clean_class_trims_unicode_space_and_upper_cases(spark):
    # Diagnoses as sites send them, invented for the test.
    raw = ["B", " m", "M ", "b ", "Benign", "", None, "MM", "  b\t"]
    df = spark.createDataFrame([(r,) for r in raw], "d string")
    got = [r.c for r in df.select(clean_class("d").alias("c")).collect()]
    assert got == ["B", "M", "M", "B", None, None, None, None, "B"]


def test_split_hash_known_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    assert [r.h for r in df.select(split_hash("id").alias("h")).collect()] == [1494077868, 2010484695, 1061633326]


def _samples(spark, rows):
    schema = "id long, diagnosis string, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(rows, schema)


def test_valid_samples_drop_copies_bad_classes_and_non_finite(spark):
    good = [1.0] * 20
    rows = [(1, "M", *good), (1, "M", *good), (2, "b", *good), (3, "x", *good),
            (4, "B", *([float("nan")] + good[1:])), (5, "B", *([None] + good[1:])),
            (6, "B", *([float("inf")] + good[1:]))]
    valid = prepare.valid_samples(_samples(spark, rows)).orderBy("id").collect()
    assert [(r.id, r["class"]) for r in valid] == [(1, "M"), (2, "B")]
    reasons = (prepare.with_class(prepare.dedup_samples(_samples(spark, rows)))
               .select("id", prepare.reject_reason().alias("r")).orderBy("id").collect())
    assert [r.r for r in reasons] == [None, None, "invalid diagnosis", "non-finite measure: radius_mean",
                                      "non-finite measure: radius_mean", "non-finite measure: radius_mean"]


def test_label_index_rarer_class_is_positive_and_ties_alphabetical(spark):
    df = spark.createDataFrame([("M",), ("M",), ("B",)], "class string")
    assert {r["class"]: r.label for r in prepare.label_index(df).collect()} == {"M": 0.0, "B": 1.0}
    df = spark.createDataFrame([("M",), ("B",)], "class string")
    assert {r["class"]: r.label for r in prepare.label_index(df).collect()} == {"B": 0.0, "M": 1.0}


def test_hash_split_does_not_depend_on_partitioning(spark):
    df = spark.range(1, 3000).withColumnRenamed("id", "id")
    a = {(r.id, r.split, r.fold) for r in prepare.with_split(df.repartition(1)).collect()}
    b = {(r.id, r.split, r.fold) for r in prepare.with_split(df.repartition(7)).collect()}
    assert a == b
    test_share = sum(1 for _, s, _ in a if s == "test") / len(a)
    assert 0.17 < test_share < 0.23
    assert {f for _, s, f in a if s == "train"} == {0, 1, 2, 3, 4}
    assert all(f is None for _, s, f in a if s == "test")


def test_random_split_covers_every_row_once(spark):
    df = spark.range(0, 5000)
    rows = prepare.random_split(df).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in rows}
    assert sum(counts.values()) == 5000
    assert abs(counts["test"] - 1000) < 4 * (0.16 * 5000) ** 0.5


def test_resolve_column_is_case_insensitive(spark):
    df = spark.createDataFrame([(1, "B")], "ID long, Diagnosis string")
    assert prepare.resolve_column(df, "diagnosis") == "Diagnosis"
    with pytest.raises(ValueError):
        prepare.resolve_column(df, "label")
