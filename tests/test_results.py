"""Returned frames outlive later runs, models belong to their tables, and any table can be classified."""

import os

import pytest
from pyspark.sql import functions as F

from tabclassify.operators import delivery, models
from tabclassify.operators.classify import classify
from tabclassify.plans import diagnosis, ingest, samples, score_log
from tabclassify.sources.csv import read_csv, write_csv
from tabclassify.sources.sinks import latest_run, output_path


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_results_outlive_later_runs(spark):
    runs = [(root, score_log.metrics_report(spark, _root(root))) for root in ("sf0.001", "sf0.01", "sf0.001")]
    rows = [(root, sorted(map(tuple, df.collect()))) for root, df in runs]
    assert rows[0][1] == rows[2][1] != rows[1][1]


def test_saved_model_belongs_to_its_tables(spark):
    for root in ("sf0.001", "sf0.01"):
        diagnosis.svm_diagnosis_report(spark, _root(root))
    small, large = (diagnosis.load_svm(spark, _root(root)) for root in ("sf0.001", "sf0.01"))
    assert small.intercept != large.intercept
    assert latest_run(spark, output_path(spark, "diagnosis", diagnosis.SVM, "rejected"))


def test_long_quoted_field_and_missing_header(spark):
    # Made-up lines: a comment of doubled quotes, and a file that lost its first line.
    lines = [(1, 1, "id,diagnosis,comment"), (1, 2, '7,B,"' + '""' * 50_000 + '"'), (1, 3, '8,M,"open'), (2, 2, "9,B,x")]
    df = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    parsed = delivery.parse_lines(df, delivery.header_positions(df, ["id", "diagnosis"]).withColumns(
        {f"pos_{m}": F.lit(0) for m in delivery.MEASURES}))
    got = {(r.file_id, r.line_no): (r.accepted, r.reason) for r in parsed.collect()}
    assert got[(1, 2)] == (True, None)
    assert got[(1, 3)][1] == "unclosed quote" and got[(2, 2)][1] == "file without a readable header"


def test_each_line_is_split_once_for_all_its_values(spark):
    # Made-up lines with an id alone.
    lines = spark.range(2, 5).select(F.lit(1).cast("long").alias("file_id"), F.col("id").cast("int").alias("line_no"), F.concat("id", F.lit(",B")).alias("line"))
    places = {"id": 1, "diagnosis": 2}
    headers = spark.range(1, 2).select(F.col("id").alias("file_id"), F.lit(2).alias("n_fields"),
                                       *[(F.col("id") - 1 + places.get(c, 0)).cast("int").alias(f"pos_{c}") for c in delivery.TARGET_COLUMNS])
    rows = delivery.accepted_rows(delivery.parse_lines(lines, headers))
    assert sorted((r.id, r.diagnosis, r.radius_mean) for r in rows.collect()) == [(i, "B", None) for i in (2, 3, 4)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") <= 4


def test_classify_from_csv(spark, tmp_path):
    table = samples.split_train_test(spark, _root("sf0.001")).select("id").join(
        spark.read.parquet(_root("sf0.001") + "/tumor_samples.parquet").dropDuplicates(["id"]), "id")
    table = table.select(F.upper(F.trim("diagnosis")).alias("diagnosis"), "radius_mean", "concavity_mean", "texture_mean") \
        .where("diagnosis in ('B', 'M')")
    loaded = read_csv(spark, write_csv(table, str(tmp_path / "csv")))
    row = classify(loaded, target="diagnosis").report.first()
    assert row.positive_class == "M" and row.tp + row.fp + row.fn + row.tn == row.n_test and row.accuracy > 0.8
    other = classify(loaded, target="diagnosis", positive_label="B").report.first()
    assert other.positive_class == "B" and other.n_test == row.n_test
    with pytest.raises(ValueError, match="exactly two classes"):
        classify(loaded.where("diagnosis = 'B'"), target="diagnosis")


def made_up_classes(spark, n=400):
    """Two numbers that tell nothing, and a class drawn at random."""
    noise = lambda salt: (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1000)) / 1000.0)
    return spark.range(n).select(F.col("id").alias("Sample"), noise(1).alias("a.b"), noise(2).alias("c"), (noise(3) < 0.3).cast("double").alias("Label"))


def test_classify_never_learns_from_the_target_or_the_id(spark):
    table = made_up_classes(spark)
    result = classify(table, target="label", id_col="sample")
    assert result.model.numFeatures == 2 and result.report.first().accuracy < 0.9
    scored = result.scored.collect()
    assert result.scored.columns == ["Sample", "label", "score", "prediction"] and len(scored) == result.report.first().n_test
    assert result.report.first().n_train + len(scored) == 400
    assert all(r.prediction == float(r.score > 0) for r in scored)


def test_classify_names_bad_features_and_scores_rows_without_a_class(spark):
    table = made_up_classes(spark)
    holes = table.withColumn("c", F.when(F.col("Sample") % 2 == 0, F.col("c")))
    with pytest.raises(ValueError, match=r"c \(200 rows\)"):
        classify(holes, target="Label", id_col="Sample")
    open_rows = table.withColumn("Label", F.when(F.col("Sample") >= 100, F.col("Label")))
    result = classify(open_rows, target="Label", id_col="Sample", estimator=models.random_forest())
    assert result.scored.where("label is null").count() == 100 and result.report.first().n_test == result.scored.where("label is not null").count()


def test_delivery_jobs(spark):
    root = _root("sf0.01")
    row = ingest.delivery_svm_report(spark, root).first()
    assert row.tp + row.fp + row.fn + row.tn == row.n_test and (row.n_test < 100 or row.accuracy >= 0.85)
    refreshed = ingest.sample_table_refresh(spark, root)
    assert refreshed.count() == refreshed.select("id").distinct().count()
    stored = samples.sample_dedup(spark, root)
    assert refreshed.where("origin = 'stored'").select(*stored.columns).exceptAll(stored).count() == 0


def test_delivery_report_is_a_table_that_can_be_written(spark, tmp_path):
    report = ingest.delivery_svm_report(spark, _root("sf0.001"))
    report.write.parquet(str(tmp_path / "report"))
    written = spark.read.parquet(str(tmp_path / "report"))
    assert written.columns == ["positive_class", "n_train", "n_test", "tp", "fp", "fn", "tn", "auc_hard", "precision", "recall", "accuracy", "f1"]
    row = written.first()
    assert row.positive_class in ("B", "M") and row.tp + row.fp + row.fn + row.tn == row.n_test > 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_random_split_replay_laws(spark, scale):
    rows = diagnosis.project_random_split_replay(spark, _root(scale)).collect()
    n = samples.split_train_test(spark, _root(scale)).count()
    assert {r.model for r in rows} == {"linear_svm", "random_forest"} and len({(r.n_test, r.tp + r.fn) for r in rows}) == 1
    for r in rows:
        assert r.n_train + r.n_test == n and r.tp + r.fp + r.fn + r.tn == r.n_test and r.accuracy >= 0.85
        assert abs(r.n_test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5
