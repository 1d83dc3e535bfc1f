"""Streaming jobs end equal to their batch counterparts, whatever the batches and restarts."""

import datetime
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabclassify.functions.columns import MEASURES
from tabclassify.plans import diagnosis, samples, score_log
from tabclassify.streaming import ingest, jobs


def _land(table: pd.DataFrame, folder: str, parts: list[pd.DataFrame], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    schema = pa.Schema.from_pandas(table, preserve_index=False)
    for i, part in enumerate(parts, start):
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False),
                       os.path.join(folder, f"part-{i:04d}.parquet"))


def _chunks(df: pd.DataFrame, n: int) -> list[pd.DataFrame]:
    size = -(-len(df) // n)
    return [df.iloc[i:i + size] for i in range(0, len(df), size)]


def _run_in_two_sittings(spark, start, table, tmp_path, **kwargs):
    """Lands the first half of the files, runs, lands the rest plus re-sent copies
    of early rows, and runs again from the same checkpoint."""
    landing, location = str(tmp_path / "landing"), str(tmp_path / "job")
    parts = _chunks(table, 6)
    _land(table, landing, parts[:3])
    start(spark, landing, location, max_files_per_trigger=1, **kwargs).awaitTermination()
    copies = parts[0].head(25)
    _land(table, landing, parts[3:] + [copies], start=3)
    start(spark, landing, location, max_files_per_trigger=2, **kwargs).awaitTermination()
    return jobs.read_result(spark, location)


@pytest.fixture(scope="module")
def scores_table(sf001_path):
    return pd.read_parquet(os.path.join(sf001_path, "screening_scores.parquet"))


@pytest.fixture(scope="module")
def samples_table(sf001_path):
    return pd.read_parquet(os.path.join(sf001_path, "tumor_samples.parquet"))


@pytest.fixture(scope="module")
def sf001_path():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


def test_stream_score_log_metrics_equals_batch(spark, sf001_path, scores_table, tmp_path):
    got = _run_in_two_sittings(spark, jobs.start_score_log_metrics, scores_table, tmp_path)
    cols = ["model", "n", "tp", "fp", "fn", "tn", "precision", "recall", "accuracy", "f1"]
    counts = score_log.outcome_counts(spark, sf001_path)
    metrics = score_log.classification_metrics(spark, sf001_path)
    assert _rows(got, cols) == _rows(counts.join(metrics, "model"), cols)


def test_stream_model_auc_equals_batch(spark, sf001_path, scores_table, tmp_path):
    got = _run_in_two_sittings(spark, jobs.start_model_auc, scores_table, tmp_path)
    cols = ["model", "n_scored", "auc"]
    assert _rows(got, cols) == _rows(score_log.auc_trapezoid(spark, sf001_path), cols)


def test_stream_site_class_counts_equals_batch(spark, sf001_path, samples_table, tmp_path):
    got = _run_in_two_sittings(spark, jobs.start_site_class_counts, samples_table, tmp_path)
    cols = ["site_id", "n_samples", "n_b", "n_m", "n_invalid"]
    batch = samples.site_class_balance(spark, sf001_path).where("n_samples > 0")
    assert _rows(got, cols) == _rows(batch, cols)


def test_stream_sample_scoring_matches_report_model(spark, sf001_path, samples_table, tmp_path):
    diagnosis.svm_diagnosis_report(spark, sf001_path)
    model = diagnosis.load_svm(spark, sf001_path)
    got = _run_in_two_sittings(spark, jobs.start_sample_scoring, samples_table, tmp_path, model=model)
    assert got.count() == got.select("id").distinct().count()
    scored = diagnosis.score_linear_svm(spark, sf001_path)
    joined = got.join(scored.withColumnRenamed("margin", "m2").withColumnRenamed("prediction", "p2"), "id")
    assert joined.count() == scored.count()
    assert joined.where("abs(margin - m2) > 1e-9 or prediction != p2").count() == 0


def test_stream_alarms_equal_a_plain_sum_over_days(spark, sf001_path, scores_table, tmp_path):
    # Made-up errors: from 2025 on, every third decision of one model is turned round.
    table = scores_table.copy()
    turned = (table["model"] == "linsvc-2024.1") & (table["scored_at"] >= pd.Timestamp("2025-01-01", tz=table["scored_at"].dt.tz)) & (table["score_id"] % 3 == 0)
    table.loc[turned, "prediction"] = 1 - table.loc[turned, "prediction"]
    got = {(r.model, str(r.day)): (r.n, r.n_wrong, round(r.excess, 6), r.alarm)
           for r in _run_in_two_sittings(spark, jobs.start_model_decline_alarm, table, tmp_path).collect()}
    rows = table.drop_duplicates("score_id").dropna(subset=["label", "prediction"])
    want = {}
    for model, own in rows.groupby("model"):
        day = pd.to_datetime(own["scored_at"], utc=True).dt.floor("D")
        first = own[day < day.min() + pd.Timedelta(days=180)]
        p, excess = ((first["label"] != first["prediction"]).sum() + 1) / (len(first) + 2), 0.0
        for date, part in own[day >= day.min() + pd.Timedelta(days=180)].groupby(day):
            n, wrong = len(part), int((part["label"] != part["prediction"]).sum())
            excess = max(0.0, excess + (wrong - n * p) / (n * p * (1 - p)) ** 0.5 - 0.5)
            want[(model, str(date.date()))] = (n, wrong, round(excess, 6), excess > 5)
            excess = 0.0 if excess > 5 else excess
    assert got == want and any(v[3] for v in want.values())


def test_new_deliveries_need_no_lines_of_other_files(spark, tmp_path):
    # Made-up deliveries. The lines stored by the first batch are damaged on purpose once it is done.
    landing, location = str(tmp_path / "landing"), str(tmp_path / "job")
    row = lambda i: f"{i},B," + ",".join(["1.5"] * len(MEASURES))
    header = "id,diagnosis," + ",".join(MEASURES)

    def land(wave, file_id, lines):
        rows = [(file_id, 1, f"{file_id}.csv", None, no, line) for no, line in lines]
        spark.createDataFrame(rows, ingest.DELIVERY_SCHEMA).write.parquet(f"{landing}/wave={wave}")
        ingest.start_delivery_ingest(spark, f"{landing}/wave=*", location).awaitTermination()
        return {(r.file_id, r.line_no, r.id) for r in ingest.ingested_samples(spark, location).collect()}

    first = land(0, 1, [(1, header), (2, row(11))])
    assert first == {(1, 2, 11)}
    stored = [p for p in (tmp_path / "job" / "lines" / "epoch=0").iterdir() if p.name.startswith("part-")]
    for part in stored:
        part.write_bytes(b"damaged")
    assert land(1, 2, [(1, header), (2, row(21))]) == first | {(2, 2, 21)}
    # The rest of the second delivery, with a line that is already loaded.
    assert land(2, 2, [(2, row(21)), (3, row(22)), (4, "x")]) == first | {(2, 2, 21), (2, 3, 22)}
    assert [(r.file_id, r.line_no) for r in ingest.quarantined_lines(spark, location).collect()] == [(2, 4)]


def test_each_batch_is_read_once(spark, tmp_path):
    # Made-up deliveries: repeated rows, a copy of a whole file, a line without text, a file without a header.
    row = lambda i: f"{i},B," + ",".join(["1.5"] * len(MEASURES))
    header, read = "id,diagnosis," + ",".join(MEASURES), spark.sparkContext.accumulator(0)
    files = {1: [(1, header), (2, row(11)), (3, "x"), (3, "x"), (4, None)], 2: [(2, row(21))], 3: [(1, header), (2, row(31))]}
    names = {1: "a.csv", 2: None, 3: "c.csv", 4: "c.csv"}
    files[4] = files[3]
    rows = [(i, 1, names[i], datetime.datetime(2025, 1, i), no, line) for i, lines in files.items() for no, line in lines]

    def counted(r):
        read.add(1)
        return r

    location = str(tmp_path / "job")
    for epoch, part in enumerate([rows, rows[:3] + [(1, 1, "a.csv", None, 5, "y")]]):
        read.value = 0
        ingest._ingest_batch(location)(spark.createDataFrame(spark.sparkContext.parallelize(part, 2).map(counted), ingest.DELIVERY_SCHEMA), epoch)
        assert read.value == len(part)
    assert {(r.file_id, r.line_no, r.id) for r in ingest.ingested_samples(spark, location).collect()} == {(1, 2, 11), (3, 2, 31)}
    assert sorted((r.file_id, r.line_no, r.line) for r in ingest.quarantined_lines(spark, location).collect()) == [(1, 3, "x"), (1, 5, "y"), (2, 2, row(21))]
