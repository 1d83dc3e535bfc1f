"""One biopsy under several ids never stands on both sides of the split."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES
from tabclassify.operators import groups, twins
from tabclassify.plans import samples


def made_up_samples():
    """Samples with copies whose measures were rounded again, some of them copies of copies."""
    draw = random.Random(6)
    rows = [(i, [draw.choice([0.0, -0.5, 1.0]) if j == 6 else draw.lognormvariate(1, 0.3) for j in range(20)]) for i in range(150)]
    for i in range(150, 320):
        source = draw.choice(rows[:i])[1]
        rows.append((i, [x * draw.choice([1, 1.0009, 0.9992, 1.0012 if i % 5 == 0 else 1]) for x in source]))
    draw.shuffle(rows)
    return [(i * 7 + 1, x) for i, x in rows] + [(5000 + i, rows[0][1]) for i in range(40)]


def test_biopsy_ids_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_samples()
    table = spark.createDataFrame([(i, *map(float, x)) for i, x in rows], ["id", *MEASURES])
    first = {i: i for i, _ in rows}
    near = lambda a, b: all(abs(x - y) <= 0.001 * max(abs(x), abs(y)) for x, y in zip(a, b))
    links = [(i, j) for i, a in rows for j, b in rows if i < j and near(a, b)]
    for _ in rows:
        before = dict(first)
        for i, j in links:
            first[i] = first[j] = min(first[i], first[j])
        if first == before:
            break
    assert {r.id: r.biopsy_id for r in twins.biopsy_ids(table).collect()} == first
    assert len(links) > 200 and len(set(first.values())) > 100


def test_repeated_rows_count_once(spark):
    rows = made_up_samples()[:60]
    table = spark.createDataFrame([(i, *map(float, x)) for i, x in rows], ["id", *MEASURES])
    once, twice = (sorted(map(tuple, twins.biopsy_ids(t).collect())) for t in (table, table.unionAll(table)))
    assert once == twice and len(once) == len(rows)


def test_many_shared_cells_are_joined_by_sorting(spark):
    rows = made_up_samples()
    table = spark.createDataFrame([(i, *map(float, x)) for i, x in rows], ["id", *MEASURES])
    few = sorted(map(tuple, twins.biopsy_ids(table).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(tuple, twins.biopsy_ids(table).collect())) == few
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_an_id_with_two_sets_of_measures_keeps_both(spark):
    rows = [(5, *[1.0] * 20), (5, *[1.0005] * 20), (5, *[1.0] * 20), (9, *[-3.0] * 20)]
    assert sorted(map(tuple, twins.biopsy_ids(spark.createDataFrame(rows, ["id", *MEASURES])).collect())) == [(5, 5), (5, 5), (9, 9)]
    assert twins.biopsy_ids(spark.createDataFrame(rows, ["id", *MEASURES]).limit(0)).count() == 0


def test_only_samples_in_shared_cells_travel_with_their_measures(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(twins, "linked_groups", lambda links: plans.append(links._jdf.queryExecution().optimizedPlan().toString()) or groups.linked_groups(links))
    twins.biopsy_ids(spark.createDataFrame([(i, *[float(2 ** i)] * 20) for i in range(9)], ["id", *MEASURES]))
    # Both sides of the comparison are cut down to shared cells before they meet.
    assert plans[0].count("Join LeftSemi") == 2 * plans[0].count("Join Inner") > 0


def test_linked_groups_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001), (1001, 1000), (999, 1001), (5, 5)]
    got = {r.node: r.first for r in groups.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 200 else 999 for i in [*range(201), 999, 1000, 1001]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_of_all_valid_samples(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found, plain = samples.leak_free_split(spark, root), samples.split_train_test(spark, root)
    assert found.count() == plain.count() and found.where("biopsy_id > id").count() == 0
    assert found.groupBy("biopsy_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0
    alone = found.join(found.groupBy("biopsy_id").count().where("count = 1"), "biopsy_id")
    assert alone.join(plain.withColumnRenamed("split", "plain"), "id").where("split <> plain or id <> biopsy_id").count() == 0
