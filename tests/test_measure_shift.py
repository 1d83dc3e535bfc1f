"""Distances between a site's measures and those of all other sites, against a plain computation."""

import math
import random
import re

from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES
from tabclassify.plans import samples
from tabclassify.sources.tables import SAMPLES_SCHEMA


def made_up_samples():
    """Samples with tied, missing and infinite values, samples without a site, and repeated rows."""
    draw = random.Random(3)
    rows = []
    for i in range(600):
        site = draw.choice([1, 1, 1, 2, 3, None])
        values = [draw.choice([0.0, -0.0, 1.5, draw.gauss(site or 0, 2), None, math.nan, math.inf]) for _ in MEASURES[2:]]
        # The first is the same everywhere, the second has only been taken at site 2.
        rows.append((i, site, [7.0, draw.random() if site == 2 else None, *values]))
    return rows + rows[:90]


def plain_shift(own, others):
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(own, x) - share(others, x)) for x in {*own, *others}) if own and others else None


def written(spark, folder, rows):
    fields = {f.name: f.dataType for f in SAMPLES_SCHEMA}
    table = spark.createDataFrame([(i, site, *x) for i, site, x in rows], "id long, site_id int, " + ", ".join(f"{m} double" for m in MEASURES))
    for name in fields.keys() - set(table.columns):
        table = table.withColumn(name, F.lit(None).cast(fields[name]))
    table.write.parquet(f"{folder}/tumor_samples.parquet")
    return str(folder)


def test_shifts_equal_a_plain_computation(spark, tmp_path):
    rows = made_up_samples()
    got = {(r.site_id, r.measure): r for r in samples.site_measure_shift(spark, written(spark, tmp_path, rows)).collect()}
    assert len(got) == 4 * len(MEASURES)
    once = {i: (site, x) for i, site, x in rows}.values()
    for (site, measure), r in got.items():
        k = MEASURES.index(measure)
        taken = [(s, x[k]) for s, x in once if x[k] is not None and math.isfinite(x[k])]
        own = [v for s, v in taken if s == site and site is not None]
        others = [v for s, v in taken if s != site or site is None]
        expected = plain_shift(own, others)
        assert (r.n_site, r.n_other) == (len(own), len(others))
        assert r["shift"] is None if expected is None else abs(r["shift"] - expected) < 1e-12


def test_no_samples(spark, tmp_path):
    assert samples.site_measure_shift(spark, written(spark, tmp_path, [])).count() == 0


def test_values_are_not_joined_with_each_other(spark, tmp_path):
    """Joining each site's values with those of all sites would send every value around twice more."""
    found = samples.site_measure_shift(spark, written(spark, tmp_path, made_up_samples()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and not re.search(r"Join [^\n]*\bscore#", plan)
