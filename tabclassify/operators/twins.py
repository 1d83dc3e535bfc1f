"""Finding samples whose measures agree up to rounding: one biopsy under several ids.

Two samples are twins when they differ by at most ``TOLERANCE`` of the larger
value in every measure. Samples with equal measures are folded first. The
others are sorted into cells: on a logarithmic scale, each of a few measures
is cut into steps far wider than the tolerance. A sample lies in one cell and
looks for twins in all cells that the tolerance reaches, mostly this one
alone, so no twin is missed and only samples of one cell are compared. Cells
that a single sample reaches hold no twins; they are found by their hashes
alone, and samples there never travel with their measures.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES
from tabclassify.operators.groups import join_groups, linked_groups
from tabclassify.sources.sinks import materialize

TOLERANCE = 0.001
STEP = 0.03
# Perimeter and area follow from the radius and would not tell samples apart.
CELL_MEASURES = [m for m in MEASURES[:10] if m not in ("perimeter_mean", "area_mean")]


def _cells(reach: float) -> Column:
    """Hashes of all cells within ``reach`` on the logarithmic scale."""
    def steps(measure: str) -> Column:
        x = F.col(measure)
        at = lambda shift: (F.signum(x) * (F.floor((F.log(F.abs(x)) + shift) / STEP) + 1_000_000)).cast("long")
        return F.when(x == 0, F.array(F.lit(0).cast("long"))).otherwise(F.array_distinct(F.array(at(-reach), at(reach))))

    start = F.array(F.lit(0).cast("long"))
    return reduce(lambda cells, m: F.flatten(F.transform(cells, lambda c: F.transform(steps(m), lambda s: F.xxhash64(c, s)))),
                  CELL_MEASURES, start)


def _alike(measure: str) -> Column:
    a, b = F.col(f"x.{measure}"), F.col(f"y.{measure}")
    return F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))


def _keyed(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and a 128-bit hash of the measures, which moves at a fraction of their size."""
    return rows.select(*columns, F.xxhash64(*MEASURES).alias("key"), F.xxhash64(F.lit("second"), *MEASURES).alias("key2"))


def _kept(rows: DataFrame) -> DataFrame:
    """``rows``, kept so that Spark knows their size: few are sent to all tasks, many are joined by sorting."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    return rows


def biopsy_ids(samples: DataFrame) -> DataFrame:
    """(id, biopsy_id) of samples with finite measures, repeated rows once: the least id among a
    sample, its twins, their twins and so on."""
    samples = samples.select("id", *[(F.col(m) + 0.0).alias(m) for m in MEASURES])
    equal = materialize(samples.groupBy(*MEASURES).agg(F.min("id").alias("first"), F.count("*").alias("n"))
                        .select("*", F.get(_cells(0.0), F.lit(0)).alias("cell"), _cells(-math.log1p(-TOLERANCE) * 1.001).alias("cells")))
    shared = _kept(equal.select(F.explode("cells").alias("cell")).groupBy("cell").count().where("count > 1").select("cell"))
    own = equal.select(F.struct("first", *MEASURES).alias("x"), "cell").join(shared, "cell", "left_semi")
    reached = equal.select(F.struct("first", *MEASURES).alias("y"), F.explode("cells").alias("cell")).join(shared, "cell", "left_semi")
    pairs = own.join(reached, "cell").where("x.first < y.first").where(reduce(lambda p, q: p & q, map(_alike, MEASURES)))
    groups = _kept(linked_groups(pairs.select(F.col("x.first").alias("a"), F.col("y.first").alias("b"))))
    named = materialize(_keyed(equal, "first", "n").join(groups.select(F.col("node").alias("first"), F.col("first").alias("least")), "first", "left")
                        .select("key", "key2", F.coalesce("least", "first").alias("biopsy_id"), "n"))
    shared.unpersist()
    groups.unpersist()
    return join_groups(_keyed(samples, "id").distinct(), named, ["key", "key2"]).select("id", "biopsy_id")
