"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twenty nucleus measures of a tumour sample, in table order: the mean
# of ten measures, then the standard error of the same ten.
MEASURE_BASES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
MEASURES = tuple(f"{b}_mean" for b in MEASURE_BASES) + tuple(f"{b}_se" for b in MEASURE_BASES)

# Smoothing term added to every metric denominator, so 0/0 gives 0 and a
# perfect score stays just under 1.
EPSILON = 1e-10

# Seed mixed into the split hash, written as the prefix "<seed>:".
SPLIT_SEED = 42

# Leading and trailing Unicode white space, U+00A0 included.
_EDGE_SPACE = r"(?U)^[\s\x{00A0}]+|[\s\x{00A0}]+$"

_INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_class(diagnosis: str | Column) -> Column:
    """Trimmed, upper-cased class when it is exactly B or M, else null."""
    trimmed = F.upper(F.regexp_replace(col_of(diagnosis), _EDGE_SPACE, ""))
    return F.when(trimmed.isin("B", "M"), trimmed)


def is_finite(c: str | Column) -> Column:
    """True for a finite double; false for null, NaN and +-infinity."""
    x = col_of(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF)), F.lit(False))


def all_finite(columns=MEASURES) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(c)
    return cond


def split_hash(id_col: str | Column, seed: int = SPLIT_SEED) -> Column:
    """Integer of the first 8 hex digits of md5('<seed>:' || id), 0..2^32-1.

    A pure function of the key, so the split does not depend on row order
    or partitioning and the same id lands on the same side in every run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_side(h: str | Column, train_percent: int = 80) -> Column:
    return F.when(col_of(h) % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def fold_of(h: str | Column, num_folds: int = 5) -> Column:
    return (F.floor(col_of(h) / 100) % num_folds).cast("int")


def vector_score(probability: str | Column = "probability",
                 raw_prediction: str | Column = "raw_prediction") -> Column:
    """Class-1 score of a logged prediction.

    The class-1 probability when the model logged one, otherwise the
    class-1 raw prediction (the margin of a linear model).
    """
    p = col_of(probability)
    return F.when(p.isNotNull(), F.try_element_at(p, F.lit(2))).otherwise(
        F.try_element_at(col_of(raw_prediction), F.lit(2)))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")
