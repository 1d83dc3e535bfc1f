"""Column expressions over document texts, shared by the corpus operators.

Everything here is built from Spark's own functions, so it runs in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
# Characters that separate words made of letters and digits; A-Z are lower-cased before.
NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Characters beyond A-Z that Spark's lower() may change; texts without them can use it.
_OTHER_CASED = r"[\p{javaUpperCase}\p{Lt}\p{Cn}&&[^A-Z]]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and every other character left alone."""
    return F.when(text.rlike(_OTHER_CASED),
                  F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def spaced_words(text: Column) -> Column:
    """Words between white space, as an array."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def alnum_words(text: Column) -> Column:
    """Lower-cased words of letters and digits, as an array."""
    return F.array_remove(F.split(ascii_lower(text), NOT_ALNUM), "")


def positions(n: Column) -> Column:
    """0 .. n - 1 as an array, empty when n is below 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def grams(hashes: Column, size: int) -> Column:
    """One hash for each run of ``size`` consecutive items; ``hashes`` must be a plain reference."""
    return F.transform(positions(F.size(hashes) - (size - 1)),
                       lambda i: F.xxhash64(*[hashes[i + j] for j in range(size)]))


def unused(df: DataFrame | Iterable[str], name: str) -> str:
    """``name``, prolonged until no column of ``df`` has it, whatever its case."""
    taken = {c.lower() for c in (df.columns if isinstance(df, DataFrame) else df)}
    while name.lower() in taken:
        name += "_"
    return name
