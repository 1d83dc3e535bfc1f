"""Reading sample tables delivered as CSV files with a header line.

``read_csv`` infers column types from the values, as a quick load of a
one-off file; pass ``schema`` to skip the extra inference pass over the data,
which is what a recurring load at scale should do. Values are read as sent:
no white space is trimmed, an empty field is null and a quoted empty field
is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are exchanged in ISO form with microseconds and a zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
    "multiLine": "false",
}

# Spark reads a quoted empty field as null when nulls are written as empty
# fields, so quoted empties are read through this marker and turned back
# into the empty string.
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.options(**{**_COMMON, "emptyValue": _EMPTY_MARK})
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.schema(schema).option("enforceSchema", "false").csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> str:
    """Writes ``df`` in the same CSV form that ``read_csv`` reads back unchanged."""
    (df.write.mode("overwrite").options(**{**_COMMON, "emptyValue": '""', "quoteAll": "false"})
     .csv(path))
    return path
