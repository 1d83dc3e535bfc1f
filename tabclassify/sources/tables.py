"""Reading the input tables.

Each table is a Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy; callers select the columns they need so the scan reads only those
(the plan shows them in ``ReadSchema``) and filters reach the scan as
``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabclassify.functions.columns import MEASURES

SAMPLES = "tumor_samples"
SCORES = "screening_scores"
SITES = "sites"
CONFIRMATIONS = "label_confirmations"
EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"
DOCUMENTS = "documents"
DOC_LABELS = "labels"

# Explicit schemas: streaming sources need them and batch reads of CSV use
# them to skip inference.
SAMPLES_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("diagnosis", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("site_id", T.IntegerType()),
       T.StructField("collected_at", T.TimestampType()),
       T.StructField("received_at", T.TimestampType())])

SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("raw_prediction", T.ArrayType(T.DoubleType())),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("prediction", T.DoubleType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
