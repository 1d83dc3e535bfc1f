"""Removing lines that many documents repeat.

A line's key is the line without white space at its ends, A-Z lower-cased.
Keys of at least ``MIN_CHARS`` code points that ``MIN_DOCS`` documents or
more hold lose their lines everywhere except in the document with the
largest id that holds them.

Only hashes of keys move between machines. They are range-partitioned, and
sorted within a partition by document and position, so the documents of one
key pass by in order, the keeper first. Keys frequent enough to fill a
partition are found first by a sketch; their keeper comes from a plain
aggregate, which counts them before they move. The result is a bitmap for
each document that loses lines, stored sparsely: one 64-bit word for each
block of 64 lines with a dropped one.

A null or empty text is one empty line. A document without an id keeps all
its lines and counts for no other. Rows repeated with one id are one
document. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import SPACE_CHARS, ascii_lower, unused, whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

MIN_CHARS = 20
MIN_DOCS = 3
# The sketch names the keys that may hold more than a thousandth or so of all lines.
HOT_KEYS = 1000
SKETCH_ITEMS = 10_000
KEY = ["h1", "h2"]


def line_hashes(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """(h1, h2, doc, pos) of every line that is long enough to be dropped."""
    lines = F.transform(F.split(ascii_lower(whole_text(text)), "\n"), lambda l: F.btrim(l, F.lit(SPACE_CHARS)))
    hashes = F.transform(lines, lambda l: F.when(
        F.length(l) >= MIN_CHARS, F.struct(F.xxhash64(l).alias("h1"), F.hash(l).alias("h2"))))
    return (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("doc"), F.posexplode(hashes).alias("pos", "h"))
            .where(F.col("h").isNotNull()).select("h.h1", "h.h2", "doc", "pos"))


def _dropped(lines: DataFrame) -> DataFrame:
    """(doc, pos) of the lines to drop, from keys of any but the most frequent kind."""
    by_doc = Window.partitionBy(*KEY).orderBy(F.col("doc").desc())
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = (lines.repartitionByRange(partitions, *KEY)
              .sortWithinPartitions(*KEY, F.col("doc").desc())
              .withColumn("nth", F.dense_rank().over(by_doc))
              .withColumn("docs", F.max("nth").over(Window.partitionBy(*KEY))))
    return ranked.where((F.col("nth") > 1) & (F.col("docs") >= MIN_DOCS)).select("doc", "pos")


def _dropped_hot(lines: DataFrame) -> DataFrame:
    """The same for the most frequent keys, whose documents never meet in one task."""
    docs = lines.select(*KEY, "doc").distinct()
    keepers = docs.groupBy(*KEY).agg(F.max("doc").alias("keeper"), F.count("*").alias("docs"))
    return (lines.join(F.broadcast(keepers), KEY)
            .where((F.col("doc") != F.col("keeper")) & (F.col("docs") >= MIN_DOCS)).select("doc", "pos"))


def dropped_line_bitmaps(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, dropped): for each document that loses lines, a map from a block of 64 lines
    to the bits of those dropped."""
    lines = work.keep(line_hashes(docs, id_col, text), "lines")
    top = lines.agg(F.expr(f"approx_top_k(h1, {HOT_KEYS}, {SKETCH_ITEMS})").alias("top"))
    hot = [r["item"] for r in top.select(F.inline("top")).where(F.col("count") > SKETCH_ITEMS).collect()]
    dropped = _dropped(lines.where(~F.col("h1").isin(hot)))
    if hot:
        dropped = dropped.unionAll(_dropped_hot(lines.where(F.col("h1").isin(hot))))
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = dropped.groupBy("doc", F.expr("pos div 64").cast("int").alias("block")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def kept_lines(text: Column, dropped: Column) -> Column:
    """The lines of a text whose bit is not set."""
    bits = lambda i: F.coalesce(dropped[F.floor(i / 64).cast("int")], F.lit(0).cast("long"))
    lines = F.split(text, "\n")
    return F.when(dropped.isNull(), lines).otherwise(
        F.filter(lines, lambda _, i: F.getbit(bits(i), i % 64) == 0))


def drop_repeated_lines(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the kept lines as text, and one more column, the struct ``lines``:
    ``total`` before dropping and ``dropped``. A null text in which nothing is dropped stays null."""
    bitmaps = work.keep(dropped_line_bitmaps(docs, work, id_col, text), "bitmaps")
    mark, doc, column = unused(docs, "dropped_lines"), unused(docs, "dropped_doc"), unused(docs, "lines")
    # The bitmaps grow with the corpus, so they are never sent to all tasks.
    joined = docs.join(bitmaps.select(F.col("doc").alias(doc), F.col("dropped").alias(mark)).hint("merge"),
                       F.col(id_col) == F.col(doc), "left")
    whole = whole_text(text)
    total = F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
    gone = F.coalesce(F.aggregate(F.map_values(mark), F.lit(0), lambda a, b: a + F.bit_count(b)), F.lit(0))
    return joined.select(
        *[F.when(F.col(mark).isNull(), F.col(text)).otherwise(F.array_join(kept_lines(whole, F.col(mark)), "\n")).alias(c)
          if c == text else F.col(c) for c in docs.columns],
        F.struct(total.cast("long").alias("total"), gone.cast("long").alias("dropped")).alias(column))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every document and the digest of the text that stays."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    kept = drop_repeated_lines(docs, Workspace(spark, "line_dedup"))
    return kept.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
                       F.sha2(F.encode(whole_text("text"), "UTF-8"), 256).alias("kept_sha256"))
