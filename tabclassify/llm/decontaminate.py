"""Finding benchmark passages in training documents by winnowed fingerprints.

Texts are compared as lower-cased words of letters and digits. A document is
contaminated where ``WINDOW`` consecutive words of a benchmark item occur in
it; an item of fewer words must occur as a whole.

Winnowing hashes every run of ``GRAM`` words and keeps the least hash of each
``WINDOW - GRAM + 1`` neighbours. Equal windows keep the same run, so every
shared window leaves a fingerprint in common on both sides, while only about
a third of the runs is compared at all. A fingerprint carries the hashes of
the words around it, from which a hit is extended at once in both directions
without going back to the texts. Short items cannot be winnowed; all runs of
their length are compared.

Null and empty texts have no words and match nothing. An item without words
is found nowhere. Repeated rows of one id are one document. If either table
is empty, no document is contaminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import alnum_words, grams, let, positions, unused, whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

WINDOW = 10
GRAM = 5
REACH = WINDOW - GRAM
BENCHMARK = "benchmark"
# A run's place and hash share 63 bits while the least hash of a window is sought.
_PLACE_BITS = 31
_FINGERPRINTS = "array<struct<short:boolean,size:int,h:bigint,pos:int,around:array<bigint>>>"


def _fingerprint(words: Column, at: Column, size: int, key: Column, short: bool) -> Column:
    """A run of ``size`` words: whether it stands for a whole short item, its length, hash and
    place, and the hashes of its words. A winnowed run also has those of the words that a
    window over it can hold, null beyond the text's ends."""
    reach = 0 if short else REACH
    around = [F.get(words, at + j) for j in range(-reach, size + reach)]
    return F.struct(F.lit(short).alias("short"), F.lit(size).alias("size"), key.alias("h"), at.cast("int").alias("pos"),
                    F.array(*around).alias("around"))


def winnowed(words: Column) -> Column:
    """Fingerprints of a text's word hashes, so that each window of ``WINDOW`` words holds one."""
    def pick(runs: Column) -> Column:
        mask = (1 << (63 - _PLACE_BITS)) - 1
        packed = F.transform(runs, lambda h, i: F.shiftleft(h.bitwiseAND(F.lit(mask)), _PLACE_BITS).bitwiseOR(i.cast("long")))
        least = lambda p: F.transform(positions(F.size(p) - REACH), lambda i: F.least(*[p[i + j] for j in range(REACH + 1)]))
        places = F.transform(F.array_distinct(let(packed, least)),
                             lambda v: v.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int"))
        return F.transform(places, lambda at: _fingerprint(words, at, GRAM, runs[at], short=False))
    return let(grams(words, GRAM), pick)


def every_run(words: Column, size: int) -> Column:
    """A fingerprint for each run of ``size`` words, to compare with short items."""
    return let(grams(words, size), lambda runs: F.transform(runs, lambda h, i: _fingerprint(words, i, size, h, short=True)))


def _hashed(text: str) -> Column:
    return F.transform(alnum_words(whole_text(text)), lambda w: F.xxhash64(w))


def item_fingerprints(items: DataFrame, id_col: str = "item_id", text: str = "text") -> DataFrame:
    """(item, short, size, h, item_around) of every item with words, each distinct run once."""
    def of(words: Column) -> Column:
        short = F.array().cast(_FINGERPRINTS)
        for size in range(1, WINDOW):
            short = F.when(F.size(words) == size, every_run(words, size)).otherwise(short)
        return F.when(F.size(words) >= WINDOW, winnowed(words)).otherwise(short)
    found = items.select(F.col(id_col).alias("item"), F.explode(let(_hashed(text), of)).alias("f"))
    return found.select("item", "f.short", "f.size", "f.h", F.col("f.around").alias("item_around")).distinct()


def contaminated_spans(docs: DataFrame, items: DataFrame, work: Workspace, id_col: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc, item, first, last): runs of a document's words, from 0, that windows of an item cover."""
    tests = work.keep(item_fingerprints(items, item_id, item_text), "items")
    sizes = [r["size"] for r in tests.where("short").select("size").distinct().collect()]
    none = F.array().cast(_FINGERPRINTS)
    # The benchmark's fingerprints are a table of known size, so Spark sends them to all
    # tasks when they are few and shuffles both sides by hash when they are not.
    of = lambda words: F.concat(F.when(F.size(words) >= WINDOW, winnowed(words)).otherwise(none),
                                *[every_run(words, size) for size in sizes])
    found = (docs.select(F.col(id_col).alias("doc"), F.explode(let(_hashed(text), of)).alias("f"))
             .select("doc", "f.short", "f.size", "f.h", "f.pos", "f.around"))
    hits = found.join(tests, ["short", "size", "h"])
    same = F.zip_with("around", "item_around", lambda a, b: F.coalesce(a == b, F.lit(False)))
    # Equal words next to the run on its left and right; a short item has none around it.
    left = let(same, lambda s: F.coalesce(F.array_position(F.reverse(F.slice(s, 1, REACH)), False) - 1, F.lit(REACH)))
    right = let(same, lambda s: F.array_position(F.slice(s, REACH + GRAM + 1, REACH), False) - 1)
    reach = lambda side: F.when(side < 0, REACH).otherwise(side)
    spans = hits.select(
        "doc", "item", "short", "size", "pos",
        F.when(F.col("short"), 0).otherwise(reach(left)).alias("left"),
        F.when(F.col("short"), 0).otherwise(reach(right)).alias("right"),
        F.forall(same, lambda s: s).alias("all_same"))
    occurs = F.when(F.col("short"), F.col("all_same")).otherwise(F.col("left") + F.col("right") >= REACH)
    return spans.where(occurs).select(
        "doc", "item", (F.col("pos") - F.col("left")).cast("int").alias("first"),
        (F.col("pos") + F.col("size") + F.col("right") - 1).cast("int").alias("last")).distinct()


def mark_contaminated(docs: DataFrame, items: DataFrame, work: Workspace, id_col: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with one more column, the struct ``overlap``: ``n_words``, ``n_hit`` words inside
    occurrences of benchmark windows, and the sorted ``items`` that these belong to."""
    spans = contaminated_spans(docs, items, work, id_col, text, item_id, item_text)
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("first", "last")), lambda s: F.sequence(s["first"], s["last"])))))
    found = spans.groupBy("doc").agg(covered.alias("n_hit"), F.collect_set(F.col("item").cast("string")).alias("items"))
    found = work.keep(found, "found")
    column, doc, hit, ids = (unused(docs, c) for c in ("overlap", "overlap_doc", "overlap_hit", "overlap_items"))
    # Words are counted before the join, which then moves no text unless it is wanted. What
    # was found grows with the corpus, so it is never sent to all tasks.
    counted = docs.withColumn(column, F.size(alnum_words(whole_text(text))).cast("long"))
    joined = counted.join(found.select(F.col("doc").alias(doc), F.col("n_hit").alias(hit), F.col("items").alias(ids)).hint("merge"),
                          F.col(id_col) == F.col(doc), "left")
    return joined.select(*[F.col(c) for c in docs.columns], F.struct(
        F.col(column).alias("n_words"), F.coalesce(F.col(hit), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(ids), F.array().cast("array<string>")).alias("items")).alias(column))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document the benchmark's items cover, and the digest of their ids."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    marked = mark_contaminated(docs, read_table(spark, root, BENCHMARK), Workspace(spark, "benchmark_overlap"))
    items = F.col("overlap.items")
    return marked.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.encode(F.array_join(items, ","), "UTF-8"), 256).alias("items_sha256"),
                         (F.col("overlap.n_hit") > 0).alias("contaminated"))
