"""Groups of documents that say nearly the same.

A document's set holds the distinct runs of five words of its whole text, or
all its words as one run if there are fewer. Documents are linked when their
sets overlap by at least a given percentage of their union, ``SIMILAR_PERCENT``
unless the caller names another, and linked documents, directly or through
others, form a group.

Documents with equal sets are one class and continue as one document. Each
class gets a signature of least hashes, three of which make one coordinate,
and is posted under each coordinate with its value. The lower the percentage,
the more coordinates there are, so that links are as sure to be found. Classes that
meet under a short posting are all compared. Under a long one each is first
compared only with two others, the first of all and the first of its share,
which joins large groups of copies without forming their pairs; afterwards
only classes that are still in different groups are compared with each other.
For this they are posted anew, under the rarest runs of their sets, one of
which any two linked classes share.
Pairs whose signatures agree in too few places are dropped, and every link is
confirmed on the full sets.

Null texts and texts without words have an empty set and no links. Rows
without an id are left out; rows repeated with one id are one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.components import connected_components
from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import ascii_lower, grams, let, spaced_words, whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

RUN = 5
SIMILAR_PERCENT = 80
PER_COORDINATE = 3
# How often two documents of the least similarity may share no coordinate, and how often
# too few of their minima may agree.
MISSED = 1 / 4_000_000
DROPPED = 1 / 100_000
# Postings up to this length are compared all with all.
SHORT_POSTING = 16
SHARES = 64


class Likeness(NamedTuple):
    """The least similarity of linked documents, and the signatures that find them."""

    percent: int
    minima: int
    least_agreeing: int


def likeness(percent: int) -> Likeness:
    """Signatures long enough for links of ``percent``: at 85 these are 48 minima, of which 29
    must agree, and at 80 they are 66 and 38."""
    if not 0 < percent <= 100:
        raise ValueError(f"a similarity of {percent} percent is not between 1 and 100")
    share = min(percent / 100, 0.99)
    minima = PER_COORDINATE * math.ceil(math.log(MISSED) / math.log(1 - share ** PER_COORDINATE))
    agreeing, fewer = 0, (1 - share) ** minima
    while fewer <= DROPPED:
        agreeing += 1
        fewer += math.comb(minima, agreeing) * share ** agreeing * (1 - share) ** (minima - agreeing)
    return Likeness(percent, minima, agreeing)


def word_runs(text: Column) -> Column:
    """The distinct hashes of a text's runs of words."""
    hashes = F.transform(spaced_words(ascii_lower(text)), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.when(F.size(h) >= RUN, F.array_distinct(grams(h, RUN)))
               .when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))


def _sign(n_minima: int):
    """Adds each set's size, a digest that equal sets share, and its least hashes."""
    factors = np.random.default_rng(20240229).integers(0, 2**63, n_minima, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                sets = rows.column(1)
                sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                values = sets.flatten().to_numpy().view(np.uint64)
                starts = np.cumsum(sizes) - sizes
                minima = np.zeros((len(sizes), n_minima), np.int32)
                full = np.flatnonzero(sizes)
                for k, factor in enumerate(factors if len(full) else ()):
                    mixed = ((values * factor) >> np.uint64(33)).astype(np.int32)
                    minima[full, k] = np.minimum.reduceat(mixed, starts[full])
                digests = [hashlib.blake2b(np.sort(values[s:s + n]).tobytes(), digest_size=16).digest()
                           for s, n in zip(starts.tolist(), sizes.tolist())]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * n_minima, pa.int32()), pa.array(minima.ravel()))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes), pa.array(digests, pa.binary()), lists],
                                                 names=["doc", "n", "digest", "minima"])
    return run


def signatures(docs: DataFrame, id_col: str, text: str, n_minima: int) -> DataFrame:
    """(doc, n, digest, minima) of every document with an id."""
    sets = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), word_runs(whole_text(text)).alias("runs"))
    return sets.mapInArrow(_sign(n_minima), "doc long, n long, digest binary, minima array<int>")


def _postings(classes: DataFrame, n_minima: int) -> DataFrame:
    """(key, doc, share) for each coordinate of each class, where others have the same."""
    coordinates = F.array(*[F.xxhash64(F.lit(c), *[F.col("minima")[c + k] for k in range(PER_COORDINATE)])
                            for c in range(0, n_minima, PER_COORDINATE)])
    return classes.select(F.explode(coordinates).alias("key"), "doc",
                          F.pmod(F.hash("doc"), F.lit(SHARES)).alias("share"))


def _first_pairs(posted: DataFrame, lengths: DataFrame) -> DataFrame:
    """(a, b): all pairs of short postings; of long ones, each class with two others."""
    sized = posted.join(lengths, "key")
    short = sized.where(F.col("length") <= SHORT_POSTING).select("key", "doc")
    pairs = short.select("key", F.col("doc").alias("a")).join(short.select("key", F.col("doc").alias("b")), "key").where("a < b")
    long = sized.where(F.col("length") > SHORT_POSTING)
    firsts = long.groupBy("key", "share").agg(F.min("doc").alias("a"))
    near = long.join(firsts, ["key", "share"]).select("a", F.col("doc").alias("b"))
    return pairs.select("a", "b").unionAll(near).unionAll(long.select(F.col("first").alias("a"), F.col("doc").alias("b"))) \
        .where("a < b").distinct()


def _agreeing(pairs: DataFrame, classes: DataFrame, least: int) -> DataFrame:
    """The pairs whose signatures agree in enough places."""
    side = lambda name: classes.select(F.col("doc").alias(name), F.col("minima").alias(f"minima_{name}"))
    same = F.zip_with("minima_a", "minima_b", lambda x, y: (x == y).cast("int"))
    agreeing = F.aggregate(same, F.lit(0), lambda n, x: n + x)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", agreeing.alias("agreeing")).where(F.col("agreeing") >= least))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("runs").alias(f"runs_{name}"))
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - F.col("common")
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", common)
            .where(100 * F.col("common") >= percent * union).select("a", "b"))


def _rare_runs(sets: DataFrame, percent: int) -> DataFrame:
    """(run, doc, n, left) of each set's rarest runs, in one order for all sets: ``left`` counts the
    run and those after it. Linked sets have one of these runs in common; runs that a single set
    holds come first and are left out, and so a set with many of them has none here."""
    posted = sets.select("doc", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    holders = posted.groupBy("run").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = (posted.join(holders, "run").groupBy("doc", "n")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "run"))).alias("shared")))
    left = F.size("shared") - F.col("place")
    return (ranked.select("doc", "n", "shared", F.posexplode("shared").alias("place", "item"))
            .select(F.col("item.run").alias("run"), "doc", "n", left.alias("left"))
            .where(100 * F.col("left") >= percent * F.col("n")))


def _meeting(posted: DataFrame, percent: int) -> DataFrame:
    """(a, b): classes of different groups that can be linked by the rare runs they share. Under
    each run, the members of its largest group are compared with others only."""
    sizes = posted.groupBy("run", "group").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("run").agg(F.max_by("group", F.struct("members", "group")).alias("largest"), F.count("*").alias("groups"))
    posted = posted.join(largest.where("groups > 1").drop("groups"), "run")
    side = lambda rows, name: rows.select("run", *[F.col(c).alias(f"{c}_{name}") for c in ("doc", "group", "n", "left", "largest")])
    # At the first run that two sets share, no more than what is left of either can be common.
    common = F.least("left_a", "left_b")
    return (side(posted.where(F.col("group") != F.col("largest")), "a").join(side(posted, "b"), "run")
            .where((F.col("group_a") != F.col("group_b")) & ((F.col("group_b") == F.col("largest_b")) | (F.col("doc_a") < F.col("doc_b")))
                   & (100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)))
            .select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct())


def _groups_of(rows: DataFrame, groups: DataFrame, doc: str, group: str) -> DataFrame:
    """``rows`` with the group of ``doc``, itself where it has no links."""
    named = groups.select(F.col("node").alias(doc), F.col("component").alias(group))
    return rows.join(named, doc, "left").withColumn(group, F.coalesce(group, doc))


def similar_groups(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text: str = "text",
                   percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc, n, component) of every document: the size of its set and its group's least id.
    Documents whose sets overlap by ``percent`` or more are linked."""
    like = likeness(percent)
    signed = work.keep(signatures(docs, id_col, text, like.minima), "signed")
    # The least id of each class stands for it.
    heads = work.keep(signed.where("n > 0").groupBy("digest").agg(F.min("doc").alias("head"), F.count("*").alias("copies")), "heads")
    classes = work.keep(signed.where("n > 0").join(heads.select(F.col("head").alias("doc")), "doc", "left_semi")
                        .dropDuplicates(["doc"]).select("doc", "minima"), "classes")
    posted = _postings(classes, like.minima)
    lengths = posted.groupBy("key").agg(F.count("*").alias("length"), F.min("doc").alias("first")).where("length > 1")
    lengths = work.keep(lengths, "lengths")
    pairs = work.keep(_agreeing(_first_pairs(posted, lengths), classes, like.least_agreeing), "pairs")

    # One link with an earlier class is enough to join a group: the likeliest is tried first.
    members = pairs.select(F.col("a").alias("doc")).unionAll(pairs.select(F.col("b").alias("doc"))).distinct()
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text).alias("text"))
    sets = work.keep(texts.join(members.hint("merge"), "doc", "left_semi").dropDuplicates(["doc"])
                     .select("doc", word_runs(whole_text("text")).alias("runs")), "sets")
    likeliest = pairs.groupBy("b").agg(F.max_by("a", F.struct("agreeing", -F.col("a"))).alias("a")).select("a", "b")
    links = work.keep(_confirmed(likeliest, sets, percent), "links-1")
    groups = connected_components(links, work, "groups-1")

    # The other pairs matter only between different groups.
    apart = lambda rows: _groups_of(_groups_of(rows, groups, "a", "group_a"), groups, "b", "group_b") \
        .where("group_a <> group_b").select("a", "b")
    rest = work.keep(_confirmed(apart(pairs.select("a", "b").join(likeliest, ["a", "b"], "left_anti")), sets, percent), "links-2")
    groups = connected_components(links.unionAll(rest), work, "groups-2")

    # What is left of long postings: classes that met there and are still in different groups.
    long = _groups_of(posted.join(lengths.where(F.col("length") > SHORT_POSTING).select("key"), "key"), groups, "doc", "group")
    mixed = long.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    long = work.keep(long.join(mixed, "key").select("key", "doc", "group"), "long")
    work.drop("sets")
    sets = work.keep(texts.join(long.select("doc").distinct().hint("merge"), "doc", "left_semi").dropDuplicates(["doc"])
                     .select("doc", word_runs(whole_text("text")).alias("runs")), "sets-3")
    rare = work.keep(_groups_of(_rare_runs(sets, percent), groups, "doc", "group"), "rare")
    found = work.keep(_confirmed(_meeting(rare, percent), sets, percent), "links-3")
    if not found.isEmpty():
        groups = connected_components(links.unionAll(rest).unionAll(found), work, "groups-3")

    copied = heads.where("copies > 1").select("digest", "head")
    placed = signed.select("doc", "n", "digest").join(copied, "digest", "left") \
        .select("doc", "n", F.coalesce("head", "doc").alias("head"))
    return _groups_of(placed, groups, "head", "component").select("doc", "n", "component")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, alike by 85 percent or more; the first of each is kept."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    groups = similar_groups(docs, Workspace(spark, "near_duplicates"), percent=85)
    return groups.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                         (F.col("doc") == F.col("component")).alias("kept"))
