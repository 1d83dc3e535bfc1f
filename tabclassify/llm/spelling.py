"""Grouping the words of a corpus with their spelling variants.

Two words are near if they differ by exactly one inserted, deleted or replaced
character. A word's form is its most frequent near word, if that is at least
twice as frequent, and following the forms leads to the word's root.

Near words are found in a trie of letter counts. Characters fall into
``GROUPS`` groups; a word's path through the trie is the number of its
characters in the first group, then in the second, and so on. One edit adds at
most one character to one group and takes at most one from another, so a
depth-first search from the root may spend one surplus and one deficit, and
only few leaves remain, whose words are compared in full.

The top levels of the trie divide the work: every word lies in one branch and
is sent, as a search, to those branches that the budget can reach. The number
of these levels grows until no branch holds more than ``BRANCH_WORDS`` words.

Words are the runs of Latin letters in all texts, with A-Z lower-cased. One in
97 runs, by a checksum of the document's id and the run, counts without one of
its letters, as if misspelt. Null and empty texts have no words, a null id
counts as an empty one, and repeated rows count each time. A corpus without
words gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.ragged import runs
from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import ascii_lower, whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

NOT_LETTERS = r"[^a-z\x{C0}-\x{FF}]+"
LEAST_LETTERS = 5
LEAST_USES = 3
MISSPELT_ONE_IN = 97
GROUPS = 12
BRANCH_WORDS = 20_000
# What a task looks up or compares at once.
SEARCHES_AT_ONCE = 100_000
PAIRS_AT_ONCE = 1_000_000
CHARS_AT_ONCE = 4_000_000


def count_words(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""
    found = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc"),
                        F.explode(F.split(ascii_lower(whole_text(text)), NOT_LETTERS)).alias("run"))
    found = found.where(F.char_length("run") >= LEAST_LETTERS)
    check = F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary"))
    at = (check % F.char_length("run")).cast("int")
    misspelt = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    words = found.select(F.when(check % MISSPELT_ONE_IN == 0, misspelt).otherwise(F.col("run")).alias("word"))
    return (words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_USES))


def group_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many characters of each word fall into each group; all characters, and each word's start and length."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    places = np.repeat(np.arange(len(words)), lengths) * GROUPS + (codes - ord("a")) % GROUPS
    return np.bincount(places, minlength=len(words) * GROUPS).reshape(-1, GROUPS), codes, np.cumsum(lengths) - lengths, lengths


def _reachable(levels: int) -> np.ndarray:
    """All ways to spend at most one surplus and one deficit in the top levels."""
    one = np.eye(levels, dtype=np.int64)
    both = (one[:, None] - one[None]).reshape(-1, levels)
    return np.unique(np.concatenate([np.zeros((1, levels), np.int64), one, -one, both]), axis=0)


def _heads(batches):
    for rows in batches:
        counts, *_ = group_counts(rows.column("word").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts.astype(np.int32)), pa.list_(pa.int32()))], names=["counts"])


def _send(levels: int):
    """Every word to its own branch, and as a search to all that it can reach."""
    ways = _reachable(levels)

    def run(batches):
        for rows in batches:
            counts, *_ = group_counts(rows.column("word").to_pylist())
            heads = counts[:, None, :levels] + ways[None]
            word, way = np.nonzero((heads >= 0).all(axis=2))
            heads = np.concatenate([counts[:, :levels], heads[word, way]])
            place = pa.array(np.concatenate([np.arange(len(counts)), word]))
            branch = pa.ListArray.from_arrays(pa.array(np.arange(len(heads) + 1, dtype=np.int32) * levels), pa.array(heads.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [branch, pa.array(np.arange(len(heads)) >= len(counts)), rows.column("word").take(place), rows.column("n").take(place)],
                names=["branch", "search", "word", "n"])
    return run


def one_edit(codes: np.ndarray, a: np.ndarray, b: np.ndarray, length_a: np.ndarray, length_b: np.ndarray) -> np.ndarray:
    """Whether the words that start at ``a`` become those at ``b`` by one replaced or one added character.

    They must differ, and those at ``b`` be as long or longer by one.
    """
    where = runs(np.zeros(len(a), np.int64), length_a)
    differ = codes[runs(a, length_a)] != codes[runs(b, length_a)]
    starts = np.cumsum(length_a) - length_a
    first = np.minimum.reduceat(np.where(differ, where, np.repeat(length_a, length_a)), starts)
    rest = length_b - first - 1
    ok, long = np.ones(len(a), bool), np.flatnonzero(rest > 0)
    if len(long):
        same_length = (length_a == length_b)[long]
        tail = codes[runs(a[long] + first[long] + same_length, rest[long])] == codes[runs(b[long] + first[long] + 1, rest[long])]
        ok[long] = np.logical_and.reduceat(tail, np.cumsum(rest[long]) - rest[long])
    return ok


def _half_sums(codes: np.ndarray, lengths: np.ndarray, shorter: int) -> tuple[np.ndarray, np.ndarray]:
    """A checksum of the first and of the last half of each word, as they are in a word with
    ``shorter`` characters less."""
    at = runs(np.zeros(len(lengths), np.int64), lengths)
    whole = np.repeat(lengths, lengths)
    half = (whole - shorter) // 2
    weight = np.cumprod(np.full(int(lengths.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    from_end, starts, values = whole - 1 - at, np.cumsum(lengths) - lengths, codes.astype(np.uint64)
    first = np.where(at < half, values * weight[at], np.uint64(0))
    last = np.where(from_end < whole - shorter - half, values * weight[from_end], np.uint64(0))
    return np.add.reduceat(first, starts), np.add.reduceat(last, starts)


def _by_vector(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct vectors in order, and the words of each: their order, first place and number."""
    order = np.lexsort(counts.T[::-1])
    counts = counts[order]
    first = np.flatnonzero(np.append(True, (counts[1:] != counts[:-1]).any(axis=1)))
    return counts[first], order, first, np.diff(first, append=len(order))


def near_pairs(entries: list[str], searches: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (search, entry) in which one edit that replaces or adds a character leads from the
    search to the entry. Of two equally long words only the lesser finds the other."""
    counts, codes, starts, lengths = group_counts(entries + searches)
    n = len(entries)
    leaves, order, leaf_starts, leaf_sizes = _by_vector(counts[:n])
    wanted, search_order, search_starts, search_sizes = _by_vector(counts[n:])
    halves, longer_halves = (_half_sums(codes, lengths, k) for k in (0, 1))
    # The trie: on each level, the branches below every node, in order. The last are the leaves.
    base, node, levels = int(counts.max()) + 3, np.zeros(len(leaves), np.int64), []
    for level in range(GROUPS):
        keys, node = np.unique(node * base + leaves[:, level] + 1, return_inverse=True)
        levels.append(keys)

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    none = np.zeros(len(wanted), np.int64)
    waiting = [(0, np.arange(len(wanted)), none, none, none)]
    while waiting:
        level, vector, node, surplus, deficit = waiting.pop()
        if len(vector) > SEARCHES_AT_ONCE:
            half = len(vector) // 2
            waiting += [(level, *(x[part] for x in (vector, node, surplus, deficit))) for part in (slice(half), slice(half, None))]
            continue
        if level < GROUPS:
            for change in (-1, 0, 1):
                more, less = surplus + (change > 0), deficit + (change < 0)
                want = node * base + wanted[vector, level] + change + 1
                place = np.minimum(np.searchsorted(levels[level], want), len(levels[level]) - 1)
                go = (levels[level][place] == want) & (more <= 1) & (less <= 1)
                if go.any():
                    waiting.append((level + 1, vector[go], place[go], more[go], less[go]))
            continue
        keep = deficit <= surplus  # an entry is never shorter than the search
        vector, node = vector[keep], node[keep]
        node, word = np.repeat(node, search_sizes[vector]), search_order[runs(search_starts[vector], search_sizes[vector])] + n
        work = np.cumsum(leaf_sizes[node]) // PAIRS_AT_ONCE
        for part in np.split(np.arange(len(word)), np.flatnonzero(np.diff(work)) + 1):
            sizes = leaf_sizes[node[part]]
            a, b = np.repeat(word[part], sizes), order[runs(leaf_starts[node[part]], sizes)]
            # One edit leaves the first or the last half as it is.
            same = lengths[a] == lengths[b]
            first, last = (np.where(same, x[b], y[b]) == x[a] for x, y in zip(halves, longer_halves))
            a, b = a[first | last], b[first | last]
            for some in np.split(np.arange(len(a)), np.flatnonzero(np.diff(np.cumsum(lengths[a]) // CHARS_AT_ONCE)) + 1):
                x, y = a[some], b[some]
                alike = [lengths[i] == lengths[j] and searches[i - n] >= entries[j] for i, j in zip(x.tolist(), y.tolist())]
                x, y = x[np.logical_not(alike)], y[np.logical_not(alike)]
                if len(x):
                    ok = one_edit(codes, starts[x], starts[y], lengths[x], lengths[y])
                    found.append((x[ok] - n, y[ok]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _search(rows: pa.Table) -> pa.Table:
    search = rows.column("search").combine_chunks()
    entries, searches = rows.filter(pc.invert(search)), rows.filter(search)
    a, b = near_pairs(entries.column("word").to_pylist(), searches.column("word").to_pylist()) \
        if len(entries) and len(searches) else (np.zeros(0, np.int64),) * 2
    a, b = searches.take(pa.array(a)), entries.take(pa.array(b))
    both = lambda x, y, c: pa.chunked_array(x.column(c).chunks + y.column(c).chunks, x.column(c).type)
    return pa.table({"word": both(a, b, "word"), "near": both(b, a, "word"), "near_n": both(b, a, "n")})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): both directions of every pair of near words among (word, n)."""
    vectors = words.select("word").mapInArrow(_heads, "counts array<int>").groupBy("counts").agg(F.count("*").alias("words")).persist()
    levels = 2
    while levels < GROUPS:
        largest = vectors.groupBy(F.slice("counts", 1, levels)).agg(F.sum("words").alias("words")).agg(F.max("words")).first()[0]
        if (largest or 0) <= BRANCH_WORDS:
            break
        levels += 1
    vectors.unpersist()
    sent = words.select("word", "n").mapInArrow(_send(levels), "branch array<int>, search boolean, word string, n long")
    return sent.groupBy("branch").applyInArrow(_search, "word string, near string, near_n long")


def roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """(word, root) for all of (word, form). Each round doubles the steps that a root is away, and as
    forms are twice as frequent as their words, a few rounds reach the end."""
    links, turn = work.keep(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = work.keep(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("moved")), f"roots-{turn + 1}")
        work.drop(f"roots-{turn}")
        links, turn = moved.select("word", "root"), turn + 1
        if not moved.where("moved").limit(1).count():
            return links


def spelling_groups(words: DataFrame, work: Workspace) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of (word, n)."""
    words = work.keep(words, "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    known = words.join(near, "word", "left")
    frequent = -F.col("most.less") >= 2 * F.col("n")
    formed = work.keep(known.select("word", F.when(frequent, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                    F.when(frequent, -F.col("most.less")).alias("form_n")), "forms")
    ends = roots(formed.where("form is not null"), work)
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """All words of the documents with their usual forms."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    work = Workspace(spark, "spelling_variants")
    return spelling_groups(count_words(docs), work)
