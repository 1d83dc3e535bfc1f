"""Scoring documents with a language model learned from the corpus itself.

A document's tokens are its lower-cased words and one end. Nine in ten
documents, chosen by a checksum of their id, are learned from; all are
scored, so the others show how the model does on new text. Two scores come
out: that of plain word frequencies, and that of the mixing bit model, which
codes the whole lower-cased text with its white space, every byte in the
context of those before it.

For the first, the corpus is reduced to a table of its distinct words with
their counts; for the second, to one of its distinct runs of seven bytes,
from which the model learns and in which each run gets its score. Runs that
share a context lie in one portion, so no task holds the table whole. The most
frequent words and runs, up to ``FREQUENT_WORDS`` and ``FREQUENT_RUNS``, are
sent to all tasks, so only rare ones are looked up by a shuffle and none can
crowd one task.

Null and empty texts consist of the end alone. Rows without an id are left
out; rows repeated with one id are scored together. An empty table, or one
with nothing to learn from, gives scores of the untrained model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm import bit_mixing as mixing
from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

HELD_OUT_ONE_IN = 10
SMOOTHING = 0.1
FREQUENT_WORDS = 100_000
# Stands for the end of a document; no word is a line break.
END = "\n"
TEXTS_AT_ONCE = 4000
# Where every byte of a text becomes a run.
RUN_TEXTS_AT_ONCE = 1000
FREQUENT_RUNS = 2_000_000
RUNS_IN_PORTION = 400_000
# Runs that a task gathers before it merges them, distinct ones it holds before it passes them on,
# and rows it passes on at once.
RUNS_GATHERED = 500_000
RUNS_HELD = 3_000_000
ROWS_AT_ONCE = 100_000
SLOT_BITS = 22


def held_out(doc: Column) -> Column:
    return F.crc32(doc.cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0


def _lowered(rows: pa.RecordBatch) -> pa.Array:
    """The texts with A-Z lower-cased and every other character left alone."""
    return pc.ascii_lower(rows.column("text"))


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words, numbered by their distinct ones, and the text each belongs to."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    owner = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy(zero_copy_only=False))
    real = pc.not_equal(words, "")
    return words.filter(real).dictionary_encode(), owner[real.to_numpy(zero_copy_only=False)]


def _portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, size) for batch in batches for at in range(0, len(batch), size))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _portions(batches, TEXTS_AT_ONCE):
        learned = rows.column("learned").to_numpy(zero_copy_only=False)
        words, owner = _tokens(_lowered(rows))
        index, n = words.indices.to_numpy(), len(words.dictionary)
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([words.dictionary, pa.array([END])]),
            pa.array(np.append(np.bincount(index, minlength=n), len(rows))),
            pa.array(np.append(np.bincount(index, learned[owner], n), learned.sum()).astype(np.int64))],
            names=["word", "uses", "learned"])


def _merged(parts: list[mixing.Counts]) -> mixing.Counts:
    """The distinct keys in order, with the sums of their counts."""
    keys, uses = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(uses[order], starts)


def _added(held: mixing.Counts | None, more: mixing.Counts) -> mixing.Counts:
    """The sums of both counts, whose keys are distinct and in order; ``held`` is changed."""
    if held is None:
        return more
    place = np.searchsorted(held[0], more[0])
    same = held[0].take(place, mode="clip") == more[0]
    held[1][place[same]] += more[1][same]
    return tuple(np.insert(h, place[~same], m[~same]) for h, m in zip(held, more))


def _counted_runs(held: mixing.Counts) -> Iterator[pa.RecordBatch]:
    """Rows of runs and their uses; a key is a run and, as its last bit, whether it is learned from."""
    for a in range(0, len(held[0]), ROWS_AT_ONCE):
        keys, uses = (h[a:a + ROWS_AT_ONCE] for h in held)
        runs = keys >> 1
        starts = np.flatnonzero(np.diff(runs, prepend=-1))
        columns = runs[starts], np.add.reduceat(uses, starts), np.add.reduceat(uses * (keys & 1), starts)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "uses", "learned"])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, parts = None, []
    for rows in _portions(batches, RUN_TEXTS_AT_ONCE):
        learned = rows.column("learned").to_numpy(zero_copy_only=False)
        for runs, owner in mixing.text_runs(_lowered(rows).to_pylist()):
            parts.append(np.unique(runs * 2 + learned[owner], return_counts=True))
            if sum(len(keys) for keys, _ in parts) > RUNS_GATHERED:
                held, parts = _added(held, _merged(parts)), []
                if len(held[0]) > RUNS_HELD:
                    yield from _counted_runs(held)
                    held = None
    if parts:
        held = _added(held, _merged(parts))
    if held:
        yield from _counted_runs(held)


def count_runs(texts: DataFrame) -> DataFrame:
    """(run, uses, learned): how often each run of bytes occurs in (text, learned), and in texts to learn from."""
    counted = texts.select("text", "learned").mapInArrow(_count_runs, "run long, uses long, learned long")
    # Tasks have merged their runs already, so Spark need not try that again before the shuffle.
    return counted.repartition("run").groupBy("run").agg(F.sum("uses").alias("uses"), F.sum("learned").alias("learned"))


def _counts(rows: pa.Table) -> mixing.Counts:
    return rows.column("run").to_numpy(), rows.column("learned").to_numpy()


def _learn_runs(short: mixing.Counts):
    def run(rows: pa.Table) -> pa.Table:
        model = mixing.MixedModel()
        counts = _counts(rows)
        mixing.learn_runs(model, counts, counts, short)
        learned = np.concatenate([model.weights.ravel(), model.hits.ravel(), model.tries.ravel()])
        return pa.table({"size": [float(len(rows))], "learned": pa.array([learned.tobytes()], pa.binary())})
    return run


def fit_mixed_model(portions: DataFrame, short: mixing.Counts) -> mixing.MixedModel:
    """The model learned from (portion, run, learned), the number of times each run was seen.

    Every portion learns by itself, and the weights are averaged.
    """
    model = mixing.MixedModel()
    parts = portions.where("learned > 0").select("portion", "run", "learned").groupBy("portion").applyInArrow(
        _learn_runs(short), "size double, learned binary").collect()
    if parts:
        sizes = np.array([p["size"] for p in parts])
        learned = np.stack([np.frombuffer(p["learned"]) for p in parts])
        cut = [model.weights.size, model.weights.size + model.hits.size]
        weights, hits, tries = np.split(learned, cut, axis=1)
        model.weights = (sizes @ weights / sizes.sum()).reshape(model.weights.shape)
        model.hits, model.tries = hits.sum(axis=0).reshape(model.hits.shape), tries.sum(axis=0).reshape(model.tries.shape)
    return model


def _score_runs(model: mixing.MixedModel, short: mixing.Counts):
    def run(rows: pa.Table) -> pa.Table:
        runs, learned = _counts(rows)
        return rows.select(["run", "uses"]).append_column("score", pa.array(mixing.score_runs(model, runs, (runs, learned), short)))
    return run


def score_runs(texts: DataFrame, work: Workspace) -> DataFrame:
    """(run, uses, score): the mixing model's log10 probability of the last byte of each run in (text, learned)."""
    runs = work.keep(count_runs(texts), "runs", RUN_TEXTS_AT_ONCE)
    # Runs that agree in the three bytes before the last share all longer contexts too.
    context = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 24) - 1))
    portions = runs.withColumn("portion", F.pmod(F.xxhash64(context), F.lit(math.ceil((runs.count() + 1) / RUNS_IN_PORTION))))
    # At most a few hundred thousand: what stands in three bytes of text.
    short = _counts(runs.where("learned > 0").groupBy(F.col("run").bitwiseAND(F.lit((1 << 8 * mixing.SHORT_RUN) - 1)).alias("run"))
                    .agg(F.sum("learned").alias("learned")).toArrow())
    model = fit_mixed_model(portions, short)
    return work.keep(portions.groupBy("portion").applyInArrow(_score_runs(model, short), "run long, uses long, score double"), "scored_runs")


def _frequent_from(scored: DataFrame, most: int) -> int:
    """The least number of uses that at most ``most`` rows reach."""
    rows = 0
    for uses, n in scored.groupBy("uses").count().orderBy(F.col("uses").desc()).toLocalIterator():
        rows += n
        if rows > most:
            return uses + 1
    return 0


class _KnownRuns:
    """Finds the scores of known runs, given with the most used last, which are found fastest."""

    def __init__(self, runs: np.ndarray, scores: np.ndarray):
        # The first is no run and stands for unknown ones.
        self.runs, self.scores = np.append(-1, runs), np.append(0.0, scores)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        slots = self._slot(self.runs)
        places = np.arange(len(self.runs), dtype=np.int32)
        self.slots[slots] = places
        # Those whose slot a more used run has taken are searched for in order.
        others = np.flatnonzero(self.slots[slots] != places)
        self.others = np.append(others[np.argsort(self.runs[others])], 0)
        self.other_runs = self.runs[self.others[:-1]]

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return ((runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each run, 0 if it is unknown, and the places of the unknown."""
        place = self.slots[self._slot(runs)]
        missed = np.flatnonzero(self.runs[place] != runs)
        other = self.others[np.searchsorted(self.other_runs, runs[missed])]
        found = self.runs[other] == runs[missed]
        place[missed] = np.where(found, other, 0)
        return self.scores[place], missed[~found]


def _score_texts(words: pa.Table, runs: pa.Table):
    """Each text's sums over frequent words and runs, without a word or run, and its rare ones one by one."""
    known = words.column("word").combine_chunks()
    values = np.stack([words.column(c).to_numpy().astype(np.float64) for c in ("known", "base_score")])
    runs = runs.sort_by("uses")
    run_scores = runs.column("run").to_numpy(), runs.column("score").to_numpy()

    def rare(owner: np.ndarray, index: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs, times = np.unique(owner * distinct + index, return_counts=True)
        return pairs // max(distinct, 1), pairs % max(distinct, 1), times

    def batch(doc: pa.Array, **columns) -> pa.RecordBatch:
        types = {"word": pa.string(), "run": pa.int64(), "times": pa.int64()} | dict.fromkeys(("known", "base_score", "score"), pa.float64())
        return pa.RecordBatch.from_arrays(
            [doc] + [pa.array(columns[c], t) if c in columns else pa.nulls(len(doc), t) for c, t in types.items()], names=["doc", *types])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built here, as it is larger than what it is built from.
        known_runs = _KnownRuns(*run_scores)
        for rows in _portions(batches, RUN_TEXTS_AT_ONCE):
            doc, n = rows.column("doc"), len(rows)
            words, owner = _tokens(_lowered(rows))
            index = words.indices.to_numpy()
            place = pc.fill_null(pc.index_in(words.dictionary, known), -1).to_numpy()[index]
            often = place >= 0
            sums = [np.bincount(owner[often], v[place[often]], n) for v in values]
            text, word, times = rare(owner[~often], index[~often], len(words.dictionary))
            yield batch(doc.take(pa.array(text)), word=words.dictionary.take(pa.array(word)), times=times)

            score = np.zeros(n)
            for found, text_of in mixing.text_runs(_lowered(rows).to_pylist()):
                scores, unknown = known_runs.find(found)
                score += np.bincount(text_of, scores, n)
                coded = pa.array(found[unknown]).dictionary_encode()
                text, which, times = rare(text_of[unknown], coded.indices.to_numpy(), len(coded.dictionary))
                yield batch(doc.take(pa.array(text)), run=coded.dictionary.take(pa.array(which)), times=times)
            yield batch(doc, times=np.bincount(owner, minlength=n), known=sums[0], base_score=sums[1], score=score)
    return run


def score_documents(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, held_out, n_tokens, n_known, train_tokens, base_score, score)."""
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), whole_text(text).alias("text"))
    learning = texts.select("text", (~held_out(F.col("doc"))).alias("learned"))
    counted = learning.mapInArrow(_count_words, "word string, uses long, learned long")
    words = work.keep(counted.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("learned").alias("learned")), "words", TEXTS_AT_ONCE)
    totals = words.agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("n"), F.count_if(F.col("learned") > 0).alias("v")).first()
    train_tokens, space = totals["n"], totals["n"] + SMOOTHING * (totals["v"] + 1)
    words = words.select("word", "uses", (F.col("learned") > 0).cast("long").alias("known"),
                         F.log10((F.col("learned") + SMOOTHING) / F.lit(space)).alias("base_score"))
    end = words.where(F.col("word") == END).first()
    frequent = words.where(F.col("word") != END).orderBy(F.col("uses").desc(), "word").limit(FREQUENT_WORDS)

    runs = score_runs(learning, work)
    often = F.col("uses") >= _frequent_from(runs, FREQUENT_RUNS)
    parts = work.keep(texts.mapInArrow(
        _score_texts(frequent.drop("uses").toArrow(), runs.where(often).toArrow()),
        "doc long, word string, run long, times long, known double, base_score double, score double"), "parts", RUN_TEXTS_AT_ONCE)

    none = F.lit(0.0)
    sums = parts.where("word is null and run is null").select("doc", F.col("times").alias("tokens"), "known", "base_score", "score")
    rare_words = parts.where("word is not null").select("doc", "word", "times").join(words, "word").select(
        "doc", F.lit(0).cast("long"), F.col("times") * F.col("known").cast("double"), F.col("times") * F.col("base_score"), none)
    rare_runs = parts.where("run is not null").select("doc", "run", "times").join(runs.where(~often), "run").select(
        "doc", F.lit(0).cast("long"), none, none, F.col("times") * F.col("score"))
    totals = sums.unionAll(rare_words).unionAll(rare_runs).groupBy("doc").agg(
        *[F.sum(c).alias(c) for c in ("tokens", "known", "base_score", "score")])
    known, base_end = (end["known"], end["base_score"]) if end else (0, 0.0)
    return totals.select(
        "doc", held_out(F.col("doc")).alias("held_out"), (F.col("tokens") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + known).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + base_end).alias("base_score"), "score")


def bits_per_byte(score: Column, n_bytes: Column) -> Column:
    """The size of a text under the model, for each of its bytes."""
    return -score / math.log10(2) / F.greatest(n_bytes, F.lit(1))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score under word frequencies and under the mixing model."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    return score_documents(docs, Workspace(spark, "language_model_scores")).withColumnRenamed("doc", "doc_id")
