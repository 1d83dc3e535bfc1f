"""Aligning the tokens that two vocabularies make of the same texts.

A byte-level vocabulary and a SentencePiece vocabulary cut a text, with one
space before it, into tokens at different places. Wherever a token of both
ends, the text is cut into groups, and the two tokens that end there are
linked. How often each pair of ids is linked in the whole corpus tells which
token of one vocabulary stands for which of the other.

The common ends are found by galloping: the vocabulary with fewer tokens takes
its ends and looks each up in the other's list, by doubling steps and then by
halving the last one. Their places in both lists bound the groups, and the
differences of these places tell how many tokens of each vocabulary a group
has.

No token reaches across a single space between other characters, so texts are
cut there first, and each stretch is aligned once for many texts.

Linked tokens end in the same bytes, so one is the end of the other. The table
of linked ids can thus never have more rows than the tokens of both
vocabularies have ends, whatever the size of the corpus, and is sent to all
tasks.

Null and empty texts have no tokens. Nor have texts whose tokens do not give
back their bytes: the second vocabulary writes a space for its own sign of it.
Rows are aligned one by one, so repeated rows and rows without an id stay.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclassify.llm.ragged import portions, runs
from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

SPACE_SIGN = "▁"
# How byte-level vocabularies cut a text before they join bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTES_AT_ONCE = 6_000_000
# The fast encoder fails on very long runs of white space, so longer stretches take the other one.
LONG_STRETCH = 10_000
_IDS = 1 << 32


def gallop(values: np.ndarray, ascending: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value the first place, at or after its start, where ``ascending`` is not less.

    Every value is at most the last of ``ascending``.
    """
    step, last = np.ones(len(values), np.int64), len(ascending) - 1
    far = np.arange(len(values))
    while len(far := far[ascending[np.minimum(start[far] + step[far], last)] < values[far]]):
        step[far] *= 2
    low, high = start + step // 2, np.minimum(start + step, last)
    low[ascending[start] >= values] = start[ascending[start] >= values]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = ascending[middle] < values
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both ascending lists of the ends that they share. The starts give, for each
    end, a place in the other list that does not lie behind it."""
    if len(a) > len(b):
        return common_ends(b, a, start_b, start_a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = gallop(a, b, start_a)
    shared = b[found] == a
    return np.flatnonzero(shared), found[shared]


class Tokens:
    """The tokens that one vocabulary makes of many stretches of text."""

    def __init__(self, ids: list[list[int]], pieces: pa.Array, sizes: np.ndarray, raw: bytes, raw_sizes: np.ndarray):
        self.lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, int(self.lengths.sum()))
        self.owner = np.repeat(np.arange(len(ids)), self.lengths)
        own_sizes = np.bincount(self.owner, sizes[self.ids], len(ids)).astype(np.int64)
        # The data of an Arrow array of bytes are these, one after another.
        own = np.frombuffer(pieces.take(pa.array(self.ids)).buffers()[2] or b"", np.uint8)[:own_sizes.sum()]
        self.lost = own_sizes != raw_sizes
        kept = np.flatnonzero(~self.lost & (raw_sizes > 0))
        text, n = np.frombuffer(raw, np.uint8), raw_sizes[kept]
        if len(own) != len(text) or not np.array_equal(own, text):
            same = own[runs((np.cumsum(own_sizes) - own_sizes)[kept], n)] == text[runs((np.cumsum(raw_sizes) - raw_sizes)[kept], n)]
            self.lost[kept] = ~np.logical_and.reduceat(same, np.cumsum(n) - n) if len(kept) else False
        self.sizes = sizes

    def drop(self, lost: np.ndarray, raw_sizes: np.ndarray) -> None:
        """Leaves out the tokens of the stretches that are lost, and finds where the others end."""
        keep = ~lost[self.owner]
        self.ids, self.owner, self.lengths = self.ids[keep], self.owner[keep], np.where(lost, 0, self.lengths)
        self.ends = np.cumsum(self.sizes[self.ids]) + (np.cumsum(np.where(lost, raw_sizes, 0)))[self.owner]
        self.starts = np.cumsum(self.lengths) - self.lengths


@dataclass
class Alignment:
    """How the tokens ``a`` and ``b`` of many stretches fit together."""

    a: Tokens
    b: Tokens
    last_a: np.ndarray  # the places of the linked tokens
    last_b: np.ndarray
    lost: np.ndarray

    @property
    def links(self) -> np.ndarray:
        """Both ids of each link, in one number."""
        return self.a.ids[self.last_a] * _IDS + self.b.ids[self.last_b]

    @property
    def sizes(self) -> np.ndarray:
        """The number of groups, and so of links, in each stretch."""
        return np.bincount(self.a.owner[self.last_a], minlength=len(self.lost))

    def written(self, signs: pa.Array) -> pa.Array:
        """The groups of each stretch as text."""
        n_a, n_b = (np.diff(last, prepend=-1) for last in (self.last_a, self.last_b))
        before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        # Each token is written with the sign that follows it: , | ; or none.
        after_a, after_b = np.zeros(len(self.a.ids), np.int64), np.zeros(len(self.b.ids), np.int64)
        after_a[self.last_a], after_b[self.last_b] = 1, 2
        sizes = self.sizes
        after_b[self.last_b[np.cumsum(sizes)[sizes > 0] - 1]] = 3
        out = np.zeros(len(after_a) + len(after_b), np.int64)
        out[runs(before_a + before_b, n_a)] = self.a.ids * 4 + after_a
        out[runs(before_a + before_b + n_a, n_b)] = self.b.ids * 4 + after_b
        offsets = np.concatenate([[0], np.cumsum(self.a.lengths + self.b.lengths)])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signs.take(pa.array(out))), "")


class Aligner:
    """Aligns stretches of text."""

    BREAK = re.compile(r" (?<=\S )(?=\S)")

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self.second = SentencePieceProcessor(model_file=piece_file)
        self.slow_first = vocabulary = Tokenizer.from_file(byte_file)
        vocabulary.encode_special_tokens = True
        special = vocabulary.get_added_tokens_decoder()
        # Byte-level pieces write each printable byte as its own character, the others as those from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        first = [b""] * vocabulary.get_vocab_size()
        for piece, i in vocabulary.get_vocab().items():
            if i not in special:
                first[i] = bytes(value[c] for c in piece)
        # Pieces are numbered in the order in which they are joined, so their ids serve as ranks.
        self.first = Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, special_tokens={},
                              mergeable_ranks={p: i for i, p in enumerate(first) if i not in special})
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE_SIGN, " ").encode() for i, p in enumerate(pieces)]
        self.pieces = [pa.array(p, pa.binary()) for p in (first, second)]
        self.sizes = [np.array(list(map(len, p)), np.int64) for p in (first, second)]
        self.signs = pa.array([f"{i}{sign}" for i in range(max(len(first), len(second))) for sign in (",", "|", ";", "")])

    def first_ids(self, text: str) -> list[int]:
        return self.first.encode_ordinary(text) if len(text) < LONG_STRETCH else self.slow_first.encode(text, add_special_tokens=False).ids

    def align(self, stretches: list[str]) -> Alignment:
        spaced = [" " + s for s in stretches]
        raw = [s.encode() for s in spaced]
        sizes, text = np.fromiter(map(len, raw), np.int64, len(raw)), b"".join(raw)
        ids = list(map(self.first_ids, spaced)), self.second.encode(stretches, num_threads=1)
        a, b = (Tokens(i, p, n, text, sizes) for i, p, n in zip(ids, self.pieces, self.sizes))
        lost = a.lost | b.lost
        a.drop(lost, sizes)
        b.drop(lost, sizes)
        return Alignment(a, b, *common_ends(a.ends, b.ends, b.starts[a.owner], a.starts[b.owner]), lost)

    def read(self, texts: list[str]) -> tuple[Alignment, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct stretches, aligned; which of them the texts consist of, where each text
        ends among these, and which texts have tokens."""
        split = [self.BREAK.split(t) if t else [] for t in texts]
        coded = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        aligned, number = self.align(coded.dictionary.to_pylist()), coded.indices.to_numpy()
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        return aligned, number, ends, (totals(aligned.lost[number], ends) == 0) & (np.diff(ends, prepend=0) > 0)


def totals(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values up to each end, from the end before."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(byte_file, piece_file)


def _count_links(files: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for rows in portions(batches, "text", BYTES_AT_ONCE):
            aligned, number, ends, good = aligner.read(rows.column("text").to_pylist())
            uses = np.bincount(number[np.repeat(good, np.diff(ends, prepend=0))], minlength=len(aligned.lost))
            links, which = np.unique(aligned.links, return_inverse=True)
            times = np.bincount(which, np.repeat(uses, aligned.sizes), len(links)).astype(np.int64)
            links, times = links[times > 0], times[times > 0]
            yield pa.RecordBatch.from_arrays([pa.array((links // _IDS).astype(np.int32)), pa.array((links % _IDS).astype(np.int32)),
                                              pa.array(times)], names=["first", "second", "n"])
    return run


def linked_tokens(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(first, second, n): how often tokens of both vocabularies end together in (text)."""
    counts = texts.select("text").mapInArrow(_count_links((byte_file, piece_file)), "first int, second int, n long")
    return counts.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _align(files: tuple[str, str], links: pa.Table):
    keys = links.column("first").to_numpy().astype(np.int64) * _IDS + links.column("second").to_numpy()
    order = np.argsort(keys)
    # A last entry for links that occur only in texts without tokens.
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    values = [np.append(links.column(c).to_numpy().astype(np.int64)[order], 0) for c in ("best", "n")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for rows in portions(batches, "text", BYTES_AT_ONCE):
            aligned, number, ends, good = aligner.read(rows.column("text").to_pylist())
            place, sizes = np.searchsorted(keys, aligned.links), aligned.sizes
            sums = [totals(v[place], np.cumsum(sizes)) for v in values]
            counts = [np.where(good, totals(c[number], ends), 0) for c in (aligned.a.lengths, aligned.b.lengths, sizes, sizes, *sums)]
            # The groups of a text are those of its stretches.
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            groups = pc.binary_join(pa.ListArray.from_arrays(offsets, aligned.written(aligner.signs).take(pa.array(number))), ";")
            yield pa.RecordBatch.from_arrays([rows.column("doc"), *map(pa.array, counts), pc.if_else(pa.array(good), groups, "")],
                                             names=["doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return run


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, work: Workspace, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every document.

    ``groups`` lists the ids of both vocabularies between common ends, as in ``1,2|7;3|8,9``.
    ``count_sum`` adds up how often the ids of each link are linked in the corpus, and ``n_best``
    counts the links that no other first id beats for the same second id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), whole_text(text).alias("text"))
    links = work.keep(linked_tokens(texts, byte_file, piece_file), "links")
    best = F.max("n").over(Window.partitionBy("second"))
    table = links.withColumn("best", (F.col("n") == best).cast("long")).toArrow()
    return texts.mapInArrow(_align((byte_file, piece_file), table),
                            "doc long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document fit together."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    aligned = align_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
                              Workspace(spark, "token_alignment"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(F.col("doc").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))
