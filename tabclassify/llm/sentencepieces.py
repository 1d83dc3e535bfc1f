"""Encoding texts with a SentencePiece vocabulary, and decoding them again.

The pieces of a text are found by matching the whole vocabulary against many
texts at once. The distinct words of a batch are laid end to end and their
suffixes sorted; a binary search for each piece gives the range of suffixes
that start with it, that is, all its occurrences. These are edges from the
place where the piece starts to the place where it ends. Sorted by place,
they are relaxed from left to right: an edge extends the encoding that
reaches its start if its piece may follow the piece before it.

The model merges pairs of pieces in order of their scores. Two pieces may
stand side by side if merging would not have joined any parts of them across
the border, which follows from how each of them was merged. Exactly one
encoding of a text passes this test at every border, and it is the one that
merging gives. Characters outside the vocabulary become byte pieces.

Words of more than ``LONG_WORD`` characters, as in texts without spaces, are
encoded by the library itself, with the same result.

Null and empty texts have no pieces and decode to the empty text. A text that
itself holds the sign for a space decodes with a space in its place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.ragged import portions, runs
from tabclassify.llm.text import unused, whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

SPACE_SIGN = "▁"
# Words are matched in groups of about this many characters, which bounds the edges at hand.
MATCHED_CHARS = 800_000
# Matching goes through a word place by place, so words longer than this are left to the library.
LONG_WORD = 2000
REMEMBERED_WORDS = 900_000
REMEMBERED_CHARS = 9_000_000
BYTES_AT_ONCE = 4_000_000
_NONE, _START, _UNKNOWN = -1, -2, -3
_LAST = np.iinfo(np.int64).max


def _last_merge(piece: str, order: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that merging joins last to make a piece, or None if it never makes it."""
    parts = list(piece)
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: (order.get(parts[i] + parts[i + 1], _LAST), i))
        if parts[best] + parts[best + 1] not in order:
            return None
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return (parts[0], parts[1])


class Vocabulary:
    """The pieces of a model, numbered so that single characters come first and the others
    in the order in which they are merged."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        self.model, every = model, range(model.get_piece_size())
        self.byte_ids = np.zeros(256, np.int64)
        for i in every:
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
        normal = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        text = {i: model.id_to_piece(i) for i in normal}
        inner = [p for p in text.values() if SPACE_SIGN in p.lstrip(SPACE_SIGN)]
        if inner:
            raise ValueError(f"pieces that join words are not supported: {inner[:3]}")
        normal.sort(key=lambda i: (len(text[i]) > 1, -model.get_score(i), i))
        order = {text[i]: n for n, i in enumerate(normal)}
        self.ids = np.array(normal, np.int64)
        self.left, self.right = np.arange(len(normal)), np.arange(len(normal))
        merged = {p: parts for p in order if len(p) > 1 and (parts := _last_merge(p, order))}
        for p, (a, b) in merged.items():
            self.left[order[p]], self.right[order[p]] = order[a], order[b]
        self.pieces = [(p, n) for p, n in order.items() if len(p) == 1 or p in merged]
        made = np.array([order[p] for p in merged], np.int64)
        keys = self.left[made] * len(normal) + self.right[made]
        self.pair_keys, self.pair_made = np.sort(keys), made[np.argsort(keys)]
        self.lengths = np.array([len(text[i]) for i in normal], np.int64)
        self.codes = np.zeros((len(self.pieces), int(self.lengths.max())), np.int64)
        for row, (p, _) in enumerate(self.pieces):
            self.codes[row, :len(p)] = list(map(ord, p))
        self.numbers = np.array([n for _, n in self.pieces], np.int64)
        self.decoded = pa.array([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                                 else model.id_to_piece(i).replace(SPACE_SIGN, " ").encode() for i in every], pa.binary())

    def _merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.ids) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_made[at], _LAST)

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces ``a`` and ``b`` alone.

        Undoes the merges inside both pieces, latest first. If at some point the two parts
        at the border could have merged before the merge just undone, they would have.
        """
        ok = np.ones(len(a), bool)
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        limit = np.full(len(a), _LAST)
        while len(at):
            crossed = self._merged(a, b) < limit
            ok[at[crossed]] = False
            inner_a, inner_b = self.right[a], self.left[b]
            # Of two merges the later is undone; of equal pieces, the one on the right.
            undo_a = ((a > b) & (inner_a != a)) | ((inner_b == b) & (inner_a != a))
            undo_b = ~undo_a & (inner_b != b)
            limit = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, inner_a, a), np.where(undo_b, inner_b, b)
            go = ~crossed & (undo_a | undo_b)
            at, a, b, limit = at[go], a[go], b[go], limit[go]
        return ok


def sorted_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``codes``, sorted by the ``depth`` or more codes from there on."""
    used = np.zeros(int(codes.max()) + 1, np.int64)
    used[codes] = 1
    rank, known = (np.cumsum(used) - 1)[codes], 1
    while True:
        # As many ranks side by side as fit one integer; each stands for `known` codes.
        top = int(rank.max()) + 2
        step = max(2, min(int(62 / np.log2(top)), -(-depth // known)))
        key = rank.copy()
        for k in range(1, step):
            key *= top
            key[:-k * known or None] += rank[k * known:] + 1
        known *= step
        if known >= depth:
            return np.argsort(key)
        rank = np.unique(key, return_inverse=True)[1]


def _occurrences(codes: np.ndarray, suffixes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the range of sorted suffixes that start with it."""
    low = np.zeros(len(vocabulary.pieces), np.int64)
    high = np.full(len(vocabulary.pieces), len(suffixes))
    padded = np.concatenate([codes, np.zeros(vocabulary.codes.shape[1], codes.dtype)])
    for depth in range(vocabulary.codes.shape[1]):
        live = np.flatnonzero((vocabulary.codes[:, depth] > 0) & (low < high))
        want, bounds = vocabulary.codes[live, depth], []
        for target in (want, want + 1):
            a, b = low[live], high[live]
            while (open_ := a < b).any():
                middle = (a + b) // 2
                less = open_ & (padded[suffixes[np.minimum(middle, len(suffixes) - 1)] + depth] < target)
                a, b = np.where(less, middle + 1, a), np.where(open_ & ~less, middle, b)
            bounds.append(a)
        low[live], high[live] = bounds
    return low, high


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one word after another, and how many each has."""
    codes = np.frombuffer("\0".join(words).encode("utf-32-le", "surrogatepass") + bytes(4), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes - 1
    suffixes = sorted_suffixes(codes, vocabulary.codes.shape[1])
    low, high = _occurrences(codes, suffixes, vocabulary)
    place = suffixes[runs(low, high - low)]
    piece = np.repeat(vocabulary.numbers, high - low)
    inside = np.zeros(len(codes), bool)
    inside[runs(starts, sizes)] = True
    known = np.zeros(len(codes), bool)
    known[place[vocabulary.lengths[piece] == 1]] = True
    strange = np.flatnonzero(inside & ~known)
    place, piece = np.concatenate([place, strange]), np.concatenate([piece, np.full(len(strange), _UNKNOWN)])
    length = np.where(piece == _UNKNOWN, 1, vocabulary.lengths[piece])

    # Edges in order of their place within a word, so all words advance together.
    offset = (place - np.repeat(starts, sizes + 1)[place]).astype(np.int32 if sizes.max(initial=0) > 30_000 else np.int16)
    by_place = np.argsort(offset, kind="stable")
    place, piece, length = place[by_place], piece[by_place], length[by_place]
    bounds = np.searchsorted(offset[by_place], np.arange(int(sizes.max(initial=0)) + 1))
    last = np.full(len(codes) + 1, _NONE)  # the piece that ends at each place
    last[starts] = _START
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        reached = np.flatnonzero(last[place[a:b]] != _NONE) + a
        before, now = last[place[reached]], piece[reached]
        free = (before < 0) | (now < 0)
        pairs, which = np.unique(before[~free] * len(vocabulary.ids) + now[~free], return_inverse=True)
        free[~free] = vocabulary.may_follow(pairs // len(vocabulary.ids), pairs % len(vocabulary.ids))[which]
        good = reached[free]
        last[place[good] + length[good]] = piece[good]

    # Back from the end of each word, one piece of each at a time.
    word, at, found = np.arange(len(words)), starts + sizes, []
    word, at = word[sizes > 0], at[sizes > 0]
    while len(word):
        now = last[at]
        at = at - np.where(now == _UNKNOWN, 1, vocabulary.lengths[now])
        found.append((at, word, now))
        go = at > starts[word]
        word, at = word[go], at[go]
    if not found:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    at, word, now = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at, kind="stable")
    at, word, now = at[order], word[order], now[order]
    ids, count = vocabulary.ids[now], np.ones(len(now), np.int64)
    if len(odd := np.flatnonzero(now == _UNKNOWN)):
        signs, which = np.unique(codes[at[odd]], return_inverse=True)
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in signs]
        count[odd] = np.array(list(map(len, raw)))[which]
        starts_out = np.cumsum(count) - count
        ids = np.repeat(ids, count)
        ids[runs(starts_out[odd], count[odd])] = vocabulary.byte_ids[np.frombuffer(b"".join(raw[w] for w in which), np.uint8)]
    return ids, np.bincount(word, count, len(words)).astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, each with the signs for the spaces before it, and the number of
    words in each text. Spaces at a text's end are a word of their own."""
    split = pc.split_pattern(pc.replace_substring(texts, SPACE_SIGN, " "), " ")
    fields, sizes = split.flatten(), split.value_lengths().to_numpy()
    word = pc.not_equal(fields, "").to_numpy(zero_copy_only=False)
    word[np.cumsum(sizes) - 1] = True
    at, owner = np.flatnonzero(word), np.repeat(np.arange(len(texts)), sizes)
    signs = np.diff(at, prepend=-1)
    full = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)[owner[at]]
    at, signs = at[full], signs[full]
    words = pc.binary_join_element_wise(pc.binary_repeat(SPACE_SIGN, pa.array(signs)), fields.take(pa.array(at)), "")
    return words.dictionary_encode(), np.bincount(owner[at], minlength=len(texts))


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.flat, self.starts, self.lengths = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.known]
        self.chars += sum(map(len, new))
        if long := [w for w in new if len(w) > LONG_WORD]:
            # The library puts the first sign for a space itself.
            found = self.vocabulary.model.encode([w.removeprefix(SPACE_SIGN) for w in long], num_threads=1)
            self._add(long, np.array([i for ids in found for i in ids], np.int64), np.array(list(map(len, found)), np.int64))
            new = [w for w in new if len(w) <= LONG_WORD]
        sizes = np.cumsum([len(w) for w in new]) // MATCHED_CHARS if new else []
        for group in np.split(np.arange(len(new)), np.flatnonzero(np.diff(sizes)) + 1) if new else []:
            part = [new[i] for i in group]
            self._add(part, *encode_words(part, self.vocabulary))

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.lengths), len(self.lengths) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.flat, self.lengths = np.concatenate([self.flat, ids]), np.concatenate([self.lengths, lengths])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text ends."""
        if len(self.known) > REMEMBERED_WORDS or self.chars > REMEMBERED_CHARS:
            self.forget()
        words, sizes = split_words(texts)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(self.lengths[number])])
        return self.flat[runs(self.starts[number], self.lengths[number])], ends[np.cumsum(sizes)]


def decode(ids: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """The texts that ``ids`` give back; each text's ids end at one of ``ends``."""
    parts = vocabulary.decoded.take(pa.array(ids))
    # The bytes of all pieces lie side by side, so texts only need the places where they end.
    _, places, data = parts.buffers()
    bounds = np.frombuffer(places, np.int32)[np.concatenate([[0], ends])] if len(ids) else np.zeros(len(ends) + 1, np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), data])
    texts = pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # byte pieces that form no character
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(Vocabulary(model_file))


def _codec(model_file: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        source = len(schema) - 2
        for rows in portions(batches, source, BYTES_AT_ONCE):
            ids, ends = encoder.encode(rows.column(source))
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pieces, decode(ids, ends, encoder.vocabulary)], schema=schema)
    return run


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with two more columns: ``pieces``, the ids of the text, and ``decoded``, the
    text that these ids give back."""
    from pyspark.sql.pandas.types import to_arrow_schema
    names = [unused(docs, "pieces"), unused(docs, "decoded")]
    source = docs.withColumn(unused(docs, "source"), whole_text(text))
    target = docs.withColumns({names[0]: F.lit(None).cast("array<int>"), names[1]: F.lit(None).cast("string")}).schema
    return source.mapInArrow(_codec(model_file, to_arrow_schema(target)), target)


def piece_codec(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                        (F.col("decoded") == whole_text("text")).alias("round_trip"))
