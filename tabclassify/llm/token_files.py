"""Token ids of a corpus in packed binary files.

Documents are encoded with a tokenizer of the ``tokenizers`` library, each
followed by an end id, and written in ascending order of document id. Ids are
packed word-aligned: each 64-bit word holds a 4-bit selector and as many ids
as fit the remaining 60 bits at the width that the selector names, from sixty
1-bit ids to two of 30 bits. The last selector is an escape that holds one id
of any width. An index gives, for each block of words, the number of ids
before it, so a reader can unpack any part of a file, and all words of one
selector at once.

Layout of a file, little-endian: the magic bytes; the numbers of documents,
ids and words (3 x u64); document ids (i64 each); the end of each document
in ids (u64 each); ids before each block of ``BLOCK`` words (u64 each); the
words (u64 each).

Null and empty texts consist of the end id alone. Rows without a document id
are left out; rows repeated with one id each get their place. An empty table
gives no files and an empty result.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclassify.llm.ragged import runs
from tabclassify.llm.storage import Workspace, file_system
from tabclassify.llm.text import whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

MAGIC = b"TOKPACK1"
BLOCK = 4096
END_ID = 1
# Ids held by one word, and the bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# A file is closed once it holds this many ids, so a writer's memory has a bound.
IDS_PER_FILE = 2_000_000
TEXTS_AT_ONCE = 3000
REMEMBERED_WORDS = 500_000


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed words, and the number of ids before each block of them."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    need = np.ones(n + COUNTS[0], np.uint8)
    need[:n] = np.maximum(1, np.frexp(ids.astype(np.float64))[1])
    # For each place, the selector that takes most ids from there on.
    selector = np.full(n, len(COUNTS) - 1, np.uint8)
    widest, span = need, 1  # the greatest width among the next `span` ids
    for s in range(len(COUNTS) - 2, -1, -1):
        while 2 * span <= COUNTS[s]:
            widest = np.maximum(widest, np.concatenate([widest[span:], np.ones(span, np.uint8)]))
            span *= 2
        rest = COUNTS[s] - span
        fits = np.maximum(widest[:n], widest[rest:rest + n]) <= WIDTHS[s]
        selector[fits] = s
    step, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(COUNTS[0], np.uint64)])
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(chosen == s)
        for k in range(count if len(mine) else 0):
            words[mine] |= padded[starts[mine] + k] << np.uint64(k * width)
    return words, starts[::BLOCK].astype(np.uint64)


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids that ``words`` hold."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(selector == s)
        for k in range(count if len(mine) else 0):
            out[starts[mine] + k] = (words[mine] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out[:n].astype(np.uint32)


def file_bytes(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    words, before = pack(ids)
    parts = [doc_ids.astype("<i8"), ends.astype("<u8"), before.astype("<u8"), words.astype("<u8")]
    return MAGIC + struct.pack("<3Q", len(doc_ids), len(ids), len(words)) + b"".join(p.tobytes() for p in parts)


def read_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, their ends, all ids) of a file, with its lengths checked."""
    if data[:8] != MAGIC:
        raise ValueError("not a packed token file")
    docs, n, n_words = struct.unpack_from("<3Q", data, 8)
    blocks = -(-n_words // BLOCK)
    if len(data) != 32 + 8 * (2 * docs + blocks + n_words):
        raise ValueError("the file's length does not match its header")
    doc_ids, ends, _, words = np.split(np.frombuffer(data, "<u8", offset=32), np.cumsum([docs, docs, blocks]))
    return doc_ids.view("<i8"), ends, unpack(words, n)


class WordEncoder:
    """Encodes texts through their distinct words.

    The tokenizer ignores case, drops white space and never joins words across
    it, so a text's ids are those of its lower-cased words in turn, and each
    distinct word needs encoding only once; words met before are remembered,
    up to ``REMEMBERED_WORDS`` of them. Nor does it join letters with the
    signs after them. Words of letters alone are encoded together, as each of
    them ends in a token of its own kind; for plain letters the tokenizer's
    clean-up is left out, as it would not change them.
    """

    # Arrow takes these for white space, the tokenizer does not.
    ODD_SPACE = r"[\x1c-\x1f]"
    LETTERS_AND_SIGNS = r"^(?P<letters>\p{L}+)(?P<signs>[.,;:!?%$#&*]*)$"

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full, self.plain = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
        self.plain.normalizer, self.plain.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        vocabulary = self.full.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.known_ids, self.known_lengths = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and how many there are up to each text's end."""
        # A mark after a capital letter may join it only once this is lower-cased.
        if not pc.any(pc.match_substring_regex(texts, r"\p{M}")).as_py():
            texts = pc.ascii_lower(texts)
        if pc.any(pc.match_substring_regex(texts, self.ODD_SPACE)).as_py():
            split = pa.array([re.split(r"[^\S\x1c-\x1f]+", t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        return split.flatten(), np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))

    def _ids_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.full.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.int64, int(lengths.sum())), lengths

    def _ids_of_letters(self, words: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words.to_pylist())], add_special_tokens=False)[0].ids, np.int64)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        # A letter that the tokenizer decomposes can end a word early.
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._ids_each(words)

    def distinct_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one word after another, and how many each has."""
        parts = pc.extract_regex(words, self.LETTERS_AND_SIGNS)
        whole = parts.is_null()
        letters = pc.if_else(whole, words, pc.struct_field(parts, "letters")).dictionary_encode()
        signs = pc.if_else(whole, "", pc.struct_field(parts, "signs")).dictionary_encode()
        stems = letters.dictionary
        kind = np.where(pc.match_substring_regex(stems, r"^\p{L}+$").to_numpy(zero_copy_only=False),
                        np.where(pc.string_is_ascii(stems).to_numpy(zero_copy_only=False)
                                 & pc.utf8_is_lower(stems).to_numpy(zero_copy_only=False), 0, 1), 2)
        groups = [np.flatnonzero(kind == k) for k in range(3)]
        coded = [self._ids_of_letters(stems.take(pa.array(groups[0])), self.plain),
                 self._ids_of_letters(stems.take(pa.array(groups[1])), self.full),
                 self._ids_each(stems.take(pa.array(groups[2]))), self._ids_each(signs.dictionary)]
        ids, lengths = (np.concatenate(x) for x in zip(*coded))
        starts = np.cumsum(lengths) - lengths
        place = np.empty(len(stems), np.int64)
        place[np.concatenate(groups)] = np.arange(len(stems))
        pair = np.stack([place[letters.indices.to_numpy()], signs.indices.to_numpy() + len(stems)], axis=1)
        return ids[runs(starts[pair.ravel()], lengths[pair.ravel()])], lengths[pair].sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, an end id after each, and where each text ends."""
        words, last = self.words(texts)
        words = words.dictionary_encode()
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        place = pc.index_in(words.dictionary, self.known)
        new = words.dictionary.filter(place.is_null())
        ids, lengths = self.distinct_ids(new)
        number = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        number[number < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids, self.known_lengths = np.append(self.known_ids, ids.astype(np.uint32)), np.append(self.known_lengths, lengths)
        number = number[words.indices.to_numpy()]
        starts, lengths = np.cumsum(self.known_lengths) - self.known_lengths, self.known_lengths[number]
        ends = np.concatenate([[0], np.cumsum(lengths)])[last]
        found = self.known_ids[runs(starts[number], lengths)]
        return np.insert(found, ends, END_ID), ends + np.arange(1, len(texts) + 1)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(tokenizer_file)


def _write(folder: str, tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, plain = file_system(folder)
        fs.create_dir(plain, recursive=True)
        part, encoder, waiting, size, number = TaskContext.get().partitionId(), _encoder(tokenizer_file), [], 0, 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate([w[2] for w in waiting])
            offsets = np.cumsum([0] + [len(w[2]) for w in waiting[:-1]])
            data = file_bytes(np.concatenate([w[0] for w in waiting]),
                              np.concatenate([w[1] + o for w, o in zip(waiting, offsets)]), ids)
            # A new name for each attempt: only files that a finished task reports are read.
            path = f"part-{part:05d}-{number:04d}-{uuid.uuid4().hex}.tok"
            with fs.open_output_stream(f"{plain}/{path}") as out:
                out.write(data)
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path], "n_ids": [len(ids)]},
                                              schema=pa.schema([("part", pa.int32()), ("number", pa.int32()),
                                                                ("path", pa.string()), ("n_ids", pa.int64())]))

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                ids, ends = encoder.encode(rows.column(1))
                waiting.append((rows.column(0).to_numpy(), ends, ids))
                size += len(ids)
                if size >= IDS_PER_FILE:
                    yield flush()
                    waiting, size, number = [], 0, number + 1
        if waiting:
            yield flush()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Writes the files and returns their list: part, number, path, n_ids. In order of part
    and number they hold the documents in ascending order of id."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), whole_text(text).alias("text"))
    ordered = rows.repartitionByRange(partitions, "doc").sortWithinPartitions("doc")
    return ordered.mapInArrow(_write(folder, tokenizer_file), "part int, number int, path string, n_ids long")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, plain = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_stream(f"{plain}/{row['path']}") as source:
                    doc_ids, ends, ids = read_file(source.read())
                ends = ends.astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                raw = ids.astype("<u4").tobytes()
                for at in range(0, len(doc_ids), 1000):
                    a, b = starts[at:at + 1000], ends[at:at + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[at:at + 1000]), pa.array(a + row["start"]),
                        pa.array([raw[4 * i:4 * j] for i, j in zip(a.tolist(), b.tolist())], pa.binary())],
                        names=["doc_id", "start", "ids"])
    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files: ``start`` counts the ids of all
    documents before it, and ``ids`` are little-endian unsigned 32-bit integers."""
    # One row for each file, so the running total is a small window.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    spread = placed.select("path", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(_read(folder), "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as packed token files and reports each one's place, read back."""
    work = Workspace(spark, "token_files")
    folder = work.folder("files")
    docs = read_table(spark, root, DOCUMENTS)
    written = write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = read_token_files(work.keep(written, "list"), folder)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
