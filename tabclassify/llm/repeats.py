"""Removing long passages that occur earlier in a corpus.

Every byte is removed that some string of ``LENGTH`` bytes covers which also
starts earlier, in a document with a smaller id or further up in the same
one. Strings are judged on the whole input, not on what is left of it, and
never run across documents.

Equal strings choose equal anchors: of all runs of ``ANCHOR`` bytes inside a
string, the first with the least hash. Neighbouring strings mostly share one,
so a document falls into segments, and only segments whose anchor occurs
elsewhere can hold a repetition. These come together by anchor, and each
group gets an index: its suffixes are sorted, and of the Burrows-Wheeler
transform only the runs of equal letters are kept, with the places at their
ends. Matching lengths are measured at these ends alone; between them, each
place matches one byte less than the place before it. Suffixes that agree in
``LENGTH`` bytes or more are one string, and all but its first place are
repeated.

A passage that very many documents quote in different surroundings gives its
anchor more segments than one task can index. Where an anchor has more than
``CROWDED``, its strings are compared one by one instead: they are grouped by
their digests, which spread over all tasks, to find each one's first place.

Whole documents that equal an earlier one are settled first by their digest.
Null and empty texts have no bytes. Rows without an id are left out; rows
repeated with one id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.ragged import runs
from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

LENGTH = 100
ANCHOR = 32
# Texts are scanned, and groups of segments indexed, in portions of about this many bytes.
SCANNED_BYTES = 4_000_000
INDEXED_BYTES = 3_000_000
# Segments have at most 168 bytes, so this many fill about one index.
CROWDED = 20_000
# A string that most documents hold is looked up in so many shares.
SHARES = 64
_PLACE_BITS = 28


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``LENGTH`` bytes in ``text``, where its anchor starts; and the hash of
    the ``ANCHOR`` bytes from each place."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):  # eight bytes side by side in one integer
        padded = padded[:-step] | (padded[step:] << np.uint64(8 * step))
    n = len(text) - ANCHOR + 1
    mixed = np.zeros(n, np.uint64)
    for at in range(0, ANCHOR, 8):
        mixed ^= padded[at:n + at]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    least = ((mixed >> np.uint64(_PLACE_BITS)) << np.uint64(_PLACE_BITS)) | np.arange(n, dtype=np.uint64)
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    return (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64), mixed


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, first and last place, anchor hash) of each run of strings with one anchor."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.frombuffer(b"".join(texts), np.uint8)
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    chosen, hashes = anchors(text)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(chosen)]
    inside = np.arange(len(chosen)) + LENGTH <= (starts + sizes)[owner]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])])
    first = np.flatnonzero(new & inside)
    border = np.flatnonzero(np.concatenate([new, [True]]) | np.concatenate([~inside, [True]]))
    last = border[np.searchsorted(border, first, side="right")] - 1
    return owner[first], first - starts[owner[first]], last - starts[owner[first]], hashes[chosen[first]]


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Suffixes in order. Every segment ends in a code of its own, so no two are equal."""
    rank, known = codes, 1
    while True:
        top = int(rank.max()) + 2
        step = max(2, int(62 / np.log2(top)))
        key = rank.copy()
        for k in range(1, step):
            key *= top
            key[:max(0, len(key) - k * known)] += rank[k * known:] + 1
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        if new.all():
            return order
        rank, known = np.empty_like(rank), known * step
        rank[order] = np.cumsum(new) - 1


def repeated_places(pieces: list[bytes]) -> np.ndarray:
    """For every byte of the pieces, one after another, whether a string of ``LENGTH`` bytes
    starts there that also starts further up."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes = np.empty(int(sizes.sum()) + len(pieces), np.int64)
    letters = runs(starts, sizes)
    codes[letters] = np.frombuffer(b"".join(pieces), np.uint8)
    codes[starts + sizes] = 256 + np.arange(len(pieces))
    order = _suffix_order(codes)

    # Run ends of the transform: where the letter before a suffix differs from its neighbour's.
    before = codes[order - 1]
    ends = np.concatenate([[0], np.flatnonzero(before[1:] != before[:-1]) + 1])
    place, neighbour = order[ends], order[ends - 1]
    matched, live = np.zeros(len(ends), np.int64), np.arange(1, len(ends))
    for depth in range(int(sizes.max())):
        live = live[codes[place[live] + depth] == codes[neighbour[live] + depth]]
        if not len(live):
            break
        matched[live] = depth + 1
    # Everywhere else the match is that of the place before, less one byte.
    known = np.full(len(codes), -1)
    known[place] = matched
    source = np.maximum.accumulate(np.where(known >= 0, np.arange(len(codes)), 0))
    length = np.maximum(known[source], 0) - (np.arange(len(codes)) - source)

    groups = np.flatnonzero(length[order] < LENGTH)
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(groups, append=len(order)))
    again = np.zeros(len(codes), bool)
    again[order] = order != first
    return again[letters]


def _texts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in portions whose texts hold about ``SCANNED_BYTES``."""
    for batch in batches:
        size = np.cumsum(
            pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(size // SCANNED_BYTES)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _texts(batches, "text"):
        text, first, last, anchor = segments(rows.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), rows.column("doc").take(pa.array(text)),
                                          pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                                         names=["anchor", "doc", "first", "last"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed segment. Of equal segments in one portion only the first is
    passed on to the index; the others are repeated throughout."""
    for rows in _texts(batches, "text"):
        found = rows.column("segments")
        anchor, first, last = (column.to_numpy() for column in found.flatten().flatten())
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(found).to_numpy())
        doc = rows.column("doc").to_numpy()[row]
        order = np.lexsort((first, doc))
        # Rows repeated with one id list their segments more than once.
        order = order[np.concatenate([[True], (np.diff(doc[order]) != 0) | (np.diff(first[order]) != 0)])]
        texts = rows.column("text").to_pylist()
        seen: set[bytes] = set()
        pieces: list[bytes | None] = []
        for r, start, end in zip(row[order].tolist(), first[order].tolist(), (last[order] + LENGTH).tolist()):
            piece = texts[r][start:end]
            pieces.append(None if piece in seen else piece)
            seen.add(piece)
        pieces = pa.array(pieces, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[order]), pa.array(doc[order]), pa.array(first[order]), pieces,
             pa.array(last[order], mask=pieces.is_valid().to_numpy(zero_copy_only=False))],
            names=["anchor", "doc", "first", "piece", "last"])


def _index(rows: pa.Table) -> pa.RecordBatch:
    """Repeated places of whole groups of segments. Equal segments are settled by comparison,
    and an index is built only over groups that hold different ones."""
    doc, first, anchor = (rows.column(c).to_numpy() for c in ("doc", "first", "anchor"))
    order = np.lexsort((first, doc))
    pieces = rows.column("piece").combine_chunks()
    code = pieces.dictionary_encode().indices.to_numpy()
    size = pc.binary_length(pieces).to_numpy()
    head = np.zeros(len(order), bool)
    head[order[np.unique(code[order], return_index=True)[1]]] = True
    copies = np.flatnonzero(~head)
    _, group, members = np.unique(anchor[head], return_inverse=True, return_counts=True)
    mixed = np.zeros(len(order), bool)
    mixed[np.flatnonzero(head)[members[group] > 1]] = True
    chosen = order[mixed[order]]
    found = [(doc[copies], first[copies], first[copies] + size[copies] - LENGTH)]
    if len(chosen):
        again = repeated_places(pieces.take(pa.array(chosen)).to_pylist())
        edges = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
        a, b = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
        # A string ends inside its segment, so no run of places goes on into the next one.
        ends = np.cumsum(size[chosen])
        owner = np.searchsorted(ends, a, side="right")
        shift = (first[chosen] - (ends - size[chosen]))[owner]
        found.append((doc[chosen][owner], a + shift, b + shift))
    docs, firsts, lasts = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(firsts.astype(np.int32)), pa.array(lasts.astype(np.int32))],
                                      names=["doc", "first", "last"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated places from segments sorted by anchor, several groups at a time."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        if waiting.nbytes >= INDEXED_BYTES:
            anchor = waiting.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield _index(waiting.slice(0, whole))
                waiting = waiting.slice(whole)
    if waiting is not None and len(waiting):
        yield _index(waiting)


def _repeated_strings(pieces: DataFrame) -> DataFrame:
    """(doc, first, last) of every string in the pieces that also starts earlier, one by one."""
    within = F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH))
    strings = pieces.select("doc", "first", "piece", within.alias("at")).select(
        F.unhex(F.md5(F.substring("piece", F.col("at") + 1, F.lit(LENGTH)))).alias("digest"),
        F.pmod(F.hash("doc"), F.lit(SHARES)).alias("share"), F.struct("doc", (F.col("first") + F.col("at")).alias("first")).alias("place"))
    by_share = strings.groupBy("digest", "share").agg(F.min("place").alias("earliest"), F.count("*").alias("n"))
    known = (by_share.groupBy("digest").agg(F.min("earliest").alias("earliest"), F.sum("n").alias("n"), F.collect_list("share").alias("shares"))
             .where("n > 1").select("digest", "earliest", F.explode("shares").alias("share")))
    return (strings.join(known.hint("merge"), ["digest", "share"]).where("place <> earliest")
            .select("place.doc", "place.first", F.col("place.first").alias("last")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that their repeated strings cover."""
    for rows in _texts(batches, "text"):
        out = []
        for text, found in zip(rows.column("text").to_pylist(), rows.column("repeats").to_pylist()):
            kept, at, spans, removed = [], 0, 0, 0
            for a, b in sorted((r["first"], r["last"] + LENGTH) for r in found):
                spans += at == 0 or a > at
                if a > at:
                    kept.append(text[at:a])
                removed += max(0, b - max(a, at))
                at = max(at, b)
            out.append((b"".join([*kept, text[at:]]), removed, spans))
        yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array([r[0] for r in out], pa.binary()),
                                          pa.array([r[1] for r in out], pa.int64()), pa.array([r[2] for r in out], pa.int64())],
                                         names=["doc", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, n_bytes, kept, n_removed, n_spans) of every document: its size, the bytes that stay
    where some were removed (else null), how many were removed, and in how many runs."""
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.encode(whole_text(text), "UTF-8").alias("text"))
    sized = work.keep(texts.select("doc", F.length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest"))
                      .dropDuplicates(["doc"]), "sized")
    firsts = sized.where(F.col("n_bytes") >= LENGTH).groupBy("digest").agg(F.min("doc").alias("head"), F.count("*").alias("n")).where("n > 1")
    copies = work.keep(sized.join(firsts, "digest").where("doc > head").select("doc", "n_bytes"), "copies")

    found = work.keep(texts.mapInArrow(_find_segments, "anchor long, doc long, first int, last int"), "anchors")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    segments_found = F.collect_list(F.struct("anchor", "first", "last")).alias("segments")
    by_doc = work.keep(found.join(shared, "anchor").join(copies.hint("merge"), "doc", "left_anti")
                       .groupBy("doc").agg(segments_found), "segments")
    work.drop("anchors")
    suspect = work.keep(texts.join(by_doc.hint("merge"), "doc").dropDuplicates(["doc"]), "suspect")
    work.drop("segments")

    cut = work.keep(suspect.mapInArrow(_cut_segments, "anchor long, doc long, first int, piece binary, last int"), "pieces")
    pieces = cut.where("piece is not null").select("anchor", "doc", "first", "piece")
    crowded = work.keep(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("anchor"), "crowded")
    marks = cut.where("piece is null").select("doc", "first", "last")
    if not crowded.isEmpty():
        # There is at most one such anchor for each CROWDED segments, so all tasks can know them.
        marks = marks.unionAll(_repeated_strings(pieces.join(F.broadcast(crowded), "anchor", "left_semi")))
        pieces = pieces.join(F.broadcast(crowded), "anchor", "left_anti")
    indexed = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_mark, "doc long, first int, last int")
    marks = work.keep(marks.unionAll(indexed), "marks")
    work.drop("pieces")
    repeats = marks.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    cleaned = suspect.select("doc", "text").join(repeats.hint("merge"), "doc").mapInArrow(
        _remove, "doc long, kept binary, n_removed long, n_spans long")
    whole = copies.select("doc", F.lit(b"").alias("kept"), F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"))
    none = F.lit(0).cast("long")
    return (sized.join(cleaned.unionAll(whole), "doc", "left")
            .select("doc", "n_bytes", "digest", "kept", F.coalesce("n_removed", none).alias("n_removed"),
                    F.coalesce("n_spans", none).alias("n_spans")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages that occur earlier, and the digest of the rest."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    cleaned = remove_repeats(docs, Workspace(spark, "repeated_passages"))
    return cleaned.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                          F.when(F.col("n_removed") > 0, F.sha2("kept", 256)).otherwise(F.col("digest")).alias("kept_sha256"))
