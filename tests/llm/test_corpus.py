"""Corpus operators against plain loops, exact round trips, and odd rows.

All documents here are made up for the tests.
"""

import os
import random
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabclassify.llm import (
    bit_mixing, decontaminate, language_model, licenses, line_dedup, near_duplicates, quality, repeats, sentencepieces,
    token_files, warc)
from tabclassify.llm.storage import Workspace
from tests.llm import plain

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def spark():
    return (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
            .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate())


def made_up_documents():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéßñ") for _ in range(draw.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, line = text(60), "The Same  Footer line, everywhere"
    docs = [None, "", " \n ", "one", "Four WORDS in all", "x" * 150, "x" * 150, "ab " * 80, "日本語の文章です。" * 30]
    base = text(200)
    docs += [base, base, base.upper(), base + " end", base.replace(" ", "  ", 3), f"{text(30)} {passage} {text(9)}"]
    docs += [f"{text(20)}\n{line if i % 2 else line.upper() + ' '}\n{passage}\n{text(25)}" for i in range(6)]
    docs += [text(draw.randint(10, 120)) for _ in range(15)] + [text(4000)]
    return [(3 * i - 5, t) for i, t in enumerate(docs)], passage


DOCS, PASSAGE = made_up_documents()
ITEMS = [("a", PASSAGE), ("b", " ".join(PASSAGE.split()[5:20])), ("c", "four words"), ("d", None), ("e", "???"), ("f", "no such thing at all")]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that operators add must stay as they are.
    return spark.createDataFrame(DOCS, "doc_id long, text string").withColumns(
        {c: F.lit("own") for c in ("quality", "lines", "overlap", "pieces", "licences", "n", "doc")})


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def work(spark):
    return Workspace(spark, "tests")


def test_quality_measures_and_votes(spark, docs, none):
    judged = quality.judge_documents(docs, work(spark))
    assert {r.quality for r in judged.collect()} == {"own"}
    rows = {r.doc_id: r.quality_ for r in judged.collect()}
    for i, text in DOCS:
        assert rows[i].n_words == len(plain.SPACED.findall(text or ""))
        assert rows[i].n_repeat_words == plain.repeated_words(text)
        assert not (rows[i].n_words < 10 and rows[i].kept)
    assert quality.judge_documents(none, work(spark)).count() == 0


def test_repeated_lines(spark, docs, none):
    kept = line_dedup.drop_repeated_lines(docs, work(spark))
    got = {r.doc_id: (r.lines_.total, r.lines_.dropped, plain.sha((r.text or "").encode())) for r in kept.collect()}
    assert got == plain.kept_lines(DOCS) and any(v[1] for v in got.values())
    assert line_dedup.drop_repeated_lines(none, work(spark)).count() == 0


def test_frequent_lines_take_the_same_decisions(spark, docs):
    lines = line_dedup.line_hashes(docs.select("doc_id", "text"), "doc_id", "text")
    plainly, hot = line_dedup._dropped(lines), line_dedup._dropped_hot(lines)
    assert sorted(map(tuple, plainly.collect())) == sorted(map(tuple, hot.collect())) != []


def test_benchmark_overlap(spark, docs, none):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    marked = decontaminate.mark_contaminated(docs, items, work(spark))
    got = {r.doc_id: (r.overlap_.n_words, r.overlap_.n_hit, len(r.overlap_["items"])) for r in marked.collect()}
    assert got == plain.overlaps(DOCS, ITEMS) and any(v[2] > 1 for v in got.values())
    assert decontaminate.mark_contaminated(none, items, work(spark)).count() == 0
    clean = decontaminate.mark_contaminated(docs, items.where("false"), work(spark))
    assert clean.where("overlap_.n_hit > 0").count() == 0


def test_short_benchmark_items_are_found_whole(spark, docs):
    items = [(f"of {n}", " ".join(PASSAGE.split()[n:2 * n])) for n in range(1, 12)]
    marked = decontaminate.mark_contaminated(docs, spark.createDataFrame(items, "item_id string, text string"), work(spark))
    got = {r.doc_id: (r.overlap_.n_words, r.overlap_.n_hit, len(r.overlap_["items"])) for r in marked.collect()}
    assert got == plain.overlaps(DOCS, items) and max(v[2] for v in got.values()) == len(items)


def test_near_duplicates(spark, docs, none):
    for percent in (80, 85):
        got = {r.doc: (r.n, r.component) for r in near_duplicates.similar_groups(docs, work(spark), percent=percent).collect()}
        assert got == plain.similar_groups(DOCS, percent)
    assert near_duplicates.similar_groups(none, work(spark)).count() == 0


def test_copies_alike_by_four_fifths_are_cleaned_away(spark):
    # 198 runs each; with k other words at the end, 198 - k of 198 + k are common.
    rows = [(100 * g + k, " ".join([f"g{g}w{i}" for i in range(202 - k)] + [f"g{g}k{k}w{i}" for i in range(k)]))
            for g in range(10) for k in (0, 16 + g % 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, df, "")
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, g) in plain.similar_groups(rows).items() if i == g}
    strict = near_duplicates.similar_groups(df, work(spark), percent=85)
    assert {r.doc: (r.n, r.component) for r in strict.collect()} == plain.similar_groups(rows, 85)
    assert kept.count() == 11 and strict.where("doc = component").count() == 18


def test_long_postings_lose_no_link(spark, monkeypatch):
    draw = random.Random(2)
    base = [str(draw.random()) for _ in range(150)]
    rows = [(i, " ".join(base[:k] + [f"w{i}"] + base[k + 1:])) for i in range(40) for k in [draw.randrange(150)]]
    monkeypatch.setattr(near_duplicates, "SHORT_POSTING", 2)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc: (r.n, r.component) for r in near_duplicates.similar_groups(df, work(spark)).collect()}
    assert got == plain.similar_groups(rows)


def test_drifting_copies_stay_one_group(spark, monkeypatch):
    draw = random.Random(8)
    words = lambda: [str(draw.random()) for _ in range(400)]
    old, new = words(), words()
    ids = draw.sample(range(1000), 30)
    rows = [(i, " ".join(new[:6 * k] + old[6 * k:])) for k, i in enumerate(ids)]
    monkeypatch.setattr(near_duplicates, "SHORT_POSTING", 2)
    monkeypatch.setattr(near_duplicates, "SHARES", 1)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc: (r.n, r.component) for r in near_duplicates.similar_groups(df, work(spark)).collect()}
    assert got == plain.similar_groups(rows) and len({g for _, g in got.values()}) == 1


def test_repeated_passages(spark, docs, none):
    cleaned = repeats.remove_repeats(docs, work(spark)).collect()
    got = {r.doc: (r.n_bytes, r.n_removed, r.n_spans, plain.sha(bytes(r.kept)) if r.n_removed else r.digest) for r in cleaned}
    assert got == plain.without_repeats(DOCS) and any(0 < v[1] < v[0] for v in got.values())
    assert repeats.remove_repeats(none, work(spark)).count() == 0


def test_passages_quoted_everywhere_fill_no_index(spark, monkeypatch):
    draw = random.Random(4)
    own = lambda: "".join(draw.choice("abcdefgh ") for _ in range(draw.randint(60, 200)))
    rows = [(i, own() + PASSAGE + own()) for i in range(60)] + [(60 + i, own() + PASSAGE[40:170] * 2) for i in range(5)]
    mark = repeats._mark

    def small_groups(batches):
        batches = list(batches)
        anchors = [a for batch in batches for a in batch.column("anchor").to_pylist()]
        assert all(anchors.count(a) <= 20 for a in set(anchors))
        return mark(iter(batches))

    monkeypatch.setattr(repeats, "_mark", small_groups)
    monkeypatch.setattr(repeats, "CROWDED", 20, raising=False)
    cleaned = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(40), work(spark)).collect()
    got = {r.doc: (r.n_bytes, r.n_removed, r.n_spans, plain.sha(bytes(r.kept)) if r.n_removed else r.digest) for r in cleaned}
    assert got == plain.without_repeats(rows)


def test_repeated_rows_are_one_document(spark):
    rows = DOCS + DOCS[5:25] + DOCS[9:12] + [(None, PASSAGE), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    cleaned = repeats.remove_repeats(df, work(spark)).collect()
    assert len(cleaned) == len(DOCS)
    assert {r.doc: (r.n_bytes, r.n_removed) for r in cleaned} == {i: v[:2] for i, v in plain.without_repeats(DOCS).items()}
    groups = near_duplicates.similar_groups(df, work(spark)).collect()
    assert {r.doc: (r.n, r.component) for r in groups} == plain.similar_groups(DOCS)
    kept = line_dedup.drop_repeated_lines(df, work(spark)).where("doc_id is not null").collect()
    assert {r.doc_id: (r.lines.total, r.lines.dropped, plain.sha((r.text or "").encode())) for r in kept} == plain.kept_lines(DOCS)


def test_pieces_equal_the_library(spark, docs, none):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    rows = sentencepieces.encode_documents(docs, model).collect()
    assert all(r.pieces_ == library.encode(r.text or "") and r.decoded == (r.text or "") for r in rows)
    assert sentencepieces.encode_documents(none, model).count() == 0


def test_token_files_round_trip(spark, docs, none):
    model = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, place = Tokenizer.from_file(model), work(spark)
    folder = place.folder("files")
    files = place.keep(token_files.write_token_files(docs, folder, model), "list")
    start = 0
    for r in token_files.read_token_files(files, folder).orderBy("doc_id").collect():
        ids = library.encode(dict(DOCS)[r.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.start == start
        start += len(ids)
    assert place.keep(token_files.write_token_files(none, place.folder("none"), model), "none-list").count() == 0


@pytest.mark.parametrize("top", [1, 2, 300, 2**31, 2**32])
@pytest.mark.parametrize("n", [0, 1, 61, 5000])
def test_packing_round_trip(top, n):
    ids = np.random.default_rng(n).integers(0, top, n)
    assert (token_files.unpack(token_files.pack(ids)[0], n) == ids).all()


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "<p>long page</p>" * 20), (2, "http://b", "<p>long page</p>" * 20), (3, None, None), (4, "c\r\nd", "é"), (5, "e", "é")]
    place = work(spark)
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = place.folder("archives")
    listed = place.keep(warc.write_archives(warc.with_record_types(df, place), folder), "list")
    got = {r.page_id: r for r in warc.read_archives(listed, folder).collect()}
    assert len(got) == 5 and [got[i].refers_to for i in range(1, 6)] == [None, 1, None, None, None]
    for i, _, html in pages:
        assert got[i].payload_digest == plain.sha((html or "").encode())
        assert bytes(got[i].payload).decode() == ("" if i == 2 else html or "")


def test_damaged_records_are_refused():
    page = {"page_id": 1, "url": "u", "payload": b"text", "payload_bytes": 4, "digest": plain.sha(b"text"), "record_type": "response", "refers_to": None}
    record = warc.record_bytes(page)
    assert warc.parse_record(record)[1] == b"text"
    for damaged in (record[:-5], record.replace(b"text\r", b"tent\r"), record.replace(b"WARC-Date", b"Date"), b"x" + record):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
    ("GNU Lesser General Public License v2.1 or MIT license", {"lgpl-2.1", "mit"}),
    ("SPDX-License-Identifier: CC-BY-NC-4.0", {"cc-by-nc-4.0"}),
    ("the BSD license, GNU GPL or LGPL", {"bsd", "gpl", "lgpl"}), ("New BSD License; GNU LGPLv3; GNU AGPL v3", {"bsd-3-clause", "lgpl-3.0", "agpl-3.0"}),
    ("Apache License and Mozilla Public License", {"apache", "mpl"}), ("under the EPL", {"epl"}), ("an EPL match", set()),
    ("SPDX-License-Identifier: MIT", {"mit"}), ("# SPDX-License-Identifier: ISC\n", {"isc"}), ("at MIT, by the ISC", set()),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software", {"mit"}),
    ("Redistribution and use in source and binary forms, with or without\n modification, are permitted provided", {"bsd"}),
    ("a license to nothing", set()), (None, set()), ("", set())])
def test_licences(spark, text, labels):
    row = licenses.scan_licences(spark.createDataFrame([(text,)], "text string")).first().licences
    assert set(row.labels) == labels and 0 <= row.score <= 1 and (row.score > 0) == bool(labels)


def test_language_model(spark, docs, none):
    rows = language_model.score_documents(docs, work(spark)).collect()
    assert len(rows) == len(DOCS) and all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in rows)
    assert {r.n_tokens for r in rows if r.doc in (-5, -2, 1)} == {1}
    assert language_model.score_documents(none, work(spark)).count() == 0
    unlearned = language_model.score_documents(docs.where(language_model.held_out(F.col("doc_id"))), work(spark)).collect()
    assert unlearned and all(r.score < 0 and r.n_known == r.train_tokens == 0 for r in unlearned)


def test_bit_model_learns_words():
    words, times = ["the", "then", "other", "naïve"], np.array([900, 60, 30, 10])
    model = bit_mixing.MixedModel()
    counts = bit_mixing.count(words, times)
    before = bit_mixing.log10_probabilities(model, words, tuple(c[:0] for c in counts))
    bit_mixing.learn(model, words, times, counts)
    after = bit_mixing.log10_probabilities(model, words, counts)
    assert (after > before).all() and after[0] == after.max() and (10 ** after).sum() <= 1


def test_contexts_are_counted_apart_however_many(spark):
    # 60,000 made-up words: far more contexts than a table of fixed size could tell apart.
    draw = random.Random(6)
    words = sorted({"".join(draw.choice("abcdefghijklmnop") for _ in range(9)) for _ in range(60_000)})
    texts = [" ".join(words[i::3000]) for i in range(3000)]
    rows = spark.createDataFrame([(t, i % 4 > 0) for i, t in enumerate(texts)], "text string, learned boolean")
    uses, learned = Counter(), Counter()
    for i, text in enumerate(texts):
        data = b"\xff" * 6 + text.encode() + b"\xff"
        runs = [int.from_bytes(data[k:k + 7], "big") for k in range(len(text) + 1)]
        uses.update(runs)
        learned.update(runs if i % 4 else ())
    assert len({r >> 8 for r in uses}) > 2 ** 17
    assert {(r.run, r.uses, r.learned) for r in language_model.count_runs(rows).collect()} == {(r, n, learned[r]) for r, n in uses.items()}


def test_runs_are_counted_in_little_memory():
    # Made-up texts of random letters, in which nearly every run is new.
    letters = np.random.default_rng(5).integers(97, 123, 6_000_000, np.uint8).tobytes().decode()
    texts = [letters[a:a + 3000] for a in range(0, len(letters), 3000)]
    rows = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([i % 4 > 0 for i in range(len(texts))])], names=["text", "learned"])
    uses = learned = largest = 0
    tracemalloc.start()
    try:
        for batch in language_model._count_runs(iter([rows])):
            uses, learned = uses + pc.sum(batch["uses"]).as_py(), learned + pc.sum(batch["learned"]).as_py()
            largest = max(largest, len(batch))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (uses, learned) == (3001 * 2000, 3001 * 1500)
    assert largest <= 100_000 and peak < 200e6, (largest, peak)


def test_text_scores_depend_on_the_order_of_words(spark):
    # Made-up sentences whose words always follow each other in one order.
    sentence = "a cat and a dog saw the red fox run up the old hill"
    backwards = " ".join(reversed(sentence.split()))
    rows = [(i, sentence) for i in range(200)] + [(1000, backwards)]
    got = {r.doc: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), work(spark)).collect()}
    assert got[0].base_score == pytest.approx(got[1000].base_score)
    assert got[0].score > got[1000].score + 5


def test_rare_and_frequent_runs_score_alike(spark, docs, monkeypatch):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    texts = [(text or "").translate(lower) for _, text in DOCS]
    learned = [text for (i, _), text in zip(DOCS, texts) if zlib.crc32(str(i).encode()) % 10]
    times = np.ones(len(learned), np.int64)
    model, counts = bit_mixing.MixedModel(), bit_mixing.count(learned, times)
    bit_mixing.learn(model, learned, times, counts)
    plainly = bit_mixing.log10_probabilities(model, texts, counts)
    for frequent in (language_model.FREQUENT_RUNS, 50, 0):
        monkeypatch.setattr(language_model, "FREQUENT_RUNS", frequent)
        got = {r.doc: r.score for r in language_model.score_documents(docs, work(spark)).collect()}
        assert [got[i] for i, _ in DOCS] == pytest.approx(plainly.tolist(), rel=1e-9)
