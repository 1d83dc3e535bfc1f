"""Address rules, spelling groups and token alignment against plain loops.

All addresses and texts here are made up for the tests.
"""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabclassify.llm import alignment, spelling, url_rules
from tabclassify.llm.storage import Workspace
from tests.llm import plain

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def spark():
    return (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
            .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate())


URLS = [None, "", "no address", "http://", "http://Example.ORG", "http://example.org/es", "http://example.org/es/1", "https://a.b.example.org/es/?x=/",
        "http://example.org/en/1", "http://example.org/en/15#top", "http://example.org/en/2", "http://notexample.org/es/1", "x://org/", "http://com/de/x",
        "http://a.com/de/", "http://a.com/fr/é", "http://a.com?u=http://b.org/", "http://a.com#/fr/", "http://a..org/", "http://.org/", "HTTP://É.com/de/",
        "http://a.net/" + "x" * 100_000, "http://user@a.com:80/de/", "://org/\nes/", "http://example.org/es/1"]


@pytest.mark.parametrize("few_bytes", [False, True])
def test_urls_get_the_longest_rule(spark, monkeypatch, few_bytes):
    if few_bytes:
        monkeypatch.setattr(url_rules, "BROADCAST_BYTES", 0)
    rules = [*url_rules.RULES, ("a.com", "/fr/", "block"), ("a.com", "/fr/", "allow"), ("net", "", "block")]
    pages = spark.createDataFrame([(None if i == 7 else i, u) for i, u in enumerate(URLS)], "page_id long, url string")
    pages = pages.withColumns({c: F.lit("own") for c in ("host", "path", "rule", "verdict", "prefix", "page", "copy")})
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages.unionAll(pages), url_rules.rule_table(spark, rules)).collect()}
    assert got == {None if i == 7 else i: plain.url_verdict(u, rules) for i, u in enumerate(URLS)}
    assert {v[2] for v in got.values()} >= {None, "org/", "example.org/es/", "example.org/en/1", "a.com/fr/", "net"}
    assert url_rules.judge_urls(pages.where("false"), url_rules.rule_table(spark, rules)).count() == 0
    without = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules).where("false")).collect()
    assert len(without) == len(URLS) and all(r.rule is None and r.verdict == ("allow" if r.host else "block") for r in without)


def word_documents():
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(4, 8))) for _ in range(60)]
    for w in list(words):
        k = draw.randrange(len(w))
        words += [w[:k] + "e" + w[k:], w[:k] + "x" + w[k + 1:], w[:k] + w[k + 1:]]
    docs = [(i, " ".join(draw.choice(words).upper() if i % 5 == 0 else draw.choices(words, range(1, len(words) + 1))[0] for _ in range(120)))
            for i in range(60)]
    long = "abcde" * 3000
    return docs + [(60, None), (61, ""), (62, "1 2 ÷÷÷÷÷ ××××× ÷÷÷÷÷ ÷÷÷÷÷"), (None, f"{long} {long}x {long} {long} {long}x {long}x"), (5, docs[5][1])]


@pytest.mark.parametrize("branch_words", [20_000, 20])
def test_spelling_groups(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    docs = word_documents()
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("word", "n", "doc", "run")})
    rows = spelling.spelling_groups(spelling.count_words(table), Workspace(spark, "tests")).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(got) and got == plain.spelling(docs)
    assert sum(v[0] is not None for v in got.values()) > 20 and any(v[1] != v[0] for v in got.values() if v[0])
    assert spelling.spelling_groups(spelling.count_words(table.where("false")), Workspace(spark, "tests")).count() == 0


TEXTS = [None, "", " ", "  ", "a", "Hello world", "Hello  world", " x", "x ", "x \n y", "x\n y", "x \ny\n\n z  ", "it's the dogs' 's", "tab\t here \t",
         "日本語の文章です。", "naïve café 12345 ½", "<s> <|endoftext|> <0x41> </s>", "the ▁ sign", "emoji 🙂🙂 x", "a\u00a0b \u00a0 c\u2003 d", "\x1c x \x1f y",
         "A" * 5000, "don't stop " * 300, "\r\n \r\n", "e\u0301 \u0301a", "\x00 null", "…  \u200b x", "ß ﬁ Ａ ①", " \n" * 300_000 + "x", "Hello world"]


def test_token_alignment(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    draw = random.Random(4)
    texts = TEXTS + ["".join(draw.choice("ab cd  \n\t'sé1.,▁\u00a0") for _ in range(40)) for _ in range(200)] \
        + ["".join(draw.choice("ab cd  \n\t'sé1.,-Zß") for _ in range(60)) for _ in range(200)]
    docs = list(enumerate(texts))
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    known = alignment.Aligner(*FILES)
    want = plain.aligned(docs, lambda t: a.encode(t, add_special_tokens=False).ids, b.encode, *[[v.as_py() for v in p].__getitem__ for p in known.pieces])
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("doc", "groups", "n_a")})
    got = {r.doc: tuple(r)[1:] for r in alignment.align_documents(table, *FILES, Workspace(spark, "tests")).collect()}
    assert got == want
    assert sum(v[0] == 0 for v in got.values()) >= 4 and got[5][2] > 0
    assert alignment.align_documents(table.where("false"), *FILES, Workspace(spark, "tests")).count() == 0


def test_small_portions_align_the_same(monkeypatch):
    texts = [t or "" for t in TEXTS * 3]
    batch = pa.RecordBatch.from_pydict({"doc": pa.array(range(len(texts))), "text": texts})

    def results():
        counts = pa.Table.from_batches(alignment._count_links(tuple(FILES))([batch])).group_by(["first", "second"]).aggregate([("n", "sum")])
        links = counts.rename_columns(["first", "second", "n"]).append_column("best", counts.column("n_sum"))
        links = links.sort_by([("first", "ascending"), ("second", "ascending")])
        return links.to_pydict(), pa.Table.from_batches(alignment._align(tuple(FILES), links)([batch])).to_pydict()

    want = results()
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 5)
    assert results() == want


def test_galloping_finds_shared_ends():
    draw = random.Random(1)
    for _ in range(200):
        a, b = (np.array(sorted(draw.sample(range(60), draw.randint(0, 30)))) for _ in range(2))
        top = [60]
        a, b = np.append(a, top).astype(int), np.append(b, top).astype(int)
        i, j = alignment.common_ends(a, b, np.zeros(len(a), int), np.zeros(len(b), int))
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_small_portions_find_the_same_near_words(monkeypatch):
    words = sorted({w for _, text in word_documents() for w in (text or "").lower().split()})
    pairs = lambda: sorted(zip(*(x.tolist() for x in spelling.near_pairs(words, words))))
    want = pairs()
    for name in ("SEARCHES_AT_ONCE", "PAIRS_AT_ONCE", "CHARS_AT_ONCE"):
        monkeypatch.setattr(spelling, name, 7)
    assert pairs() == want and len(want) > 50
