"""The whole pipeline over made-up documents: copies, near copies, shared lines and odd rows."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tabclassify.llm import sentencepieces, token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def spark():
    return (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
            .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate())


def test_no_emptied_or_shortened_copy_stays(spark, tmp_path):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8)))
    line = lambda: " ".join(word() for _ in range(12)) + "."
    text = lambda n=8: "\n".join(line() for _ in range(n))
    lined, single, near = text(), line() + " " + line() + " " + line(), text(10)
    footer, item = "This made-up footer stands in many documents.", line()
    changed = ["\n".join(near.split("\n")[:k] + [line()] + near.split("\n")[k + 1:]) for k in (2, 5, 7)]
    own = [text() + "\n" + footer for _ in range(12)]
    texts = [lined] * 4 + [single] * 4 + [near, *changed] + own + [text() + "\n" + item, None, ""]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    groups = [range(4), range(4, 8), range(8, 12)]
    assert [sum(i in kept for i in g) for g in groups] == [1, 1, 1]
    assert set(range(12, 24)) <= set(kept) and not {24, 25, 26} & set(kept)
    assert sum(footer in t for t in kept.values()) == 1 and all(kept.values())


def test_pieces_of_long_words_and_small_portions(monkeypatch):
    from sentencepiece import SentencePieceProcessor
    draw = random.Random(9)
    texts = ["x" * 5000, "".join(draw.choice("abcdeé日本") for _ in range(40_000)), " " * 3000 + "a", "a b " * 50, ""]
    want = SentencePieceProcessor(model_file=MODEL).encode(texts)
    for name in ("MATCHED_CHARS", "REMEMBERED_WORDS"):
        encoder = sentencepieces.Encoder(sentencepieces.Vocabulary(MODEL))
        for _ in range(2):
            ids, ends = encoder.encode(pa.array(texts))
            assert [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)] == want
        monkeypatch.setattr(sentencepieces, name, 3)


def test_remembered_words_keep_their_ids(monkeypatch):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library = token_files.WordEncoder(file), Tokenizer.from_file(file)
    for size in (500_000, 2):
        monkeypatch.setattr(token_files, "REMEMBERED_WORDS", size)
        for texts in (["the first words", "", "Words again, again!"], ["words that are new", "the first"], ["again"]):
            ids, ends = encoder.encode(pa.array(texts))
            want = [[*library.encode(t, add_special_tokens=False).ids, token_files.END_ID] for t in texts]
            assert [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)] == want
