"""Cleaning a corpus of documents and encoding it for training, stage by stage.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result as a table in the session's shared folder and returns
the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.decontaminate import BENCHMARK, mark_contaminated
from tabclassify.llm.line_dedup import drop_repeated_lines
from tabclassify.llm.near_duplicates import similar_groups
from tabclassify.llm.quality import judge_documents
from tabclassify.llm.sentencepieces import encode_documents
from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import unused
from tabclassify.sources.tables import DOCUMENTS, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the fixed limits and the rules' votes accept."""
    judged = judge_documents(docs, Workspace(spark, "quality_rules"))
    verdict = next(c for c in judged.columns if c not in docs.columns)
    return judged.where(F.col(verdict)["kept"]).select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that many of them repeat. A document that consisted of such
    lines to four fifths or more was a copy, and goes."""
    before = unused(docs, "chars_before")
    shorter = drop_repeated_lines(docs.withColumn(before, F.length("text")), Workspace(spark, "line_dedup"))
    copied = (F.length("text") < F.col(before)) & (5 * F.length("text") <= F.col(before))
    shorter = shorter.where(~F.coalesce(copied, F.lit(False))).select(*docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id. Documents
    without an id belong to no group and stay."""
    groups = similar_groups(docs, Workspace(spark, "near_duplicates"))
    later = groups.where("doc <> component").select(F.col("doc").alias("doc_id")).hint("merge")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    marked = mark_contaminated(docs, read_table(spark, sf_dir, BENCHMARK), Workspace(spark, "decontamination"))
    overlap = next(c for c in marked.columns if c not in docs.columns)
    return marked.where(F.col(overlap)["n_hit"] == 0).select(*docs.columns)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the SentencePiece ids of their texts, and the text that these give back."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs, work = read_table(spark, sf_dir, DOCUMENTS), Workspace(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name)
    return docs
