"""Document quality by weak supervision: rules vote, their accuracies are estimated.

Two fixed limits, on length and on repetition, reject a document outright;
rules judge the others. Each rule looks at simple measures of a text and votes for good (1) or poor (-1),
or abstains (0). No rule has to be right: expectation-maximisation over the
votes on all these documents estimates how often each rule gives each vote on
good and on poor ones, and a document is kept when its posterior probability
of being good, given all its votes, is at least one half.

Documents without text or words are measured as zero everywhere and rejected.
Repeated rows are judged one by one and alike. An empty table gives an empty
result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.storage import Workspace
from tabclassify.llm.text import SPACE, grams, let, spaced_words, unused, whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows that the text holds twice or more.

    Windows are sorted by their hash, so equal ones are neighbours; the
    repeated windows' starts, in order, then say how many words they cover.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeated(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                                   | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
        return let(F.sort_array(F.transform(let(keyed, twice), lambda x: x["i"])), covered)

    return let(grams(hashes, WINDOW), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(repeated(w)))


def text_measures(text: Column) -> Column:
    """A struct of counts over one whole text."""
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(f"[^{SPACE[1:]}"))
    return let(spaced_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        let(F.transform(words, lambda w: F.xxhash64(w)), _repeat_words).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        text.rlike(rf'[.!?]["\')]*{SPACE}*$').alias("ends_in_sentence")))


def _vote(good: Column, poor: Column) -> Column:
    return F.when(poor, -1).when(good, 1).otherwise(0)


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a struct of ``text_measures``."""
    n = F.greatest(m["n_words"], F.lit(1)).cast("double")
    mean_length, symbols = m["word_chars"] / n, m["n_symbols"] / n
    letters = m["n_letters"] / F.greatest(m["word_chars"], F.lit(1))
    repeats, variety = m["n_repeat_words"] / n, m["n_distinct_words"] / n
    dup_lines = m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1))
    return {
        "length": _vote(n >= 50, n < 20),
        "word_length": _vote(mean_length.between(3.5, 9.0), ~mean_length.between(2.5, 12.0)),
        "symbols": _vote(symbols <= 0.01, symbols > 0.1),
        "letters": _vote(letters >= 0.93, letters < 0.88),
        "duplicate_lines": _vote((m["n_lines"] > 1) & (dup_lines == 0), dup_lines > 0.3),
        "repetition": _vote((n >= 50) & (repeats <= 0.02), repeats > 0.1),
        "variety": _vote(variety > 0.4, variety < 0.15),
        "sentence_end": _vote(m["ends_in_sentence"], F.lit(False)),
    }


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and each rule's chances of a vote on good and poor ones."""

    good_share: float
    chances: dict[str, dict[int, tuple[float, float]]]

    def posterior(self, votes: dict[str, Column]) -> Column:
        """The probability of a good document, given all its votes."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, vote in votes.items():
            for value, (good, poor) in self.chances[rule].items():
                log_odds = log_odds + F.when(vote == value, F.lit(math.log(good / poor))).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))


def fit_votes(votes: DataFrame, rules: list[str], rounds: int = 50, prior: float = 20.0) -> VoteModel:
    """Expectation-maximisation over the distinct vote patterns of all documents.

    Spark counts the patterns, at most three to the power of the number of
    rules, so the rounds run over a small table whatever the corpus. Every
    chance starts from, and is pulled by ``prior`` imaginary documents
    towards, a rule that is right more often than not; that fixes which class
    is the good one and keeps every chance above zero.
    """
    counts = [(tuple(r[c] for c in rules), r["n"]) for r in votes.groupBy(*rules).agg(F.count("*").alias("n")).collect()]
    likely = {1: (0.6, 0.2), 0: (0.2, 0.2), -1: (0.2, 0.6)}
    chances = {rule: dict(likely) for rule in rules}
    good_share = 0.8
    for _ in range(rounds):
        good_n, poor_n = 4 * prior, prior
        seen = {rule: {v: [prior * g, prior * p] for v, (g, p) in likely.items()} for rule in rules}
        for pattern, n in counts:
            good, poor = good_share, 1 - good_share
            for rule, vote in zip(rules, pattern):
                good, poor = good * chances[rule][vote][0], poor * chances[rule][vote][1]
            part = n * good / (good + poor)
            good_n, poor_n = good_n + part, poor_n + n - part
            for rule, vote in zip(rules, pattern):
                seen[rule][vote][0] += part
                seen[rule][vote][1] += n - part
        good_share = good_n / (good_n + poor_n)
        chances = {rule: {v: (g / sum(x[0] for x in by.values()), p / sum(x[1] for x in by.values()))
                          for v, (g, p) in by.items()} for rule, by in seen.items()}
    return VoteModel(good_share, chances)


def judge_documents(docs: DataFrame, work: Workspace, text: str = "text", carry_text: bool = True) -> DataFrame:
    """``docs`` with one more column, the struct ``quality``: the measures, ``base_failed``,
    the posterior probability ``good`` and the verdict ``kept``.

    The texts are measured once and kept with their measures while the rules'
    accuracies are estimated. ``carry_text=False`` leaves the texts out.
    """
    column = unused(docs, "quality")
    measured = docs.withColumn(column, text_measures(whole_text(text)))
    measured = work.keep(measured if carry_text else measured.drop(text), "measured")
    m = F.col(column)
    votes = rule_votes(m)
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    model = fit_votes(measured.where(~failed).select(*[v.alias(k) for k, v in votes.items()]), list(votes))
    good = model.posterior(votes)
    return measured.withColumn(column, m.withField("base_failed", failed).withField("good", good)
                               .withField("kept", ~failed & (good >= 0.5)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures and verdict of every document."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    judged = judge_documents(docs, Workspace(spark, "document_quality"), carry_text=False)
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")])
