"""Finding licence statements in documents.

Texts are read as lower-cased words of letters and digits, so punctuation and
line breaks never hide a name. An ordered list of signature rules, regular
expressions over these words, is tried on each document; a rule runs only
where its keyword occurs, and only on the words around such keywords. When one
match lies inside another, the longer one counts; of rules that match the same
words, the earlier in the list. A few plain phrases are also counted at every
place, whatever the rules make of them.

Null and empty texts have no words, no labels and a score of 0. Every row is
scanned by itself, so repeated rows give equal results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.text import alnum_words, let, unused, whole_text
from tabclassify.sources.tables import DOCUMENTS, read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# The rarest word of each phrase.
PHRASE_KEYWORDS = {"cc", "general", "reserved"}

# Licence names as written in prose and identifiers: label, keyword that must occur, pattern.
# Each word of a pattern ends with a space, [^#|]+ stands for any word, and hyphens and dots
# separate words.
NAMES = [
    ("agpl-3.0", "affero", "(gnu )?affero general public licen[sc]e (version |v)?3 (0 )?"),
    ("agpl", "affero", "(gnu )?affero general public licen[sc]e "),
    ("agpl-3.0", "agpl", "(gnu )?agpl (version |v)?3 (0 )?"),
    ("agpl-3.0", "agplv3", "(gnu )?agplv3 "),
    ("agpl", "agpl", "(gnu )?agpl "),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public licen[sc]e (version |v)?3 (0 )?"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public licen[sc]e (version |v)?2 1 "),
    ("lgpl", "lesser", "(gnu )?lesser general public licen[sc]e "),
    ("lgpl", "library", "(gnu )?library general public licen[sc]e "),
    ("lgpl-3.0", "lgpl", "(gnu )?lgpl (version |v)?3 (0 )?"),
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl (version |v)?2 1 "),
    ("lgpl-3.0", "lgplv3", "(gnu )?lgplv3 "),
    ("lgpl-2.1", "lgplv2", "(gnu )?lgplv2 1 "),
    ("lgpl", "lgpl", "(gnu )?lgpl "),
    ("gpl-3.0", "general", "(gnu )?general public licen[sc]e (version |v)?3 (0 )?"),
    ("gpl-2.0", "general", "(gnu )?general public licen[sc]e (version |v)?2 (0 )?"),
    ("gpl", "general", "(gnu )?general public licen[sc]e "),
    ("gpl-3.0", "gpl", "(gnu )?gpl (version |v)?3 (0 )?"),
    ("gpl-2.0", "gpl", "(gnu )?gpl (version |v)?2 (0 )?"),
    ("gpl-3.0", "gplv3", "(gnu )?gplv3 "),
    ("gpl-2.0", "gplv2", "(gnu )?gplv2 "),
    ("gpl", "gpl", "(gnu )?gpl "),
    ("gfdl", "documentation", "(gnu )?free documentation licen[sc]e "),
    ("gfdl", "gfdl", "gfdl (1 [123] )?"),
    ("apache-2.0", "apache", "apache (software )?(licen[sc]e )?(version |v)?2 (0 )?"),
    ("apache-1.1", "apache", "apache (software )?(licen[sc]e )?(version |v)?1 1 "),
    ("apache-2.0", "asl", "asl 2 (0 )?"),
    ("apache", "apache", "apache (software )?licen[sc]e "),
    ("bsd-2-clause", "bsd", "bsd 2 clause "),
    ("bsd-3-clause", "bsd", "bsd 3 clause "),
    ("bsd-4-clause", "bsd", "bsd 4 clause "),
    ("bsd-2-clause", "bsd", "(2 clause|simplified) bsd (licen[sc]e )?"),
    ("bsd-3-clause", "bsd", "(3 clause|new|revised|modified) bsd (licen[sc]e )?"),
    ("bsd-4-clause", "bsd", "(4 clause|original) bsd (licen[sc]e )?"),
    ("bsd", "bsd", "bsd (style )?licen[sc]e "),
    ("0bsd", "0bsd", "0bsd "),
    ("mpl-2.0", "mozilla", "mozilla public licen[sc]e (version |v)?2 (0 )?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e (version |v)?1 1 "),
    ("mpl-2.0", "mpl", "mpl (version |v)?2 (0 )?"),
    ("mpl", "mozilla", "mozilla public licen[sc]e "),
    ("epl-2.0", "eclipse", "eclipse public licen[sc]e (version |v)?2 (0 )?"),
    ("epl-1.0", "eclipse", "eclipse public licen[sc]e (version |v)?1 (0 )?"),
    ("epl-2.0", "epl", "epl (version |v)?2 0 "),
    ("epl-1.0", "epl", "epl (version |v)?1 0 "),
    ("epl", "eclipse", "eclipse public licen[sc]e "),
    ("cddl", "cddl", "cddl (1 [01] )?"),
    ("cddl", "distribution", "common development and distribution licen[sc]e "),
    ("eupl-1.2", "eupl", "eupl (1 2 )?"),
    ("eupl-1.2", "european", "european union public licen[sc]e "),
    ("artistic-2.0", "artistic", "artistic licen[sc]e (version |v)?2 (0 )?"),
    ("boost-1.0", "boost", "boost software licen[sc]e "),
    ("unlicense", "unlicense", "(the )?unlicense "),
    ("wtfpl", "wtfpl", "wtfpl "),
    ("isc", "isc", "isc licen[sc]e "),
    ("zlib", "zlib", "zlib licen[sc]e "),
    ("mit", "license", "mit license "),
    ("mit", "licence", "mit licence "),
    ("mit", "expat", "expat licen[sc]e "),
    ("ofl-1.1", "font", "(sil )?open font licen[sc]e (version |v)?(1 1 )?"),
    ("odbl-1.0", "odbl", "odbl (1 0 )?"),
    ("odbl-1.0", "database", "open (data commons open )?database licen[sc]e "),
    ("odc-by-1.0", "odc", "odc by (1 0 )?"),
    ("cc0-1.0", "cc0", "cc0 (1 0 )?(universal )?"),
    ("public-domain", "domain", "(in|into|to) the public domain "),
]
# The parts and versions that Creative Commons licences combine.
CC_PARTS = {"by-nc-sa": "nc sa ", "by-nc-nd": "nc nd ", "by-sa": "sa ", "by-nc": "nc ", "by-nd": "nd ", "by": ""}
CC_LONG = {"nc": "noncommercial ", "sa": "share(alike| alike) ", "nd": "no(derivs|derivatives| derivs| derivatives) "}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")
# What may stand around a name, most telling first: a template and how sure it makes a match.
FORMS = [
    ("spdx license identifier {}", 1.0),
    ("(licen[sc]ed|released|distributed|published|available|provided) (under|on) (the )?(terms of )?(the )?{}", 0.95),
    ("(under|subject to) (the )?(terms of )?(the )?{}", 0.8),
    ("{}", 0.6),
]
# Short names that mean other things as well, and so count only after words that tell of a licence.
AMBIGUOUS = [("mpl", "mpl", "mpl "), ("epl", "epl", "epl ")]
# Identifiers that are common words or letters elsewhere.
IDENTIFIERS = [("mit", "mit "), ("isc", "isc "), ("zlib", "zlib "), ("boost-1.0", "bsl 1 0 "), ("artistic-2.0", "artistic 2 0 ")]
# Sentences of licence texts that do not name themselves.
TEXTS = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy ", 0.9),
    ("isc", "permission", "permission to use copy modify and (or )?distribute this software for any purpose with or without fee ", 0.9),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted ", 0.9),
    ("bsd-3-clause", "endorse", "neither the name ([^#|]+ ){1,16}may be used to endorse or promote products ", 0.9),
]
# Statements that name no licence.
NOTICES = [
    ("reserved", "reserved", "copyright ([^#|]+ ){1,8}all rights reserved ", 0.9),
    ("reserved", "reserved", "all rights reserved ", 0.7),
    ("no-reuse", "permission", "(may|must) not be (reproduced|copied|distributed|republished) ([^#|]+ ){0,12}without ([^#|]+ ){0,6}permission ", 0.8),
    ("as-is", "warranty", "provided as is without warranty ", 0.5),
    ("copyright", "copyright", "copyright (c )?[12][0-9]{3} ", 0.4),
]


# No rule reaches further from its keyword than this many words.
REACH = 32


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    score: float


def licence_names() -> list[tuple[str, str, str]]:
    """All names, with every combination of Creative Commons parts and versions."""
    found = list(NAMES)
    for part, short in CC_PARTS.items():
        long = "attribution " + "".join(CC_LONG[p] for p in part.split("-")[1:])
        for version in (*CC_VERSIONS, None):
            digits = version.replace(".", " ") + " " if version else ""
            label = f"cc-{part}" + (f"-{version}" if version else "")
            found.append((label, "cc", f"cc by {short}{digits}"))
            found.append((label, "commons", f"creative commons {long}{digits and f'(international |unported )?{digits}'}"))
    return found


def signature_rules() -> list[Rule]:
    """Every rule in order of priority: surer forms of all names first, notices last."""
    names = licence_names()
    rules = [Rule(label, keyword, form.format(name), score) for form, score in FORMS for label, keyword, name in names]
    rules += [Rule(label, keyword, form.format(name), score) for form, score in FORMS[:-1] for label, keyword, name in AMBIGUOUS]
    rules += [Rule(label, "spdx", FORMS[0][0].format(name), FORMS[0][1]) for label, name in IDENTIFIERS]
    return rules + [Rule(*sentence) for sentence in TEXTS + NOTICES]


def over_places(pattern: str) -> str:
    """A pattern over words as one over ``word#place `` items."""
    return "(?<![^ ])" + pattern.replace(" ", "#[0-9]+ ")


def _surroundings(words: Column, hits: Column) -> Column:
    """The words within ``REACH`` of a keyword, each as ``word#place ``, with a bar before a gap."""
    near = F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda i: F.sequence(
        F.greatest(i - REACH, F.lit(0)), F.least(i + REACH, F.size(words) - 1))))))
    gap = lambda places, p, i: F.when(F.get(places, i - 1) == p - 1, "").otherwise("| ")
    return let(near, lambda places: F.array_join(F.transform(
        places, lambda p, i: F.concat(gap(places, p, i), words[p], F.lit("#"), p.cast("string"), F.lit(" "))), ""))


def _place(match: Column, which: str) -> Column:
    """The place of a match's first or last word."""
    return F.regexp_extract(match, {"first": "#([0-9]+)", "last": "#([0-9]+) $"}[which], 1).cast("int")


def _phrase_places(items: Column, phrase: str) -> Column:
    first, *rest = phrase.split()
    pattern = f"(?<![^ ]){first}#([0-9]+) " + "".join(f"{w}#[0-9]+ " for w in rest)
    return F.transform(F.regexp_extract_all(items, F.lit(pattern), F.lit(1)), lambda p: p.cast("long"))


def _rule_matches(keywords: Column, items: Column, rules: list[Rule]) -> Column:
    """Every match of every rule whose keyword occurs, ordered so that a match comes after
    those that contain it."""
    table = F.array(*[F.struct(F.lit(r.keyword).alias("keyword"), F.lit(over_places(r.pattern)).alias("pattern"),
                               F.lit(r.label).alias("label"), F.lit(r.score).alias("score"), F.lit(i).alias("order"))
                      for i, r in enumerate(rules)])
    tried = F.filter(table, lambda r: F.array_contains(keywords, r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(
        F.regexp_extract_all(items, r["pattern"], F.lit(0)),
        lambda m: F.struct(_place(m, "first").alias("first"), (-_place(m, "last")).alias("minus_last"),
                           r["order"].alias("order"), r["label"].alias("label"), r["score"].alias("score")))))
    return F.sort_array(found)


def _resolve(matches: Column) -> Column:
    """Labels and best score of the matches that lie in no other: in their order, those that
    reach beyond every match before them."""
    start = F.struct(F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    take = lambda acc, m: F.struct((-m["minus_last"]).alias("end"),
                                   F.array_union(acc["labels"], F.array(m["label"])).alias("labels"),
                                   F.greatest(acc["score"], m["score"]).alias("score"))
    return F.aggregate(matches, start, lambda acc, m: F.when(-m["minus_last"] > acc["end"], take(acc, m)).otherwise(acc))


def licence_findings(text: Column, rules: list[Rule] | None = None) -> Column:
    """A struct for one text: ``n_words``; ``phrases``, the places of each plain phrase's first
    words; ``matches`` of the rules; and the ``labels`` and ``score`` that remain of these."""
    rules = signature_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules} | PHRASE_KEYWORDS)

    def of(words: Column) -> Column:
        hits = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(keywords), i)))
        return let(hits, lambda h: let(F.struct(
            F.size(words).cast("long").alias("n"), F.array_distinct(F.transform(h, lambda i: words[i])).alias("keywords"),
            F.when(F.size(h) > 0, _surroundings(words, h)).otherwise("").alias("items")), found))

    def found(t: Column) -> Column:
        matches = F.when(F.size(t["keywords"]) > 0, _rule_matches(t["keywords"], t["items"], rules)) \
            .otherwise(F.array().cast(_MATCHES))
        phrases = F.struct(*[_phrase_places(t["items"], p).alias(label) for p, label in PHRASES.items()])
        return let(matches, lambda m: let(_resolve(m), lambda r: F.struct(
            t["n"].alias("n_words"), phrases.alias("phrases"), m.alias("matches"),
            r["labels"].alias("labels"), r["score"].alias("score"))))

    return let(alnum_words(text), of)


_MATCHES = "array<struct<first:int,minus_last:int,order:int,label:string,score:double>>"


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one more column, ``licences``, the struct of ``licence_findings``."""
    return docs.withColumn(unused(docs, "licences"), licence_findings(whole_text(text)))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    scanned = scan_licences(read_table(spark, root, DOCUMENTS).select("doc_id", "text")).select("doc_id", "licences")
    places = F.concat(*[F.col(f"licences.phrases.`{label}`") for label in PHRASES.values()])
    base = F.array_compact(F.array(*[F.when(F.size(f"licences.phrases.`{label}`") > 0, F.lit(label)) for label in PHRASES.values()]))
    return scanned.select(
        "doc_id", "licences.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("licences.labels"))), ",").alias("labels"),
        "licences.score")
