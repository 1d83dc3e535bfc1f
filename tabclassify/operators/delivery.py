"""Parsing CSV sample deliveries that arrive as raw text lines.

A delivery is a file of comma-separated lines; line 1 is the header. Sites
differ in header case and column order, may open the header with a byte-order
mark, end lines with a carriage return, add free-text quoted columns, or
write numbers in exponent form. Every step here is a column expression over
one line (regular expressions and array functions inside the JVM), plus joins
keyed by file, so a delivery of any size is parsed in parallel by line.

Rules: a line's carriage return is dropped and empty lines are skipped.
Fields split at commas outside double quotes, and a doubled quote inside
quotes is one quote. A data line is accepted when its quotes close, it has
the header's field count, its id is an integer, and every measure is empty,
a null marker, or a decimal number. Other lines are rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES

# A comma and the field after it: quoted (with doubled quotes inside) or bare. With a comma put
# in front, a well-formed line is nothing but such pairs, found in one pass.
_FIELD = r',("(?:[^"]|"")*+"|[^,"]*+)'
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
# Field values that mean "no value" in a measure column.
NULL_MARKERS = ("", "NA", "n/a", "?", "-")

TARGET_COLUMNS = ("id", "diagnosis", *MEASURES)


def clean_line(line: str | Column = "line") -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, "\r$", "")


def raw_fields(line: Column) -> Column:
    """Fields of a line as written, null if its quotes do not close or stand inside a field."""
    with_comma = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(with_comma, F.lit(_FIELD), F.lit(1))
    return F.when(F.concat(F.lit(","), F.array_join(fields, ",")) == with_comma, fields)


def split_fields(line: Column) -> Column:
    """Fields of a well-formed line, outer quotes removed and doubled quotes undone; else null."""
    return F.transform(raw_fields(line), lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def header_positions(lines: DataFrame, columns: Sequence[str] = TARGET_COLUMNS) -> DataFrame:
    """Per file: the header's field count and the 1-based field of each wanted column
    (0 when absent), names matched case-insensitively after trimming and dropping a
    leading byte-order mark."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_id", F.regexp_replace(clean_line("line"), r"^\x{FEFF}", "").alias("header"))
    names = F.transform(split_fields(F.col("header")), lambda n: F.lower(F.trim(n)))
    return header.select(
        "file_id", F.size(names).alias("n_fields"),
        *[F.array_position(names, F.lit(c)).cast("int").alias(f"pos_{c}") for c in columns])


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two 64-bit digests of its numbered lines, for finding copies."""
    return lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "line", "line_no")).alias("h2"))


def file_meta(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files with their name, arrival time and line fingerprint."""
    return files.select("file_id", "file_name", "received_at").join(file_fingerprints(lines), "file_id", "left")


def copy_candidates(meta: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """(file_id, original_id, n_lines) for files whose name and fingerprint match an
    earlier-received file; ``among`` limits the result to those file ids.

    The earliest file of each (name, fingerprint) group (by received_at, then
    file_id) is the original, so each file is compared with one original only,
    never with every other copy.
    """
    group = ["file_name", "n_lines", "h1", "h2"]
    firsts = meta.groupBy(*group).agg(
        F.min_by("file_id", F.struct("received_at", "file_id")).alias("original_id"))
    candidates = meta.join(firsts, group).where(F.col("file_id") != F.col("original_id"))
    if among is not None:
        candidates = candidates.join(among.select("file_id"), "file_id", "left_semi")
    return candidates.select("file_id", "original_id", "n_lines")


def confirm_copies(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Candidate file ids whose every line equals the original's line, line by line."""
    copy_lines = lines.join(candidates.select("file_id", "original_id"), "file_id").select(
        "file_id", "original_id", "line_no", "line")
    original_lines = lines.select(F.col("file_id").alias("original_id"), "line_no",
                                  F.col("line").alias("original_line"))
    matched = (copy_lines.join(original_lines, ["original_id", "line_no"])
               .where(F.col("line") == F.col("original_line"))
               .groupBy("file_id").agg(F.count("*").alias("n_equal")))
    empty_copies = candidates.where(F.col("n_lines").isNull()).select("file_id")
    confirmed = (candidates.join(matched, "file_id").where(F.col("n_equal") == F.col("n_lines"))
                 .select("file_id"))
    return confirmed.unionByName(empty_copies)


def resent_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File ids whose name and lines equal those of an earlier-received file."""
    return confirm_copies(copy_candidates(file_meta(files, lines)), lines)


def parse_lines(lines: DataFrame, headers: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Every non-empty data line with its parsed values, ``accepted`` flag and ``reason``."""
    data = (lines.where(F.col("line_no") > 1)
            .withColumn("text", clean_line("line"))
            .where(F.col("text") != "")
            .join(headers, "file_id", "left"))
    value = lambda c: F.when(F.col(f"pos_{c}") > 0, F.try_element_at(F.col("fields"), F.col(f"pos_{c}")))
    # Generated once per line: a plain column would be split again for every value taken from it.
    parsed = (data.withColumn("fields", F.explode(F.array(split_fields(F.col("text")))))
              .withColumn("id_text", F.trim(value("id")))
              .withColumn("id", F.when(F.col("id_text").rlike(_INTEGER), F.col("id_text").try_cast("bigint")))
              .withColumn("diagnosis", F.nullif(value("diagnosis"), F.lit(""))))
    bad_measures = []
    for m in measures:
        text = F.trim(value(m))
        is_null = text.isNull() | text.isin(*NULL_MARKERS)
        parsed = parsed.withColumn(m, F.when(~is_null & text.rlike(_NUMBER), text.try_cast("double")))
        bad_measures.append(F.when(~is_null & ~text.rlike(_NUMBER), F.lit(m)))
    bad = F.concat_ws(",", *bad_measures)
    reason = (F.when(F.col("n_fields").isNull(), F.lit("file without a readable header"))
              .when(F.col("fields").isNull(), F.lit("unclosed quote"))
              .when(F.size("fields") != F.col("n_fields"), F.concat(
                  F.lit("field count "), F.size("fields").cast("string"),
                  F.lit(" != "), F.col("n_fields").cast("string")))
              .when(F.col("id").isNull(), F.lit("id not an integer"))
              .when(bad != "", F.concat(F.lit("not a number: "), bad)))
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def accepted_rows(parsed: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    return parsed.where("accepted").select("file_id", "line_no", "id", "diagnosis", *measures)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("file_id", "line_no", F.col("text").alias("line"), "reason")
