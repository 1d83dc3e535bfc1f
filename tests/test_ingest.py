"""CSV delivery ingest against a plain-Python parse of the same lines."""

import csv
import io
import os
import re

import pandas as pd
import pytest

from tabclassify.functions.columns import MEASURES
from tabclassify.plans import ingest

NUMBER = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
NULLS = {"", "NA", "n/a", "?", "-"}
WANTED = ["id", "diagnosis", *MEASURES]
WELL_FORMED = re.compile(r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$')


def python_parse(files: pd.DataFrame, lines: pd.DataFrame):
    """Accepted rows by the stated rules, parsed one line at a time."""
    by_file = {fid: g.sort_values("line_no") for fid, g in lines.groupby("file_id")}
    seen, accepted = {}, {}
    for f in files.sort_values(["received_at", "file_id"]).itertuples():
        g = by_file.get(f.file_id)
        content = tuple(zip(g.line_no, g.line)) if g is not None else ()
        key = (f.file_name, content)
        if key in seen:
            continue
        seen[key] = f.file_id
        if g is None:
            continue
        header = next(csv.reader([g.line.iloc[0].rstrip("\r").lstrip("﻿")]))
        names = [h.strip().lower() for h in header]
        pos = {c: names.index(c) if c in names else None for c in WANTED}
        for line_no, line in content[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            if not WELL_FORMED.match(text):
                continue
            fields = next(csv.reader(io.StringIO(text)), [""])
            if len(fields) != len(names):
                continue
            idt = fields[pos["id"]].strip() if pos["id"] is not None else None
            if idt is None or not re.match(r"^[+-]?[0-9]+$", idt):
                continue
            values, ok = [], True
            for m in MEASURES:
                t = fields[pos[m]].strip() if pos[m] is not None else None
                if t is None or t in NULLS:
                    values.append(None)
                elif NUMBER.match(t):
                    values.append(float(t))
                else:
                    ok = False
            if not ok:
                continue
            d = fields[pos["diagnosis"]] if pos["diagnosis"] is not None else None
            accepted[(f.file_id, line_no)] = (int(idt), d if d != "" else None, *values)
    return accepted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_line_by_line_parse(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = pd.read_parquet(os.path.join(root, "export_files.parquet"))
    lines = pd.read_parquet(os.path.join(root, "export_lines.parquet"))
    expected = python_parse(files, lines)
    got = {(r.file_id, r.line_no): tuple(r)[2:] for r in ingest.sample_csv_ingest(spark, root).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == v, (k, got[k], v)


def test_resent_and_rejected_lines(spark, tmp_path):
    # Made-up deliveries: a re-sent file, a quoted comment with commas and
    # doubled quotes, a decimal comma, a cut-short line and null markers.
    header = "ID,Diagnosis," + ",".join(m.upper() for m in MEASURES) + ",comment"
    good = "7,M," + ",".join(["1.5"] * 19) + ',NA,"said ""hi"", twice"'
    bad_comma = "8,B," + ",".join(["1,5"] + ["2"] * 19) + ",x"
    cut = '9,B,1.0,"unfinished'
    files = pd.DataFrame({"file_id": [1, 2, 3], "site_id": [1017, 1017, 1002],
                          "file_name": ["a.csv", "a.csv", "b.csv"],
                          "received_at": pd.to_datetime(["2024-01-01", "2024-01-02", "2024-01-03"], utc=True)})
    rows = []
    for fid in (1, 2):
        rows += [(fid, 1, "﻿" + header), (fid, 2, good), (fid, 3, bad_comma + "\r"), (fid, 4, cut), (fid, 5, "")]
    rows += [(3, 1, header), (3, 2, good.replace("7,M", "10, b "))]
    lines = pd.DataFrame(rows, columns=["file_id", "line_no", "line"]).astype({"line_no": "int32"})
    sfiles, slines = spark.createDataFrame(files), spark.createDataFrame(lines)
    parsed = ingest.parse_deliveries(sfiles, slines)
    result = {(r.file_id, r.line_no): (r.accepted, r.reason, r.id, r.diagnosis) for r in parsed.collect()}
    assert set(result) == {(1, 2), (1, 3), (1, 4), (3, 2)}
    assert result[(1, 2)] == (True, None, 7, "M")
    assert result[(1, 3)][0] is False and result[(1, 3)][1].startswith("field count")
    assert result[(1, 4)][:2] == (False, "unclosed quote")
    assert result[(3, 2)] == (True, None, 10, " b ")
