"""CSV export parsing against a plain-Python reading of the same rules."""

import os
import re

import pyarrow.parquet as pq
import pytest

from screenwise.indicators import INDICATORS
from screenwise.sources import csv_exports as cx
from screenwise.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def split_outside_quotes(line):
    cells, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cells.append("".join(cur))
    return cells


def clean_cell(c):
    c = c.strip()
    if len(c) >= 2 and c.startswith('"') and c.endswith('"'):
        c = c[1:-1].strip()
    return c


def brute_force(rows):
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line.lstrip("﻿").removesuffix("\r")
    good, bad = {}, {}
    for f, lines in files.items():
        header = lines.get(1)
        names = [x.strip() for x in header.split(",")] if header is not None else []
        for n, line in lines.items():
            if n == 1 or line.strip() == "" or line.startswith("#") or line == header:
                continue
            cells = [clean_cell(c) for c in split_outside_quotes(line)]
            if len(cells) != len(names):
                bad[(f, n)] = ("cells", None)
                continue
            first_bad = next((i + 1 for i, c in enumerate(cells) if c != "" and not NUMBER.match(c)), None)
            if first_bad:
                bad[(f, n)] = ("token", first_bad)
                continue
            if len(cells) != 22:
                continue
            label_name = next((x for x in ("Diabetes_binary", "DiabetesBinary") if x in names), None)
            value = lambda name: (float(cells[names.index(name)]) if cells[names.index(name)] != "" else None) if name in names else None
            good[(f, n)] = (value(label_name) if label_name else None, *[value(i) for i in INDICATORS])
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_matches_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(folder, "survey_csv_lines.parquet")).to_pylist()
    want_good, want_bad = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in table])
    rows, rejects = cx.parse_exports(read_table(spark, folder, "survey_csv_lines"))
    got_good = {(r.file_name, r.line_no): tuple(r)[2:] for r in rows.collect()}
    got_bad = {(r.file_name, r.line_no): (r.reason, r.cell) for r in rejects.collect()}
    assert got_bad == want_bad
    assert got_good == want_good
