"""Staging of landed JSON against a plain-Python reading of the same records."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from starling.sources.landing import read_log_lines

INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")


def _num_text(v):
    return str(v) if isinstance(v, (int, Decimal)) and not isinstance(v, bool) else v


def brute_force(text, keys, spec):
    """Expected staging row (tuple) or None for a bad record."""
    if text is None or not text.strip():
        return None
    try:
        obj = json.loads(text, parse_float=Decimal, parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    if not isinstance(obj, dict):
        return None
    row = []
    for key, field in zip(keys, spec.schema.fields):
        v = obj.get(key)
        t = field.dataType.simpleString()
        if v is None:
            row.append(None)
        elif t == "string":
            if isinstance(v, bool):
                row.append("true" if v else "false")
            elif isinstance(v, (dict, list)):
                row.append(json.dumps(v, separators=(",", ":"), ensure_ascii=False))
            else:
                row.append(_num_text(v))
        elif t in ("int", "bigint"):
            if isinstance(v, bool) or not isinstance(v, (int, str)) or (isinstance(v, str) and not INT_RE.match(v)):
                return None
            n = int(v)
            if t == "int" and not -(2**31) <= n < 2**31:
                return None
            row.append(n)
        else:
            try:
                d = Decimal(v) if isinstance(v, (str, int, Decimal)) and not isinstance(v, bool) else None
            except Exception:
                d = None
            if d is None or not d.is_finite():
                return None
            row.append(int(d))
    return tuple(row)


def _expected(path, text_col, keys, spec):
    table = pq.read_table(path).to_pylist()
    good, bad = Counter(), 0
    for r in table:
        row = brute_force(r[text_col], keys, spec)
        if row is None:
            bad += 1
        else:
            good[row] += 1
    return good, bad


def _rows(df, spec):
    out = Counter()
    for r in df.select(spec.columns).collect():
        out[tuple(int(v) if f.dataType.simpleString().startswith("decimal") and v is not None else v
                  for v, f in zip(r, spec.schema.fields))] += 1
    return out


def test_lines_of_split_files_keep_their_numbers(spark, tmp_root):
    texts = {"a": "".join(f"line {k} {'é' * (k % 90)}\n" for k in range(3000)), "b": "one\r\n\r\n\nfour", "c": "\n", "d": ""}
    os.makedirs(f"{tmp_root}/in/deep")
    for name, text in texts.items():
        with open(f"{tmp_root}/in/deep/{name}.json", "w", newline="") as f:
            f.write(text)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "10000")
    try:
        rows = read_log_lines(spark, f"{tmp_root}/in").collect()
        assert spark.read.text(f"{tmp_root}/in/deep/a.json").select("_metadata.file_block_start").distinct().count() > 10
    finally:
        spark.conf.set(size, before)
    found = {name: sorted((r.line_no, r.line) for r in rows if r.file_path.endswith(f"{name}.json")) for name in texts}
    assert found["a"] == list(enumerate(texts["a"].splitlines(), 1))
    assert found["b"] == [(1, "one"), (2, ""), (3, ""), (4, "four")] and found["c"] == [(1, "")] and found["d"] == []
