"""Column profiles and found references against plain Python over the same rows."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from metaloom.operators.profiling import discover_references, profile_tables
from metaloom.plans import profiling
from tests.oracle import normalize, sf_dir


def columns_of(rows, names):
    for i, name in enumerate(names):
        values = [r[i] for r in rows]
        yield name, [None if isinstance(v, float) and math.isnan(v) else v for v in values]


def expected_profile(tables):
    found = {}
    for table, (names, rows) in tables.items():
        for name, values in columns_of(rows, names):
            known = [v for v in values if v is not None]
            counts = Counter(known)
            top = max(counts.values(), default=0)
            ends = {kind: (min(known), max(known)) if known and isinstance(known[0], kind) else (None, None)
                    for kind in ((int, float), dt.datetime, str)}
            length = sum(map(len, known)) / len(known) if known and isinstance(known[0], str) else None
            ends[int, float] = tuple(None if v is None else float(v) for v in ends[int, float])
            found[table, name] = (len(values), len(values) - len(known), len(counts), top,
                                  bool(values) and len(known) == len(values) and top == 1,
                                  *[v for end in ends.values() for v in end], length)
    return found


def expected_references(tables, max_orphans):
    columns = {(t, name): values for t, (names, rows) in tables.items() for name, values in columns_of(rows, names)}
    kinds = {c: {type(v) for v in values if v is not None} for c, values in columns.items()}
    keys = {c for c, v in columns.items() if v and None not in v and len(set(v)) == len(v) and kinds[c] <= {int, str}}
    found = {}
    for c, values in columns.items():
        mine = set(values) - {None}
        if c in keys or not mine or not kinds[c] <= {int, str}:
            continue
        ranked = sorted((-len(mine & set(columns[k])), len(columns[k]), *k) for k in keys if k[0] != c[0] and kinds[k] == kinds[c])
        if ranked and (len(mine) + ranked[0][0]) * 100 <= len(mine) * max_orphans:
            found[c] = ranked[0][2:] + (len(mine), len(mine) + ranked[0][0], ranked[0][1])
    return found


def keyed(df):
    return {tuple(r[:2]): normalize(tuple(r[2:])) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_tables(spark, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    tables = {}
    for name in profiling.SALES_TABLES:
        found = duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'")
        tables[name] = found.columns, found.fetchall()
    assert keyed(profiling.profile_tables(spark, folder)) == {k: normalize(v) for k, v in expected_profile(tables).items()}
    assert keyed(profiling.discover_references(spark, folder)) == expected_references(tables, 5)


def test_odd_columns(spark):
    at = dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [(1, 0.0, float("nan"), "", at, None), (2**60 + 1, -0.0, 1.5, "é", at, None), (2**60, 2.0, 1.5, "a ", None, None)]
    t = spark.createDataFrame(rows, "`a b` bigint, d double, f double, s string, ts timestamp_ntz, n string")
    empty = spark.createDataFrame([], "x int")
    got = keyed(profile_tables({"t": t, "empty": empty}))
    assert got == {k: normalize(v) for k, v in expected_profile(
        {"t": (t.columns, rows), "empty": (["x"], [])}).items()}
    refs = {"parent": (["id", "code"], [(i, str(i)) for i in range(20)]),
            "child": (["parent_id", "code"], [(i % 20, str(i % 21)) for i in range(60)] + [(None, None)]),
            "other": (["id"], [(i,) for i in range(5, 25)])}
    frames = {name: spark.createDataFrame(rows, names) for name, (names, rows) in refs.items()}
    for orphans in (0, 5):
        assert keyed(discover_references(frames, orphans)) == expected_references(refs, orphans)
