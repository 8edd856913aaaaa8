"""Queries against their DuckDB statements over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb

from loomnet.plans import ingest


def _duck(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else repr(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def test_parse_measure_examples_matches_sql(spark, data_root):
    for sf in ("sf0.001", "sf0.01"):
        d = os.path.join(data_root, sf)
        got = sorted(_norm(tuple(r)) for r in ingest.parse_measure_examples(spark, d).collect())
        want = sorted(_norm(r) for r in _duck(d, ingest.PARSE_MEASURE_EXAMPLES_SQL, ["measure_lines"]))
        assert got == want
