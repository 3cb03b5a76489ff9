"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, data_dir: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    a, b = normalise(got, digits), normalise(expected, digits)
    for x, y in zip(a, b):
        assert x == y, f"first differing row: spark={x} duckdb={y}"
