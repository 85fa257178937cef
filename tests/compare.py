"""Comparing a Spark result with rows from equivalent SQL run in DuckDB."""

from __future__ import annotations

import math
import tempfile

import duckdb
from pyspark.sql import types as T

TABLES = [
    "messages", "comments", "comment_lines", "archive_lines",
    "topic_totals", "word_freq", "leaderboard", "stop_words",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def _key(row):
    def k(v):
        if v[0] == "f":
            return ("f", round(v[1], 6))
        return (v[0], repr(v[1]))
    return tuple(k(v) for v in row)


def _close(a, b, tol):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if b[0] == "f" and a[0] == "v" and isinstance(a[1], int):
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    if a[0] == "d" and b[0] == "d":
        return len(a[1]) == len(b[1]) and all(
            ka == kb and _close(x, y, tol) for (ka, x), (kb, y) in zip(a[1], b[1])
        )
    return a == b


def _flat(df) -> bool:
    nested = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)
    return not any(isinstance(f.dataType, nested) for f in df.schema.fields)


def _assert_same_rows_in_duckdb(df, data_dir: str, sql: str, tol: float) -> None:
    """Compare flat results inside DuckDB: both sides sorted on every column
    (numbers rounded to 6 places for the order only), then matched row by
    row, numbers within ``tol``."""
    got_path = tempfile.mkdtemp(prefix="topiclens-cmp-") + "/got"
    df.write.parquet(got_path)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    con.execute(f"CREATE TEMP TABLE got AS SELECT * FROM read_parquet('{got_path}/*.parquet')")
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert df.columns == want_cols, (df.columns, want_cols)
    numeric = {"FLOAT", "DOUBLE", "REAL"}
    types = {}
    for table in ("want", "got"):
        for name, typ, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            types[name] = types.get(name, False) or typ.upper() in numeric or typ.upper().startswith("DECIMAL")
    cols = [f'"{c}"' for c in want_cols]

    def sort_key(c, name):
        return f"round({c}::DOUBLE, 6)" if types[name] else c

    order = ", ".join(f"{sort_key(c, n)} NULLS FIRST" for c, n in zip(cols, want_cols))
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, (n_got, n_want)
    same = []
    for c, n in zip(cols, want_cols):
        if types[n]:
            same.append(
                f"((g.{c} IS NULL AND w.{c} IS NULL) OR abs(g.{c}::DOUBLE - w.{c}::DOUBLE)"
                f" <= {tol} * greatest(1.0, abs(w.{c}::DOUBLE)))"
            )
        else:
            same.append(f"(g.{c} IS NOT DISTINCT FROM w.{c})")
    bad = con.execute(
        f"""SELECT g.*, w.* FROM
        (SELECT *, row_number() OVER (ORDER BY {order}) AS rn_ FROM got) g
        JOIN (SELECT *, row_number() OVER (ORDER BY {order}) AS rn_ FROM want) w USING (rn_)
        WHERE NOT ({' AND '.join(same)}) LIMIT 3"""
    ).fetchall()
    assert not bad, f"rows differ, first: {bad}"


def assert_same_rows(df, data_dir: str, sql: str, tol: float = 1e-9) -> None:
    """The DataFrame holds the same multiset of rows as the SQL result."""
    if _flat(df):
        _assert_same_rows_in_duckdb(df, data_dir, sql, tol)
        return
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
