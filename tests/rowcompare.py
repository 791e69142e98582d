"""Comparing the rows of a DataFrame with those of a DuckDB statement."""

import os

import duckdb

TABLES = [
    "form_catalog", "basin_catalog", "taxa", "export_requests", "portal_responses",
    "raw_objects", "sheet_rows", "order_batches",
]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "to_eng_string"):
        return str(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, root: str, sql: str):
    """The DataFrame holds exactly the rows (as a multiset) that the DuckDB
    statement gives over the tables of ``root``."""
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(_norm(getattr(r, c)) for c in cols) for r in df.select(*cols).collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"
