"""Comparison helpers: Spark rows against DuckDB rows or Python results."""

from __future__ import annotations

import duckdb

TABLES = ["mail_raw", "mailboxes", "mail_log", "llm_replies", "suppliers", "supplier_signups", "products",
          "catalog_rows", "line_requests", "name_vectors"]


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=7):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def as_multiset(rows, columns):
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            out.append(tuple(_norm(r[c]) for c in columns))
        else:
            out.append(tuple(_norm(x) for x in r))
    return sorted(out, key=repr)
