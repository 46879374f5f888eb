"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from pricelake.sources.raw import RAW_TABLES, table_path


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
        except TypeError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, base: str, sql: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal).

    Columns are matched by name; ``ignore`` lists columns left out (such as a
    processing time).
    """
    cols, drows = duckdb_rows(base, sql)
    scols = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in scols if c not in cols]
    if missing:
        return [f"columns missing in SQL result: {missing}"]
    idx = [cols.index(c) for c in scols]
    srows = [tuple(_norm(r[c]) for c in scols) for r in spark_df.select(*scols).collect()]
    drows = [tuple(_norm(r[i]) for i in idx) for r in drows]
    problems = []
    if len(srows) != len(drows):
        problems.append(f"row count: spark {len(srows)} vs sql {len(drows)}")
    srows.sort(key=_key)
    drows.sort(key=_key)
    for s, d in zip(srows, drows):
        if not all(_close(a, b) for a, b in zip(s, d)):
            problems.append(f"spark {s}\n   sql {d}")
            if len(problems) > 5:
                break
    return problems
