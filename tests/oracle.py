"""Compare Spark results with DuckDB reference SQL over the same tables."""
import datetime as dt
import decimal

import duckdb

TABLES = ["retail_lines", "retail_exports", "wh_fact_sales", "wh_dim_product", "wh_dim_customer"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date, str, int, bool)):
        return str(v)
    return repr(v)


def _key(row):
    return tuple((x is None, x if x is not None else "") for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=_key)


def duck_frame_rows(frames: dict, sql: str):
    """Run ``sql`` over small pandas frames registered under their names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    res = con.execute(sql)
    return sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=_key)
