"""Expected results from DuckDB, and comparing them with Spark's."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal
from pathlib import Path


def duck(sf_dir: str, sql: str):
    """Run a DuckDB statement over the raw tables of ``sf_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(Path(sf_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_bag(spark_df, expected_pdf, columns=None):
    """The two results hold the same rows, order aside; doubles to 1e-6."""
    import pandas as pd

    columns = columns or spark_df.columns
    got = spark_df.select(*columns).toPandas()
    exp = expected_pdf[columns]
    got_rows = sorted(rows_of(got.astype(object).where(pd.notna(got), None), columns), key=_key)
    exp_rows = sorted(rows_of(exp.astype(object).where(pd.notna(exp), None), columns), key=_key)
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows, expected {len(exp_rows)}"
    for g, e in zip(got_rows, exp_rows):
        assert g == e, f"row differs:\n got {g}\n exp {e}"
