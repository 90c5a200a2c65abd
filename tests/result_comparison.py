"""Comparing results with plain SQL run in DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

RAW_TABLES = ("claims", "patients", "subscribers", "encounters", "subgroups",
              "diseases", "hospitals", "insurers", "group_subgroups",
              "hospital_bills", "service_contacts", "policy_changes")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(input_dir: str):
    """A DuckDB connection with every raw table of ``input_dir`` as a view."""
    import duckdb
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(input_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(a, b) -> bool:
    key = lambda r: tuple((x is None, repr(x)) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)


def assert_same(spark_df, con, sql, ordered: bool = False):
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql)
    if ordered:
        assert got == want
    else:
        if not same_rows(got, want):
            key = lambda r: tuple((x is None, repr(x)) for x in r)
            extra = sorted(set(got) - set(want), key=key)[:5]
            missing = sorted(set(want) - set(got), key=key)[:5]
            raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                                 f"unexpected {extra}; missing {missing}")
