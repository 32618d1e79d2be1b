"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder that holds the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from countypulse.session import build_session, ensure_checkpoint_dir

TABLES = (
    "activity", "residents", "links", "community", "county", "place_directory",
    "geo_hits", "geo_places", "timelines", "case_reports", "mobility", "adjacency", "directory_pages",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        "countypulse-tests",
        spark__sql__shuffle__partitions="8",
        spark__default__parallelism="4",
    )
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="countypulse-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="countypulse-test-")


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` registered as a view."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(data_dir(folder), f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None) if len(pdf) else pdf
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(df.toPandas())


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = duck(folder).execute(sql).fetchdf()
    return list(pdf.columns), rows_of(pdf)


def assert_same(df, folder: str, sql: str):
    """Assert that a Spark result equals the rows of reference SQL, ignoring order."""
    cols, got = spark_rows(df)
    exp_cols, exp = sql_rows(folder, sql)
    assert cols == exp_cols
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
