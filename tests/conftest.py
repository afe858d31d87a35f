"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = ("metric_docs", "node_roster", "cep_events", "bucket_responses", "watch_fires",
                "threshold_rules", "rule_specs", "query_specs")


def data_dir(name: str) -> str:
    """A folder of input tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="gaugeworks-test-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(
            __import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> int:
    """The Spark result equals the SQL result (as a multiset of rows, floats to 1e-6)."""
    cols, got = rows_of(df)
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert names == cols, f"columns differ: {cols} vs {names}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    key = lambda r: tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x))
                          for x in r)
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
