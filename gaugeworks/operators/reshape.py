"""Reshaping: node chains by pivot, suffixes, column order, unpivot and upsampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PIVOT_COLUMNS = 10_000


def node_column(base: str, suffix: str, tag: str = "") -> str:
    """Wide column name of a field on a node: 'tx' on 'slave1' with tag '_x' -> 'tx_slave1_x'."""
    return f"{base}_{suffix}{tag}"


def chain_nodes(cells: DataFrame, columns: list[str], pairs: list[str] | None = None,
                how: str = "inner") -> DataFrame:
    """Join per-node frames on ``key`` without an N-way join: one pivot.

    ``cells`` holds one row per (key, pair, column) with the bucket average ``v``,
    where ``pair`` names the (node, family) frame the cell comes from. With
    ``how='inner'`` a key is kept only when every name in ``pairs`` has a cell
    there, which is what a chain of inner joins of per-node frames keeps. Each
    cell also emits a presence marker, so the values and the presence test come
    out of the same pivot over one scan; pivot values are listed, so no extra job
    runs to find them.
    """
    if len(columns) > MAX_PIVOT_COLUMNS:
        raise ValueError(f"{len(columns)} pivot columns exceed the limit of {MAX_PIVOT_COLUMNS}")
    if how == "inner":
        marks = [f"\u0001{p}" for p in pairs or []]
        entry = F.explode(F.array(
            F.struct(F.col("column").alias("c"), F.col("v").cast("double").alias("x")),
            F.struct(F.concat(F.lit("\u0001"), F.col("pair")).alias("c"), F.lit(1.0).alias("x"))))
        tall = cells.select("key", entry.alias("e")).select("key", "e.c", "e.x")
        wide = tall.groupBy("key").pivot("c", columns + marks).agg(F.first("x", ignorenulls=True))
        complete = F.lit(True)
        for m in marks:
            complete = complete & F.col(f"`{m}`").isNotNull()
        return wide.where(complete).select("key", *columns)
    return (cells.groupBy("key").pivot("column", columns).agg(F.first("v", ignorenulls=True))
            .select("key", *columns))


def sort_columns(df: DataFrame, first: str = "key") -> DataFrame:
    """``first`` then the other columns sorted by name (byte order)."""
    rest = sorted((c for c in df.columns if c != first), key=lambda s: s.encode())
    return df.select(first, *rest)


def unpivot_frame(df: DataFrame, ids: tuple[str, ...] = ("key",), name: str = "metric",
                  value: str = "value") -> DataFrame:
    """Wide frame -> tall (ids, metric column name, value) rows; a narrow, map-only step."""
    cols = [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), cols, name, value)


def upsample(df: DataFrame, factor: int, step_ms: int, key: str = "key") -> DataFrame:
    """Repeat each row ``factor`` times at sub-keys key + sub * step (map-only explode)."""
    return (df.withColumn("source_key", F.col(key))
            .withColumn("sub", F.explode(F.sequence(F.lit(0), F.lit(factor - 1))))
            .withColumn(key, F.col("source_key") + F.col("sub").cast("bigint") * F.lit(step_ms)))
