"""Row and column filters of the prepare step, each a checked DataFrame transform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnknownColumns(ValueError):
    """Raised when a column list names columns the frame does not have."""


def _check(df: DataFrame, names: list[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise UnknownColumns(f"unknown columns: {missing}")


def keep_columns(df: DataFrame, names: list[str], key: str = "key") -> DataFrame:
    """Keep ``key`` and the named columns; an unknown name fails the job, naming it."""
    _check(df, names)
    return df.select(key, *[n for n in names if n != key])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns; an unknown name fails the job, naming it."""
    _check(df, names)
    return df.drop(*names)


def numeric_only(df: DataFrame, key: str = "key") -> DataFrame:
    """Keep ``key`` and the numeric columns (what a model can take)."""
    keep = [f.name for f in df.schema.fields
            if f.name == key or isinstance(f.dataType, T.NumericType)]
    return df.select(*keep)


def key_range(df: DataFrame, gd: int | None = None, ld: int | None = None,
              key: str = "key") -> DataFrame:
    """Rows with gd < key < ld, both bounds exclusive and optional."""
    pred = F.lit(True)
    if gd is not None:
        pred = pred & (F.col(key) > F.lit(gd))
    if ld is not None:
        pred = pred & (F.col(key) < F.lit(ld))
    return df.where(pred)


def prepare_filter(df: DataFrame, include: list[str] | None = None,
                   include_prefixes: list[str] | None = None, gd: int | None = None,
                   ld: int | None = None, drop: list[str] | None = None,
                   one_hot_cols: list[str] | None = None, key: str = "key") -> DataFrame:
    """The prepare chain: include columns, then key range, then drop, then one-hot.

    Each step is optional; all are narrow transforms, so the chain adds no shuffle
    (the one-hot step alone runs one small distinct-values job).
    """
    if include is not None or include_prefixes is not None:
        names = list(include or [])
        names += [c for c in df.columns if any(c.startswith(p) for p in include_prefixes or [])
                  and c not in names and c != key]
        df = keep_columns(df, names, key)
    df = key_range(df, gd, ld, key)
    if drop:
        df = drop_columns(df, drop)
    if one_hot_cols:
        from gaugeworks.operators.prep import one_hot
        df = one_hot(df, one_hot_cols)
    return df


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, non_null, kept) per column from one aggregate: kept = any non-null value."""
    agg = df.agg(*[F.count(F.col(c)).alias(c) for c in columns])
    tall = agg.unpivot([], columns, "column", "non_null")
    return tall.select("column", F.col("non_null").cast("bigint").alias("non_null"),
                       (F.col("non_null") > 0).alias("kept"))


def drop_empty_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the columns that hold only nulls (the decision reads one aggregate row)."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    return df.drop(*[c for c in columns if counts is None or counts[c] == 0])


def missing_columns(columns: list[str]):
    """Names of the null columns of a row, in the given order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                    lambda x: x.isNotNull())
