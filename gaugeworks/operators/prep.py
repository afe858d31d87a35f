"""Feature preparation: statistics, scaling, variance selection, encodings and splits.

Statistics are one global aggregate (a partial aggregate per task, one row at
the end) whose values are inlined as literals, so scaling a frame of any length
costs one extra pass and no shuffle of the frame itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_CATEGORIES = 1_000


def column_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, mean, min, max, var_pop, std_pop) per column from one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}\u0001mean"), F.min(c).cast("double").alias(f"{c}\u0001min"),
                 F.max(c).cast("double").alias(f"{c}\u0001max"),
                 F.var_pop(c).alias(f"{c}\u0001var_pop")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"),
                        *[F.col(f"`{c}\u0001{s}`").alias(s) for s in ("mean", "min", "max", "var_pop")])
               for c in columns]
    tall = one.select(F.explode(F.array(*entries)).alias("s")).select("s.*")
    return tall.withColumn("std_pop", F.sqrt("var_pop"))


def _stats_row(df: DataFrame, columns: list[str], kinds: dict[str, callable]) -> DataFrame:
    return df.agg(*[fn(c).alias(f"{c}\u0001{k}") for c in columns for k, fn in kinds.items()])


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the values of a one-row aggregate to every row as typed literals.

    The aggregate is a few numbers per column (bounded model state), so it is
    read once and inlined into the projection: no join, and the scaling
    expressions stay inside whole-stage code generation.
    """
    row = one_row.first()
    values = row.asDict() if row is not None else {c: None for c in one_row.columns}
    return df.select("*", *[F.lit(values[f.name]).cast(f.dataType).alias(f.name)
                            for f in one_row.schema.fields])


_with_stats = with_constants


def mean_normalise(df: DataFrame, columns: list[str]) -> DataFrame:
    """x -> (x - mean) / (max - min) per column; a constant column becomes null."""
    stats = _stats_row(df, columns, {"mean": F.avg, "min": F.min, "max": F.max})
    joined = _with_stats(df, stats)
    out = []
    for c in columns:
        rng = F.col(f"`{c}\u0001max`") - F.col(f"`{c}\u0001min`")
        out.append(F.when(rng != 0, (F.col(c) - F.col(f"`{c}\u0001mean`")) / rng).alias(c))
    return joined.select(*[c for c in df.columns if c not in columns], *out).select(df.columns)


def zscore_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stored scaling statistics: (column, mean, std) with the population deviation."""
    one = _stats_row(df, columns, {"mean": F.avg, "std": F.stddev_pop})
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}\u0001mean`").alias("mean"),
                        F.col(f"`{c}\u0001std`").alias("std")) for c in columns]
    return one.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def _stats_wide(stats: DataFrame, columns: list[str]) -> DataFrame:
    """The tall statistics table turned back into one row (a pivot over len(columns) rows)."""
    return stats.agg(*[
        x for c in columns for x in (
            F.first(F.when(F.col("column") == c, F.col("mean")), ignorenulls=True)
            .alias(f"{c}\u0001mean"),
            F.first(F.when(F.col("column") == c, F.col("std")), ignorenulls=True)
            .alias(f"{c}\u0001std"))])


def zscore_apply(df: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    """x -> (x - mean) / std with stored statistics; std 0 divides by 1."""
    joined = _with_stats(df, _stats_wide(stats, columns))
    out = []
    for c in columns:
        s = F.col(f"`{c}\u0001std`")
        div = F.when(s == 0, F.lit(1.0)).otherwise(s)
        out.append(((F.col(c) - F.col(f"`{c}\u0001mean`")) / div).alias(c))
    return joined.select(*[c for c in df.columns if c not in columns], *out).select(df.columns)


def zscore(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Standardise columns to mean 0 and population deviation 1; returns (frame, stats)."""
    stats = zscore_stats(df, columns)
    return zscore_apply(df, stats, columns), stats


def denormalise(df: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    """Inverse of :func:`zscore_apply`: z -> z * std + mean (z + mean when std is 0)."""
    joined = _with_stats(df, _stats_wide(stats, columns))
    out = []
    for c in columns:
        s = F.col(f"`{c}\u0001std`")
        mul = F.when(s == 0, F.lit(1.0)).otherwise(s)
        out.append((F.col(c) * mul + F.col(f"`{c}\u0001mean`")).alias(c))
    return joined.select(*[c for c in df.columns if c not in columns], *out).select(df.columns)


def min_max_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """x -> (x - min) / (max - min); a constant column becomes 0."""
    stats = _stats_row(df, columns, {"min": F.min, "max": F.max})
    joined = _with_stats(df, stats)
    out = []
    for c in columns:
        lo, hi = F.col(f"`{c}\u0001min`"), F.col(f"`{c}\u0001max`")
        out.append(F.when(hi != lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0)).alias(c))
    return joined.select(*[c for c in df.columns if c not in columns], *out).select(df.columns)


def variance_report(df: DataFrame, columns: list[str], t: float = 0.8) -> DataFrame:
    """(column, variance, kept): population variance of non-null values vs t * (1 - t)."""
    limit = t * (1 - t)
    one = df.agg(*[F.var_pop(c).alias(c) for c in columns])
    tall = one.unpivot([], columns, "column", "variance")
    return tall.withColumn("kept", F.coalesce(F.col("variance") > F.lit(limit), F.lit(False)))


def variance_select(df: DataFrame, columns: list[str], t: float = 0.8,
                    key: str = "key") -> DataFrame:
    """The frame reduced to ``key`` and the columns whose variance passes the limit."""
    kept = [r["column"] for r in variance_report(df, columns, t).where("kept").collect()]
    return df.select(key, *[c for c in columns if c in kept])


def category_values(df: DataFrame, col: str, cap: int = MAX_CATEGORIES) -> list[str]:
    """Sorted distinct non-null values of a categorical column, at most ``cap`` of them.

    A column with more values than the cap is not categorical: the job fails
    rather than silently dropping categories.
    """
    vals = (df.where(F.col(col).isNotNull()).select(col).distinct()
            .limit(cap + 1).collect())
    if len(vals) > cap:
        raise ValueError(f"column {col} has more than {cap} distinct values")
    return sorted((r[0] for r in vals), key=lambda v: str(v).encode())


def one_hot(df: DataFrame, columns: list[str], cap: int = MAX_CATEGORIES) -> DataFrame:
    """String columns -> '<col>=<value>' 0/1 columns, sorted by name; originals dropped.

    Numeric columns in the list pass through unchanged.
    """
    from pyspark.sql import types as T
    kinds = {f.name: f.dataType for f in df.schema.fields}
    new = []
    strings = [c for c in columns if isinstance(kinds[c], T.StringType)]
    for c in strings:
        for v in category_values(df, c, cap):
            new.append((f"{c}={v}", F.when(F.col(c) == F.lit(v), 1).otherwise(0)))
    new.sort(key=lambda x: x[0].encode())
    keep = [c for c in df.columns if c not in strings]
    return df.select(*keep, *[e.alias(n) for n, e in new])


def value_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, position): the distinct non-null values of ``columns``, numbered from 0 by
    column name and value in byte order."""
    from gaugeworks.operators.series import dense_row_ids
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                          for c in columns])).alias("p")).select("p.*").where("value IS NOT NULL")
    numbered = dense_row_ids(pairs.distinct(), [F.col("column"), F.col("value")], "position")
    return numbered.select("column", "value", (F.col("position") - 1).alias("position"))


def one_hot_sparse(df: DataFrame, columns: list[str], dictionary: DataFrame, out: str = "ones") -> DataFrame:
    """``columns`` replaced by ``out``: the sorted positions in ``dictionary`` that are 1, all others being 0.

    Values that the dictionary lacks, and nulls, have no position. There may be any number of
    values: each column is joined with its part of the dictionary.
    """
    for i, c in enumerate(columns):
        part = dictionary.where(F.col("column") == c).select(F.col("value").alias(f"_v{i}"), F.col("position").alias(f"_p{i}"))
        df = df.join(part, F.col(c).cast("string") == F.col(f"_v{i}"), "left").drop(f"_v{i}")
    found = [f"_p{i}" for i in range(len(columns))]
    return df.withColumn(out, F.array_sort(F.array_compact(F.array(*found)))).drop(*columns, *found)


# Largest value dictionary numbered in one task and shipped whole to every task.
MAX_BROADCAST_VALUES = 100_000


def label_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    """Integer index of each non-null value in byte order of the values present.

    The dictionary is built from the distinct values (one aggregate). A small
    one is numbered with a window over its few rows and joined back by
    broadcast; a large one is numbered by range partitions (no single-task
    window) and joined with a shuffle.
    """
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    n = values.count()
    if n <= MAX_BROADCAST_VALUES:
        ordered = values.withColumn(
            out, (F.row_number().over(Window.orderBy(F.col(col).cast("binary"))) - 1).cast("int"))
        return df.join(F.broadcast(ordered), col, "left")
    from gaugeworks.operators.series import dense_row_ids
    ordered = dense_row_ids(values, [F.col(col).cast("binary")], "_rid")
    ordered = ordered.select(col, (F.col("_rid") - 1).cast("int").alias(out))
    return df.join(ordered, col, "left")


def holdout_side(key: str, ratio: float, seed: int, buckets: int = 10_000):
    """'valid' for a hashed share ``ratio`` of keys, else 'train'.

    The side depends only on the key and the seed, so it is the same on every run,
    partitioning and data set holding that key.
    """
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return F.when(h < F.lit(int(ratio * buckets)), F.lit("valid")).otherwise(F.lit("train"))


def fold_of(key: str, folds: int, seed: int):
    """Fold number 0..folds-1 from a hash of the key and seed (stable like holdout_side)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds)).cast("int")
