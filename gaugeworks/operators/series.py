"""Ordered per-series operators that stay parallel when one series is huge.

A plain ``lag() over (partition by series order by ts)`` sends a whole series to
one task. Here the series is cut into time chunks: the window runs per
(series, chunk) and the first row of each chunk takes the last value of the
previous non-empty chunk from a small per-chunk summary. The result is exactly
the unchunked lag.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_TASK = 500_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, and about ``ROWS_PER_TASK`` of its ``rows`` at most in each.

    Aggregates and windows by these keys and more then run without another shuffle, and what a
    task holds in memory doesn't grow with the table.
    """
    needed = math.ceil(rows / ROWS_PER_TASK)
    if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(needed, *keys)
    return df.repartition(*keys)


def chunked_lag(df: DataFrame, by: list[str], order: list[str], value: str, ms: str,
                chunk_ms: int = 3_600_000, out: str = "prev") -> DataFrame:
    """Add ``out`` = the previous row's ``value`` within each series, in ``order``.

    ``ms`` is an epoch-ms column that ``order`` sorts first, so chunks of it are
    contiguous runs of the order.
    """
    chunk = F.floor(F.col(ms) / F.lit(chunk_ms)).cast("bigint")
    df = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*by, "_chunk").orderBy(*order)
    df = (df.withColumn("_prev", F.lag(value).over(w))
          .withColumn("_pos", F.row_number().over(w)))
    last = df.groupBy(*by, "_chunk").agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_last"))
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*by).orderBy("_chunk"))).drop("_last")
    # Series columns may be null (null is a value of its own), so the join is null-safe.
    carry = carry.select(*[F.col(c).alias(f"_k_{c}") for c in by], "_chunk", "_carry")
    cond = [df["_chunk"] == carry["_chunk"]] + [df[c].eqNullSafe(carry[f"_k_{c}"]) for c in by]
    joined = df.join(carry, cond, "left").drop(carry["_chunk"]).drop(*[f"_k_{c}" for c in by])
    prev: Column = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out, prev).drop("_chunk", "_prev", "_pos", "_carry")


def dense_row_ids(df: DataFrame, order: list[Column], name: str = "row_id") -> DataFrame:
    """Number rows 1..n in a total ``order`` without a single-partition window.

    Rows are range-partitioned and sorted, checkpointed once (so the sampled
    partition bounds cannot change between the count and the numbering), then
    each row gets its partition's offset (a running sum over the small table of
    partition counts, broadcast) plus its position inside the partition.
    """
    from gaugeworks.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    local = (ranged.withColumn("_part", F.spark_partition_id())
             .withColumn("_mono", F.monotonically_increasing_id()))
    local = local.withColumn(
        "_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return (out.withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
            .drop("_part", "_mono", "_pos", "_offset"))


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], null_safe: list[str],
               how: str = "left") -> DataFrame:
    """Join on ``keys``; the ``null_safe`` ones treat null as a value of its own."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) if c in null_safe else left[c] == r[f"_r_{c}"]
            for c in keys]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in keys])


def chunked_prefix_max(df: DataFrame, by: list[str], order: str, value: str, out: str,
                       chunk_us: int = 6 * 3_600_000_000) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same series whose ``order``
    (a timestamp) is strictly smaller; null for the earliest rows.

    Rows are first reduced to one per distinct order value; the running maximum
    runs per (series, time chunk) and each chunk adds the maximum of all earlier
    chunks, from a small per-chunk summary. The series never lands in one task.
    """
    g = df.groupBy(*by, order).agg(F.max(value).alias("_m"))
    g = g.withColumn("_chunk", F.floor(F.unix_micros(order) / F.lit(chunk_us)).cast("bigint"))
    inner = Window.partitionBy(*by, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    g = g.withColumn("_in", F.max("_m").over(inner))
    chunks = g.groupBy(*by, "_chunk").agg(F.max("_m").alias("_cm"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.withColumn("_carry", F.max("_cm").over(before)).drop("_cm")
    g = _join_keys(g, carry, [*by, "_chunk"], by)
    g = g.select(*by, order, F.greatest("_in", "_carry").alias(out))
    return _join_keys(df, g, [*by, order], by)


def gap_counts(times: DataFrame, rows: int, by: list[str], at: str, chunk: str) -> DataFrame:
    """(by..., gap, times): how often each gap lies between consecutive distinct ``at`` of a series.

    ``chunk`` grows with ``at``, and ``rows`` is the number of times. Gaps are taken and counted within
    each chunk of a series; only these counts, with the chunk's first and last time, meet by series
    for the gaps between chunks.
    """
    before = F.lag(at).over(Window.partitionBy(*by, chunk).orderBy(at))
    counts = spread(times, rows, *by, chunk).select(*by, at, chunk).distinct().withColumn("gap", F.col(at) - before).groupBy(
        *by, chunk, "gap").agg(F.count(F.lit(1)).alias("times"), F.min(at).alias("_first"), F.max(at).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy(chunk).rangeBetween(Window.unboundedPreceding, -1)
    # The first time of a chunk is the one row without a gap.
    gap = F.coalesce("gap", F.col("_first") - F.max("_last").over(earlier))
    return spread(counts, rows, *by).select(*by, gap.alias("gap"), "times").where(F.col("gap").isNotNull()).groupBy(*by, "gap").agg(
        F.sum("times").alias("times"))


def counted_median(counts: DataFrame, by: list[str], value: str, count: str, out: str = "median") -> DataFrame:
    """(by..., count, out): of rows that stand for ``count`` equal values each, the number of non-null
    values and their exact median (mean of the two middle values for an even count)."""
    known = F.when(F.col(value).isNotNull(), F.col(count))
    run = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_cum", F.sum(known).over(run)).withColumn(
        "_n", F.sum(known).over(Window.partitionBy(*by)))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.ceil((F.col("_n") + 1) / 2)
    lo = F.min(F.when(F.col("_cum") >= lo_rank, F.col(value)))
    hi = F.min(F.when(F.col("_cum") >= hi_rank, F.col(value)))
    return ranked.groupBy(*by).agg(F.coalesce(F.max("_n"), F.lit(0)).alias(count), ((lo + hi) / 2.0).alias(out))


def exact_median(df: DataFrame, by: list[str], value: str, out: str = "median") -> DataFrame:
    """(by..., out): the exact median of non-null ``value`` per group (mean of the two
    middle values for an even count), null for a group without values.

    An exact median aggregate buffers every value of a group in one task. Here
    the values are first counted per (group, value), with a map-side combine,
    and the middle ranks are found from running counts over that histogram. The
    histogram has one row per distinct value, and the ranking window spills to
    disk, so a group with many repeated values (a regular series) stays small.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_count"))
    return counted_median(counts, by, value, "_count", out).drop("_count")


def running_sums(df: DataFrame, by: list[str], order: Column, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` summed up to its row, per ``by`` in ``order``.

    Rows are sorted over all partitions. A series then costs a task only the rows of it that one
    partition holds, and each partition starts from the sums of those before it.
    """
    from gaugeworks.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in by]
    ranged = df.repartitionByRange(*keys, order).checkpoint().withColumn("_part", F.spark_partition_id())
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*by, "_part").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        *by, "_part", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    upto = Window.partitionBy(*by, "_part").orderBy(order)
    summed = ranged.withColumns({c: F.sum(c).over(upto) for c in columns})
    return _join_keys(summed, carried, [*by, "_part"], by).select(
        *[(F.col(c) + F.col(f"_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])
