"""Date histograms: fixed, sliding, zone-aware and gap-filled buckets.

All are hash aggregates with a map-side partial step, so a bucket with few keys
(three-hour buckets, one host holding a third of the rows) still shuffles only
one partial row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import bucket_key, epoch_ms


def histogram(df: DataFrame, by: list[str], width_ms: int, value: str = "value",
              ts: str = "ts", extra: list[Column] | None = None) -> DataFrame:
    """Average ``value`` per group and fixed bucket; empty buckets are absent.

    ``avg`` skips nulls and is null when every value is null; ``docs`` counts rows.
    """
    keyed = df.withColumn("key", bucket_key(epoch_ms(ts), width_ms))
    aggs = [F.avg(value).alias("avg_value"), F.count(F.lit(1)).alias("docs")]
    return keyed.groupBy(*by, "key").agg(*aggs, *(extra or []))


def sliding_histogram(df: DataFrame, by: list[str], length_ms: int, slide_ms: int,
                      value: str = "value", ts: str = "ts") -> DataFrame:
    """Average per group over windows [start, start + length) starting every ``slide``.

    Each row is expanded to the ceil(length / slide) window starts that can hold
    it (bounded fan-out), then aggregated like a fixed histogram.
    """
    n = -(-length_ms // slide_ms)
    ms = epoch_ms(ts)
    last = bucket_key(ms, slide_ms)
    starts = F.sequence(last - F.lit((n - 1) * slide_ms), last, F.lit(slide_ms))
    exploded = (df.withColumn("_ms", ms)
                .withColumn("window_start", F.explode(starts))
                .where((F.col("_ms") >= F.col("window_start"))
                       & (F.col("_ms") < F.col("window_start") + F.lit(length_ms))))
    return (exploded.groupBy(*by, "window_start")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias("avg_value"))
            .withColumn("window_end", F.col("window_start") + F.lit(length_ms)))


def bucket_spine(spark, lo: int, hi: int, width_ms: int) -> DataFrame:
    """One row per bucket start lo, lo + w, ... <= hi (bounded by the range, not the data)."""
    n = (hi - lo) // width_ms + 1
    return spark.range(n).select((F.lit(lo) + F.col("id") * F.lit(width_ms)).alias("key"))


def gapfilled_histogram(df: DataFrame, spine: DataFrame, width_ms: int, lo: int,
                        aggs: list[Column], zero_cols: list[str], ts: str = "ts") -> DataFrame:
    """Histogram over a bucket spine: every spine bucket present, empty ones zero-counted.

    Buckets are aligned to ``lo``. The aggregate is tiny (one row per bucket), so
    the spine join is a broadcast of the aggregate side chosen by AQE.
    """
    ms = epoch_ms(ts)
    keyed = df.withColumn("key", F.lit(lo) + F.floor((ms - F.lit(lo)) / F.lit(width_ms))
                          .cast("bigint") * F.lit(width_ms))
    agg = keyed.groupBy("key").agg(*aggs)
    out = spine.join(agg, "key", "left")
    return out.fillna(0, subset=zero_cols)
