"""Streamed tables kept by hour: each micro-batch merges its rows into the hours they belong to.

A bucket's average can change as long as rows for it arrive, and files may arrive in any order. So
the rows themselves are kept, by hour of their sample time, and every table made of them (buckets,
anomalies) is replaced for the hours that a batch touches. Whatever the order and size of the
batches, the tables then equal those of a single batch over all rows. A batch that is tried again
replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.families import SYSTEM, Family
from gaugeworks.session import path_exists
from gaugeworks.streaming.buckets import field_rows, on_time

HOUR_MS = 3_600_000
ROW_SCHEMA = "doc_id long, metric string, host string, field string, value double, ts timestamp"


def _write_hours(df: DataFrame, path: str, *parts: str) -> None:
    (df.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", *parts).parquet(path))


def replace_hours(df: DataFrame, path: str, hours: list[int]) -> None:
    """Replace the given hours of the table at ``path`` by the rows of ``df`` (with ``hour``)."""
    df = df.persist()
    try:
        filled = {r.hour for r in df.select("hour").distinct().collect()}
        _write_hours(df, path)
        empty = df.drop("hour").limit(0)
        for hour in hours:  # those that lost their last row
            if hour not in filled and path_exists(df.sparkSession, f"{path}/hour={hour}"):
                empty.write.mode("overwrite").parquet(f"{path}/hour={hour}")
    finally:
        df.unpersist()


def hourly_writer(out: str, tables: Callable[[DataFrame], dict[str, DataFrame]],
                  families: tuple[Family, ...] = SYSTEM, restrict: bool = False):
    """A foreachBatch function that keeps the stream's rows of ``families`` by hour and renews ``tables``.

    ``tables`` turns all kept rows of the touched hours, each delivered row once, into the output
    tables by name; each must keep the column ``hour``. Rows over ten minutes late are left out.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = field_rows(on_time(batch), families, restrict).select(
            "*", F.floor(F.unix_millis("ts") / HOUR_MS).alias("hour"), F.lit(batch_id).alias("batch")).persist()
        try:
            hours = sorted(r.hour for r in rows.select("hour").distinct().collect())
            if not hours:
                return
            _write_hours(rows, f"{out}/rows", "batch")
        finally:
            rows.unpersist()
        kept = spark.read.schema(f"{ROW_SCHEMA}, hour long, batch long").option("basePath", f"{out}/rows").parquet(
            *[f"{out}/rows/hour={h}" for h in hours]).drop("batch").distinct()
        for name, df in tables(kept).items():
            replace_hours(df, f"{out}/{name}", hours)

    return write


def row_buckets(rows: DataFrame, width_ms: int) -> DataFrame:
    """(host, field, key, avg_value, docs, hour) of kept rows; ``width_ms`` divides an hour."""
    ms = F.unix_millis("ts")
    return rows.groupBy("host", "field", (ms - F.pmod(ms, F.lit(width_ms))).alias("key"), "hour").agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("docs"))
