"""The rows that event-time buckets of system metrics are made of, and the buckets themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import bucket_key, epoch_ms
from gaugeworks.operators.families import SYSTEM, Family, label_families

LATE_US = 600 * 1_000_000
BUCKET_SCHEMA = "host string, field string, key long, avg_value double, docs long"


def on_time(docs: DataFrame) -> DataFrame:
    """Rows whose arrival is at most 10 minutes after their sample time."""
    return docs.where((F.unix_micros("ingest_ts") - F.unix_micros("ts")) <= F.lit(LATE_US))


def field_rows(docs: DataFrame, families: tuple[Family, ...] = SYSTEM,
               restrict: bool = False) -> DataFrame:
    """Rows of the families' fields that have a sample time and a host."""
    placed = docs.where(F.col("ts").isNotNull() & F.col("host").isNotNull())
    rows = label_families(placed, families, restrict=restrict)
    return rows.where(F.col("field").isNotNull()).select(
        "doc_id", "metric", "host", "field", "value", "ts")


def batch_buckets(docs: DataFrame, width_ms: int, families: tuple[Family, ...] = SYSTEM,
                  restrict: bool = False) -> DataFrame:
    """(host, field, key) averages and row counts. Late rows count too: a caller that wants the
    rows that streams keep passes them through :func:`on_time`."""
    rows = field_rows(docs, families, restrict).dropDuplicates(["doc_id", "metric"])
    return (rows.withColumn("key", bucket_key(epoch_ms("ts"), width_ms))
            .groupBy("host", "field", "key")
            .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("docs")))
