"""Table sinks: keyed frames, partitioned tables, quarantine and the anomaly table.

All writes are idempotent: a rerun overwrites what the same run wrote before
(whole table, or only its own partitions), so a retried job never doubles rows.
"""

from __future__ import annotations

import hashlib
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.session import ensure_checkpoint_dir, work_dir


class EmptyFrame(RuntimeError):
    """Raised when a job that must produce rows produced none."""


def table_dir(spark: SparkSession, name: str, scope: str = "") -> str:
    """Folder of a job's output table below the shared folder, one per input scope."""
    tag = hashlib.sha1(scope.encode()).hexdigest()[:10] if scope else "default"
    return work_dir(spark, "tables", f"{name}-{tag}")


def write_keyed(df: DataFrame, path: str, key: str = "key", fail_empty: bool = True) -> DataFrame:
    """Write a frame sorted by ``key`` within files (overwrite) and return the table.

    The frame is checkpointed first, so its plan runs once and an empty frame fails before
    it touches the table that is there.
    """
    ensure_checkpoint_dir(df.sparkSession)
    frame = df.checkpoint()
    if fail_empty and frame.isEmpty():
        raise EmptyFrame(f"the frame for {path} has no rows")
    frame.sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Columns of the anomaly table, whatever kind of run finds them. A run fills those that it has.
ANOMALY_SCHEMA = ("key long, time string, host string, metric string, rule_id long, value double, "
                  "threshold double, threshold_type string, type string, run_ts timestamp")


def read_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """All runs of an anomaly table, with every column."""
    return spark.read.schema(f"{ANOMALY_SCHEMA}, method string, run_id string").parquet(path)


def append_run(df: DataFrame, path: str, method: str, run_id: str,
               run_ts: str | None = None) -> DataFrame:
    """Add a run to the anomaly table, partitioned by (method, run_id), and return it.

    All runs share ANOMALY_SCHEMA: columns that ``df`` lacks are null, others than these are an
    error. The run's own partition is written as a whole, with its schema even if it has no rows:
    the same run twice leaves one copy, an empty rerun clears its earlier rows, and other
    runs stay untouched.
    """
    ts = F.to_timestamp(F.lit(run_ts)) if run_ts else F.current_timestamp()
    columns = [c.split() for c in ANOMALY_SCHEMA.split(", ")]
    unknown = set(df.columns) - {name for name, _ in columns}
    if unknown:
        raise ValueError(f"the anomaly table has no columns {sorted(unknown)}")
    rows = df.withColumn("run_ts", ts)
    rows = rows.select(*[(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                         for name, kind in columns])
    part = f"{path}/method={quote(method, safe='')}/run_id={quote(run_id, safe='')}"
    rows.write.mode("overwrite").parquet(part)
    return df.sparkSession.read.schema(rows.schema).parquet(part).withColumns(
        {"method": F.lit(method), "run_id": F.lit(run_id)})
