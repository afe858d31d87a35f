"""Jobs over the complex-event records of the port-logistics application."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import bucket_key, epoch_ms, ms_between
from gaugeworks.operators.buckets import bucket_spine, gapfilled_histogram
from gaugeworks.operators.prep import label_encode as encode
from gaugeworks.operators.prep import one_hot, one_hot_sparse, value_dictionary
from gaugeworks.sources.sinks import EmptyFrame, table_dir
from gaugeworks.sources.tables import read_table

log = logging.getLogger(__name__)

HOUR = 3_600_000
REQUIRED = ("ts", "ms", "component", "host", "ship", "method")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cep_events")


def histogram_gapfill(spark: SparkSession, root: str, lo: int = 1772388000000,
                      hi: int = 1772560799999) -> DataFrame:
    """Events per hour over [lo, hi] with every hour present; empty hours count 0."""
    rows = events(spark, root).where(ms_between("ts", lo, hi))
    spine = bucket_spine(spark, lo, hi, HOUR)
    aggs = [F.count(F.lit(1)).alias("events"), F.avg("ms").alias("avg_ms"),
            F.max("ms").alias("max_ms")]
    out = gapfilled_histogram(rows, spine, HOUR, lo, aggs, ["events"])
    return out.select("key", F.col("events").cast("bigint"), "avg_ms", "max_ms")


HISTOGRAM_GAPFILL_SQL = """
WITH k AS (SELECT 1772388000000 + i * 3600000 AS key FROM range(48) t(i)),
e AS (SELECT 1772388000000 + ((epoch_us(ts) // 1000 - 1772388000000) // 3600000) * 3600000 AS key, ms
      FROM cep_events WHERE epoch_us(ts) // 1000 BETWEEN 1772388000000 AND 1772560799999)
SELECT k.key, CAST(count(e.key) AS BIGINT) AS events, avg(e.ms) AS avg_ms, max(e.ms) AS max_ms
FROM k LEFT JOIN e ON k.key = e.key GROUP BY k.key"""


def complete_events(df: DataFrame) -> tuple[DataFrame, int, int]:
    """(complete rows with key, kept, skipped): rows lacking a required field are skipped.

    Both counts come from one aggregate pass; the caller decides what an empty
    result means.
    """
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    counts = df.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(ok, 1).otherwise(0)).alias("kept")).first()
    kept = int(counts["kept"] or 0)
    rows = df.where(ok).select("event_id", epoch_ms("ts").alias("key"), "ms", "component",
                               "host", "ship", "method", "ts")
    return rows, kept, int(counts["n"]) - kept


def cep_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete event rows newest first (ts descending, then event_id); the number of
    skipped rows is logged, and a table without one complete row fails the job."""
    rows, kept, skipped = complete_events(events(spark, root))
    log.info("cep extract: %d rows kept, %d skipped for a missing field", kept, skipped)
    if kept == 0:
        raise EmptyFrame("no complete event row")
    return (rows.orderBy(F.col("ts").desc(), F.col("event_id").asc())
            .select("event_id", "key", "ms", "component", "host", "ship", "method"))


CEP_EXTRACT_JOB_SQL = """
SELECT event_id, epoch_us(ts) // 1000 AS key, ms, component, host, ship, method FROM cep_events
WHERE ts IS NOT NULL AND ms IS NOT NULL AND component IS NOT NULL AND host IS NOT NULL
  AND ship IS NOT NULL AND method IS NOT NULL
ORDER BY ts DESC, event_id ASC"""


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Component of each event as a dense index in byte order of the values present."""
    df = events(spark, root).select("event_id", "component")
    return encode(df, "component", "component_index").select(
        "event_id", "component", "component_index")


def one_hot_events(spark: SparkSession, root: str,
                   columns: tuple[str, ...] = ("component", "method")) -> DataFrame:
    """Complex events with their categorical columns one-hot encoded for model input.

    Each string column becomes one 0/1 column per value present, named
    ``<column>=<value>`` and ordered by name; a null value is 0 everywhere. The
    value lists come from one distinct aggregate per column with a checked cap,
    and the encoding itself is a map-only projection.
    """
    df = events(spark, root).select("event_id", "ts", "ms", *columns)
    return one_hot(df, list(columns))


def one_hot_sparse_events(spark: SparkSession, root: str,
                          columns: tuple[str, ...] = ("component", "method", "ship")) -> DataFrame:
    """Complex events with their categorical columns as positions in a dictionary of all values, which
    is kept as the table ``event_values``."""
    df = events(spark, root).select("event_id", "ts", "ms", *columns)
    path = table_dir(spark, "event_values", root)
    value_dictionary(df, list(columns)).write.mode("overwrite").parquet(path)
    return one_hot_sparse(df, list(columns), spark.read.parquet(path))


ONE_HOT_SPARSE_EVENTS_SQL = """
WITH v AS (SELECT DISTINCT unnest(['component', 'method', 'ship']) AS c, unnest([component, method, ship]) AS value FROM cep_events),
d AS (SELECT c, value, row_number() OVER (ORDER BY c, value) - 1 AS position FROM v WHERE value IS NOT NULL)
SELECT e.event_id, e.ts, e.ms, list_sort(list_filter([a.position, b.position, s.position], lambda x: x IS NOT NULL)) AS ones
FROM cep_events e LEFT JOIN d a ON a.c = 'component' AND a.value = e.component
LEFT JOIN d b ON b.c = 'method' AND b.value = e.method LEFT JOIN d s ON s.c = 'ship' AND s.value = e.ship"""


LABEL_ENCODE_SQL = """
WITH d AS (SELECT component, CAST(row_number() OVER (ORDER BY component) - 1 AS INTEGER) AS component_index
           FROM (SELECT DISTINCT component FROM cep_events WHERE component IS NOT NULL))
SELECT e.event_id, e.component, d.component_index FROM cep_events e LEFT JOIN d USING (component)"""


def cep_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Hourly p50 and p95 of event durations per component and method.

    Quantiles are approximate (relative rank error 1 / accuracy) so a group of
    any size is summarised in bounded memory, with a map-side partial sketch.
    """
    rows = events(spark, root).where(F.col("component").isNotNull() & F.col("method").isNotNull()
                                     & F.col("ms").isNotNull())
    keyed = rows.withColumn("key", bucket_key(epoch_ms("ts"), HOUR))
    q = F.percentile_approx("ms", [0.5, 0.95], accuracy)
    out = keyed.groupBy("component", "method", "key").agg(
        F.count(F.lit(1)).alias("events"), q.alias("q"))
    return out.select("component", "method", "key", "events", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"))


def ship_activity_top(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` ships with most events (ties by name), with methods, span and mean duration.

    The per-ship aggregate has a map-side step, so a dominant ship costs one
    partial row per task; the top ``n`` is a take-ordered (a bounded heap per
    task) and the rank is numbered over those ``n`` rows only.
    """
    rows = events(spark, root).where(F.col("ship").isNotNull())
    per_ship = rows.groupBy("ship").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("method").alias("methods"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.avg("ms").alias("avg_ms"))
    order = [F.col("events").desc(), F.col("ship").asc()]
    top = per_ship.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ship", "events", F.col("methods").cast("bigint"), "first_ts",
                         "last_ts", "avg_ms")


SHIP_ACTIVITY_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, ship) AS INTEGER) AS rank, * FROM (
  SELECT ship, count(*) AS events, count(DISTINCT method) AS methods, min(ts) AS first_ts,
         max(ts) AS last_ts, avg(ms) AS avg_ms
  FROM cep_events WHERE ship IS NOT NULL GROUP BY ship) s
ORDER BY events DESC, ship LIMIT 20"""
