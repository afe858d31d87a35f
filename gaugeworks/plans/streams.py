"""Streaming jobs and the reports built on the streaming anomaly table.

A job runs its stream over everything the source holds (``availableNow``) and resumes
from its checkpoint on the next run. Output tables are kept by hour and hold each bucket
once, from all rows that arrived for it, in whatever order (``streaming.hours``). A job
returns its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import key_text, utc_day
from gaugeworks.operators.points import crossings
from gaugeworks.sources.sinks import table_dir
from gaugeworks.sources.tables import metric_docs, read_table, unique_docs
from gaugeworks.streaming.buckets import BUCKET_SCHEMA, batch_buckets
from gaugeworks.streaming.hours import hourly_writer, row_buckets
from gaugeworks.streaming.runner import batch_writer, read_output, run_available, stream_table
from gaugeworks.streaming.throttle import stream_throttle
from gaugeworks.operators.alerts import FIRE_SCHEMA
from gaugeworks.operators.families import SYSTEM

POINT_SCHEMA = ("host string, key long, field string, rule_id long, avg double, "
                "threshold double, threshold_type string")
TEN_SECONDS, MINUTE = 10_000, 60_000


def _anomalies(buckets: DataFrame, rules: DataFrame, *also: str) -> DataFrame:
    hits = crossings(buckets, rules, value="avg_value", name="field")
    return hits.select("host", "key", "field", "rule_id", F.col("avg_value").alias("avg"),
                       "threshold", "threshold_type", *also)


def stream_point_detection(spark: SparkSession, root: str, out: str | None = None,
                           checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the documents, average system fields per host in 10-second buckets and
    keep the threshold crossings of each bucket in the stream's anomaly table."""
    out = out or table_dir(spark, "stream_points", root)
    checkpoint = checkpoint or table_dir(spark, "stream_points_checkpoint", root)
    rules = read_table(spark, root, "threshold_rules")

    def tables(rows: DataFrame) -> dict[str, DataFrame]:
        return {"anomalies": _anomalies(row_buckets(rows, TEN_SECONDS), rules, "hour")}

    stream = stream_table(spark, root, "metric_docs", files_per_trigger)
    run_available(stream, checkpoint, hourly_writer(out, tables, restrict=True))
    return read_output(spark, out, "anomalies", POINT_SCHEMA)


def stream_point_detection_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_point_detection(spark, root)


def point_detection_batch(spark: SparkSession, root: str, docs: DataFrame | None = None
                          ) -> DataFrame:
    """Batch twin of the streaming point detection, with late rows."""
    docs = docs if docs is not None else metric_docs(spark, root)
    return _anomalies(batch_buckets(docs, TEN_SECONDS, SYSTEM, True),
                      read_table(spark, root, "threshold_rules"))


def _system_sql(width: int) -> str:
    return f"""
WITH r AS (
  SELECT DISTINCT doc_id, metric, host, value, ts,
    CASE WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN metric
         WHEN collectd_type = 'memory' AND metric = 'value'
              AND type_instance IN ('used', 'free', 'cached', 'buffered') THEN type_instance
         WHEN collectd_type = 'if_octets' AND metric IN ('tx', 'rx') THEN metric || '_x'
         WHEN collectd_type = 'if_packets' AND metric IN ('tx', 'rx') THEN metric || '_y' END AS field
  FROM metric_docs
  WHERE ts IS NOT NULL AND host IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(ts) <= 600000000),
b AS (SELECT host, field, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % {width} AS key,
             avg(value) AS avg_value, count(*) AS docs
      FROM r WHERE field IS NOT NULL GROUP BY host, field, key)"""


STREAM_POINT_DETECTION_JOB_SQL = f"""{_system_sql(10000)}
SELECT b.host, b.key, b.field, t.rule_id, b.avg_value AS avg, t.threshold,
       CASE t.bound WHEN 'gd' THEN 'upper' ELSE 'lower' END AS threshold_type
FROM b JOIN threshold_rules t ON contains(b.field, t.metric)
WHERE t.enabled AND t.threshold IS NOT NULL
  AND ((t.bound = 'gd' AND b.avg_value > t.threshold) OR (t.bound = 'ld' AND b.avg_value < t.threshold))"""


def stream_histogram(spark: SparkSession, root: str, out: str | None = None,
                     checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """One-minute event-time buckets per host and field, kept as a table."""
    out = out or table_dir(spark, "stream_histogram", root)
    checkpoint = checkpoint or table_dir(spark, "stream_histogram_checkpoint", root)
    stream = stream_table(spark, root, "metric_docs", files_per_trigger)
    run_available(stream, checkpoint, hourly_writer(out, lambda rows: {"buckets": row_buckets(rows, MINUTE)}))
    return read_output(spark, out, "buckets", BUCKET_SCHEMA)


STREAM_HISTOGRAM_SQL = """
WITH r AS (
  SELECT DISTINCT doc_id, metric, host, value, ts,
    CASE WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN metric
         WHEN collectd_type = 'memory' AND metric = 'value' THEN type_instance
         WHEN collectd_type = 'if_octets' THEN metric || '_x'
         WHEN collectd_type = 'if_packets' THEN metric || '_y' END AS field
  FROM metric_docs
  WHERE ts IS NOT NULL AND host IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(ts) <= 600000000)
SELECT host, field, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 60000 AS key,
       avg(value) AS avg_value, count(*) AS docs
FROM r WHERE field IS NOT NULL GROUP BY host, field, key"""


def stream_alert_throttle(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Throttle the fire stream with per-rule state; kept fires are appended once."""
    out = out or table_dir(spark, "stream_throttle", root)
    checkpoint = checkpoint or table_dir(spark, "stream_throttle_checkpoint", root)
    stream = stream_throttle(stream_table(spark, root, "watch_fires"))
    run_available(stream, checkpoint, batch_writer(out, lambda b: {"fires": b}))
    return read_output(spark, out, "fires", FIRE_SCHEMA)


def host_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per host and UTC day: rows, mean short-term load, lowest free memory, late rows
    and point anomalies of the streaming detection."""
    docs = metric_docs(spark, root).where(F.col("host").isNotNull())
    rows = unique_docs(docs.select("doc_id", "metric", "host", "ts", "ingest_ts", "value",
                                   "collectd_type", "type_instance"))
    late = (F.unix_micros("ingest_ts") - F.unix_micros("ts")) > F.lit(600_000_000)
    load = (F.col("collectd_type") == "load") & (F.col("metric") == "shortterm")
    free = (F.col("collectd_type") == "memory") & (F.col("type_instance") == "free")
    daily = rows.groupBy("host", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.when(load, F.col("value"))).alias("avg_shortterm"),
        F.min(F.when(free, F.col("value"))).alias("min_free"),
        F.count(F.when(late, 1)).alias("late_rows"))
    anomalies = (stream_point_detection(spark, root)
                 .groupBy("host", key_text("key", "yyyy-MM-dd").alias("day"))
                 .agg(F.count(F.lit(1)).alias("anomalies")))
    return daily.join(anomalies, ["host", "day"], "left").select(
        "host", "day", "rows", "avg_shortterm", "min_free", "late_rows",
        F.coalesce("anomalies", F.lit(0)).cast("bigint").alias("anomalies"))


HOST_DAILY_HEALTH_SQL = f"""
WITH p AS ({STREAM_POINT_DETECTION_JOB_SQL}),
pa AS (SELECT host, strftime(make_timestamp(key * 1000), '%Y-%m-%d') AS day, count(*) AS n FROM p GROUP BY ALL),
d AS (SELECT DISTINCT doc_id, metric, host, ts, ingest_ts, value, collectd_type, type_instance
      FROM metric_docs WHERE host IS NOT NULL),
h AS (SELECT host, strftime(ts, '%Y-%m-%d') AS day, count(*) AS rows,
             avg(value) FILTER (WHERE collectd_type = 'load' AND metric = 'shortterm') AS avg_shortterm,
             min(value) FILTER (WHERE collectd_type = 'memory' AND type_instance = 'free') AS min_free,
             count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 600000000) AS late_rows
      FROM d GROUP BY ALL)
SELECT h.*, CAST(coalesce(pa.n, 0) AS BIGINT) AS anomalies FROM h LEFT JOIN pa USING (host, day)"""


def anomalies_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Streaming point anomalies counted once per distinct role of their host; hosts
    without roles or outside the roster count as 'unassigned'."""
    points = stream_point_detection(spark, root)
    roles = (read_table(spark, root, "node_roster")
             .select("host", F.explode(F.array_distinct("roles")).alias("role")).distinct())
    tagged = points.join(roles, "host", "left").withColumn(
        "role", F.coalesce("role", F.lit("unassigned")))
    return tagged.groupBy("role").agg(
        F.count(F.lit(1)).alias("anomalies"), F.count_distinct("host").alias("hosts"),
        F.count_distinct("field").alias("fields"))


ANOMALIES_BY_ROLE_SQL = f"""
WITH p AS ({STREAM_POINT_DETECTION_JOB_SQL}),
r AS (SELECT DISTINCT host, unnest(roles) AS role FROM node_roster),
t AS (SELECT p.*, coalesce(r.role, 'unassigned') AS role FROM p LEFT JOIN r USING (host))
SELECT role, count(*) AS anomalies, count(DISTINCT host) AS hosts, count(DISTINCT field) AS fields
FROM t GROUP BY role"""

MERGE_KEY = ["host", "key", "field", "rule_id"]


def merge_anomalies(current: DataFrame, newer: DataFrame, run_id: int) -> DataFrame:
    """Merge a newer run by the natural key: matched rows take the newer values and run
    id, new rows are inserted, rows the newer run lacks are kept unchanged."""
    new = newer.select(*MERGE_KEY, F.col("avg").alias("_avg"),
                       F.col("threshold_type").alias("_tt"))
    merged = current.join(new, MERGE_KEY, "full")
    hit = F.col("_avg").isNotNull() | F.col("_tt").isNotNull()
    return merged.select(
        *MERGE_KEY, F.when(hit, F.col("_avg")).otherwise(F.col("avg")).alias("avg"),
        F.when(hit, F.col("_tt")).otherwise(F.col("threshold_type")).alias("threshold_type"),
        F.when(hit, F.lit(run_id)).otherwise(F.col("run_id")).cast("int").alias("run_id"))


def anomaly_upsert(spark: SparkSession, root: str, out: str | None = None,
                   cutoff: str = "2026-03-02 18:00:00") -> DataFrame:
    """Write run 1 (rows that arrived before ``cutoff``) as the anomaly table, then
    merge run 2 (all rows) into it by (host, key, field, rule_id).

    Each version of the table is written to its own folder and the merge reads
    the previous one, so a failed merge never leaves a half-written table.
    """
    out = out or table_dir(spark, "anomaly_upsert", root)
    docs = metric_docs(spark, root)
    cut = F.to_timestamp(F.lit(cutoff))
    run1 = point_detection_batch(spark, root, docs.where(F.col("ingest_ts") < cut))
    v1 = run1.select(*MERGE_KEY, "avg", "threshold_type", F.lit(1).cast("int").alias("run_id"))
    v1.write.mode("overwrite").parquet(f"{out}/v1")
    run2 = point_detection_batch(spark, root, docs)
    merged = merge_anomalies(spark.read.parquet(f"{out}/v1"), run2, 2)
    merged.write.mode("overwrite").parquet(f"{out}/v2")
    return spark.read.parquet(f"{out}/v2")


def _run_sql(cond: str) -> str:
    """Point detection over the rows that meet ``cond``, late ones too."""
    return STREAM_POINT_DETECTION_JOB_SQL.replace(
        "AND epoch_us(ingest_ts) - epoch_us(ts) <= 600000000", f"AND {cond}", 1)


ANOMALY_UPSERT_SQL = f"""
WITH a AS ({_run_sql("ingest_ts < TIMESTAMPTZ '2026-03-02 18:00:00+00'")}),
b AS ({_run_sql("true")})
SELECT coalesce(b.host, a.host) AS host, coalesce(b.key, a.key) AS key, coalesce(b.field, a.field) AS field,
       coalesce(b.rule_id, a.rule_id) AS rule_id, CASE WHEN b.host IS NOT NULL THEN b.avg ELSE a.avg END AS avg,
       CASE WHEN b.host IS NOT NULL THEN b.threshold_type ELSE a.threshold_type END AS threshold_type,
       CAST(CASE WHEN b.host IS NOT NULL THEN 2 ELSE 1 END AS INTEGER) AS run_id
FROM a FULL OUTER JOIN b ON a.host = b.host AND a.key = b.key AND a.field = b.field AND a.rule_id = b.rule_id"""
