"""Alert jobs: watcher throttling, per-rule history and the top-host load watcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import bucket_key, epoch_ms
from gaugeworks.operators.alerts import throttle, top_hosts
from gaugeworks.sources.sinks import table_dir
from gaugeworks.sources.tables import metric_docs, read_table, unique_docs

THROTTLE_S = 1800
MINUTE = 60_000


def alert_throttle(spark: SparkSession, root: str) -> DataFrame:
    """Watcher fires kept after throttling each rule to one fire per 30 minutes."""
    return throttle(read_table(spark, root, "watch_fires"), THROTTLE_S)


ALERT_THROTTLE_SQL = """
WITH RECURSIVE f AS (
  SELECT fire_id, rule, host, ts, value,
         row_number() OVER (PARTITION BY rule ORDER BY ts, fire_id) AS rn
  FROM watch_fires WHERE rule IS NOT NULL AND ts IS NOT NULL),
k AS (
  SELECT rule, rn, ts AS last, true AS kept FROM f WHERE rn = 1
  UNION ALL
  SELECT f.rule, f.rn,
         CASE WHEN epoch_us(f.ts) - epoch_us(k.last) >= 1800000000 THEN f.ts ELSE k.last END,
         epoch_us(f.ts) - epoch_us(k.last) >= 1800000000
  FROM k JOIN f ON f.rule = k.rule AND f.rn = k.rn + 1)
SELECT f.fire_id, f.rule, f.host, f.ts, f.value FROM f JOIN k USING (rule, rn) WHERE k.kept"""


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: fires, fires kept by the throttle, first and last time, largest value
    and distinct hosts."""
    fires = read_table(spark, root, "watch_fires").where(
        F.col("rule").isNotNull() & F.col("ts").isNotNull())
    hist = fires.groupBy("rule").agg(
        F.count(F.lit(1)).alias("fires"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.max("value").alias("max_value"),
        F.count_distinct("host").alias("hosts"))
    kept = throttle(fires, THROTTLE_S).groupBy("rule").agg(F.count(F.lit(1)).alias("kept"))
    return hist.join(kept, "rule", "left").select(
        "rule", "fires", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"), "first_ts",
        "last_ts", "max_value", F.col("hosts").cast("bigint"))


ALERT_HISTORY_SQL = f"""
WITH t AS ({ALERT_THROTTLE_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1)}),
kc AS (SELECT rule, count(*) AS kept FROM t GROUP BY rule)
SELECT w.rule, count(*) AS fires, CAST(coalesce(any_value(kc.kept), 0) AS BIGINT) AS kept,
       min(ts) AS first_ts, max(ts) AS last_ts, max(value) AS max_value,
       count(DISTINCT host) AS hosts
FROM watch_fires w LEFT JOIN kc USING (rule)
WHERE w.rule IS NOT NULL AND w.ts IS NOT NULL GROUP BY w.rule"""


def alert_watch(docs: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Minutes whose highest per-host short-term load average reaches ``threshold``."""
    rows = docs.where((F.col("collectd_type") == "load") & (F.col("metric") == "shortterm")
                      & F.col("value").isNotNull() & F.col("host").isNotNull())
    rows = unique_docs(rows.select("doc_id", "metric", "host", "value",
                                   bucket_key(epoch_ms("ts"), MINUTE).alias("minute")))
    per_host = rows.groupBy("minute", "host").agg(F.avg("value").alias("avg"))
    ranked = top_hosts(per_host, "minute", "avg", 10)
    return ranked.where(F.col("top_value") >= threshold).select(
        "minute", "top_host", F.col("top_value").alias("top_avg"),
        F.col("hosts").cast("bigint"), "top10")


def alert_watch_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raise the top-host load alert per minute and write the firing minutes to the
    alert table (overwritten per run, so a rerun never doubles alerts)."""
    path = out or table_dir(spark, "load_alerts", root)
    alert_watch(metric_docs(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ALERT_WATCH_JOB_SQL = """
WITH r AS (SELECT DISTINCT doc_id, metric, host, value,
                  (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 60000 AS minute
           FROM metric_docs WHERE collectd_type = 'load' AND metric = 'shortterm'
             AND value IS NOT NULL AND host IS NOT NULL),
h AS (SELECT minute, host, avg(value) AS a FROM r GROUP BY minute, host),
k AS (SELECT *, row_number() OVER (PARTITION BY minute ORDER BY a DESC, host) AS rk FROM h)
SELECT minute, max(host) FILTER (WHERE rk = 1) AS top_host, max(a) AS top_avg,
       count(*) AS hosts, list(host ORDER BY rk) FILTER (WHERE rk <= 10) AS top10
FROM k GROUP BY minute HAVING max(a) >= 0.1"""
