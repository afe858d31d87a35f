"""Histogram jobs over the raw metric documents.

Each job: pushed-down filter and projection, de-duplication of re-delivered
rows, then one aggregate. The ``*_SQL`` constants state the same results in
plain SQL over the input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.text import term_filter
from gaugeworks.functions.timecols import bucket_key, epoch_ms, local_day, ms_between
from gaugeworks.operators.buckets import histogram, sliding_histogram
from gaugeworks.operators.families import (CLUSTER, DFS, LOAD, MEMORY_FIELDS, SYSTEM, TASK_TYPES,
                                           label_families)
from gaugeworks.operators.reshape import chain_nodes, sort_columns
from gaugeworks.operators.series import chunked_lag, dense_row_ids
from gaugeworks.sources.tables import metric_docs, unique_docs

TEN_MINUTES = 600_000
HOUR = 3_600_000

# Shared pieces of the queries' SQL statements: rows kept once, and the system field name.
DOCS_SQL = "(SELECT DISTINCT * FROM metric_docs)"
SYSTEM_FIELD_SQL = """CASE
  WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN metric
  WHEN collectd_type = 'memory' AND metric = 'value' THEN type_instance
  WHEN collectd_type = 'if_octets' THEN metric || '_x'
  WHEN collectd_type = 'if_packets' THEN metric || '_y' END"""
SYSTEM_FAMILY_SQL = """CASE
  WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN 'load'
  WHEN collectd_type = 'memory' AND metric = 'value' THEN 'memory'
  WHEN collectd_type = 'if_octets' THEN 'interface'
  WHEN collectd_type = 'if_packets' THEN 'packets' END"""


def _system_rows(docs: DataFrame, width_ms: int) -> DataFrame:
    rows = label_families(docs.where(F.col("host").isNotNull()), SYSTEM)
    return unique_docs(rows.select("doc_id", "metric", "host", "family", "field", "value",
                                   bucket_key(epoch_ms("ts"), width_ms).alias("key")))


def metric_histogram(spark: SparkSession, root: str, width_ms: int = TEN_MINUTES) -> DataFrame:
    """System metrics per host, family and field in fixed buckets: average and row count."""
    rows = _system_rows(metric_docs(spark, root), width_ms)
    return (rows.groupBy("host", "family", "field", "key")
            .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("docs")))


METRIC_HISTOGRAM_SQL = f"""
SELECT host, family, field, key, avg(value) AS avg_value, count(*) AS docs FROM (
  SELECT host, {SYSTEM_FAMILY_SQL} AS family, {SYSTEM_FIELD_SQL} AS field, value,
         (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 600000 AS key
  FROM {DOCS_SQL} WHERE host IS NOT NULL) r
WHERE family IS NOT NULL GROUP BY host, family, field, key
"""


def histogram_terms_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Hourly memory averages per host with one column per term and the largest term."""
    docs = metric_docs(spark, root).where(F.col("host").isNotNull()
                                          & (F.col("collectd_type") == "memory"))
    rows = unique_docs(docs.select("doc_id", "metric", "host", "type_instance", "value",
                                   bucket_key(epoch_ms("ts"), HOUR).alias("key")))
    wide = (rows.groupBy("host", "key").pivot("type_instance", list(MEMORY_FIELDS))
            .agg(F.avg("value")))
    top = F.greatest(*[F.col(t) for t in MEMORY_FIELDS])
    name = None
    for t in sorted(MEMORY_FIELDS):
        name = F.when(F.col(t) == top, F.lit(t)) if name is None else name.when(F.col(t) == top,
                                                                                  F.lit(t))
    return wide.select("host", "key", *MEMORY_FIELDS, name.alias("top_term"))


HISTOGRAM_TERMS_PIVOT_SQL = """
WITH r AS (
  SELECT host, type_instance, value, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key
  FROM (SELECT DISTINCT * FROM metric_docs) d
  WHERE host IS NOT NULL AND collectd_type = 'memory'),
p AS (
  SELECT host, key,
    avg(value) FILTER (WHERE type_instance = 'used') AS used,
    avg(value) FILTER (WHERE type_instance = 'free') AS free,
    avg(value) FILTER (WHERE type_instance = 'cached') AS cached,
    avg(value) FILTER (WHERE type_instance = 'buffered') AS buffered
  FROM r GROUP BY host, key)
SELECT host, key, used, free, cached, buffered,
  CASE greatest(used, free, cached, buffered)
    WHEN buffered THEN 'buffered' WHEN cached THEN 'cached'
    WHEN free THEN 'free' WHEN used THEN 'used' END AS top_term
FROM p
"""


def histogram_local_day(spark: SparkSession, root: str, tz: str = "Europe/Helsinki") -> DataFrame:
    """Short-term load per host and calendar day of a time zone."""
    docs = metric_docs(spark, root).where(
        F.col("host").isNotNull() & (F.col("collectd_type") == "load")
        & (F.col("metric") == "shortterm"))
    day, midnight = local_day("ts", tz)
    rows = unique_docs(docs.select("doc_id", "metric", "host", "value", day.alias("day"),
                                   midnight.alias("key")))
    return (rows.groupBy("host", "day", "key")
            .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("rows")))


HISTOGRAM_LOCAL_DAY_SQL = """
SELECT host, strftime(date_trunc('day', timezone('Europe/Helsinki', ts)), '%Y-%m-%d') AS day,
       epoch_ms(timezone('Europe/Helsinki', date_trunc('day', timezone('Europe/Helsinki', ts)))) AS key,
       avg(value) AS avg_value, count(*) AS rows
FROM (SELECT DISTINCT * FROM metric_docs) d
WHERE host IS NOT NULL AND collectd_type = 'load' AND metric = 'shortterm'
GROUP BY ALL
"""


def _task_rows(spark: SparkSession, root: str) -> DataFrame:
    return metric_docs(spark, root).where(
        F.col("host").isNotNull() & F.col("doc_type").isin(*TASK_TYPES)
        & F.col("process_name").isNotNull())


def process_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Distinct task processes per host with their document count and activity span."""
    rows = unique_docs(_task_rows(spark, root).select(
        "doc_id", "metric", "host", "process_name", "doc_type", epoch_ms("ts").alias("key")))
    return rows.groupBy("host", "process_name").agg(
        F.min("doc_type").alias("doc_type"), F.count_distinct("doc_id").alias("docs"),
        F.min("key").alias("first_key"), F.max("key").alias("last_key"))


PROCESS_DISCOVERY_SQL = """
SELECT host, process_name, min(doc_type) AS doc_type, count(DISTINCT doc_id) AS docs,
       min((epoch_us(ts) // 1000)) AS first_key, max((epoch_us(ts) // 1000)) AS last_key
FROM (SELECT DISTINCT * FROM metric_docs) d
WHERE host IS NOT NULL AND doc_type IN ('maptask-metrics', 'reducetask-metrics')
  AND process_name IS NOT NULL
GROUP BY host, process_name
"""


def process_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Task-process JVM metrics per host, process and metric in 10-minute buckets."""
    rows = unique_docs(_task_rows(spark, root).select(
        "doc_id", "metric", "host", "process_name", "value", "ts"))
    return histogram(rows, ["host", "process_name", "metric"], TEN_MINUTES)


PROCESS_HISTOGRAM_SQL = """
SELECT host, process_name, metric, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 600000 AS key,
       avg(value) AS avg_value, count(*) AS docs
FROM (SELECT DISTINCT * FROM metric_docs) d
WHERE host IS NOT NULL AND doc_type IN ('maptask-metrics', 'reducetask-metrics')
  AND process_name IS NOT NULL
GROUP BY ALL
"""


def cross_node_average(spark: SparkSession, root: str) -> DataFrame:
    """Per field and hour: the mean of host averages and the average over all rows.

    The per-host step keeps sum and count, so the row average needs no second
    pass over the raw rows.
    """
    rows = _system_rows(metric_docs(spark, root), HOUR)
    per_host = rows.groupBy("host", "field", "key").agg(
        F.avg("value").alias("host_avg"), F.sum("value").alias("s"), F.count("value").alias("n"))
    return (per_host.groupBy("field", "key")
            .agg(F.count("host_avg").alias("hosts"), F.avg("host_avg").alias("mean_of_hosts"),
                 (F.sum("s") / F.sum("n")).alias("row_avg"))
            .where(F.col("hosts") > 0))


CROSS_NODE_AVERAGE_SQL = f"""
WITH r AS (
  SELECT host, {SYSTEM_FAMILY_SQL} AS family, {SYSTEM_FIELD_SQL} AS field, value,
         (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key
  FROM {DOCS_SQL} d WHERE host IS NOT NULL),
h AS (SELECT field, key, host, avg(value) AS host_avg FROM r WHERE family IS NOT NULL
      GROUP BY field, key, host)
SELECT h.field, h.key, count(host_avg) AS hosts, avg(host_avg) AS mean_of_hosts,
       (SELECT avg(value) FROM r WHERE r.family IS NOT NULL AND r.field IS NOT DISTINCT FROM h.field
          AND r.key = h.key) AS row_avg
FROM h GROUP BY h.field, h.key HAVING count(host_avg) > 0
"""


def family_bundle(spark: SparkSession, root: str, names: tuple[str, ...] = ("dfs", "cluster"),
                  width_ms: int = HOUR) -> DataFrame:
    """Families of a bundle computed in one scan and joined on bucket key (inner).

    One labelled scan feeds one pivot; a key survives when every family has a
    row there. Metric columns come from the registry, sorted by name.
    """
    from gaugeworks.operators.families import bundle
    fams = bundle(list(names))
    rows = label_families(metric_docs(spark, root), fams)
    rows = unique_docs(rows.select("doc_id", "metric", "family", "base", "value",
                                   bucket_key(epoch_ms("ts"), width_ms).alias("key")))
    cells = (rows.groupBy("family", "base", "key").agg(F.avg("value").alias("v"))
             .select("key", "v", F.col("family").alias("pair"), F.col("base").alias("column")))
    columns = sorted({c for f in fams for c in f.columns}, key=lambda s: s.encode())
    return chain_nodes(cells, columns, [f.name for f in fams])


FAMILY_BUNDLE_SQL = """
WITH r AS (
  SELECT CASE WHEN service_metrics = 'FSNamesystem' THEN 'dfs'
              WHEN service_metrics = 'ClusterMetrics' THEN 'cluster' END AS family,
         metric, value, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key
  FROM (SELECT DISTINCT * FROM metric_docs) d),
k AS (SELECT key FROM r WHERE family IS NOT NULL GROUP BY key HAVING count(DISTINCT family) = 2)
SELECT key,
  avg(value) FILTER (WHERE family = 'cluster' AND metric = 'AMLaunchDelayAvgTime') AS AMLaunchDelayAvgTime,
  avg(value) FILTER (WHERE family = 'cluster' AND metric = 'AMRegisterDelayAvgTime') AS AMRegisterDelayAvgTime,
  avg(value) FILTER (WHERE family = 'dfs' AND metric = 'BlocksTotal') AS BlocksTotal,
  avg(value) FILTER (WHERE family = 'dfs' AND metric = 'CapacityUsed') AS CapacityUsed,
  avg(value) FILTER (WHERE family = 'dfs' AND metric = 'FilesTotal') AS FilesTotal,
  avg(value) FILTER (WHERE family = 'dfs' AND metric = 'MissingBlocks') AS MissingBlocks,
  avg(value) FILTER (WHERE family = 'cluster' AND metric = 'NumActiveNMs') AS NumActiveNMs,
  avg(value) FILTER (WHERE family = 'cluster' AND metric = 'NumLostNMs') AS NumLostNMs,
  avg(value) FILTER (WHERE family = 'cluster' AND metric = 'NumUnhealthyNMs') AS NumUnhealthyNMs,
  avg(value) FILTER (WHERE family = 'dfs' AND metric = 'UnderReplicatedBlocks') AS UnderReplicatedBlocks
FROM r WHERE key IN (SELECT key FROM k) GROUP BY key
"""


def _shortterm_rows(spark: SparkSession, root: str) -> DataFrame:
    docs = metric_docs(spark, root).where(
        F.col("host").isNotNull() & (F.col("collectd_type") == "load")
        & (F.col("metric") == "shortterm"))
    return unique_docs(docs.select("doc_id", "metric", "host", "value", "ts"))


def sliding_window_histogram(spark: SparkSession, root: str, length_ms: int = 900_000,
                             slide_ms: int = 120_000) -> DataFrame:
    """Short-term load per host over sliding windows (15 minutes, every 2 minutes)."""
    out = sliding_histogram(_shortterm_rows(spark, root), ["host"], length_ms, slide_ms)
    return out.select("host", "window_start", "window_end", "rows", "avg_value")


SLIDING_WINDOW_HISTOGRAM_SQL = """
WITH r AS (
  SELECT host, value, (epoch_us(ts) // 1000) AS ms FROM (SELECT DISTINCT * FROM metric_docs) d
  WHERE host IS NOT NULL AND collectd_type = 'load' AND metric = 'shortterm'),
w AS (SELECT host, value, ms, unnest(range(ms - ms % 120000 - 7 * 120000, ms - ms % 120000 + 1, 120000)) AS window_start FROM r)
SELECT host, window_start, window_start + 900000 AS window_end, count(*) AS rows, avg(value) AS avg_value
FROM w WHERE ms >= window_start AND ms < window_start + 900000
GROUP BY host, window_start
"""


def first_difference(spark: SparkSession, root: str) -> DataFrame:
    """Change of each load metric from the host's previous sample (by ts, then doc_id)."""
    docs = metric_docs(spark, root).where(F.col("host").isNotNull()
                                          & (F.col("collectd_type") == "load"))
    rows = unique_docs(docs.select("doc_id", "metric", "host", "value",
                                   epoch_ms("ts").alias("key"), "ts"))
    lagged = chunked_lag(rows, ["host", "metric"], ["ts", "doc_id"], "value", "key")
    return lagged.select("doc_id", "metric", "host", "key", "value",
                         (F.col("value") - F.col("prev")).alias("diff"))


FIRST_DIFFERENCE_SQL = """
SELECT doc_id, metric, host, (epoch_us(ts) // 1000) AS key, value,
       value - lag(value) OVER (PARTITION BY host, metric ORDER BY ts, doc_id) AS diff
FROM (SELECT DISTINCT * FROM metric_docs) d
WHERE host IS NOT NULL AND collectd_type = 'load'
"""


def term_predicate_filter(spark: SparkSession, root: str,
                          terms: dict[str, str] | None = None,
                          exclude: dict[str, str] | None = None) -> DataFrame:
    """Rows matching a conjunction of terms (with '*' wildcards) and no exclusion."""
    terms = terms if terms is not None else {"host": "wrk-00-00*", "collectd_type": "load"}
    exclude = exclude if exclude is not None else {"metric": "longterm"}
    docs = metric_docs(spark, root).where(term_filter(terms, exclude))
    return unique_docs(docs.select("doc_id", "metric", "host", epoch_ms("ts").alias("key"),
                                   "value"))


TERM_PREDICATE_FILTER_SQL = """
SELECT DISTINCT doc_id, metric, host, (epoch_us(ts) // 1000) AS key, value FROM metric_docs
WHERE host LIKE 'wrk-00-00%' AND collectd_type = 'load'
  AND NOT coalesce(metric = 'longterm', false)
"""


def relative_range_summary(spark: SparkSession, root: str, as_of_ms: int = 1772560800000,
                           interval_ms: int = 900_000) -> DataFrame:
    """Load metrics per host and metric over the look-back [as_of - interval, as_of]."""
    docs = metric_docs(spark, root).where(
        (F.col("collectd_type") == "load") & F.col("host").isNotNull()
        & ms_between("ts", as_of_ms - interval_ms, as_of_ms))
    rows = unique_docs(docs.select("doc_id", "metric", "host", "value", "ts"))
    return rows.groupBy("host", "metric").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"),
        F.avg("value").alias("avg_value"), F.max("value").alias("max_value"))


RELATIVE_RANGE_SUMMARY_SQL = """
SELECT host, metric, count(*) AS rows, count(value) AS non_null, avg(value) AS avg_value,
       max(value) AS max_value
FROM (SELECT DISTINCT * FROM metric_docs) d
WHERE collectd_type = 'load' AND host IS NOT NULL
  AND (epoch_us(ts) // 1000) BETWEEN 1772560800000 - 900000 AND 1772560800000
GROUP BY host, metric
"""


def suffix_and_sort_columns(spark: SparkSession, root: str, host: str = "wrk-00-000.grid.test",
                            suffix: str = "slave1") -> DataFrame:
    """One host's hourly load metrics as '<metric>_<suffix>' columns, sorted by name."""
    docs = label_families(metric_docs(spark, root).where(F.col("host") == host), [LOAD])
    rows = unique_docs(docs.select("doc_id", "metric", "value",
                                   bucket_key(epoch_ms("ts"), HOUR).alias("key")))
    wide = rows.groupBy("key").pivot("metric", list(LOAD.columns)).agg(F.avg("value"))
    return sort_columns(wide.withColumnsRenamed({m: f"{m}_{suffix}" for m in LOAD.columns}))


SUFFIX_AND_SORT_COLUMNS_SQL = """
SELECT (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key,
  avg(value) FILTER (WHERE metric = 'longterm') AS longterm_slave1,
  avg(value) FILTER (WHERE metric = 'midterm') AS midterm_slave1,
  avg(value) FILTER (WHERE metric = 'shortterm') AS shortterm_slave1
FROM (SELECT DISTINCT * FROM metric_docs) d
WHERE host = 'wrk-00-000.grid.test' AND collectd_type = 'load'
  AND metric IN ('shortterm', 'midterm', 'longterm')
GROUP BY 1
"""


def row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense row ids 1..n over the clean rows in (ts, doc_id, metric) order."""
    rows = unique_docs(metric_docs(spark, root).select("doc_id", "metric", "ts"))
    order = [F.col("ts").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
             F.col("metric").asc_nulls_first()]
    return dense_row_ids(rows, order).select("doc_id", "metric", "row_id")


ROW_IDS_SQL = """
SELECT doc_id, metric, row_number() OVER (ORDER BY ts NULLS FIRST, doc_id NULLS FIRST, metric NULLS FIRST) AS row_id
FROM (SELECT DISTINCT doc_id, metric, ts FROM metric_docs) d
"""
