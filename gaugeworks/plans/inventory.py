"""Jobs over responses, the roster and the shape of the metric series.

These answer "what is there": flattened search responses and their gaps, which
hosts are registered and which report, which families went silent, how densely
each series is sampled and how wide the stream topology is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.text import topology_index
from gaugeworks.functions.timecols import ms_between
from gaugeworks.operators.filters import missing_columns, null_counts
from gaugeworks.operators.series import counted_median, gap_counts
from gaugeworks.plans.frames import HOUR
from gaugeworks.sources import responses, roster
from gaugeworks.sources.sinks import table_dir
from gaugeworks.sources.tables import metric_docs, read_table, unique_docs

TERMS = responses.MEMORY_TERMS


def flatten_bucket_responses(spark: SparkSession, root: str) -> DataFrame:
    """Plain-family responses as (response, bucket, field) rows."""
    return responses.flatten_buckets(read_table(spark, root, "bucket_responses"))


FLATTEN_BUCKET_RESPONSES_SQL = """
WITH b AS (
  SELECT response_id, host, family, agg_fields, unnest(buckets) AS b
  FROM bucket_responses WHERE family IN ('load', 'interface', 'packets')),
a AS (SELECT response_id, host, family, agg_fields, b.key AS key, b.doc_count AS doc_count,
             unnest(b.aggs) AS a FROM b)
SELECT response_id, host, family, key, doc_count,
       coalesce(list_filter(agg_fields, lambda f: f.agg_id = a.agg_id)[1].field, a.agg_id) AS field,
       a.value AS value
FROM a
"""


def _terms(spark: SparkSession, root: str) -> DataFrame:
    return responses.flatten_terms(read_table(spark, root, "bucket_responses"))


def flatten_terms_responses(spark: SparkSession, root: str) -> DataFrame:
    """Memory responses as one row per bucket with a column per memory term."""
    return _terms(spark, root).select("response_id", "host", "key", "doc_count", *TERMS)


TERMS_ROWS_SQL = """
WITH b AS (SELECT response_id, host, interval_ms, unnest(buckets) AS b
           FROM bucket_responses WHERE family = 'memory')
SELECT response_id, host, interval_ms, b.key AS key, b.doc_count AS doc_count,
  list_filter(b.terms, lambda t: t.term = 'used')[1].avg AS used,
  list_filter(b.terms, lambda t: t.term = 'free')[1].avg AS free,
  list_filter(b.terms, lambda t: t.term = 'cached')[1].avg AS cached,
  list_filter(b.terms, lambda t: t.term = 'buffered')[1].avg AS buffered
FROM b"""

FLATTEN_TERMS_RESPONSES_SQL = f"""
SELECT response_id, host, key, doc_count, used, free, cached, buffered FROM ({TERMS_ROWS_SQL})"""


def incomplete_bucket_rows(spark: SparkSession, root: str, quarantine: str | None = None
                           ) -> DataFrame:
    """Memory bucket rows missing a term, with the missing names; written to a quarantine
    table (overwritten per run) before the result is returned from it."""
    rows = _terms(spark, root)
    bad = (rows.where(F.exists(F.array(*[F.col(t).isNull() for t in TERMS]), lambda x: x))
           .select("response_id", "key", missing_columns(list(TERMS)).alias("missing")))
    path = quarantine or table_dir(spark, "quarantine_buckets", root)
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INCOMPLETE_BUCKET_ROWS_SQL = f"""
SELECT response_id, key,
  list_filter(['used', 'free', 'cached', 'buffered'],
              lambda n, i: [used IS NULL, free IS NULL, cached IS NULL, buffered IS NULL][i]) AS missing
FROM ({TERMS_ROWS_SQL})
WHERE used IS NULL OR free IS NULL OR cached IS NULL OR buffered IS NULL"""


def fill_missing_zero(spark: SparkSession, root: str) -> DataFrame:
    """Memory bucket rows with every null term value set to 0."""
    return _terms(spark, root).fillna(0.0, subset=list(TERMS)).select("response_id", "key", *TERMS)


FILL_MISSING_ZERO_SQL = f"""
SELECT response_id, key, coalesce(used, 0.0) AS used, coalesce(free, 0.0) AS free,
       coalesce(cached, 0.0) AS cached, coalesce(buffered, 0.0) AS buffered
FROM ({TERMS_ROWS_SQL})"""


def drop_empty_columns(spark: SparkSession, root: str, interval_ms: int = 3_600_000) -> DataFrame:
    """Non-null count per memory term column of the hourly responses; kept if any."""
    rows = _terms(spark, root).where(F.col("interval_ms") == interval_ms)
    return null_counts(rows, list(TERMS))


DROP_EMPTY_COLUMNS_SQL = f"""
WITH r AS (SELECT * FROM ({TERMS_ROWS_SQL}) WHERE interval_ms = 3600000),
c AS (SELECT count(used) AS used, count(free) AS free, count(cached) AS cached,
             count(buffered) AS buffered FROM r)
SELECT "column", CAST(non_null AS BIGINT) AS non_null, non_null > 0 AS kept
FROM c UNPIVOT (non_null FOR "column" IN (used, free, cached, buffered))"""


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Memory bucket rows with no null in any column."""
    return (_terms(spark, root).drop("interval_ms").dropna(how="any")
            .select("response_id", "key", *TERMS))


DROP_NULL_ROWS_SQL = f"""
SELECT response_id, key, used, free, cached, buffered FROM ({TERMS_ROWS_SQL})
WHERE response_id IS NOT NULL AND host IS NOT NULL AND key IS NOT NULL AND doc_count IS NOT NULL
  AND used IS NOT NULL AND free IS NOT NULL AND cached IS NOT NULL AND buffered IS NOT NULL"""


def host_roster_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Every host of the roster or the documents: registered, reporting, row count.

    Rows are counted per host after de-duplication; the count is an aggregate
    with a map-side step keyed by host, then a full outer join with the roster
    (both sides one row per host).
    """
    docs = metric_docs(spark, root).where(F.col("host").isNotNull())
    counts = (unique_docs(docs.select("doc_id", "metric", "host"))
              .groupBy("host").agg(F.count(F.lit(1)).alias("rows")))
    reg = (read_table(spark, root, "node_roster").where(F.col("host").isNotNull())
           .select("host", F.lit(True).alias("registered")))
    out = reg.join(counts, "host", "full")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select("host", F.coalesce("registered", F.lit(False)).alias("registered"),
                      (rows > 0).alias("reporting"), rows.alias("rows"))


HOST_ROSTER_RECONCILE_SQL = """
WITH c AS (SELECT host, count(*) AS rows FROM (SELECT DISTINCT * FROM metric_docs)
           WHERE host IS NOT NULL GROUP BY host),
r AS (SELECT DISTINCT host FROM node_roster WHERE host IS NOT NULL)
SELECT coalesce(r.host, c.host) AS host, r.host IS NOT NULL AS registered,
       coalesce(c.rows, 0) > 0 AS reporting, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM r FULL OUTER JOIN c ON r.host = c.host"""


def role_hosts(spark: SparkSession, root: str,
               roles: tuple[str, ...] = ("DataNode", "Cassandra", "NameNode")) -> DataFrame:
    """Hosts carrying each of the given roles."""
    return roster.role_hosts(read_table(spark, root, "node_roster"), list(roles))


ROLE_HOSTS_SQL = """
SELECT DISTINCT role, host FROM (SELECT host, unnest(roles) AS role FROM node_roster)
WHERE role IN ('DataNode', 'Cassandra', 'NameNode')"""


def desired_nodes_check(spark: SparkSession, root: str,
                        requested: tuple[str, ...] = ("ctl-master-00.grid.test",
                                                      "wrk-00-000.grid.test",
                                                      "wrk-00-002.grid.test")) -> DataFrame:
    """The requested nodes resolved against the roster (fails on unknown hosts)."""
    return roster.resolve_nodes(read_table(spark, root, "node_roster"), list(requested))


DESIRED_NODES_CHECK_SQL = """
SELECT host, rack, cluster FROM node_roster
WHERE host IN ('ctl-master-00.grid.test', 'wrk-00-000.grid.test', 'wrk-00-002.grid.test')"""

SYSTEM_TYPES = {"load": "load", "memory": "memory", "interface": "if_octets",
                "packets": "if_packets"}


def silent_hosts(spark: SparkSession, root: str, lo_ms: int = 1772409600000,
                 hi_ms: int = 1772431200000) -> DataFrame:
    """(roster host, family) pairs with no document in the window [lo, hi].

    The roster is expanded by the four system families (a fixed fan-out of 4),
    then anti-joined with the (host, family) pairs seen in the window.
    """
    fam = F.create_map(*[x for f, t in SYSTEM_TYPES.items() for x in (F.lit(t), F.lit(f))])
    seen = (metric_docs(spark, root)
            .where(ms_between("ts", lo_ms, hi_ms)
                   & F.col("collectd_type").isin(*SYSTEM_TYPES.values())
                   & F.col("host").isNotNull())
            .select("host", fam[F.col("collectd_type")].alias("family")).distinct())
    hosts = read_table(spark, root, "node_roster").where(F.col("host").isNotNull())
    expected = hosts.select("host", F.explode(F.array(*[F.lit(f) for f in SYSTEM_TYPES]))
                            .alias("family"))
    return expected.join(seen, ["host", "family"], "left_anti")


SILENT_HOSTS_SQL = """
WITH f(family, ct) AS (VALUES ('load', 'load'), ('memory', 'memory'),
                              ('interface', 'if_octets'), ('packets', 'if_packets')),
s AS (SELECT DISTINCT host, collectd_type FROM metric_docs
      WHERE epoch_us(ts) // 1000 BETWEEN 1772409600000 AND 1772431200000)
SELECT r.host, f.family FROM node_roster r, f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.host = r.host AND s.collectd_type = f.ct)"""

SERIES = ["host", "doc_type", "type_instance", "process_name", "metric"]


def sampling_gap_check(spark: SparkSession, root: str, bucket_ms: int = 10_000) -> DataFrame:
    """Median gap between distinct sample times per series; too coarse when above
    the bucket width.

    Gaps are counted within six hours of a series at a time, so a long series is spread over
    many tasks; the exact median comes from these counts.
    """
    docs = metric_docs(spark, root).where(F.col("host").isNotNull())
    us = F.unix_micros("ts")
    times = docs.select(*SERIES, us.alias("us"), F.floor(us / (6 * HOUR * 1000)).alias("chunk"))
    counts = gap_counts(times, docs.count(), SERIES, "us", "chunk")
    gaps = counted_median(counts.withColumn("gap", F.col("gap") / 1000.0), SERIES, "gap", "times", "median_gap_ms")
    return gaps.select(*SERIES, (F.col("times") + 1).alias("samples"), "median_gap_ms",
                       (F.col("median_gap_ms") > bucket_ms).alias("too_coarse"))


SAMPLING_GAP_CHECK_SQL = """
WITH t AS (SELECT DISTINCT host, doc_type, type_instance, process_name, metric, epoch_us(ts) AS us
           FROM metric_docs WHERE host IS NOT NULL),
g AS (SELECT *, (us - lag(us) OVER (PARTITION BY host, doc_type, type_instance, process_name, metric
                                    ORDER BY us)) / 1000.0 AS gap FROM t)
SELECT host, doc_type, type_instance, process_name, metric, count(*) AS samples,
       median(gap) AS median_gap_ms, median(gap) > 10000 AS too_coarse
FROM g GROUP BY host, doc_type, type_instance, process_name, metric HAVING count(*) >= 2"""


def topology_width(spark: SparkSession, root: str) -> DataFrame:
    """Bolts and spouts of the stream topology from its metric names, and the width of
    its metric column list (27 + 10 per bolt + 7 per spout)."""
    names = (metric_docs(spark, root).where(F.col("doc_type") == "storm")
             .select("metric").distinct())
    agg = names.agg(F.coalesce(F.max(topology_index("metric", "bolts")) + 1, F.lit(0))
                    .cast("bigint").alias("bolts"),
                    F.coalesce(F.max(topology_index("metric", "spouts")) + 1, F.lit(0))
                    .cast("bigint").alias("spouts"))
    return agg.withColumn("metric_columns", F.lit(27) + F.lit(10) * F.col("bolts")
                          + F.lit(7) * F.col("spouts"))


TOPOLOGY_WIDTH_SQL = """
WITH m AS (SELECT DISTINCT metric FROM metric_docs WHERE doc_type = 'storm'),
n AS (SELECT coalesce(max(TRY_CAST(regexp_extract(metric, '^bolts_([0-9]+)_.+$', 1) AS BIGINT)) + 1, 0) AS bolts,
             coalesce(max(TRY_CAST(regexp_extract(metric, '^spouts_([0-9]+)_.+$', 1) AS BIGINT)) + 1, 0) AS spouts
      FROM m)
SELECT CAST(bolts AS BIGINT) AS bolts, CAST(spouts AS BIGINT) AS spouts,
       CAST(27 + 10 * bolts + 7 * spouts AS BIGINT) AS metric_columns FROM n"""
