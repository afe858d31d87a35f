"""Data-quality and activity reports over the metric documents, and the ingest job
that produces the clean, de-duplicated, day-partitioned table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.functions.timecols import epoch_ms, utc_day
from gaugeworks.operators.families import TASK_TYPES
from gaugeworks.operators.series import chunked_prefix_max
from gaugeworks.sources.sinks import table_dir
from gaugeworks.sources.tables import METRIC_DOCS, metric_docs, unique_docs

log = logging.getLogger(__name__)

LATE_S = 600
SOURCE_COLUMNS = [f.name for f in METRIC_DOCS.fields]


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per host: rows, rows more than 10 minutes late, largest delay and rows that
    arrived after a row of the host with a later sample time (out of order).

    "Out of order" compares each row with the largest ts among the host's rows
    that arrived strictly earlier: a prefix maximum over arrival time, computed
    in arrival-time chunks so one busy host still spreads over many tasks.
    """
    docs = metric_docs(spark, root).where(F.col("host").isNotNull())
    rows = unique_docs(docs.select("doc_id", "metric", "host", "ts", "ingest_ts"))
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("ts")) / 1e6
    rows = rows.select("host", "ts", "ingest_ts", delay.alias("delay_s"))
    earlier = chunked_prefix_max(rows, ["host"], "ingest_ts", "ts", out="earlier_max_ts")
    return earlier.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_s") > LATE_S, 1)).alias("late_rows"),
        F.max("delay_s").alias("max_delay_s"),
        F.count(F.when(F.col("ts") < F.col("earlier_max_ts"), 1)).alias("out_of_order"))


LATE_ROWS_REPORT_SQL = """
WITH r AS (SELECT DISTINCT doc_id, metric, host, ts, ingest_ts FROM metric_docs WHERE host IS NOT NULL),
g AS (SELECT host, ingest_ts, max(ts) AS m FROM r GROUP BY host, ingest_ts),
p AS (SELECT host, ingest_ts, max(m) OVER (PARTITION BY host ORDER BY ingest_ts
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS em FROM g)
SELECT r.host, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(r.ingest_ts) - epoch_us(r.ts)) / 1e6 > 600) AS late_rows,
       max((epoch_us(r.ingest_ts) - epoch_us(r.ts)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE r.ts < p.em) AS out_of_order
FROM r JOIN p USING (host, ingest_ts) GROUP BY r.host"""


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per host and UTC day: rows, distinct rows, extra copies and distinct documents.

    Distinct rows are counted by grouping on all columns first (null equals
    null there, unlike COUNT(DISTINCT ...)); that grouping includes doc_id, so
    its shuffle has no hot key.
    """
    docs = metric_docs(spark, root)
    copies = docs.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per = copies.groupBy("host", utc_day("ts").alias("day")).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("doc_id").alias("docs"))
    return per.select("host", "day", F.col("rows").cast("bigint"), "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
                      F.col("docs").cast("bigint"))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM metric_docs GROUP BY ALL)
SELECT host, strftime(ts, '%Y-%m-%d') AS day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies, count(DISTINCT doc_id) AS docs
FROM c GROUP BY host, day"""


def raw_projection_newest(spark: SparkSession, root: str, size: int = 500) -> DataFrame:
    """The newest ``size`` task-process documents per host, projected, with the host's
    total number of matching documents.

    Documents are ranked per host by a row-number filter that Spark turns into
    a per-partition top-``size`` before the shuffle.
    """
    docs = metric_docs(spark, root).where(F.col("doc_type").isin(*TASK_TYPES)
                                          & F.col("host").isNotNull())
    rows = unique_docs(docs.select("doc_id", "metric", "host", "ts", "process_name", "value"))
    per_doc = rows.groupBy("host", "doc_id").agg(F.max("ts").alias("doc_ts"))
    w = Window.partitionBy("host").orderBy(F.col("doc_ts").desc(), F.col("doc_id").desc())
    ranked = per_doc.withColumn("doc_rank", F.row_number().over(w).cast("int"))
    kept = ranked.where(F.col("doc_rank") <= size).select("host", "doc_id", "doc_rank")
    hits = per_doc.groupBy("host").agg(F.count(F.lit(1)).alias("total_hits"))
    out = rows.join(kept, ["host", "doc_id"]).join(hits, "host")
    return out.select("host", "doc_id", "doc_rank", epoch_ms("ts").alias("key"), "process_name",
                      "metric", "value", "total_hits")


RAW_PROJECTION_NEWEST_SQL = """
WITH r AS (SELECT DISTINCT doc_id, metric, host, ts, process_name, value FROM metric_docs
           WHERE doc_type IN ('maptask-metrics', 'reducetask-metrics') AND host IS NOT NULL),
d AS (SELECT host, doc_id, max(ts) AS dts FROM r GROUP BY host, doc_id),
k AS (SELECT host, doc_id, CAST(row_number() OVER (PARTITION BY host ORDER BY dts DESC, doc_id DESC) AS INTEGER) AS doc_rank,
             count(*) OVER (PARTITION BY host) AS total_hits FROM d)
SELECT r.host, r.doc_id, k.doc_rank, epoch_us(r.ts) // 1000 AS key, r.process_name, r.metric, r.value, k.total_hits
FROM r JOIN k USING (host, doc_id) WHERE k.doc_rank <= 500"""


def process_heap_top(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per host, the ``n`` task processes with the largest peak heap use."""
    docs = metric_docs(spark, root).where(
        F.col("doc_type").isin(*TASK_TYPES) & (F.col("metric") == "MemHeapUsedM")
        & F.col("host").isNotNull() & F.col("process_name").isNotNull()
        & F.col("value").isNotNull())
    peaks = docs.groupBy("host", "process_name").agg(F.max("value").alias("peak"))
    w = Window.partitionBy("host").orderBy(F.col("peak").desc(), F.col("process_name").asc())
    ranked = peaks.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("host", "rank", "process_name", "peak")


PROCESS_HEAP_TOP_SQL = """
WITH p AS (SELECT host, process_name, max(value) AS peak FROM metric_docs
           WHERE doc_type IN ('maptask-metrics', 'reducetask-metrics') AND metric = 'MemHeapUsedM'
             AND host IS NOT NULL AND process_name IS NOT NULL AND value IS NOT NULL
           GROUP BY host, process_name),
k AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY peak DESC, process_name) AS INTEGER) AS rank,
             process_name, peak FROM p)
SELECT * FROM k WHERE rank <= 5"""


def ingest_metric_docs(spark: SparkSession, root: str, out: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Read raw documents with the declared schema, quarantine rows without ts, host or
    metric (with the reason), keep each exact copy once and write the clean table
    partitioned by UTC day. Both tables are overwritten, so a rerun gives the same
    tables, never doubled ones."""
    docs = metric_docs(spark, root)
    reason = (F.when(F.col("ts").isNull(), "missing ts")
              .when(F.col("host").isNull(), "missing host")
              .when(F.col("metric").isNull(), "missing metric"))
    q_path = quarantine or table_dir(spark, "quarantine_docs", root)
    docs.where(reason.isNotNull()).withColumn("reason", reason).write.mode("overwrite").parquet(q_path)
    clean = docs.where(reason.isNull()).dropDuplicates(SOURCE_COLUMNS)
    clean = clean.select(*SOURCE_COLUMNS, epoch_ms("ts").alias("key"), utc_day("ts").alias("day"))
    path = out or table_dir(spark, "metric_docs_clean", root)
    # Each task writes few days, and a big day is split over several tasks.
    clean.hint("rebalance", "day").sortWithinPartitions("day").write.mode("overwrite").partitionBy("day").parquet(path)
    schema = T.StructType(METRIC_DOCS.fields + [T.StructField("key", T.LongType()),
                                                T.StructField("day", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*SOURCE_COLUMNS, "key", "day")


INGEST_METRIC_DOCS_SQL = """
SELECT DISTINCT *, epoch_us(ts) // 1000 AS key, strftime(ts, '%Y-%m-%d') AS day FROM metric_docs
WHERE ts IS NOT NULL AND host IS NOT NULL AND metric IS NOT NULL"""
