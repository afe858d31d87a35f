"""Jobs that join, align, stack and compare per-node and per-family frames.

A join of N bucket frames on ``key`` is written as one aggregate over the tall
cell table: each cell carries the frame it belongs to, the pivot lays the cells
out as columns and presence markers from the same pivot decide which keys an
inner join keeps. One scan and one shuffle of bucket-sized rows replace N scans
and N - 1 joins; an outer alignment is the same pivot without the presence test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import bucket_key, epoch_ms, ms_between
from gaugeworks.operators.families import (CASSANDRA_COUNTER, CASSANDRA_FIELDS, CASSANDRA_GAUGE,
                                            CLUSTER, DATA_NODE, DFS, INTERFACE, LOAD, MEMORY,
                                            NODE_MANAGER, PACKETS, STORM, SYSTEM, Family,
                                            label_families)
from gaugeworks.operators.reshape import chain_nodes, sort_columns
from gaugeworks.plans.frames import HOUR, SYSTEM_NODES, THREE_HOURS, family_cells, wide_frame
from gaugeworks.plans.metrics import DOCS_SQL, SYSTEM_FIELD_SQL
from gaugeworks.sources.csvio import write_csv_frame
from gaugeworks.sources.sinks import table_dir
from gaugeworks.sources.tables import metric_docs, unique_docs

DAY = 86_400_000
WORKER_A, WORKER_B = "wrk-00-000.grid.test", "wrk-00-001.grid.test"
WORKERS = {WORKER_A: "slave1", WORKER_B: "slave2"}
MASTER = "ctl-master-00.grid.test"


def _bytes(names) -> list[str]:
    return sorted(names, key=lambda s: s.encode())


def host_frame(docs: DataFrame, host: str, families: list[Family], width_ms: int,
               how: str = "inner", fill: float | None = None) -> DataFrame:
    """Join of one host's family frames on key: a column per field of each family."""
    cells = family_cells(docs.where(F.col("host") == host), families, width_ms)
    cells = cells.select("key", "v", F.col("family").alias("pair"), F.col("field").alias("column"))
    columns = _bytes({f"{b}{f.tag}" for f in families for b in f.columns})
    wide = chain_nodes(cells, columns, [f.name for f in families], how=how)
    if fill is not None:
        wide = wide.fillna(fill, subset=columns)
    return wide


def chain_nodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Three-hour load frames of the three nodes chained on key (inner), suffixed by node."""
    return wide_frame(metric_docs(spark, root), SYSTEM_NODES, (LOAD,), THREE_HOURS, fill=None)


def worker_service_chain(spark: SparkSession, root: str) -> DataFrame:
    """Hourly NodeManager and DataNode metrics of two workers chained on key, suffixed by node."""
    return wide_frame(metric_docs(spark, root), WORKERS, (NODE_MANAGER, DATA_NODE), HOUR, fill=None)


_SERVICE_COLS = _bytes(f"{m}_{s}" for f in (NODE_MANAGER, DATA_NODE) for m in f.columns for s in WORKERS.values())
WORKER_SERVICE_CHAIN_SQL = f"""
WITH r AS (SELECT (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key, host, doc_type, value,
                  metric || '_' || CASE host {" ".join(f"WHEN '{h}' THEN '{s}'" for h, s in WORKERS.items())} END AS col
           FROM {DOCS_SQL} d WHERE host IN ({", ".join(f"'{h}'" for h in WORKERS)})
             AND doc_type IN ('nodemanager-metrics', 'datanode-metrics')
             AND metric IN ({", ".join(f"'{c}'" for f in (NODE_MANAGER, DATA_NODE) for c in f.columns)}))
SELECT key, {", ".join(f"avg(value) FILTER (WHERE col = '{c}') AS {c}" for c in _SERVICE_COLS)} FROM r
GROUP BY key HAVING count(DISTINCT host || doc_type) = 4"""


def _load_cte(width: int, hosts: dict[str, str]) -> str:
    cases = " ".join(f"WHEN '{h}' THEN '{s}'" for h, s in hosts.items())
    return f"""r AS (
  SELECT (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % {width} AS key,
         metric || '_' || CASE host {cases} END AS col, value, host
  FROM {DOCS_SQL} d
  WHERE collectd_type = 'load' AND host IN ({", ".join(f"'{h}'" for h in hosts)}))"""


def _avg_cols(cols: list[str], by: str = "col") -> str:
    return ", ".join(f"avg(value) FILTER (WHERE {by} = '{c}') AS {c}" for c in cols)


_CHAIN_COLS = _bytes(f"{m}_{s}" for m in LOAD.columns for s in SYSTEM_NODES.values())
CHAIN_NODES_SQL = f"""WITH {_load_cte(THREE_HOURS, SYSTEM_NODES)}
SELECT key, {_avg_cols(_CHAIN_COLS)} FROM r
GROUP BY key HAVING count(DISTINCT host) = 3"""


def list_join_suffix(spark: SparkSession, root: str, host: str = WORKER_A) -> DataFrame:
    """Hourly interface-octet and packet frames of one host joined on key; clashing
    names tagged _x (octets) and _y (packets)."""
    return host_frame(metric_docs(spark, root), host, [INTERFACE, PACKETS], HOUR)


LIST_JOIN_SUFFIX_SQL = f"""
WITH r AS (SELECT (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key, collectd_type,
                  metric || CASE collectd_type WHEN 'if_octets' THEN '_x' ELSE '_y' END AS col, value
           FROM {DOCS_SQL} d WHERE host = '{WORKER_A}' AND collectd_type IN ('if_octets', 'if_packets'))
SELECT key, {_avg_cols(["rx_x", "rx_y", "tx_x", "tx_y"])} FROM r
GROUP BY key HAVING count(DISTINCT collectd_type) = 2"""

FINAL_FAMILIES = [LOAD, MEMORY, INTERFACE, PACKETS, CLUSTER, DFS, STORM]


def final_wide_frame(spark: SparkSession, root: str, host: str = MASTER) -> DataFrame:
    """The master node's seven hourly family frames joined on key, nulls set to 0."""
    return sort_columns(host_frame(metric_docs(spark, root), host, FINAL_FAMILIES, HOUR,
                                   fill=0.0))


def frame_csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the final wide frame as CSV with a header, and return what a reader with a declared
    schema finds there. An empty frame or a row without a value for every column is refused."""
    return write_csv_frame(final_wide_frame(spark, root), path or table_dir(spark, "final_frame_csv", root),
                           require_complete=True)


_FINAL_COLS = _bytes({f"{b}{f.tag}" for f in FINAL_FAMILIES for b in f.columns})
FINAL_WIDE_FRAME_SQL = f"""
WITH r AS (
  SELECT (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key, value,
    CASE WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN 'load'
         WHEN collectd_type = 'memory' AND metric = 'value'
              AND type_instance IN ('used', 'free', 'cached', 'buffered') THEN 'memory'
         WHEN collectd_type = 'if_octets' AND metric IN ('tx', 'rx') THEN 'interface'
         WHEN collectd_type = 'if_packets' AND metric IN ('tx', 'rx') THEN 'packets'
         WHEN service_metrics = 'ClusterMetrics' AND metric IN ({", ".join(f"'{c}'" for c in CLUSTER.columns)}) THEN 'cluster'
         WHEN service_metrics = 'FSNamesystem' AND metric IN ({", ".join(f"'{c}'" for c in DFS.columns)}) THEN 'dfs'
         WHEN doc_type = 'storm' AND metric IN ({", ".join(f"'{c}'" for c in STORM.columns)}) THEN 'storm' END AS family,
    CASE WHEN collectd_type = 'memory' THEN type_instance
         WHEN collectd_type = 'if_octets' THEN metric || '_x'
         WHEN collectd_type = 'if_packets' THEN metric || '_y' ELSE metric END AS col
  FROM {DOCS_SQL} d WHERE host = '{MASTER}')
SELECT key, {", ".join(f'coalesce(avg(value) FILTER (WHERE col = {chr(39)}{c}{chr(39)}), 0) AS "{c}"' for c in _FINAL_COLS)}
FROM r WHERE family IS NOT NULL GROUP BY key HAVING count(DISTINCT family) = 7"""


def _two_nodes(spark: SparkSession, root: str) -> DataFrame:
    nodes = {WORKER_A: "slave1", WORKER_B: "slave2"}
    docs = metric_docs(spark, root).where(F.col("host").isin(*nodes))
    cells = family_cells(docs, (LOAD,), HOUR)
    suffix = F.create_map(*[x for h, s in nodes.items() for x in (F.lit(h), F.lit(s))])
    return cells.select("key", "v", "host",
                        F.concat(F.col("field"), F.lit("_"), suffix[F.col("host")]).alias("column"))


def outer_align(spark: SparkSession, root: str) -> DataFrame:
    """Hourly load frames of two workers aligned on key (full outer)."""
    left = _bytes(f"{m}_slave1" for m in LOAD.columns)
    right = _bytes(f"{m}_slave2" for m in LOAD.columns)
    return chain_nodes(_two_nodes(spark, root), left + right, how="outer")


OUTER_ALIGN_SQL = f"""WITH {_load_cte(HOUR, {WORKER_A: "slave1", WORKER_B: "slave2"})}
SELECT key, {_avg_cols(_bytes(f"{m}_slave1" for m in LOAD.columns) + _bytes(f"{m}_slave2" for m in LOAD.columns))}
FROM r GROUP BY key"""


def key_difference(spark: SparkSession, root: str) -> DataFrame:
    """Hourly keys that only one of the two workers' load frames holds."""
    cells = _two_nodes(spark, root)
    per_key = cells.groupBy("key").agg(
        F.max(F.col("host") == WORKER_A).alias("a"), F.max(F.col("host") == WORKER_B).alias("b"))
    return per_key.where(F.col("a") != F.col("b")).select(
        "key", F.when(F.col("a"), "left_only").otherwise("right_only").alias("side"))


KEY_DIFFERENCE_SQL = f"""WITH {_load_cte(HOUR, {WORKER_A: "slave1", WORKER_B: "slave2"})}
SELECT key, CASE WHEN bool_or(host = '{WORKER_A}') THEN 'left_only' ELSE 'right_only' END AS side
FROM r GROUP BY key HAVING count(DISTINCT host) = 1"""

UNION_COLUMNS = ["shortterm", "midterm", "longterm", "used", "free", "cached", "buffered"]


def union_frames(spark: SparkSession, root: str, host: str = WORKER_A) -> DataFrame:
    """An hourly load frame and memory frame of one host stacked by column name.

    Stacking frames that share no column but key is a pivot keyed by
    (source, key): one aggregate, each source's absent columns null.
    """
    cells = family_cells(metric_docs(spark, root).where(F.col("host") == host),
                         (LOAD, MEMORY), HOUR)
    wide = (cells.groupBy(F.col("family").alias("source"), "key")
            .pivot("field", UNION_COLUMNS).agg(F.first("v", ignorenulls=True)))
    return wide.select("source", "key", *UNION_COLUMNS)


UNION_FRAMES_SQL = f"""
WITH r AS (SELECT (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key, value,
                  CASE collectd_type WHEN 'load' THEN 'load' ELSE 'memory' END AS source,
                  CASE collectd_type WHEN 'load' THEN metric ELSE type_instance END AS col
           FROM {DOCS_SQL} d WHERE host = '{WORKER_A}'
             AND ((collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm'))
               OR (collectd_type = 'memory' AND metric = 'value'
                   AND type_instance IN ('used', 'free', 'cached', 'buffered'))))
SELECT source, key, {_avg_cols(UNION_COLUMNS)} FROM r GROUP BY source, key"""


def counter_gauge_join(spark: SparkSession, root: str) -> DataFrame:
    """Daily Cassandra counter and gauge frames per host joined on (host, key)."""
    docs = metric_docs(spark, root).where(F.col("host").isNotNull())
    fams = (CASSANDRA_COUNTER, CASSANDRA_GAUGE)
    rows = label_families(docs, fams).where(F.col("base").isin(*CASSANDRA_FIELDS))
    rows = unique_docs(rows.select("doc_id", "metric", "host", "family", "base", "value",
                                   bucket_key(epoch_ms("ts"), DAY).alias("key")))
    marks = [f"\u0001{f.name}" for f in fams]
    entry = F.explode(F.array(
        F.struct(F.col("base").alias("c"), F.col("value").alias("x")),
        F.struct(F.concat(F.lit("\u0001"), F.col("family")).alias("c"), F.lit(1.0).alias("x"))))
    tall = rows.select("host", "key", entry.alias("e")).select("host", "key", "e.c", "e.x")
    wide = tall.groupBy("host", "key").pivot("c", list(CASSANDRA_FIELDS) + marks).agg(F.avg("x"))
    both = F.col(f"`{marks[0]}`").isNotNull() & F.col(f"`{marks[1]}`").isNotNull()
    return wide.where(both).select("host", "key", *CASSANDRA_FIELDS)


COUNTER_GAUGE_JOIN_SQL = f"""
WITH r AS (SELECT host, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 86400000 AS key,
                  collectd_type, type_instance, value
           FROM {DOCS_SQL} d WHERE doc_type = 'cassandra' AND host IS NOT NULL
             AND collectd_type IN ('counter', 'gauge')
             AND type_instance IN ({", ".join(f"'{c}'" for c in CASSANDRA_FIELDS)}))
SELECT host, key, {_avg_cols(list(CASSANDRA_FIELDS), "type_instance")}
FROM r GROUP BY host, key HAVING count(DISTINCT collectd_type) = 2"""


def schema_diff(spark: SparkSession, root: str, train: tuple[int, int] = (1772388000000,
                                                                        1772474399999),
                detect: tuple[int, int] = (1772559900000, 1772560800000)) -> DataFrame:
    """Column names (field@host) in only one of the training and detection windows.

    Both windows are read in one scan; each name gets two flags in one aggregate.
    """
    docs = metric_docs(spark, root).where(
        F.col("host").isNotNull() & (ms_between("ts", *train) | ms_between("ts", *detect)))
    rows = label_families(docs, SYSTEM)
    named = rows.select(F.concat(F.col("field"), F.lit("@"), F.col("host")).alias("column"),
                        ms_between("ts", *train).alias("t"), ms_between("ts", *detect).alias("d"))
    flags = named.groupBy("column").agg(F.max("t").alias("t"), F.max("d").alias("d"))
    return flags.where(F.col("t") != F.col("d")).select(
        "column", F.when(F.col("t"), "train_only").otherwise("detect_only").alias("side"))


SCHEMA_DIFF_SQL = f"""
WITH r AS (SELECT ({SYSTEM_FIELD_SQL}) || '@' || host AS "column", epoch_us(ts) // 1000 AS ms
           FROM metric_docs WHERE host IS NOT NULL
             AND collectd_type IN ('load', 'memory', 'if_octets', 'if_packets')),
f AS (SELECT "column", bool_or(ms >= 1772388000000 AND ms < 1772474400000) AS t,
             bool_or(ms BETWEEN 1772559900000 AND 1772560800000) AS d
      FROM r WHERE "column" IS NOT NULL GROUP BY "column")
SELECT "column", CASE WHEN t THEN 'train_only' ELSE 'detect_only' END AS side FROM f WHERE t <> d"""
