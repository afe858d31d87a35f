"""Jobs over the wide three-hour system frame: build, filter, reshape, scale, relate,
detect. The frame is small (one row per bucket) once built; building it is the
only pass over the raw documents, and each job here is one plan on top of it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import ms_between
from gaugeworks.operators import filters, prep, relate
from gaugeworks.operators.points import point_records
from gaugeworks.operators.reshape import unpivot_frame, upsample
from gaugeworks.plans.frames import SYSTEM_NODES, THREE_HOURS, system_frame
from gaugeworks.session import ensure_checkpoint_dir
from gaugeworks.sources.sinks import append_run, table_dir, write_keyed
from gaugeworks.sources.tables import metric_docs, read_table

FRAME_COLUMNS = sorted(
    [f"{m}_{s}" for m in ("shortterm", "midterm", "longterm", "used", "free", "cached", "buffered")
     for s in SYSTEM_NODES.values()]
    + [f"{m}_{s}_{t}" for m in ("tx", "rx") for s in SYSTEM_NODES.values() for t in ("x", "y")],
    key=lambda s: s.encode())
MASTER_COLUMNS = [c for c in FRAME_COLUMNS if c.endswith("_master") or "_master_" in c]


def _system_frame_sql(nodes: dict[str, str], width: int) -> str:
    suffix = " ".join(f"WHEN '{h}' THEN '{s}'" for h, s in nodes.items())
    hosts = ", ".join(f"'{h}'" for h in nodes)
    cols = ",\n  ".join(f"coalesce(avg(value) FILTER (WHERE col = '{c}'), 0) AS {c}"
                        for c in FRAME_COLUMNS)
    return f"""
WITH r AS (
  SELECT (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % {width} AS key, value,
    CASE host {suffix} END AS node,
    CASE WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN 'load'
         WHEN collectd_type = 'memory' AND metric = 'value'
              AND type_instance IN ('used', 'free', 'cached', 'buffered') THEN 'memory'
         WHEN collectd_type = 'if_octets' AND metric IN ('tx', 'rx') THEN 'interface'
         WHEN collectd_type = 'if_packets' AND metric IN ('tx', 'rx') THEN 'packets' END AS family,
    CASE WHEN collectd_type = 'memory' THEN type_instance ELSE metric END AS base
  FROM (SELECT DISTINCT * FROM metric_docs) d
  WHERE host IN ({hosts}) AND ts IS NOT NULL),
f AS (
  SELECT key, value, node, family,
    base || '_' || node || CASE family WHEN 'interface' THEN '_x' WHEN 'packets' THEN '_y'
                                       ELSE '' END AS col
  FROM r WHERE family IS NOT NULL),
k AS (SELECT key FROM f GROUP BY key
      HAVING count(DISTINCT node || '/' || family) = {len(nodes) * 4})
SELECT key,
  {cols}
FROM f WHERE key IN (SELECT key FROM k) GROUP BY key
"""


SYSTEM_FRAME_SQL = _system_frame_sql(SYSTEM_NODES, 10_800_000)
_FRAME = f"frame AS ({SYSTEM_FRAME_SQL})"


def frame(spark: SparkSession, root: str, gd: int | None = None, ld: int | None = None) -> DataFrame:
    """The system frame; with bounds, from only those documents that buckets gd < key < ld need.

    Buckets outside the bounds may then be missing or incomplete: filter by key as well.
    """
    last = None if ld is None else ld - 1 + THREE_HOURS - 1
    return system_frame(metric_docs(spark, root).where(ms_between("ts", None if gd is None else gd + 1, last)))


def kept_frame(spark: SparkSession, root: str) -> DataFrame:
    """The system frame for jobs that read it more than once: computed here, then read from the
    shared folder."""
    ensure_checkpoint_dir(spark)
    return frame(spark, root).checkpoint()


def system_frame_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the wide system frame and write it as a table keyed by ``key``.

    Fails when the frame has no rows (no bucket in which every node reported
    every family).
    """
    path = out or table_dir(spark, "system_frame", root)
    return write_keyed(frame(spark, root), path)


def key_range_exclusive(spark: SparkSession, root: str, gd: int | None = 1772409600000,
                        ld: int | None = 1772452800000) -> DataFrame:
    """Frame rows with gd < key < ld (both exclusive, either optional)."""
    return filters.key_range(frame(spark, root, gd, ld), gd, ld)


KEY_RANGE_EXCLUSIVE_SQL = f"""WITH {_FRAME}
SELECT * FROM frame WHERE key > 1772409600000 AND key < 1772452800000"""


def checked_column_select(spark: SparkSession, root: str,
                          keep: tuple[str, ...] = ("shortterm_master", "free_slave1",
                                                   "tx_slave2_x")) -> DataFrame:
    """Key plus the named columns; an unknown name fails the job and is named."""
    return filters.keep_columns(filters.numeric_only(frame(spark, root)), list(keep))


CHECKED_COLUMN_SELECT_SQL = f"""WITH {_FRAME}
SELECT key, shortterm_master, free_slave1, tx_slave2_x FROM frame"""


def composite_filter(spark: SparkSession, root: str) -> DataFrame:
    """Include shortterm_* and free_* columns, keep 1772409600000 < key < 1772496000000,
    then drop free_slave2."""
    gd, ld = 1772409600000, 1772496000000
    return filters.prepare_filter(frame(spark, root, gd, ld), include_prefixes=["shortterm_", "free_"],
                                  gd=gd, ld=ld, drop=["free_slave2"]
                                  ).select("key", "free_master", "free_slave1", "shortterm_master",
                                           "shortterm_slave1", "shortterm_slave2")


COMPOSITE_FILTER_SQL = f"""WITH {_FRAME}
SELECT key, free_master, free_slave1, shortterm_master, shortterm_slave1, shortterm_slave2
FROM frame WHERE key > 1772409600000 AND key < 1772496000000"""


def unpivot_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Tall (key, metric column, value) rows of the frame."""
    return unpivot_frame(frame(spark, root))


UNPIVOT_METRICS_SQL = f"""WITH {_FRAME}
SELECT key, metric, value FROM (UNPIVOT frame ON COLUMNS(* EXCLUDE (key)) INTO NAME metric VALUE value)"""


def upsample_rows(spark: SparkSession, root: str, factor: int = 10,
                  step_ms: int = 1_080_000) -> DataFrame:
    """Each frame row repeated ``factor`` times at evenly spaced sub-keys."""
    up = upsample(frame(spark, root).select("key", "shortterm_master"), factor, step_ms)
    return up.select("key", "source_key", F.col("sub").cast("int"), "shortterm_master")


UPSAMPLE_ROWS_SQL = f"""WITH {_FRAME}
SELECT key + s * 1080000 AS key, key AS source_key, CAST(s AS INTEGER) AS sub, shortterm_master
FROM frame, range(10) t(s)"""


def holdout_split(spark: SparkSession, root: str, ratio: float = 0.2, seed: int = 7) -> DataFrame:
    """'train' / 'valid' side per frame row from a hash of its key and the seed."""
    return frame(spark, root).select("key", prep.holdout_side("key", ratio, seed).alias("side"))


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min, max and population variance and deviation of every metric column."""
    return prep.column_stats(frame(spark, root), FRAME_COLUMNS)


COLUMN_STATS_SQL = f"""WITH {_FRAME}, t AS (
  SELECT metric AS "column", value FROM (UNPIVOT frame ON COLUMNS(* EXCLUDE (key)) INTO NAME metric VALUE value))
SELECT "column", avg(value) AS mean, min(value) AS min, max(value) AS max,
       var_pop(value) AS var_pop, sqrt(var_pop(value)) AS std_pop
FROM t GROUP BY "column\""""


def mean_normalise(spark: SparkSession, root: str) -> DataFrame:
    """(x - mean) / (max - min) per metric column; constant columns become null."""
    return prep.mean_normalise(kept_frame(spark, root), FRAME_COLUMNS)


MEAN_NORMALISE_SQL = f"""WITH {_FRAME}, t AS (
  SELECT key, metric, value FROM (UNPIVOT frame ON COLUMNS(* EXCLUDE (key)) INTO NAME metric VALUE value)),
s AS (SELECT metric, avg(value) AS m, max(value) - min(value) AS r FROM t GROUP BY metric),
n AS (SELECT t.key, t.metric, CASE WHEN s.r <> 0 THEN (t.value - s.m) / s.r END AS v
      FROM t JOIN s USING (metric))
SELECT key, {", ".join(f"max(v) FILTER (WHERE metric = '{c}') AS {c}" for c in FRAME_COLUMNS)}
FROM n GROUP BY key"""


def zscore_scale(spark: SparkSession, root: str, stats_out: str | None = None) -> DataFrame:
    """Standardise every metric column (population deviation; 0 divides by 1) and store
    the per-column statistics as a table for later scaling and inversion."""
    rows = kept_frame(spark, root)
    stats = prep.zscore_stats(rows, FRAME_COLUMNS)
    path = stats_out or table_dir(spark, "zscore_stats", root)
    stats.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return prep.zscore_apply(rows, stored, FRAME_COLUMNS)


ZSCORE_SCALE_SQL = f"""WITH {_FRAME}, t AS (
  SELECT key, metric, value FROM (UNPIVOT frame ON COLUMNS(* EXCLUDE (key)) INTO NAME metric VALUE value)),
s AS (SELECT metric, avg(value) AS m, stddev_pop(value) AS sd FROM t GROUP BY metric),
n AS (SELECT t.key, t.metric, (t.value - s.m) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END AS v
      FROM t JOIN s USING (metric))
SELECT key, {", ".join(f"max(v) FILTER (WHERE metric = '{c}') AS {c}" for c in FRAME_COLUMNS)}
FROM n GROUP BY key"""


def denormalise(spark: SparkSession, root: str) -> DataFrame:
    """Standardised frame mapped back to original units from the stored statistics."""
    scaled = zscore_scale(spark, root)
    stats = spark.read.parquet(table_dir(spark, "zscore_stats", root))
    return prep.denormalise(scaled, stats, FRAME_COLUMNS)


DENORMALISE_SQL = f"WITH {_FRAME} SELECT * FROM frame"


def variance_select(spark: SparkSession, root: str, t: float = 0.95) -> DataFrame:
    """(column, variance, kept) of the mean-normalised frame against t * (1 - t). The frame reduced
    to key and the kept columns goes to the table ``variance_selected``."""
    rows = mean_normalise(spark, root)
    prep.variance_select(rows, FRAME_COLUMNS, t).write.mode("overwrite").parquet(
        table_dir(spark, "variance_selected", root))
    return prep.variance_report(rows, FRAME_COLUMNS, t)


VARIANCE_SELECT_SQL = f"""WITH n AS ({MEAN_NORMALISE_SQL}),
t AS (SELECT metric AS "column", value FROM n UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(FRAME_COLUMNS)})))
SELECT "column", var_pop(value) AS variance, coalesce(var_pop(value) > 0.95 * (1 - 0.95), false) AS kept
FROM t GROUP BY "column\""""


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of the master node's columns."""
    return relate.pearson_matrix(frame(spark, root), MASTER_COLUMNS)


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of every pair of the master node's columns."""
    return relate.spearman_matrix(kept_frame(spark, root), MASTER_COLUMNS)


def _pairs_sql(expr: str, name: str, base: str) -> str:
    parts = [f"SELECT '{a}' AS c1, '{b}' AS c2, {expr.format(a=a, b=b)} AS {name} FROM {base}"
             for a, b in relate.column_pairs(MASTER_COLUMNS)]
    return "\nUNION ALL ".join(parts)


PEARSON_MATRIX_SQL = f"""WITH {_FRAME}
{_pairs_sql("CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 AND count(*) >= 2 THEN corr({a}, {b}) END", "r", "frame")}"""

SPEARMAN_MATRIX_SQL = f"""WITH {_FRAME}, rk AS (SELECT {", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in MASTER_COLUMNS)} FROM frame)
{_pairs_sql("CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 AND count(*) >= 2 THEN corr({a}, {b}) END", "rho", "rk")}"""


def _scaled(rows: DataFrame) -> DataFrame:
    scaled, _ = prep.zscore(rows, FRAME_COLUMNS)
    return scaled


def mean_abs_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute difference of every pair of standardised master columns."""
    return relate.mean_abs_distance(_scaled(kept_frame(spark, root)), MASTER_COLUMNS)


def euclid_distance(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance of every pair of standardised master columns."""
    return relate.euclid_distance(_scaled(kept_frame(spark, root)), MASTER_COLUMNS)


MEAN_ABS_DISTANCE_SQL = f"""WITH z AS ({ZSCORE_SCALE_SQL})
{_pairs_sql("sum(abs({a} - {b})) / count(*)", "distance", "z")}"""

EUCLID_DISTANCE_SQL = f"""WITH z AS ({ZSCORE_SCALE_SQL})
{_pairs_sql("sqrt(coalesce(sum(({a} - {b}) * ({a} - {b})), 0))", "distance", "z")}"""


def point_detection(spark: SparkSession, root: str, match: str = "contains",
                    rows: DataFrame | None = None) -> DataFrame:
    """Threshold crossings of the frame's values against the enabled rules."""
    rules = read_table(spark, root, "threshold_rules")
    return point_records(unpivot_frame(rows or frame(spark, root)), rules, match)


def point_detection_job(spark: SparkSession, root: str, out: str | None = None,
                        run_id: str | None = None, run_ts: str | None = None) -> DataFrame:
    """Detect point anomalies on the frame and add them to the anomaly table as one run of
    method 'point'. Each call is a run of its own, named by its time; a retry that passes the
    run id of an earlier call replaces that call's rows."""
    run_id = run_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    path = out or table_dir(spark, "anomalies", root)
    written = append_run(point_detection(spark, root), path, "point", run_id, run_ts)
    return written.select("key", "time", "metric", "rule_id", "value", "threshold",
                          "threshold_type", "type")


def point_rules_exact_base(spark: SparkSession, root: str) -> DataFrame:
    """Point detection where a rule applies to columns whose base name equals its metric."""
    return point_detection(spark, root, match="exact_base")


def _point_sql(cond: str) -> str:
    return f"""WITH {_FRAME},
t AS (SELECT key, metric, value FROM (UNPIVOT frame ON COLUMNS(* EXCLUDE (key)) INTO NAME metric VALUE value)),
r AS (SELECT * FROM threshold_rules WHERE enabled AND threshold IS NOT NULL AND bound IN ('gd', 'ld'))
SELECT t.key, strftime(make_timestamp(t.key * 1000), '%Y-%m-%d %H:%M:%S') AS time, t.metric, r.rule_id,
       t.value, r.threshold, CASE r.bound WHEN 'gd' THEN 'upper' ELSE 'lower' END AS threshold_type,
       'point' AS type
FROM t JOIN r ON {cond}
WHERE (r.bound = 'gd' AND t.value > r.threshold) OR (r.bound = 'ld' AND t.value < r.threshold)"""


POINT_DETECTION_JOB_SQL = _point_sql("contains(t.metric, r.metric)")
POINT_RULES_EXACT_BASE_SQL = _point_sql("split_part(t.metric, '_', 1) = r.metric")


def label_backjoin(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Each frame row with its number of point anomalies and label 1 if any, else 0."""
    rows = rows or kept_frame(spark, root)
    counts = point_detection(spark, root, rows=rows).groupBy("key").agg(F.count(F.lit(1)).alias("anomalies"))
    out = rows.select("key").join(counts, "key", "left")
    out = out.withColumn("anomalies", F.coalesce("anomalies", F.lit(0)).cast("bigint"))
    return out.withColumn("label", (F.col("anomalies") > 0).cast("int"))


LABEL_BACKJOIN_SQL = f"""WITH p AS ({POINT_DETECTION_JOB_SQL}), {_FRAME}
SELECT frame.key, CAST(count(p.key) AS BIGINT) AS anomalies, CAST(count(p.key) > 0 AS INTEGER) AS label
FROM frame LEFT JOIN p ON frame.key = p.key GROUP BY frame.key"""


def zero_rule_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Majority label (ties to 0), its share of rows and the row count."""
    labels = label_backjoin(spark, root)
    return labels.agg(
        F.when(F.count(F.lit(1)) > 0, F.when(F.sum("label") * 2 > F.count(F.lit(1)), 1)
               .otherwise(0)).cast("int").alias("majority"),
        F.when(F.count(F.lit(1)) > 0,
               F.greatest(F.sum("label"), F.count(F.lit(1)) - F.sum("label"))
               / F.count(F.lit(1))).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"))


ZERO_RULE_BASELINE_SQL = f"""WITH l AS ({LABEL_BACKJOIN_SQL})
SELECT CAST(CASE WHEN count(*) > 0 THEN CASE WHEN sum(label) * 2 > count(*) THEN 1 ELSE 0 END END AS INTEGER) AS majority,
       CASE WHEN count(*) > 0 THEN greatest(sum(label), count(*) - sum(label)) / count(*) END AS accuracy,
       count(*) AS rows
FROM l"""


def anomaly_explanation(spark: SparkSession, root: str) -> DataFrame:
    """Per anomalous bucket and master column pair: the distance over normal buckets plus it."""
    rows = kept_frame(spark, root)
    labels = label_backjoin(spark, root, rows).select("key", "label")
    return relate.anomaly_explanation(_scaled(rows).join(labels, "key"), MASTER_COLUMNS)


def frame_diff(spark: SparkSession, root: str) -> DataFrame:
    """Multiset difference of the frame with and without de-duplication.

    Both frames are tagged +1 / -1 and summed per rounded row: one aggregate
    instead of two EXCEPT ALL passes.
    """
    docs = metric_docs(spark, root)
    a = system_frame(docs, dedup=True)
    b = system_frame(docs, dedup=False)
    rnd = [F.round(c, 6).alias(c) for c in FRAME_COLUMNS]
    both = (a.select("key", *rnd, F.lit(1).alias("_s"))
            .unionByName(b.select("key", *rnd, F.lit(-1).alias("_s"))))
    net = both.groupBy("key", *FRAME_COLUMNS).agg(F.sum("_s").alias("_net")).where("_net != 0")
    return net.select("key", *FRAME_COLUMNS,
                      F.when(F.col("_net") > 0, "a_only").otherwise("b_only").alias("side"),
                      F.abs("_net").cast("bigint").alias("copies"))
