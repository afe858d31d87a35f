"""Jobs that put single values into context: the load around an event, a host's usual load levels,
incidents, and what typed rules would have done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import epoch_ms
from gaugeworks.operators.alerts import count_alerts
from gaugeworks.operators.asof import asof_join
from gaugeworks.operators.density1d import density_clusters_1d
from gaugeworks.operators.families import SYSTEM
from gaugeworks.operators.incidents import merge_incidents, with_default_rules
from gaugeworks.operators.points import crossings
from gaugeworks.plans.specs import threshold_spec_parse
from gaugeworks.plans.streams import TEN_SECONDS
from gaugeworks.session import ensure_checkpoint_dir
from gaugeworks.sources.sinks import table_dir
from gaugeworks.sources.tables import metric_docs, read_table, unique_docs
from gaugeworks.streaming.buckets import batch_buckets

QUARTER_HOUR_US = 900_000_000


def load_samples(spark: SparkSession, root: str) -> DataFrame:
    """Short-term load values of known hosts, each delivered row once."""
    docs = metric_docs(spark, root).where(
        (F.col("collectd_type") == "load") & (F.col("metric") == "shortterm")
        & F.col("host").isNotNull() & F.col("value").isNotNull())
    return unique_docs(docs.select("doc_id", "metric", "host", "ts", "value"))


def event_load_context(spark: SparkSession, root: str) -> DataFrame:
    """Each complex event with the latest short-term load of its host, at most 15 minutes old."""
    samples = load_samples(spark, root).select("host", "ts", "value", "doc_id")
    joined = asof_join(read_table(spark, root, "cep_events"), samples, ["host"], QUARTER_HOUR_US, F.col("doc_id"))
    return joined.select("event_id", "host", "component", "method", "ms", F.col("match.value").alias("load"),
                         (epoch_ms("ts") - epoch_ms(F.col("match.ts"))).alias("age_ms"))


_LOAD_SQL = """SELECT DISTINCT doc_id, host, ts, value FROM metric_docs
  WHERE collectd_type = 'load' AND metric = 'shortterm' AND host IS NOT NULL AND value IS NOT NULL"""

EVENT_LOAD_CONTEXT_SQL = f"""
WITH s AS ({_LOAD_SQL}),
m AS (SELECT e.event_id, s.value, s.ts, row_number() OVER (
        PARTITION BY e.event_id ORDER BY s.ts DESC, s.doc_id DESC) AS n
      FROM cep_events e JOIN s ON s.host = e.host AND s.ts <= e.ts AND s.ts >= e.ts - INTERVAL 15 MINUTE)
SELECT e.event_id, e.host, e.component, e.method, e.ms, m.value AS load,
       epoch_us(e.ts) // 1000 - epoch_us(m.ts) // 1000 AS age_ms
FROM cep_events e LEFT JOIN m ON m.event_id = e.event_id AND m.n = 1"""


def dbscan_1d(spark: SparkSession, root: str) -> DataFrame:
    """Each host's short-term load values clustered by density: its usual levels, and stray values.

    The number of each host's levels goes to the table ``load_levels``.
    """
    ensure_checkpoint_dir(spark)
    samples = load_samples(spark, root).select("doc_id", "host", "value")
    out = density_clusters_1d(samples, "host", "value").select(
        "doc_id", "host", "value", "label", "is_core").checkpoint()
    levels = out.groupBy("host").agg((F.max("label") + 1).alias("levels"))  # numbered from 0, noise is -1
    levels.write.mode("overwrite").parquet(table_dir(spark, "load_levels", root))
    return out


DBSCAN_1D_SQL = f"""
WITH s AS ({_LOAD_SQL}),
d AS (SELECT host, avg(value) AS m, stddev_pop(value) AS sd FROM s GROUP BY host),
z AS (SELECT s.doc_id, s.host, s.value, (s.value - d.m) / CASE WHEN d.sd = 0 THEN 1 ELSE d.sd END AS z
      FROM s JOIN d USING (host)),
c AS (SELECT *, count(*) OVER (PARTITION BY host ORDER BY z RANGE BETWEEN 0.9 PRECEDING AND 0.9 FOLLOWING) >= 10 AS is_core
      FROM z),
g AS (SELECT doc_id, host, z, CASE WHEN z - lag(z) OVER w <= 0.9 THEN 0 ELSE 1 END AS new FROM c WHERE is_core
      WINDOW w AS (PARTITION BY host ORDER BY z)),
k AS (SELECT doc_id, host, z, sum(new) OVER (PARTITION BY host ORDER BY z, new DESC, doc_id ROWS UNBOUNDED PRECEDING) - 1 AS label
      FROM g),
r AS (SELECT host, label, min(z) AS lo, max(z) AS hi FROM k GROUP BY host, label)
SELECT c.doc_id, c.host, c.value, CAST(coalesce(min(r.label), -1) AS INTEGER) AS label, c.is_core
FROM c LEFT JOIN r ON r.host = c.host AND c.z BETWEEN r.lo - 0.9 AND r.hi + 0.9
     AND (NOT c.is_core OR c.z BETWEEN r.lo AND r.hi)
GROUP BY c.doc_id, c.host, c.value, c.is_core"""


def default_rule_incidents(spark: SparkSession, root: str, rules: DataFrame | None = None) -> DataFrame:
    """Incidents of every host: crossings of the default rules, at most 30 minutes apart.

    ``rules`` replace the defaults of the groups (load, network, memory) that they cover.
    """
    buckets = batch_buckets(metric_docs(spark, root), TEN_SECONDS, SYSTEM, restrict=True)
    hits = crossings(buckets, with_default_rules(spark, rules), value="avg_value", name="field")
    found = merge_incidents(hits, ["host", "field", "rule_id", "bound", "threshold"], "key", "avg_value")
    peak = F.when(F.col("bound") == "gd", F.col("high")).otherwise(F.col("low"))
    return found.select("host", "field", F.col("first").alias("start_key"), F.col("last").alias("end_key"),
                        F.col("rows").alias("crossings"), peak.alias("peak"), "threshold")


_BUCKETS_SQL = """r AS (
  SELECT DISTINCT doc_id, metric, host, value, ts,
    CASE WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN metric
         WHEN collectd_type = 'memory' AND metric = 'value'
              AND type_instance IN ('used', 'free', 'cached', 'buffered') THEN type_instance
         WHEN collectd_type = 'if_octets' AND metric IN ('tx', 'rx') THEN metric || '_x'
         WHEN collectd_type = 'if_packets' AND metric IN ('tx', 'rx') THEN metric || '_y' END AS field
  FROM metric_docs WHERE host IS NOT NULL),
b AS (SELECT host, field, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 10000 AS key, avg(value) AS v
      FROM r WHERE field IS NOT NULL GROUP BY host, field, key HAVING avg(value) IS NOT NULL)"""

DEFAULT_RULE_INCIDENTS_SQL = f"""
WITH {_BUCKETS_SQL},
t(field, high, threshold) AS (VALUES ('shortterm', true, 4.5), ('midterm', true, 3.5), ('longterm', true, 3.0),
  ('rx_x', true, 1e9), ('rx_y', true, 1e9), ('tx_x', true, 1e9), ('tx_y', true, 1e9), ('cached', true, 231313),
  ('buffered', true, 2e8), ('used', true, 1e9), ('free', false, 1e8)),
c AS (SELECT b.*, t.high, CAST(t.threshold AS DOUBLE) AS threshold FROM b JOIN t USING (field)
      WHERE CASE WHEN t.high THEN b.v > t.threshold ELSE b.v < t.threshold END),
n AS (SELECT *, CASE WHEN key - lag(key) OVER (PARTITION BY host, field ORDER BY key) <= 1800000 THEN 0 ELSE 1 END AS new FROM c),
i AS (SELECT *, sum(new) OVER (PARTITION BY host, field ORDER BY key) AS incident FROM n)
SELECT host, field, min(key) AS start_key, max(key) AS end_key, count(*) AS crossings,
       CASE WHEN any_value(high) THEN max(v) ELSE min(v) END AS peak, any_value(threshold) AS threshold
FROM i GROUP BY host, field, incident"""


def rule_spec_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What each valid typed rule would have done on the stored metrics: values judged, fires, hosts,
    and the alerts that are left if it alerts at most once in 30 minutes.

    Rules are matched with the few field names first, so values meet only rules that judge them.
    """
    ensure_checkpoint_dir(spark)
    names = F.array(*[F.lit(c + f.tag) for f in SYSTEM for c in f.columns])
    rules = threshold_spec_parse(spark, root).where("status = 'ok'").select(
        F.struct("spec_id", "position").alias("rule"), "metric", "bound", "threshold")
    judges = rules.select("*", F.explode(F.filter(names, lambda x: x.contains(F.col("metric")))).alias("field"))
    buckets = batch_buckets(metric_docs(spark, root), TEN_SECONDS, SYSTEM, restrict=True).where(
        F.col("avg_value").isNotNull())
    fires = (((F.col("bound") == "gd") & (F.col("avg_value") > F.col("threshold")))
             | ((F.col("bound") == "ld") & (F.col("avg_value") < F.col("threshold"))))
    # One row for each rule, instant and host is all that the counts need.
    judged = buckets.join(judges, "field").groupBy("rule", "key", "host").agg(
        F.count(F.lit(1)).alias("judged"), F.count_if(fires).alias("fires")).checkpoint()
    fired = F.when(F.col("fires") > 0, F.col("key"))
    counts = judged.groupBy("rule").agg(
        F.sum("judged").alias("judged"), F.sum("fires").alias("fires"),
        F.count_distinct(F.when(F.col("fires") > 0, F.col("host"))).alias("hosts"),
        F.min(fired).alias("first_key"), F.max(fired).alias("last_key"))
    firing = judged.where("fires > 0").select(F.to_json("rule").alias("id"), "key")
    alerts = count_alerts(firing, "id", "key")
    full = rules.join(counts, "rule", "left").withColumn("id", F.to_json("rule")).join(alerts, "id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return full.select("rule.spec_id", "rule.position", "metric", "bound", "threshold", zero("judged"), zero("fires"),
                       zero("hosts"), zero("alerts"), "first_key", "last_key")
