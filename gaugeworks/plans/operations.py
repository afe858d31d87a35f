"""Jobs that watch over the monitoring itself: outages of racks, drift of metrics, the rollup table,
a replay of the detection loop, and unusual complex events."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import bucket_key, epoch_ms, key_text, ms_between
from gaugeworks.operators import cluster as cl
from gaugeworks.operators.families import SYSTEM, label_families
from gaugeworks.operators.points import crossings
from gaugeworks.operators.prep import category_values
from gaugeworks.operators.series import running_sums, spread
from gaugeworks.plans.events import complete_events
from gaugeworks.plans.frames import HOUR
from gaugeworks.plans.streams import TEN_SECONDS
from gaugeworks.session import ensure_checkpoint_dir
from gaugeworks.sources.catalog import find_model, save_model
from gaugeworks.sources.sinks import EmptyFrame, append_run, table_dir
from gaugeworks.sources.tables import metric_docs, read_table, unique_docs
from gaugeworks.streaming.buckets import field_rows

log = logging.getLogger(__name__)

TRAINING_DAY = (1772388000000, 1772474400000)  # epoch ms, the end exclusive
SILENCE_US = 1_800_000_000


def silent_periods(docs: DataFrame, limit_us: int = SILENCE_US) -> DataFrame:
    """(host, start, end): stretches longer than ``limit_us`` without a sample of the host, between
    the first and the last sample of all hosts.

    Such a stretch never fits into a slot as long as the limit, so the first and last sample of each
    host and slot are all that is needed.
    """
    times = docs.select("host", F.unix_micros("ts").alias("t")).where(F.col("t").isNotNull())
    slots = times.where(F.col("host").isNotNull()).groupBy("host", F.floor(F.col("t") / limit_us).alias("slot")).agg(
        F.min("t").alias("first"), F.max("t").alias("last")).drop("slot")
    span = times.agg(F.min("t").alias("low"), F.max("t").alias("high"))  # one row
    ends = slots.select("host").distinct().join(F.broadcast(span)).select(
        "host", F.explode(F.array("low", "high")).alias("first")).withColumn("last", F.col("first"))
    after = F.lead("first").over(Window.partitionBy("host").orderBy("first", "last"))
    return slots.unionByName(ends).select("host", F.col("last").alias("start"), after.alias("end")).where(
        F.col("end") - F.col("start") > limit_us)


def rack_outages(spark: SparkSession, root: str, together: int = 2) -> DataFrame:
    """Periods in which at least ``together`` hosts of a rack were silent at every instant."""
    ensure_checkpoint_dir(spark)
    racks = read_table(spark, root, "node_roster").where(F.col("rack").isNotNull()).select("host", "cluster", "rack")
    silent = silent_periods(metric_docs(spark, root)).join(racks, "host").checkpoint()
    place = ["cluster", "rack"]
    steps = silent.select(*place, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("by")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("by")))).alias("s")).groupBy(
        *place, F.col("s.at").alias("at")).agg(F.sum("s.by").alias("by"))
    order = Window.partitionBy(*place).orderBy("at")
    counted = steps.withColumn("hosts", F.sum("by").over(order)).withColumn("down", F.col("hosts") >= together)
    begins = F.col("down") & ~F.coalesce(F.lag("down").over(order), F.lit(False))
    runs = counted.select(*place, "at", "hosts", "down", F.lead("at").over(order).alias("until"),
                          begins.cast("int").alias("new")).withColumn("run", F.sum("new").over(order))
    periods = runs.where("down").groupBy(*place, "run").agg(
        F.min("at").alias("from"), F.max("until").alias("to"), F.max("hosts").alias("peak"))
    found = periods.join(silent, place).where((F.col("start") < F.col("to")) & (F.col("end") > F.col("from")))
    return found.groupBy(*place, "from", "to", "peak").agg(F.array_sort(F.collect_set("host")).alias("hosts")).select(
        *place, F.timestamp_micros("from").alias("start_ts"), F.timestamp_micros("to").alias("end_ts"),
        F.col("peak").cast("int").alias("peak_hosts"), "hosts")


def feature_drift(spark: SparkSession, root: str, day: tuple[int, int] = TRAINING_DAY) -> DataFrame:
    """The Kolmogorov-Smirnov distance of each host's metrics between the training day and later.

    How many hosts report on each side goes to the table ``drift_hosts``.
    """
    ensure_checkpoint_dir(spark)
    docs = metric_docs(spark, root).where(ms_between("ts", day[0], None) & F.col("value").isNotNull())
    train = epoch_ms("ts") < day[1]
    series = ["host", "field"]
    counts = unique_docs(field_rows(docs, SYSTEM, restrict=True)).groupBy(*series, "value").agg(
        F.count_if(train).alias("train"), F.count_if(~train).alias("new")).checkpoint()
    sides = counts.groupBy(*series).agg(F.sum("train").alias("train_values"), F.sum("new").alias("new_values"))
    sides.agg(F.count_distinct(F.when(F.col("train_values") > 0, F.col("host"))).alias("train_hosts"),
              F.count_distinct(F.when(F.col("new_values") > 0, F.col("host"))).alias("new_hosts")).write.mode(
        "overwrite").parquet(table_dir(spark, "drift_hosts", root))
    shares = running_sums(counts, series, F.col("value"), ["train", "new"]).join(sides, series)
    apart = F.abs(F.try_divide("train", "train_values") - F.try_divide("new", "new_values"))
    return shares.groupBy(*series, "train_values", "new_values").agg(F.max(apart).alias("ks"))


FEATURE_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT doc_id, metric, host, value, ts,
    CASE WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN metric
         WHEN collectd_type = 'memory' AND metric = 'value'
              AND type_instance IN ('used', 'free', 'cached', 'buffered') THEN type_instance
         WHEN collectd_type = 'if_octets' AND metric IN ('tx', 'rx') THEN metric || '_x'
         WHEN collectd_type = 'if_packets' AND metric IN ('tx', 'rx') THEN metric || '_y' END AS field
  FROM metric_docs WHERE host IS NOT NULL AND value IS NOT NULL AND epoch_us(ts) // 1000 >= 1772388000000),
s AS (SELECT host, field, value, epoch_us(ts) // 1000 < 1772474400000 AS train FROM r WHERE field IS NOT NULL),
c AS (SELECT host, field, count(*) FILTER (WHERE train) OVER g AS n, count(*) FILTER (WHERE NOT train) OVER g AS m,
             count(*) FILTER (WHERE train) OVER w AS f, count(*) FILTER (WHERE NOT train) OVER w AS g
      FROM s WINDOW g AS (PARTITION BY host, field), w AS (PARTITION BY host, field ORDER BY value))
SELECT host, field, any_value(n) AS train_values, any_value(m) AS new_values,
       CASE WHEN any_value(n) > 0 AND any_value(m) > 0 THEN max(abs(f / n - g / m)) END AS ks
FROM c GROUP BY host, field"""

SERIES = ["host", "doc_type", "collectd_type", "type_instance", "process_name", "metric"]


def take_deliveries(docs: DataFrame, path: str) -> None:
    """Add deliveries, one for each UTC date of arrival in ``docs``, to the rollup at ``path``.

    Each leaves its own hourly sums as a partition. Taking one again replaces that partition, and
    no earlier delivery is read.
    """
    rows = unique_docs(docs.where(F.col("host").isNotNull()).select(
        "doc_id", *SERIES, "value", bucket_key(epoch_ms("ts"), HOUR).alias("key"),
        F.floor(epoch_ms("ingest_ts") / 86_400_000).alias("delivery")))
    rows.groupBy(*SERIES, "key", "delivery").agg(
        F.count(F.lit(1)).alias("docs"), F.count("value").alias("values"), F.sum("value").alias("total"),
        F.min("value").alias("low"), F.max("value").alias("high")).hint("rebalance", "delivery").write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The rollup of all deliveries taken so far: one row for each series and hour."""
    mean = F.try_divide(F.sum("total"), F.sum("values"))
    first = F.min_by(F.struct(F.try_divide("total", "values").alias("mean")), "delivery")
    return spark.read.parquet(path).groupBy(*SERIES, "key").agg(
        F.sum("docs").alias("docs"), mean.alias("avg_value"), F.min("low").alias("min_value"),
        F.max("high").alias("max_value"), F.count(F.lit(1)).alias("deliveries"), first["mean"].alias("first_avg"))


def rollup_refresh_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Keep hourly averages of all metrics current from daily deliveries, late rows included."""
    path = path or table_dir(spark, "rollup", root)
    take_deliveries(metric_docs(spark, root), path)
    return read_rollup(spark, path)


ROLLUP_REFRESH_JOB_SQL = """
WITH r AS (SELECT DISTINCT * FROM metric_docs WHERE host IS NOT NULL),
d AS (SELECT host, doc_type, collectd_type, type_instance, process_name, metric,
             (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 3600000 AS key, value,
             epoch_us(ingest_ts) // 86400000000 AS delivery FROM r),
f AS (SELECT * EXCLUDE (value), avg(value) AS mean FROM d GROUP BY ALL),
g AS (SELECT * EXCLUDE (delivery, mean), count(*) AS deliveries, arg_min({'m': mean}, delivery).m AS first_avg FROM f GROUP BY ALL),
a AS (SELECT * EXCLUDE (value, delivery), count(*) AS docs, avg(value) AS avg_value, min(value) AS min_value,
             max(value) AS max_value FROM d GROUP BY ALL)
SELECT a.*, g.deliveries, g.first_avg FROM a JOIN g
  ON a.host = g.host AND a.doc_type = g.doc_type AND a.collectd_type IS NOT DISTINCT FROM g.collectd_type
 AND a.type_instance IS NOT DISTINCT FROM g.type_instance AND a.process_name IS NOT DISTINCT FROM g.process_name
 AND a.metric = g.metric AND a.key = g.key"""

CYCLE_MS, LOOK_BACK_MS = 120_000, 900_000


def detection_replay(spark: SparkSession, root: str) -> DataFrame:
    """When each point anomaly would first have been reported by a detection that runs every two
    minutes over the last quarter of an hour, and whether it holds once all rows are there.

    A bucket is seen by at most eight cycles. Its rows are summed by the first cycle that sees
    them, and only these sums are repeated for the later ones. All of this happens where the rows
    of a host and bucket lie together, so the rows are shuffled once.
    """
    docs = metric_docs(spark, root)
    rows = label_families(docs.where(F.col("host").isNotNull()), SYSTEM, restrict=True)
    arrived = F.greatest(F.unix_micros("ts"), F.unix_micros("ingest_ts"))
    rows = rows.select("doc_id", "metric", "host", "field", "value",
                       bucket_key(epoch_ms("ts"), TEN_SECONDS).alias("key"),
                       (F.ceil(arrived / (CYCLE_MS * 1000)) * CYCLE_MS).alias("seen"))
    rows = unique_docs(spread(rows, docs.count(), "host", "key"))
    last = F.floor((F.col("key") + LOOK_BACK_MS) / CYCLE_MS) * CYCLE_MS
    seen = F.when(F.col("seen") <= last, F.col("seen"))
    sums = rows.groupBy("host", "field", "key", seen.alias("seen")).agg(
        F.sum("value").alias("total"), F.count("value").alias("values"))
    # Cycle null stands for the look at all rows.
    cycles = F.concat(F.array(F.lit(None).cast("long")), F.coalesce(
        F.sequence("seen", last, F.lit(CYCLE_MS)), F.array().cast("array<long>")))
    views = sums.withColumn("cycle", F.explode(cycles)).groupBy("host", "field", "key", "cycle").agg(
        F.try_divide(F.sum("total"), F.sum("values")).alias("avg"))
    hits = crossings(views, read_table(spark, root, "threshold_rules"), value="avg", name="field")
    return hits.groupBy("host", "key", "field", "rule_id").agg(
        F.min("cycle").alias("first_cycle"), F.count("cycle").alias("cycles"),
        F.max(F.col("cycle").isNull()).alias("holds"))


_REPLAY_ROWS_SQL = """r AS (
  SELECT DISTINCT doc_id, metric, host, value, ts, ingest_ts,
    (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 10000 AS key,
    CASE WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN metric
         WHEN collectd_type = 'memory' AND metric = 'value'
              AND type_instance IN ('used', 'free', 'cached', 'buffered') THEN type_instance
         WHEN collectd_type = 'if_octets' AND metric IN ('tx', 'rx') THEN metric || '_x'
         WHEN collectd_type = 'if_packets' AND metric IN ('tx', 'rx') THEN metric || '_y' END AS field
  FROM metric_docs WHERE host IS NOT NULL)"""

DETECTION_REPLAY_SQL = f"""
WITH {_REPLAY_ROWS_SQL},
c AS (SELECT DISTINCT unnest(range(key - key % 120000, key + 900001, 120000)) AS cycle FROM r WHERE field IS NOT NULL),
v AS (SELECT host, field, key, cycle, avg(value) AS avg FROM r JOIN c
        ON epoch_us(ts) <= cycle * 1000 AND epoch_us(ingest_ts) <= cycle * 1000 AND key >= cycle - 900000
      WHERE field IS NOT NULL GROUP BY ALL
      UNION ALL SELECT host, field, key, NULL, avg(value) FROM r WHERE field IS NOT NULL GROUP BY ALL)
SELECT host, key, field, rule_id, min(cycle) AS first_cycle, count(cycle) AS cycles, bool_or(cycle IS NULL) AS holds
FROM v JOIN threshold_rules t ON contains(v.field, t.metric) AND t.enabled AND t.threshold IS NOT NULL
WHERE (t.bound = 'gd' AND v.avg > t.threshold) OR (t.bound = 'ld' AND v.avg < t.threshold)
GROUP BY host, key, field, rule_id"""


def unusual_cut(scored: DataFrame, share: float) -> float:
    """The smallest score that at most ``share`` of the rows exceed."""
    counts = scored.groupBy("score").agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("all"))
    total = scored.count()
    upto = running_sums(counts, ["all"], F.col("score"), ["rows"])
    return upto.where(F.lit(total) - F.col("rows") <= math.floor(share * total)).agg(F.min("score")).first()[0]


def event_features(columns: list[str]) -> list[Column]:
    """Model columns of complex events: ``ms``, and 1 or 0 for each ``component=...`` and ``method=...``."""
    return [F.col(c) if c == "ms" else F.coalesce(F.col(c.split("=", 1)[0]) == c.split("=", 1)[1], F.lit(False))
            .cast("double").alias(c) for c in columns]


def cep_detection_job(spark: SparkSession, root: str, name: str = "events", share: float = 0.01,
                      until_ms: int = TRAINING_DAY[1]) -> DataFrame:
    """Train an isolation forest on the complex events before ``until_ms``, save it with its cut, and
    score all events with the saved model. Unusual later events go to the anomaly table."""
    ensure_checkpoint_dir(spark)
    rows, _, skipped = complete_events(read_table(spark, root, "cep_events"))
    log.info("complex events: %d skipped for a missing field", skipped)
    train = rows.where(F.col("key") < until_ms)
    columns = ["ms", *(f"{c}={v}" for c in ("component", "method") for v in category_values(train, c))]
    ready = train.select("event_id", *event_features(columns)).checkpoint()
    if ready.isEmpty():
        raise EmptyFrame("no complete event before the end of training")
    safe = [f"f{i}" for i in range(len(columns))]
    forest, scored = cl.isolation_forest(ready.toDF("event_id", *safe), ["event_id"], safe, 100, 100, share)
    cut = unusual_cut(scored, share)
    save_model(spark, root, "event_forest", name, columns,
               forest.withColumn("threshold", F.lit(cut)).write.parquet)

    path, columns = find_model(spark, root, "event_forest", name)
    saved = spark.read.parquet(path)
    cut = saved.first()["threshold"]
    kept = ["event_id", "key", "host", "component", "method"]
    features = rows.select(*kept, *[c.alias(s) for c, s in zip(event_features(columns), safe)])
    out = cl.score_forest(features, safe, saved.drop("threshold")).select(
        "event_id", "key", F.col("f0").alias("ms"), "component", "method", "host",
        F.when(F.col("key") < until_ms, "train").otherwise("detect").alias("side"), "score",
        (F.col("score") > cut).alias("is_anomaly")).checkpoint()
    append_run(out.where("is_anomaly AND side = 'detect'").select(
        "key", key_text("key").alias("time"), "host", F.lit("ms").alias("metric"), F.col("ms").alias("value"),
        F.lit("event").alias("type")), table_dir(spark, "anomalies", root), "event_forest", name)
    return out.drop("host")
