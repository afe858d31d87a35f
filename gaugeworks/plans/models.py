"""Clustering and isolation-forest jobs on the per-host, per-minute feature frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import ms_between
from gaugeworks.operators import cluster as cl
from gaugeworks.operators.prep import min_max_scale, with_constants, zscore
from gaugeworks.plans import frames
from gaugeworks.plans.frames import HOST_MINUTE_FEATURES, HOUR, MINUTE, host_minute_frame_of
from gaugeworks.plans.metrics import DOCS_SQL
from gaugeworks.session import ensure_checkpoint_dir
from gaugeworks.sources.catalog import list_models, save_model
from gaugeworks.sources.tables import metric_docs

FEATURES = sorted(HOST_MINUTE_FEATURES, key=lambda s: s.encode())
IDS = ["host", "minute"]


def host_minute_frame(spark: SparkSession, root: str) -> DataFrame:
    """Per host and minute, the 11 system fields; minutes missing a field are dropped."""
    return host_minute_frame_of(spark, root).select(*IDS, *FEATURES)


def stored_frame(spark: SparkSession, root: str) -> DataFrame:
    """The host-minute frame materialised once in the shared folder.

    Model jobs read their frame several times (statistics, fitting, sampling,
    scoring, thresholds, joins back); without this each read would scan and
    de-duplicate the raw metric table again. The frame is hosts x minutes x 11
    values, small next to the raw rows, and a checkpoint also fixes it, so every
    step of a job sees the same rows.
    """
    ensure_checkpoint_dir(spark)
    return host_minute_frame(spark, root).checkpoint(eager=True)


def latest_rows(spark: SparkSession, root: str, window_ms: int, look_back_ms: int = HOUR) -> DataFrame:
    """The host-minute rows of the ``window_ms`` up to the newest complete one.

    Reads the documents of the last ``look_back_ms`` only, and four times as much whenever these
    hold no complete row or not the whole window.
    """
    ensure_checkpoint_dir(spark)
    docs = metric_docs(spark, root)
    first, last = docs.agg(F.unix_millis(F.min("ts")), F.unix_millis(F.max("ts"))).first()
    while True:
        since = None if last is None else (last - look_back_ms) // MINUTE * MINUTE
        rows = frames.host_minute_frame(docs.where(ms_between("ts", since, None))).checkpoint()
        newest = rows.agg(F.max("minute")).first()[0]
        if since is None or since <= first or (newest is not None and newest - window_ms >= since):
            return rows.where(F.col("minute") > F.lit((newest or 0) - window_ms)).select(*IDS, *FEATURES)
        look_back_ms *= 4


HOST_MINUTE_FRAME_SQL = f"""
WITH r AS (
  SELECT host, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 60000 AS minute, value,
    CASE WHEN collectd_type = 'load' AND metric IN ('shortterm', 'midterm', 'longterm') THEN metric
         WHEN collectd_type = 'memory' AND metric = 'value'
              AND type_instance IN ('used', 'free', 'cached', 'buffered') THEN type_instance
         WHEN collectd_type = 'if_octets' AND metric IN ('tx', 'rx') THEN metric || '_x'
         WHEN collectd_type = 'if_packets' AND metric IN ('tx', 'rx') THEN metric || '_y' END AS f
  FROM {DOCS_SQL} d WHERE host IS NOT NULL),
p AS (SELECT host, minute, {", ".join(f"avg(value) FILTER (WHERE f = '{c}') AS {c}" for c in FEATURES)}
      FROM r WHERE f IS NOT NULL GROUP BY host, minute)
SELECT * FROM p WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}"""


def scaled_frame(spark: SparkSession, root: str) -> DataFrame:
    return min_max_scale(stored_frame(spark, root), FEATURES)


def kmeans_clusters(spark: SparkSession, root: str, k: int = 10, seed: int = 10,
                    name: str = "host_minute") -> DataFrame:
    """k-means (k = 10) on range-scaled features; the model is saved under its method
    and name, the rows come back with their cluster."""
    model, out = cl.kmeans(scaled_frame(spark, root), FEATURES, k, seed)
    save_model(spark, root, "kmeans", name, FEATURES, model.write().save)
    return out.select(*IDS, "cluster")


def _clustered(spark: SparkSession, root: str) -> DataFrame:
    _, out = cl.kmeans(scaled_frame(spark, root), FEATURES)
    return out


def rare_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Members of the smallest k-means clusters unless cluster sizes are balanced."""
    return cl.rare_clusters(_clustered(spark, root)).select(*IDS, "cluster", "cluster_size")


def kmeans_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean Euclidean silhouette of the k-means clustering and its cluster count."""
    return cl.silhouette(_clustered(spark, root), FEATURES)


def gaussian_mixture(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Six-component Gaussian mixture; rows in the lowest 1% of log-likelihood flagged."""
    model, out = cl.gaussian_mixture(scaled_frame(spark, root), FEATURES, k)
    save_model(spark, root, "gmm", "host_minute", FEATURES, model.write().save)
    return out.select(*IDS, "component", "log_likelihood", "anomaly")


def standardised_frame(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = zscore(stored_frame(spark, root), FEATURES)
    return scaled


def dbscan_clusters(spark: SparkSession, root: str, eps: float = 0.9,
                    min_pts: int = 10) -> DataFrame:
    """Density clusters of the standardised frame (eps 0.9, 10 neighbours); -1 is noise."""
    return cl.dbscan(standardised_frame(spark, root), IDS, FEATURES, eps, min_pts).select(
        *IDS, "label", "is_core")


def cluster_quality(spark: SparkSession, root: str) -> DataFrame:
    """Homogeneity, completeness, V-measure and adjusted Rand index of the density
    clusters (noise as one cluster) against the host of each row.

    Everything comes from the contingency table (class x cluster counts), a
    small aggregate; the measures are a few sums over it.
    """
    labels = dbscan_clusters(spark, root)
    return clustering_scores(labels, "host", "label")


def clustering_scores(df: DataFrame, klass: str, cluster: str) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    # All sums read this small table; without the checkpoint each would join the rows' labels again.
    cont = df.groupBy(klass, cluster).agg(F.count(F.lit(1)).cast("double").alias("nij")).checkpoint()
    a = cont.groupBy(klass).agg(F.sum("nij").alias("ai"))
    b = cont.groupBy(cluster).agg(F.sum("nij").alias("bj"))
    full = cont.join(a, klass).join(b, cluster)

    def xlogx(c):
        return F.when(c > 0, c * F.log(c)).otherwise(F.lit(0.0))

    def comb2(c):
        return c * (c - 1) / 2

    s = full.agg(F.sum("nij").alias("n"), F.sum(xlogx(F.col("nij"))).alias("sij"),
                 F.sum(comb2(F.col("nij"))).alias("pij"))
    sa = a.agg(F.sum(xlogx(F.col("ai"))).alias("sa"), F.sum(comb2(F.col("ai"))).alias("pa"))
    sb = b.agg(F.sum(xlogx(F.col("bj"))).alias("sb"), F.sum(comb2(F.col("bj"))).alias("pb"))
    row = with_constants(with_constants(s, sa), sb)
    n = F.col("n")
    h_c = F.log(n) - F.col("sa") / n                   # H(class)
    h_k = F.log(n) - F.col("sb") / n                   # H(cluster)
    h_c_k = (F.col("sb") - F.col("sij")) / n           # H(class | cluster)
    h_k_c = (F.col("sa") - F.col("sij")) / n           # H(cluster | class)
    hom = F.when(h_c <= 0, F.lit(1.0)).otherwise(1 - h_c_k / h_c)
    com = F.when(h_k <= 0, F.lit(1.0)).otherwise(1 - h_k_c / h_k)
    expected = F.col("pa") * F.col("pb") / comb2(n)
    denom = (F.col("pa") + F.col("pb")) / 2 - expected
    ari = F.when(denom == 0, F.lit(1.0)).otherwise((F.col("pij") - expected) / denom)
    out = row.select(hom.alias("homogeneity"), com.alias("completeness"),
                     ari.alias("adjusted_rand"))
    v = F.when(F.col("homogeneity") + F.col("completeness") == 0, F.lit(0.0)).otherwise(
        2 * F.col("homogeneity") * F.col("completeness")
        / (F.col("homogeneity") + F.col("completeness")))
    return out.select("homogeneity", "completeness", v.alias("v_measure"), "adjusted_rand")


def isolation_forest_scores(spark: SparkSession, root: str, trees: int = 100,
                            samples: int = 100, contamination: float = 0.01) -> DataFrame:
    """Isolation-forest score of every host-minute row; the top 1% are anomalies."""
    _, scored = cl.isolation_forest(stored_frame(spark, root), IDS, FEATURES, trees,
                                    samples, contamination)
    return scored.select(*IDS, "score", "anomaly")


def model_catalog(spark: SparkSession, root: str, name: str = "host_minute") -> DataFrame:
    """Train k-means and an isolation forest on the host-minute frame, save both, and list them with
    the time of their latest save and the columns they were trained on."""
    frame = stored_frame(spark, root)
    means, _ = cl.kmeans(min_max_scale(frame, FEATURES), FEATURES)
    forest, _ = cl.isolation_forest(frame, IDS, FEATURES)
    save_model(spark, root, "skm", name, FEATURES, means.write().save)
    save_model(spark, root, "isoforest", name, FEATURES, forest.write.parquet)
    listed = list_models(spark, root).where(F.col("method").isin("skm", "isoforest") & (F.col("name") == name))
    return listed.select("method", "name", "saved_at", F.array_sort("features").alias("features"))


def anomaly_only_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of anomalies alone: isolation-forest anomalies clustered by density, without noise.
    Clusters keep their own numbers, from 0."""
    _, scored = cl.isolation_forest(stored_frame(spark, root), IDS, FEATURES)
    z, _ = zscore(scored.where("anomaly").select(*IDS, *FEATURES), FEATURES)
    return cl.dbscan(z, IDS, FEATURES).where("label >= 0").select(*IDS, "label")


def label_rows(frame: DataFrame, ids: list[str], features: list[str], eps: float = 0.9,
               min_pts: int = 10, contamination: float = 0.01) -> DataFrame:
    """Class labels for supervised training: isolation-forest anomalies are clustered by
    density on their standardised features; clusters become classes 1..m, noise
    m + 1, and every normal row class 0."""
    _, scored = cl.isolation_forest(frame, ids, features, contamination=contamination)
    anomalies = scored.where("anomaly").select(*ids, *features)
    z, _ = zscore(anomalies, features)
    dense = cl.dbscan(z, ids, features, eps, min_pts).select(*ids, "label")
    top = dense.agg(F.max("label").alias("m")).first()["m"]
    noise = (top if top is not None else -1) + 2
    lab = dense.select(*ids, F.when(F.col("label") == -1, F.lit(noise))
                       .otherwise(F.col("label") + 1).cast("int").alias("label"))
    return frame.join(lab, ids, "left").withColumn(
        "label", F.coalesce("label", F.lit(0)).cast("int"))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Generated class labels of the host-minute frame (0 = normal)."""
    return label_rows(stored_frame(spark, root), IDS, FEATURES).select(*IDS, "label")
