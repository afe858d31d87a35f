"""Model life-cycle jobs: train and save a detector, detect with it each cycle, train a
classifier on generated labels, and apply a saved model to a stream."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import key_text
from gaugeworks.operators import classify as cf
from gaugeworks.operators import cluster as cl
from gaugeworks.operators.filters import prepare_filter
from gaugeworks.operators.prep import zscore, zscore_apply
from gaugeworks.plans.frames import HOST_MINUTE_FEATURES
from gaugeworks.plans.models import FEATURES, IDS, label_rows
from gaugeworks.plans.wide import FRAME_COLUMNS, frame
from gaugeworks.session import ensure_checkpoint_dir
from gaugeworks.sources.catalog import UnknownModel, check_columns, find_model, save_model
from gaugeworks.sources.sinks import append_run, table_dir
from gaugeworks.streaming.hours import hourly_writer, row_buckets
from gaugeworks.streaming.runner import read_output, run_available, stream_table

DETECT_METHODS = ("isolation_forest", "kmeans")


def _training_frame(spark: SparkSession, root: str, gd: int | None = None,
                    ld: int | None = None) -> DataFrame:
    """The filtered system frame, materialised once: scaling, fitting and scoring all
    read it, and none of them should scan the raw documents again. Only documents of the
    range are read."""
    ensure_checkpoint_dir(spark)
    return prepare_filter(frame(spark, root, gd, ld), gd=gd, ld=ld).checkpoint(eager=True)


def train_cluster_model_job(spark: SparkSession, root: str, method: str = "isolation_forest",
                            name: str = "system", k: int = 4) -> DataFrame:
    """Build the system frame, filter and standardise it, fit the detector and save it
    (model plus scaling statistics) under its method and name.

    Returns the training rows with what the model says about them.
    """
    if method not in DETECT_METHODS:
        raise ValueError(f"unknown method {method}; one of {DETECT_METHODS}")
    scaled, stats = zscore(_training_frame(spark, root), FRAME_COLUMNS)
    if method == "isolation_forest":
        forest, out = cl.isolation_forest(scaled, ["key"], FRAME_COLUMNS)
        said, write = ["score", "anomaly"], forest.write.parquet
    else:
        model, out = cl.kmeans(scaled, FRAME_COLUMNS, k=k, seed=10)
        said, write = ["cluster"], model.write().save

    def save(path: str) -> None:
        stats.write.parquet(f"{path}/scaling")
        write(f"{path}/model")

    save_model(spark, root, method, name, FRAME_COLUMNS, save)
    return out.select("key", *said)


def detect_with_model_job(spark: SparkSession, root: str, method: str = "isolation_forest",
                          name: str = "system", as_of_ms: int = 1772560800000,
                          interval_ms: int = 86_400_000, out: str | None = None,
                          cycle: str | None = None) -> DataFrame:
    """One detection cycle: the frame of the last interval before ``as_of``, scaled by
    the stored statistics, scored by the saved model; flagged rows are added to the
    anomaly table as the run of this cycle (a rerun of the cycle replaces it)."""
    try:
        base, features = find_model(spark, root, method, name)
    except UnknownModel:
        train_cluster_model_job(spark, root, method, name)
        base, features = find_model(spark, root, method, name)
    stats = spark.read.parquet(f"{base}/scaling")
    recent = _training_frame(spark, root, gd=as_of_ms - interval_ms - 1, ld=as_of_ms + 1)
    check_columns([c for c in recent.columns if c != "key"], features)
    scaled = zscore_apply(recent, stats, FRAME_COLUMNS)
    if method == "isolation_forest":
        forest = spark.read.parquet(f"{base}/model")
        cut = forest.agg(F.max("threshold")).first()[0]
        scored = cl.score_forest(scaled, FRAME_COLUMNS, forest)
        flagged = scored.where(F.col("score") >= F.lit(cut)).select(
            "key", F.col("score").alias("value"))
    else:
        model = KMeansModel.load(f"{base}/model")
        pc = model.getPredictionCol()
        pred = model.transform(cl.assemble(scaled, FRAME_COLUMNS, model.getFeaturesCol()))
        flagged = cl.rare_clusters(pred.withColumnRenamed(pc, "cluster")).select(
            "key", F.col("cluster").cast("double").alias("value"))
    path = out or table_dir(spark, "anomalies", root)
    run = cycle or f"{method}-{name}-{as_of_ms}"
    written = append_run(flagged.select("*", key_text("key").alias("time"), F.lit(method).alias("type")), path, method, run)
    return written.select("key", "value", "type")


def train_classifier_job(spark: SparkSession, root: str, name: str = "system") -> DataFrame:
    """Generate labels on the system frame (isolation forest, then density clustering of
    the anomalies), train a random forest on them and save it with its feature
    importances. Returns the importances."""
    ensure_checkpoint_dir(spark)
    rows = label_rows(frame(spark, root).checkpoint(eager=True), ["key"], FRAME_COLUMNS,
                      min_pts=2)
    prepared = cf.prepared(rows, FRAME_COLUMNS)
    model = cf.estimator("random_forest", cf.class_count(rows), len(FRAME_COLUMNS)).fit(prepared)
    importances = cf.importances(spark, model, FRAME_COLUMNS)

    def save(path: str) -> None:
        model.write().save(f"{path}/model")
        importances.write.parquet(f"{path}/importances")

    base = save_model(spark, root, "random_forest", name, FRAME_COLUMNS, save)
    return spark.read.parquet(f"{base}/importances")


def host_minutes(rows: DataFrame) -> DataFrame:
    """Complete host-minute rows, with their ``hour``, of the rows that a stream keeps."""
    wide = (row_buckets(rows, 60_000).groupBy("host", F.col("key").alias("minute"), "hour")
            .pivot("field", list(HOST_MINUTE_FEATURES)).agg(F.first("avg_value")))
    return wide.dropna(subset=FEATURES).select(*IDS, "hour", *FEATURES)


def stream_model_detection(spark: SparkSession, root: str, name: str = "host_minute",
                           out: str | None = None, checkpoint: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Apply the saved host-minute classifier to the host-minute rows that each micro-batch completes
    or changes, and keep those it predicts as anomalous (class > 0) in the stream's anomaly table."""
    from gaugeworks.plans.classifiers import saved_forest
    model = saved_forest(spark, root, name)
    out = out or table_dir(spark, "stream_model_detection", root)
    checkpoint = checkpoint or table_dir(spark, "stream_model_detection_checkpoint", root)

    def detect(rows: DataFrame) -> dict[str, DataFrame]:
        pred = model.transform(cl.assemble(host_minutes(rows), FEATURES))
        return {"anomalies": pred.where(F.col("prediction") > 0).select(
            *IDS, F.col("prediction").cast("int").alias("anomaly_type"), "hour")}

    run_available(stream_table(spark, root, "metric_docs", files_per_trigger), checkpoint,
                  hourly_writer(out, detect, restrict=True))
    return read_output(spark, out, "anomalies", "host string, minute long, anomaly_type int")
