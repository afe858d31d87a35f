"""Detection with a saved density model: a stream's minutes that lie near no dense point of the past."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import key_text, ms_between
from gaugeworks.operators import cluster as cl
from gaugeworks.operators.prep import zscore, zscore_apply
from gaugeworks.plans.frames import host_minute_frame
from gaugeworks.plans.jobs import host_minutes
from gaugeworks.plans.models import FEATURES, IDS
from gaugeworks.session import ensure_checkpoint_dir
from gaugeworks.sources.catalog import UnknownModel, check_columns, find_model, save_model
from gaugeworks.sources.sinks import table_dir
from gaugeworks.sources.tables import metric_docs
from gaugeworks.streaming.hours import hourly_writer
from gaugeworks.streaming.runner import read_output, run_available, stream_table

FIRST_DAY_ENDS = 1772474400000
RADIUS, MIN_POINTS = 0.9, 10
CELL = ["g0", "g1", "g2"]
FEW = 64


def grid_axes(points: DataFrame) -> list[list[float]]:
    """Three orthonormal axes along which the points spread most, as weights of the features."""
    if points.limit(2).count() < 2:
        return np.eye(3, len(FEATURES)).tolist()
    return PCA(k=3, inputCol="v", outputCol="p").fit(cl.assemble(points, FEATURES, "v")).pc.toArray().T.tolist()


def cell_columns(axes: list[list[float]]) -> list[Column]:
    """The grid cell of a row. Projecting never lengthens a distance, so all points within the
    radius lie in the row's own cell or one beside it."""
    return [F.floor(sum(F.col(f) * F.lit(w) for f, w in zip(FEATURES, axis)) / RADIUS).alias(g)
            for g, axis in zip(CELL, axes)]


def save_dense_points(spark: SparkSession, root: str, name: str, until_ms: int) -> str:
    """Save the dense points of the host-minute rows before ``until_ms``, with their scaling
    statistics, the grid's axes and each point's cell."""
    ensure_checkpoint_dir(spark)
    docs = metric_docs(spark, root).where(ms_between("ts", None, until_ms - 1))
    frame = host_minute_frame(docs).select(*IDS, *FEATURES).checkpoint()
    scaled, stats = zscore(frame, FEATURES)
    dense = cl.dbscan(scaled, IDS, FEATURES, RADIUS, MIN_POINTS).where("is_core").select(*FEATURES).checkpoint()
    axes = grid_axes(dense)

    def save(path: str) -> None:
        stats.write.parquet(f"{path}/scaling")
        spark.createDataFrame(list(enumerate(axes)), "axis int, weights array<double>").write.parquet(f"{path}/axes")
        dense.select(*FEATURES, *cell_columns(axes)).write.parquet(f"{path}/points")

    return save_model(spark, root, "dense_points", name, FEATURES, save)


def few_of_each_cell(points: DataFrame) -> DataFrame:
    """About FEW of the ``points`` of each cell, all of them where there are no more."""
    parts = points.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / FEW).alias("parts"))
    return points.join(parts, CELL).where(F.pmod(F.xxhash64("point"), "parts") == 0).drop("parts")


def far_from_dense(rows: DataFrame, path: str) -> DataFrame:
    """Rows of raw features that have no dense point of the saved model within the radius.

    All rows are compared with a few points of each cell around them. Most have one of these
    within the radius, which settles them; only the others are compared with all points.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    scaling = spark.read.parquet(f"{path}/scaling")
    axes = [r.weights for r in spark.read.parquet(f"{path}/axes").orderBy("axis").collect()]
    points = spark.read.parquet(f"{path}/points").select(*CELL, F.struct(*FEATURES).alias("point"))
    distance = sum((F.col(f) - F.col(f"point.{f}")) ** 2 for f in FEATURES)

    def without_near(rows: DataFrame, points: DataFrame) -> DataFrame:
        around = zscore_apply(rows, scaling, FEATURES).select(*IDS, *FEATURES, *cell_columns(axes))
        for g in CELL:
            around = around.withColumn(g, F.explode(F.sequence(F.col(g) - 1, F.col(g) + 1)))
        same_cell = [around[g] == points[g] for g in CELL]
        near = around.join(points, [*same_cell, distance <= RADIUS**2], "left_semi").select(*IDS).distinct()
        return rows.join(near, IDS, "left_anti")

    return without_near(without_near(rows, few_of_each_cell(points)).checkpoint(), points)


def stream_density_detection(spark: SparkSession, root: str, name: str = "first_day", out: str | None = None,
                             checkpoint: str | None = None, files_per_trigger: int | None = None,
                             until_ms: int = FIRST_DAY_ENDS) -> DataFrame:
    """Flag streamed host-minutes from ``until_ms`` on that lie near no dense point of the time before.

    The model is trained and saved when the input has none of this name. A minute's verdict is
    renewed when more of its rows arrive, so the table doesn't depend on the stream's batches.
    """
    try:
        path, features = find_model(spark, root, "dense_points", name)
    except UnknownModel:
        save_dense_points(spark, root, name, until_ms)
        path, features = find_model(spark, root, "dense_points", name)
    check_columns(FEATURES, features)
    out = out or table_dir(spark, "stream_density", root)
    checkpoint = checkpoint or table_dir(spark, "stream_density_checkpoint", root)

    def detect(rows: DataFrame) -> dict[str, DataFrame]:
        late = host_minutes(rows.where(ms_between("ts", until_ms, None)))
        return {"anomalies": far_from_dense(late, path).select(*IDS, key_text("minute").alias("time"), "hour")}

    run_available(stream_table(spark, root, "metric_docs", files_per_trigger), checkpoint,
                  hourly_writer(out, detect, restrict=True))
    return read_output(spark, out, "anomalies", "host string, minute long, time string")
