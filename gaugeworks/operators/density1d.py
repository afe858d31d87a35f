"""Exact density clusters of one feature, by cells of sorted values.

In one dimension all values of a cell as wide as the radius are neighbours, and all others lie in
the two cells next to it. A cell with enough rows is dense as a whole; for a thinner one, the few
nearest values of the cells beside it settle which of its rows are core. The cores of a cell
belong to one cluster, so clusters are runs of cells. A series has few cells: rows far from its
mean are rare, so there are at most about 3 * n ** (1/3) of them for n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.session import ensure_checkpoint_dir


def standardised(df: DataFrame, by: str, value: str) -> DataFrame:
    """``df`` with ``z``: the value less its series' mean, in population deviations (0 counts as 1)."""
    stats = df.groupBy(by).agg(F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_std"))
    spread = F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std"))
    return df.join(stats, by).withColumn("z", (F.col(value) - F.col("_mean")) / spread).drop("_mean", "_std")


def density_clusters_1d(df: DataFrame, by: str, value: str, eps: float = 0.9, min_pts: int = 10) -> DataFrame:
    """``df`` with ``label`` and ``is_core``, each series of ``by`` clustered on its standardised value.

    A row is core if at least ``min_pts`` rows of its series, itself included, differ from it by at
    most ``eps`` deviations. Linked cores are one cluster, numbered from the lowest value up; other
    rows take the lowest cluster among their core neighbours, or -1. Rows with a null series or
    value are left out.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = standardised(df.where(F.col(by).isNotNull() & F.col(value).isNotNull()), by, value)
    rows = rows.withColumn("_cell", F.floor(F.col("z") / eps)).checkpoint()
    # The rows nearest to a cell's borders: no more than min_pts on either side are ever counted.
    cell = Window.partitionBy(by, "_cell")
    points = rows.select(by, "_cell", "z")
    edges = [points.withColumn("_n", F.row_number().over(cell.orderBy(order))).where(F.col("_n") <= min_pts)
             .groupBy(by, "_cell").agg(F.collect_list("z").alias(name))
             for order, name in ((F.col("z"), "_low"), (F.col("z").desc(), "_high"))]
    cells = rows.groupBy(by, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    for edge in edges:
        cells = cells.join(edge, [by, "_cell"])
    series = Window.partitionBy(by).orderBy("_cell")

    def beside(name: str, step: int):
        """A column of the cell one before (-1) or after (1), null unless that cell has rows."""
        moved = F.lag if step < 0 else F.lead
        return F.when(moved("_cell").over(series) == F.col("_cell") + step, moved(name).over(series))

    cells = cells.select(by, "_cell", "_rows", beside("_high", -1).alias("_before"), beside("_low", 1).alias("_after"))
    near = lambda side: F.coalesce(F.size(F.filter(side, lambda x: F.abs(x - F.col("z")) <= eps)), F.lit(0))
    around = F.col("_rows") + F.greatest(near("_before"), F.lit(0)) + F.greatest(near("_after"), F.lit(0))
    judged = rows.join(cells, [by, "_cell"]).withColumn("is_core", around >= min_pts).drop(
        "_rows", "_before", "_after").checkpoint()
    cores = judged.where("is_core").groupBy(by, "_cell").agg(F.min("z").alias("_first"), F.max("z").alias("_last"))
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(series) > eps, F.lit(True))
    runs = cores.withColumn("_new", starts.cast("int")).withColumn(
        "_cluster", F.sum("_new").over(series.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    # Cells without cores may have rows beside cores, so each cell learns of its neighbours' clusters.
    known = judged.select(by, "_cell").distinct().join(runs, [by, "_cell"], "left").select(
        by, "_cell", "_cluster", beside("_cluster", -1).alias("_left"), beside("_last", -1).alias("_left_z"),
        beside("_cluster", 1).alias("_right"), beside("_first", 1).alias("_right_z"))
    label = (F.when(F.col("is_core"), F.col("_cluster"))
             .when(F.col("z") - F.col("_left_z") <= eps, F.col("_left"))
             .when(F.col("_cluster").isNotNull(), F.col("_cluster"))
             .when(F.col("_right_z") - F.col("z") <= eps, F.col("_right")).otherwise(-1))
    return judged.join(known, [by, "_cell"]).select(*df.columns, label.cast("int").alias("label"), "is_core")
