"""Frame builders: tall system rows, the wide system frame and the host-minute frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.timecols import bucket_key, epoch_ms
from gaugeworks.operators.families import SYSTEM, Family, label_families
from gaugeworks.operators.reshape import chain_nodes, node_column
from gaugeworks.sources.tables import metric_docs, unique_docs

THREE_HOURS = 10_800_000
HOUR = 3_600_000
MINUTE = 60_000

# The three nodes of the system frame and the suffix each node's columns carry.
SYSTEM_NODES = {
    "ctl-master-00.grid.test": "master",
    "wrk-00-000.grid.test": "slave1",
    "wrk-00-001.grid.test": "slave2",
}


def family_cells(docs: DataFrame, families: tuple[Family, ...] | list[Family],
                 width_ms: int, by: tuple[str, ...] = ("host",), dedup: bool = True,
                 restrict: bool = True) -> DataFrame:
    """Bucket averages per (by..., family, base, field, key): the cell table of a frame.

    Filter and projection come first so they reach the scan; de-duplication then
    runs on the few columns left.
    """
    rows = label_families(docs, families, restrict=restrict)
    rows = rows.select("doc_id", "metric", *by, "family", "base", "field", "value",
                       bucket_key(epoch_ms("ts"), width_ms).alias("key"))
    if dedup:
        rows = unique_docs(rows)
    return rows.groupBy(*by, "family", "base", "field", "key").agg(
        F.avg("value").alias("v"), F.count(F.lit(1)).alias("n"))


def wide_frame(docs: DataFrame, nodes: dict[str, str], families: tuple[Family, ...],
               width_ms: int, dedup: bool = True, fill: float | None = 0.0) -> DataFrame:
    """Wide frame: one row per bucket, a column per (field, node), inner over nodes.

    A key is kept when every node has at least one row of every family there.
    Columns are ``<field>_<node><tag>``; key first, then the rest by name.
    """
    docs = docs.where(F.col("host").isin(*nodes) & F.col("ts").isNotNull())
    cells = family_cells(docs, families, width_ms, dedup=dedup)
    suffix = F.create_map(*[x for h, s in nodes.items() for x in (F.lit(h), F.lit(s))])
    tag = F.create_map(*[x for f in families for x in (F.lit(f.name), F.lit(f.tag))])
    cells = cells.select(
        "key", "v",
        F.concat(suffix[F.col("host")], F.lit("/"), F.col("family")).alias("pair"),
        F.concat(F.col("base"), F.lit("_"), suffix[F.col("host")], tag[F.col("family")])
        .alias("column"))
    columns = sorted({node_column(b, s, f.tag) for f in families for b in f.columns
                      for s in nodes.values()}, key=lambda s: s.encode())
    pairs = [f"{s}/{f.name}" for s in nodes.values() for f in families]
    wide = chain_nodes(cells, columns, pairs)
    if fill is not None:
        wide = wide.fillna(fill, subset=columns)
    return wide.select("key", *columns)


def system_frame(docs: DataFrame, dedup: bool = True) -> DataFrame:
    """Three-hour system frame of the three named nodes (33 metric columns)."""
    return wide_frame(docs, SYSTEM_NODES, SYSTEM, THREE_HOURS, dedup=dedup)


HOST_MINUTE_FEATURES = ("buffered", "cached", "free", "longterm", "midterm", "rx_x", "rx_y",
                        "shortterm", "tx_x", "tx_y", "used")


def host_minute_frame(docs: DataFrame) -> DataFrame:
    """Per-host, per-minute averages of the 11 system fields; incomplete minutes dropped.

    Each field's average is a conditional average in one aggregate keyed by
    (host, minute), so the frame costs one shuffle after de-duplication, with a
    map-side partial step; the key has many values, so the aggregate spreads
    over all reducers even when one host is hot.
    """
    rows = label_families(docs.where(F.col("host").isNotNull()), SYSTEM, restrict=True)
    rows = unique_docs(rows.select("doc_id", "metric", "host", "field", "value",
                                   bucket_key(epoch_ms("ts"), MINUTE).alias("minute")))
    wide = rows.groupBy("host", "minute").agg(
        *[F.avg(F.when(F.col("field") == c, F.col("value"))).alias(c)
          for c in HOST_MINUTE_FEATURES])
    complete = F.lit(True)
    for c in HOST_MINUTE_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return wide.where(complete).select("host", "minute", *HOST_MINUTE_FEATURES)


def host_minute_frame_of(spark: SparkSession, root: str) -> DataFrame:
    return host_minute_frame(metric_docs(spark, root))
