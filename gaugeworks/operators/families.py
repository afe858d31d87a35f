"""The metric-family registry: which rows form a family and how its fields are named.

A family is data, not code: a row predicate, the column that names a field
(``metric`` for plain families, ``type_instance`` for term families), an
optional tag appended after the node suffix (``_x`` for interface octets, ``_y``
for packets) and the fields a wide frame carries as columns. Every histogram,
pivot and bundle runs from these entries, and several families are computed in
one scan by labelling rows with a CASE expression instead of one query each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Family:
    name: str
    rows: Callable[[], Column]
    name_col: str = "metric"
    tag: str = ""
    columns: tuple[str, ...] = ()

    @property
    def predicate(self) -> Column:
        """Row predicate of the family (built when used: columns need a live session)."""
        return self.rows()

    def field(self) -> Column:
        """Tall field name: base name plus tag, e.g. 'tx' + '_x'."""
        base = F.col(self.name_col)
        return F.concat(base, F.lit(self.tag)) if self.tag else base


def _ct(v: str) -> Callable[[], Column]:
    return lambda: F.col("collectd_type") == v


def _eq(col: str, v: str) -> Callable[[], Column]:
    return lambda: F.col(col) == v


LOAD_FIELDS = ("shortterm", "midterm", "longterm")
MEMORY_FIELDS = ("used", "free", "cached", "buffered")
NET_FIELDS = ("tx", "rx")

# System families of a monitored host.
LOAD = Family("load", lambda: (F.col("collectd_type") == "load") & F.col("metric").isin(*LOAD_FIELDS),
              "metric", "", LOAD_FIELDS)
MEMORY = Family("memory", lambda: (F.col("collectd_type") == "memory") & (F.col("metric") == "value"),
                "type_instance", "", MEMORY_FIELDS)
INTERFACE = Family("interface", _ct("if_octets"), "metric", "_x", NET_FIELDS)
PACKETS = Family("packets", _ct("if_packets"), "metric", "_y", NET_FIELDS)

# Service families reported by the control node.
# Fields each service family carries as columns of a wide frame.
DFS_FIELDS = ("BlocksTotal", "CapacityUsed", "FilesTotal", "MissingBlocks", "UnderReplicatedBlocks")
CLUSTER_FIELDS = ("AMLaunchDelayAvgTime", "AMRegisterDelayAvgTime", "NumActiveNMs", "NumLostNMs",
                  "NumUnhealthyNMs")
STORM_FIELDS = ("bolts_0_acked", "bolts_0_capacity", "bolts_1_acked", "bolts_1_capacity",
                "spouts_0_acked", "spouts_0_emitted", "topologyStats_10m_acked",
                "topologyStats_10m_emitted")
CASSANDRA_FIELDS = ("CompletedTasks", "PendingTasks", "ReadLatency", "WriteLatency")

DFS = Family("dfs", _eq("service_metrics", "FSNamesystem"), columns=DFS_FIELDS)
CLUSTER = Family("cluster", _eq("service_metrics", "ClusterMetrics"), columns=CLUSTER_FIELDS)
STORM = Family("storm", _eq("doc_type", "storm"), columns=STORM_FIELDS)
# Service families that every worker reports.
NODE_MANAGER_FIELDS = ("GcCount", "GcTimeMillis", "MemHeapCommittedM", "MemHeapUsedM", "ThreadsBlocked")
DATA_NODE_FIELDS = ("BlocksWritten", "BytesRead", "BytesWritten", "HeartbeatsAvgTime", "ReadBlockOpAvgTime")
NODE_MANAGER = Family("node_manager", _eq("doc_type", "nodemanager-metrics"), columns=NODE_MANAGER_FIELDS)
DATA_NODE = Family("data_node", _eq("doc_type", "datanode-metrics"), columns=DATA_NODE_FIELDS)
CASSANDRA_COUNTER = Family(
    "counter", lambda: (F.col("doc_type") == "cassandra") & (F.col("collectd_type") == "counter"),
    "type_instance")
CASSANDRA_GAUGE = Family(
    "gauge", lambda: (F.col("doc_type") == "cassandra") & (F.col("collectd_type") == "gauge"),
    "type_instance")
TASK_TYPES = ("maptask-metrics", "reducetask-metrics")
TASK_JVM = Family("task_jvm", lambda: F.col("doc_type").isin(*TASK_TYPES)
                  & F.col("process_name").isNotNull())

SYSTEM = (LOAD, MEMORY, INTERFACE, PACKETS)

REGISTRY: dict[str, Family] = {f.name: f for f in (
    LOAD, MEMORY, INTERFACE, PACKETS, DFS, CLUSTER, STORM, NODE_MANAGER, DATA_NODE,
    CASSANDRA_COUNTER, CASSANDRA_GAUGE, TASK_JVM)}


def any_of(families: tuple[Family, ...] | list[Family]) -> Column:
    """OR of the family predicates; built from plain comparisons so Parquet can skip data."""
    return reduce(lambda a, b: a | b, [f.predicate for f in families])


def label_families(df: DataFrame, families: tuple[Family, ...] | list[Family],
                   restrict: bool = False) -> DataFrame:
    """Keep rows of the given families and add ``family``, ``base`` and ``field``.

    With ``restrict`` only the fields a family lists as columns are kept. Rows
    are tested against the families in order; the first match names the row.
    """
    fam = base = field = None
    for f in families:
        pred = f.predicate
        if restrict and f.columns:
            pred = pred & F.col(f.name_col).isin(*f.columns)
        fam = (F.when(pred, F.lit(f.name)) if fam is None else fam.when(pred, F.lit(f.name)))
        base = (F.when(pred, F.col(f.name_col)) if base is None
                else base.when(pred, F.col(f.name_col)))
        field = (F.when(pred, f.field()) if field is None else field.when(pred, f.field()))
    out = (df.where(any_of(families))
           .withColumn("family", fam).withColumn("base", base).withColumn("field", field))
    return out.where(F.col("family").isNotNull())


def bundle(names: list[str]) -> list[Family]:
    """Families named by a bundle, e.g. ['dfs', 'cluster']; unknown names are an error."""
    unknown = [n for n in names if n not in REGISTRY]
    if unknown:
        raise ValueError(f"unknown families: {unknown}")
    return [REGISTRY[n] for n in names]
