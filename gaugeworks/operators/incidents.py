"""Default threshold rules, and incidents: threshold crossings that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.operators.points import active_rules

# (field, bound, threshold) of each group of system fields: 'gd' flags values above, 'ld' below.
DEFAULT_RULES = {
    "load": [("shortterm", "gd", 4.5), ("midterm", "gd", 3.5), ("longterm", "gd", 3.0)],
    "network": [("rx_x", "gd", 1e9), ("rx_y", "gd", 1e9), ("tx_x", "gd", 1e9), ("tx_y", "gd", 1e9)],
    "memory": [("cached", "gd", 231313.0), ("buffered", "gd", 2e8), ("used", "gd", 1e9), ("free", "ld", 1e8)],
}
RULE_SCHEMA = "rule_id long, metric string, bound string, threshold double, enabled boolean"


def with_default_rules(spark: SparkSession, given: DataFrame | None = None) -> DataFrame:
    """``given`` threshold rules, and the default rules of every group that they leave without one.

    A rule belongs to a group if its metric is part of one of the group's field names. Default
    rules have negative ids.
    """
    covered = set()
    if given is not None:
        rules = active_rules(given)
        tests = [F.max(F.exists(F.array(*[F.lit(field) for field, *_ in fields]),
                                lambda field: field.contains(F.col("rule_metric")))).alias(group)
                 for group, fields in DEFAULT_RULES.items()]
        found = rules.agg(*tests).first()
        covered = {group for group in DEFAULT_RULES if found[group]}
    rows = [rule for group, fields in DEFAULT_RULES.items() if group not in covered for rule in fields]
    default = spark.createDataFrame([(-i, *rule, True) for i, rule in enumerate(rows, 1)], RULE_SCHEMA)
    return default if given is None else given.select(*default.columns).unionByName(default)


def _merge_runs(runs: DataFrame, by: list[str], within: list[str], gap: int) -> DataFrame:
    """Join runs (first, last, rows, low, high) that follow another by at most ``gap``."""
    order = Window.partitionBy(*by, *within).orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    numbered = runs.withColumn("_new", new.cast("int")).withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, *within, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"),
        F.min("low").alias("low"), F.max("high").alias("high")).drop("_run")


def merge_incidents(rows: DataFrame, by: list[str], key: str, value: str, gap_ms: int = 1_800_000,
                    slot_ms: int = 21_600_000) -> DataFrame:
    """Incidents of ``rows``: per ``by``, rows whose ``key`` follows the one before by at most ``gap_ms``.

    Columns: by..., first and last key, rows, low and high (of ``value``). Rows are merged within
    slots of time first, which splits a busy series over tasks. What remains are a few runs per slot,
    at most slot_ms / gap_ms, and the same merge joins those that touch across slots.
    """
    single = rows.select(*by, F.floor(F.col(key) / slot_ms).alias("_slot"), F.col(key).alias("first"),
                         F.col(key).alias("last"), F.lit(1).cast("long").alias("rows"),
                         F.col(value).alias("low"), F.col(value).alias("high"))
    return _merge_runs(_merge_runs(single, by, ["_slot"], gap_ms).drop("_slot"), by, [], gap_ms)
