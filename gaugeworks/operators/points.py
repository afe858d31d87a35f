"""Point anomalies: threshold rules over tall (key, metric, value) rows.

Rules are a small table (a handful per metric family). Its size is checked
before it is broadcast; the metric rows are never shuffled for the match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.text import base_name
from gaugeworks.functions.timecols import key_text

MAX_BROADCAST_RULES = 100_000


def active_rules(rules: DataFrame) -> DataFrame:
    """Enabled rules with a threshold and a known bound ('gd' upper, 'ld' lower)."""
    return (rules.where(F.coalesce(F.col("enabled"), F.lit(False))
                        & F.col("threshold").isNotNull() & F.col("bound").isin("gd", "ld"))
            .select("rule_id", F.col("metric").alias("rule_metric"), "bound", "threshold"))


def _rules_side(rules: DataFrame) -> DataFrame:
    n = rules.count()
    if n > MAX_BROADCAST_RULES:
        raise ValueError(f"{n} rules exceed the broadcast bound of {MAX_BROADCAST_RULES}")
    return F.broadcast(rules)


def match_rules(tall: DataFrame, rules: DataFrame, name: str = "metric",
                match: str = "contains") -> DataFrame:
    """Pair each metric row with the rules that apply to its name.

    ``contains``: the rule metric is a substring of the name (case-sensitive).
    ``exact_base``: the name's part before the first '_' equals the rule metric.
    """
    side = _rules_side(active_rules(rules))
    if match == "contains":
        cond = F.col(name).contains(F.col("rule_metric"))
    elif match == "exact_base":
        cond = base_name(name) == F.col("rule_metric")
    else:
        raise ValueError(f"unknown match mode {match}")
    return tall.join(side, cond, "inner")


def crossings(tall: DataFrame, rules: DataFrame, value: str = "value", name: str = "metric",
              match: str = "contains") -> DataFrame:
    """Rows whose value crosses a rule: gd fires when value > threshold ('upper'),
    ld when value < threshold ('lower'); equality never fires."""
    m = match_rules(tall, rules, name, match)
    fires = (((F.col("bound") == "gd") & (F.col(value) > F.col("threshold")))
             | ((F.col("bound") == "ld") & (F.col(value) < F.col("threshold"))))
    kind = F.when(F.col("bound") == "gd", F.lit("upper")).otherwise(F.lit("lower"))
    return m.where(fires).withColumn("threshold_type", kind)


def point_records(frame_tall: DataFrame, rules: DataFrame, match: str = "contains") -> DataFrame:
    """Anomaly records of a tall frame (key, metric, value)."""
    hits = crossings(frame_tall, rules, match=match)
    return hits.select("key", key_text("key").alias("time"), "metric", "rule_id", "value",
                       "threshold", "threshold_type", F.lit("point").alias("type"))
