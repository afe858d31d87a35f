"""Alert throttling and ranking of watcher results.

Throttling is a sequential rule per alert rule: a fire is kept when it comes at
least ``gap`` after the last kept fire. The decision for one fire depends on all
earlier decisions of the same rule, so each rule's fires are walked in time
order by one pandas function (``applyInPandas`` grouped by rule; Arrow batches,
no per-row Python calls). Fires at one instant are decided together: only the
first of them (smallest fire_id) can be kept, because the others follow it by
zero seconds. So the walk runs over the distinct fire times of a rule, after a
map-side aggregate, and a rule's group is bounded by its time span over the
watcher's 10-second cadence however many hosts fire at once. The same walk,
with the last kept time carried as state, is the streaming form.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRE_SCHEMA = "fire_id long, rule string, host string, ts timestamp, value double"


def keep_mask(ts_us: np.ndarray, gap_us: int, last_kept_us: int | None = None) -> np.ndarray:
    """Greedy throttle over fires sorted by (ts, fire_id): keep when ts - last kept >= gap."""
    keep = np.zeros(len(ts_us), dtype=bool)
    last = last_kept_us
    for i, t in enumerate(ts_us):
        if last is None or t - last >= gap_us:
            keep[i] = True
            last = t
    return keep


def _us(s: pd.Series) -> np.ndarray:
    return s.dt.as_unit("us").astype("int64").to_numpy() if hasattr(s, "dt") else s.to_numpy()


def throttle(fires: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Kept fires: per rule, in order of ts then fire_id, at most one per ``gap_s``."""
    if gap_s <= 0:
        raise ValueError("the throttle gap must be positive")
    gap_us = gap_s * 1_000_000

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort")
        return pdf[keep_mask(_us(pdf["ts"]), gap_us)]

    rows = fires.where(F.col("rule").isNotNull() & F.col("ts").isNotNull()).select(
        "fire_id", "rule", "host", "ts", "value")
    instants = rows.groupBy("rule", "ts").agg(F.min("fire_id").alias("fire_id"))
    kept = instants.groupBy("rule").applyInPandas(walk, "rule string, ts timestamp, fire_id long")
    return rows.join(kept.select("fire_id"), "fire_id", "left_semi").select(
        "fire_id", "rule", "host", "ts", "value")


def count_alerts(fires: DataFrame, rule: str, key: str, gap_ms: int = 1_800_000,
                 piece_ms: int = 86_400_000) -> DataFrame:
    """(rule, alerts): how many fires are left per rule if each alert silences it for ``gap_ms``.

    Counted in pieces of time that can be combined. When a piece begins, the rule is silent for
    less than ``gap_ms`` more, so its first alert there is one of the few fires until then, or the
    next one. A piece lists for each of these how many alerts follow and when the last of them
    is. Going through a rule's pieces then needs that list alone, not its fires.
    """
    def sum_up(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(pdf["key"].to_numpy(np.int64))
        after = np.searchsorted(keys, keys + gap_ms)
        count, last = np.ones(len(keys), np.int64), keys.copy()
        for i in range(len(keys) - 1, -1, -1):
            if after[i] < len(keys):
                count[i], last[i] = count[after[i]] + 1, last[after[i]]
        begin = int(pdf["piece"].iloc[0]) * piece_ms
        first = slice(0, int(np.searchsorted(keys, begin + gap_ms)) + 1)
        return pd.DataFrame({"rule": pdf["rule"].iloc[0], "piece": pdf["piece"].iloc[0],
                             "first": [keys[first]], "count": [count[first]], "last": [last[first]]})

    def go_through(pdf: pd.DataFrame) -> pd.DataFrame:
        free, alerts = None, 0
        for row in pdf.sort_values("piece").itertuples():
            at = 0 if free is None else int(np.searchsorted(row.first, free))
            if at < len(row.first):
                alerts += int(row.count[at])
                free = int(row.last[at]) + gap_ms
        return pd.DataFrame({"rule": pdf["rule"].iloc[:1], "alerts": [alerts]})

    kind = fires.schema[rule].dataType.simpleString()
    instants = fires.where(F.col(rule).isNotNull() & F.col(key).isNotNull()).select(
        F.col(rule).alias("rule"), F.col(key).cast("long").alias("key"),
        F.floor(F.col(key) / piece_ms).alias("piece")).distinct()
    pieces = instants.groupBy("rule", "piece").applyInPandas(
        sum_up, f"rule {kind}, piece long, first array<long>, count array<long>, last array<long>")
    return pieces.groupBy("rule").applyInPandas(go_through, f"rule {kind}, alerts long").withColumnRenamed("rule", rule)


def top_hosts(per_host: DataFrame, by: str, value: str, n: int = 10) -> DataFrame:
    """Per ``by`` group: the host with the highest value (ties: smallest name), that value,
    the number of hosts and the first ``n`` hosts in rank order.

    The rank filter becomes a per-partition group limit before the shuffle, so
    each group sends at most ``n`` rows to the final step.
    """
    order = [F.col(value).desc(), F.col("host").asc()]
    ranked = per_host.withColumn("_rank", F.row_number().over(Window.partitionBy(by)
                                                             .orderBy(*order)))
    top = ranked.where(F.col("_rank") <= n).groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct("_rank", "host"))).alias("_top"),
        F.max(F.when(F.col("_rank") == 1, F.col(value))).alias("top_value"))
    counts = per_host.groupBy(by).agg(F.count(F.lit(1)).alias("hosts"))
    return top.join(counts, by).select(
        by, F.col("_top")[0]["host"].alias("top_host"), "top_value", "hosts",
        F.transform("_top", lambda x: x["host"]).alias("top10"))
