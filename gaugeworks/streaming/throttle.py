"""Streaming alert throttle: per-rule state holds the time of the last kept fire."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gaugeworks.operators.alerts import FIRE_SCHEMA, keep_mask

STATE_SCHEMA = "last_kept_us long"


def stream_throttle(fires: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Kept fires of a fire stream, at most one per rule per ``gap_s``.

    Within a micro-batch a rule's fires are walked in (ts, fire_id) order from the
    stored last kept time; a fire older than a kept one is judged against it.
    The state expires ``gap_s`` after the last kept fire in event time, when any
    later fire would be kept anyway.
    """
    gap_us = gap_s * 1_000_000

    def walk(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["ts", "fire_id"], kind="mergesort")
        last = state.get[0] if state.exists else None
        ts_us = pdf["ts"].dt.as_unit("us").astype("int64").to_numpy()
        mask = keep_mask(ts_us, gap_us, last)
        kept = pdf[mask]
        if len(kept):
            last = int(ts_us[mask].max())
        if last is not None:
            expires_ms = last // 1000 + gap_s * 1000
            watermark = state.getCurrentWatermarkMs()
            if watermark is not None and expires_ms <= watermark:
                state.remove()
            else:
                state.update((last,))
                state.setTimeoutTimestamp(expires_ms)
        yield kept

    rows = (fires.where(F.col("rule").isNotNull() & F.col("ts").isNotNull())
            .select("fire_id", "rule", "host", "ts", "value")
            .withWatermark("ts", f"{gap_s} seconds"))
    return rows.groupBy("rule").applyInPandasWithState(
        walk, FIRE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
