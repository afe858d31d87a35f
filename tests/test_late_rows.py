"""Batch detection takes rows that arrive late; the stream's twin leaves them to the watermark."""

from __future__ import annotations

import datetime as dt

from gaugeworks.sources.tables import METRIC_DOCS
from gaugeworks.streaming.buckets import batch_buckets, on_time


def test_late_row_changes_the_batch_average_only(spark):
    at = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    row = {"host": "h", "collectd_type": "load", "plugin": "load", "doc_type": "collectd",
           "metric": "shortterm", "ts": at}
    docs = spark.createDataFrame(
        [{**row, "doc_id": 1, "value": 1.0, "ingest_ts": at},
         {**row, "doc_id": 2, "value": 3.0, "ingest_ts": at + dt.timedelta(hours=2)}], METRIC_DOCS)
    assert [r.avg_value for r in batch_buckets(docs, 10_000).collect()] == [2.0]
    assert [r.avg_value for r in batch_buckets(on_time(docs), 10_000).collect()] == [1.0]
