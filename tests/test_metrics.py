"""Histogram jobs against their SQL statements, on a regular and an irregular data set."""

import pytest

from gaugeworks.plans import metrics as m
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (m.metric_histogram, m.METRIC_HISTOGRAM_SQL),
    (m.histogram_terms_pivot, m.HISTOGRAM_TERMS_PIVOT_SQL),
    (m.histogram_local_day, m.HISTOGRAM_LOCAL_DAY_SQL),
    (m.process_discovery, m.PROCESS_DISCOVERY_SQL),
    (m.process_histogram, m.PROCESS_HISTOGRAM_SQL),
    (m.cross_node_average, m.CROSS_NODE_AVERAGE_SQL),
    (m.family_bundle, m.FAMILY_BUNDLE_SQL),
    (m.sliding_window_histogram, m.SLIDING_WINDOW_HISTOGRAM_SQL),
    (m.first_difference, m.FIRST_DIFFERENCE_SQL),
    (m.term_predicate_filter, m.TERM_PREDICATE_FILTER_SQL),
    (m.relative_range_summary, m.RELATIVE_RANGE_SUMMARY_SQL),
    (m.suffix_and_sort_columns, m.SUFFIX_AND_SORT_COLUMNS_SQL),
    (m.row_ids, m.ROW_IDS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, data):
    root = data_dir(data)
    assert_matches_sql(fn(spark, root), root, sql)


def test_local_day_crosses_midnight(spark):
    from datetime import datetime, timezone
    from pyspark.sql import functions as F
    from gaugeworks.functions.timecols import local_day
    df = spark.createDataFrame([(datetime(2026, 3, 1, 22, 30, tzinfo=timezone.utc),)], "ts timestamp")
    day, key = local_day("ts", "Europe/Helsinki")
    row = df.select(day.alias("d"), key.alias("k")).first()
    assert row.d == "2026-03-02"
    assert row.k == 1772402400000  # 2026-03-02T00:00 in Helsinki = 2026-03-01T22:00Z


def test_sliding_window_membership(spark):
    from gaugeworks.operators.buckets import sliding_histogram
    from datetime import datetime, timezone
    df = spark.createDataFrame(
        [("h", datetime(2026, 3, 1, 0, 0, 1, tzinfo=timezone.utc), 1.0),
         ("h", datetime(2026, 3, 1, 0, 1, 0, tzinfo=timezone.utc), None)],
        "host string, ts timestamp, value double")
    out = sliding_histogram(df, ["host"], 900_000, 120_000).collect()
    # 15-minute windows every 2 minutes: a row lies in 7 or 8 of them
    assert sum(r.rows for r in out) in range(14, 17)


def test_exact_median_matches_numpy(spark):
    import numpy as np

    from gaugeworks.operators.series import exact_median
    # made-up groups: odd and even counts, repeated values, a null key, a group of nulls
    rows = [("a", v) for v in (5.0, 1.0, 3.0)] + [("b", v) for v in (2.0, 2.0, 8.0, 4.0)]
    rows += [(None, 7.0), (None, 9.0), ("c", None), ("d", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        want[g] = float(np.median(vals)) if vals else None
    assert got == want


def test_gaps_between_times_in_small_partitions(spark, monkeypatch):
    import random
    from collections import Counter

    from gaugeworks.operators import series
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100)
    rng = random.Random(3)
    # made-up series: a null name, repeated times, pauses over several chunks of 50, a single time
    times = [(s, rng.choice([0, 700, 1500]) + rng.randrange(120)) for s in ("a", None, "b") for _ in range(400)] + [("c", 5)]
    df = spark.createDataFrame([(s, t, t // 50) for s, t in times], "s string, at long, chunk long")
    out = series.gap_counts(df, len(times), ["s"], "at", "chunk")
    want = Counter()
    for name in {s for s, _ in times}:
        mine = sorted({t for s, t in times if s == name})
        want.update((name, b - a) for a, b in zip(mine, mine[1:]))
    assert {(r.s, r.gap): r.times for r in out.collect()} == want
    assert "REPARTITION_BY_NUM" in out._jdf.queryExecution().toString()
