"""Alert and report jobs against their SQL statements, plus throttle edge cases."""

from datetime import datetime, timedelta, timezone

import pytest

from gaugeworks.operators.alerts import throttle
from gaugeworks.plans import alerts as a
from gaugeworks.plans import reports as r
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (a.alert_throttle, a.ALERT_THROTTLE_SQL),
    (a.alert_history, a.ALERT_HISTORY_SQL),
    (a.alert_watch_job, a.ALERT_WATCH_JOB_SQL),
    (r.late_rows_report, r.LATE_ROWS_REPORT_SQL),
    (r.duplicate_delivery_report, r.DUPLICATE_DELIVERY_REPORT_SQL),
    (r.raw_projection_newest, r.RAW_PROJECTION_NEWEST_SQL),
    (r.process_heap_top, r.PROCESS_HEAP_TOP_SQL),
    (r.ingest_metric_docs, r.INGEST_METRIC_DOCS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, fn, sql, data):
    root = data_dir(data)
    assert_matches_sql(fn(spark, root), root, sql)


def test_throttle_keeps_documented_minutes(spark):
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    mins = [0, 10, 29, 30, 31, 61]
    rows = [(i, "r1", "h", t0 + timedelta(minutes=m), float(i)) for i, m in enumerate(mins)]
    rows.append((99, "r1", "h", t0, 1.0))  # same time as the first fire, larger id
    rows.append((100, None, "h", t0, 1.0))  # no rule: ignored
    df = spark.createDataFrame(rows, "fire_id long, rule string, host string, ts timestamp, value double")
    kept = sorted(x.fire_id for x in throttle(df).collect())
    assert kept == [0, 3, 5]


def test_ingest_rerun_does_not_double(spark, tmp_path):
    root = data_dir("odd")
    out, q = str(tmp_path / "clean"), str(tmp_path / "q")
    n1 = r.ingest_metric_docs(spark, root, out, q).count()
    n2 = r.ingest_metric_docs(spark, root, out, q).count()
    assert n1 == n2
    raw = spark.read.parquet(f"{root}/metric_docs.parquet")
    whole = raw.dropna(subset=["ts", "host", "metric"])
    assert n1 == whole.distinct().count()
    assert spark.read.parquet(q).count() == raw.count() - whole.count()


def test_ingest_writes_few_files_a_day(spark, tmp_path):
    out = tmp_path / "clean"
    r.ingest_metric_docs(spark, data_dir("sf0.01"), str(out), str(tmp_path / "q"))
    files = [len(list(day.glob("*.parquet"))) for day in out.glob("day=*")]
    assert files and max(files) <= 2


def test_throttle_over_instants_equals_walk_over_every_fire(spark):
    import datetime as dt

    import numpy as np

    from gaugeworks.operators.alerts import keep_mask, throttle
    # made-up fires: bursts where many hosts fire at one instant, a late-listed early fire,
    # and a second rule
    base = dt.datetime(2026, 3, 1, 18, 0, 0)
    rows, fid = [], 0
    for minute in (0, 0, 5, 29, 30, 31, 61, 90, 90, 200):
        for h in range(4):
            fid += 1
            rows.append((fid, "r1", f"h{h}", base + dt.timedelta(minutes=minute), float(h)))
    rows.append((999, "r1", "h9", base - dt.timedelta(minutes=1), None))
    rows += [(1000 + i, "r2", "h0", base + dt.timedelta(minutes=20 * i), 1.0) for i in range(6)]
    df = spark.createDataFrame(rows, "fire_id long, rule string, host string, ts timestamp, "
                                     "value double")
    got = sorted(r.fire_id for r in throttle(df, 1800).collect())
    want = []
    for rule in ("r1", "r2"):
        fires = sorted((r for r in rows if r[1] == rule), key=lambda r: (r[3], r[0]))
        us = np.array([int(r[3].replace(tzinfo=dt.timezone.utc).timestamp() * 1e6) for r in fires])
        want += [r[0] for r, k in zip(fires, keep_mask(us, 1800 * 1_000_000)) if k]
    assert got == sorted(want)
