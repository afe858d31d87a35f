"""Jobs that watch over the monitoring: against SQL, or against plain loops over made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import series
from gaugeworks.operators.series import running_sums
from gaugeworks.plans import combine, operations as op
from gaugeworks.sources.sinks import read_anomalies, table_dir
from gaugeworks.sources.tables import METRIC_DOCS, NODE_ROSTER, metric_docs
from tests.conftest import assert_matches_sql, data_dir

CASES = [(op.feature_drift, op.FEATURE_DRIFT_SQL), (op.rollup_refresh_job, op.ROLLUP_REFRESH_JOB_SQL),
         (op.detection_replay, op.DETECTION_REPLAY_SQL),
         (combine.worker_service_chain, combine.WORKER_SERVICE_CHAIN_SQL)]
START = datetime(2026, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, fn, sql, data):
    root = data_dir(data)
    assert_matches_sql(fn(spark, root), root, sql)


def test_running_sums_over_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", None, "b"]), i, rng.randrange(9)) for i in range(3000)]
    rng.shuffle(rows)
    got = running_sums(spark.createDataFrame(rows, "s string, at long, n long"), ["s"], F.col("at"), ["n"]).collect()
    want, sums = {}, Counter()
    for s, at, n in sorted(rows, key=lambda r: r[1]):
        sums[s] += n
        want[at] = sums[s]
    assert {r.at: r.n for r in got} == want and len(got) == len(rows)


def test_replay_gives_a_task_no_more_rows_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 500)
    root = data_dir("odd")
    rows = metric_docs(spark, root).count()
    got = op.detection_replay(spark, root)
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().toString() and rows > 8 * 500
    assert_matches_sql(got, root, op.DETECTION_REPLAY_SQL)


def made_tables(spark, folder: str) -> tuple[dict, dict]:
    """A roster of two racks and samples of their hosts, with long pauses, at whole minutes."""
    rng = random.Random(7)
    racks = {f"h{i}": ("c", None if i == 9 else f"r{i % 2}") for i in range(10)} | {"never": ("c", "r0")}
    samples = {}
    for host in [*racks, "stranger"]:
        minute, samples[host] = rng.randrange(60), []
        while minute < 1500 and host != "never":
            samples[host].append(minute)
            minute += rng.choice([5, 10, 20, 30] * 5 + [31, 45, 120])
    docs = [(i, START + timedelta(minutes=m), h) for i, (h, m) in enumerate((h, m) for h, x in samples.items() for m in x)]
    spark.createDataFrame(docs, "doc_id long, ts timestamp, host string").select(
        *[F.col(f.name) if f.name in ("doc_id", "ts", "host") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in METRIC_DOCS]).write.parquet(f"{folder}/metric_docs.parquet")
    spark.createDataFrame([(h, None, r, c, START) for h, (c, r) in racks.items()], NODE_ROSTER).write.parquet(
        f"{folder}/node_roster.parquet")
    return racks, samples


def test_rack_outages_equal_a_walk_minute_by_minute(spark, tmp_path):
    racks, samples = made_tables(spark, str(tmp_path))
    low, high = min(map(min, filter(None, samples.values()))), max(map(max, filter(None, samples.values())))
    down = {h: {m for a, b in zip([low, *x], [*x, high]) if b - a > 30 for m in range(a, b)}
            for h, x in samples.items() if x}
    want = []
    for rack in ("r0", "r1"):
        hosts, run = [h for h, (_, r) in racks.items() if r == rack and h in down], []
        for minute in range(low, high + 1):
            silent = [h for h in hosts if minute in down[h]]
            if len(silent) >= 2:
                run.append(silent)
            elif run:
                want.append((rack, minute - len(run), minute, max(map(len, run)), sorted({h for x in run for h in x})))
                run = []
    at = lambda t: round((t.replace(tzinfo=timezone.utc) - START) / timedelta(minutes=1))
    rows = op.rack_outages(spark, str(tmp_path)).withColumns(
        {c: F.convert_timezone(F.lit("UTC"), F.lit("UTC"), F.col(c).cast("timestamp_ntz")) for c in ("start_ts", "end_ts")})
    got = [(r.rack, at(r.start_ts), at(r.end_ts), r.peak_hosts, r.hosts) for r in rows.collect()]
    assert sorted(got) == sorted(want) and len(want) > 5


def test_a_repeated_delivery_changes_nothing(spark, tmp_path):
    root, path = data_dir("odd"), str(tmp_path / "rollup")
    day = F.to_date("ingest_ts")
    days = [r[0] for r in metric_docs(spark, root).select(day).distinct().orderBy(day).collect()]
    for d in [*days, days[0], days[-1]]:
        op.take_deliveries(metric_docs(spark, root).where(day == F.lit(d)), path)
    assert len(days) > 1
    assert_matches_sql(op.read_rollup(spark, path), root, op.ROLLUP_REFRESH_JOB_SQL)


def test_unusual_events(spark):
    root = data_dir("sf0.01")
    rows = op.cep_detection_job(spark, root).collect()
    train = [r for r in rows if r.side == "train"]
    assert all((r.side == "train") == (r.key < op.TRAINING_DAY[1]) and 0 <= r.score <= 1 for r in rows)
    assert len({(r.ms, r.component, r.method) for r in rows}) >= len({(r.ms, r.component, r.method, r.score) for r in rows})
    above = sorted(r.score for r in train)[-(len(train) // 100) - 1]  # so many scores may lie over the cut
    assert {r.event_id for r in rows if r.is_anomaly} == {r.event_id for r in rows if r.score > above}
    slowest = sorted(rows, key=lambda r: -r.ms)[:max(1, len(rows) // 100)]
    assert sum(r.score for r in slowest) / len(slowest) > sum(r.score for r in rows) / len(rows)
    table = read_anomalies(spark, table_dir(spark, "anomalies", root)).where("method = 'event_forest'")
    assert table.count() == sum(r.is_anomaly and r.side == "detect" for r in rows) > 0
