"""Streaming jobs: output tables against SQL, with files in order, out of order, and after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from gaugeworks.plans import alerts as a
from gaugeworks.plans import streams as s
from gaugeworks.plans import jobs
from gaugeworks.sources.tables import metric_docs
from gaugeworks.streaming.buckets import BUCKET_SCHEMA
from gaugeworks.streaming.runner import read_output
from tests.conftest import assert_matches_sql, data_dir, rows_of

CASES = [
    (s.stream_point_detection_job, s.STREAM_POINT_DETECTION_JOB_SQL),
    (s.stream_histogram, s.STREAM_HISTOGRAM_SQL),
    (s.stream_alert_throttle, a.ALERT_THROTTLE_SQL),
    (s.host_daily_health, s.HOST_DAILY_HEALTH_SQL),
    (s.anomalies_by_role, s.ANOMALIES_BY_ROLE_SQL),
    (s.anomaly_upsert, s.ANOMALY_UPSERT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, fn, sql, data):
    root = data_dir(data)
    assert_matches_sql(fn(spark, root), root, sql)


def test_rerun_resumes_without_repeats(spark, tmp_path):
    root = data_dir("odd")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = sorted(rows_of(s.stream_histogram(spark, root, out, ck))[1], key=str)
    again = sorted(rows_of(s.stream_histogram(spark, root, out, ck))[1], key=str)
    assert first == again


def test_throttle_stream_equals_batch(spark, tmp_path):
    root = data_dir("sf0.01")
    got = {r.fire_id for r in s.stream_alert_throttle(spark, root, str(tmp_path / "o"),
                                                      str(tmp_path / "c")).collect()}
    want = {r.fire_id for r in a.alert_throttle(spark, root).collect()}
    assert got == want


def parts_of(spark, root, folder, order):
    """The documents as a folder of files, one for each eighth of the time span, written in ``order``."""
    docs = metric_docs(spark, root).repartitionByRange(8, F.unix_millis("ts")).withColumn("part", F.spark_partition_id())
    docs.write.partitionBy("part").parquet(f"{folder}/cut")
    for nth, part in enumerate(order):
        yield nth, lambda part=part, nth=nth: os.rename(
            f"{folder}/cut/part={part}", f"{folder}/in/metric_docs.parquet/nth={nth}")


@pytest.mark.parametrize("order", [range(8), [5, 6, 7, 4, 0, 3, 1, 2]], ids=["in order", "out of order"])
def test_the_table_equals_the_batch_however_files_arrive(spark, tmp_path, order):
    root, folder = data_dir("odd"), str(tmp_path)
    os.makedirs(f"{folder}/in/metric_docs.parquet")
    out, points = f"{folder}/out", f"{folder}/points"
    for t in ("threshold_rules",):
        os.symlink(f"{root}/{t}.parquet", f"{folder}/in/{t}.parquet")
    for nth, arrive in parts_of(spark, root, folder, order):
        arrive()
        if nth in (2, 3, 7):  # each run goes on where the last one stopped
            s.stream_histogram(spark, f"{folder}/in", out, f"{folder}/c1", files_per_trigger=1)
            s.stream_point_detection(spark, f"{folder}/in", points, f"{folder}/c2", files_per_trigger=2)
    assert_matches_sql(read_output(spark, out, "buckets", BUCKET_SCHEMA), root, s.STREAM_HISTOGRAM_SQL)
    assert_matches_sql(read_output(spark, points, "anomalies", s.POINT_SCHEMA), root, s.STREAM_POINT_DETECTION_JOB_SQL)
    wide = jobs.stream_model_detection(spark, f"{folder}/in", "split", f"{folder}/m", f"{folder}/c3", 3)
    whole = jobs.stream_model_detection(spark, f"{folder}/in", "split", f"{folder}/w", f"{folder}/c4")
    assert sorted(wide.collect()) == sorted(whole.collect())
