"""Density detection on a stream, softmax and linear regression, the catalog job and the CSV export,
each against numpy or against what must hold for any right result."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.operators.regress import least_squares, softmax_regression
from gaugeworks.plans import classifiers, combine, density, jobs, models, wide
from gaugeworks.plans.models import FEATURES
from gaugeworks.sources.csvio import IncompleteRows, read_csv_frame, write_csv_frame
from gaugeworks.sources.sinks import EmptyFrame, append_run, read_anomalies, table_dir
from gaugeworks.sources.tables import metric_docs
from gaugeworks.streaming.buckets import on_time
from tests.conftest import assert_matches_sql, data_dir


def values(df) -> tuple[list, np.ndarray]:
    rows = df.collect()
    return [(r.host, r.minute) for r in rows], np.array([[r[c] for c in FEATURES] for r in rows]).reshape(-1, len(FEATURES))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_streamed_minutes_far_from_dense_points(spark, data, tmp_path):
    root, end = data_dir(data), density.FIRST_DAY_ENDS
    got = density.stream_density_detection(spark, root, out=str(tmp_path / "o"), checkpoint=str(tmp_path / "c"))
    _, past = values(models.host_minute_frame(spark, root).where(F.col("minute") < end))
    ids, late = values(models.frames.host_minute_frame(on_time(metric_docs(spark, root))).where(F.col("minute") >= end))
    spread = np.where(past.std(axis=0) == 0, 1, past.std(axis=0))
    past, late = (past - past.mean(axis=0)) / spread, (late - past.mean(axis=0)) / spread
    distances = lambda x, y: np.sqrt(((x[:, None] - y[None]) ** 2).sum(axis=2))
    core = past[(distances(past, past) <= 0.9).sum(axis=1) >= 10]
    far = ~(distances(late, core) <= 0.9).any(axis=1)
    assert {(r.host, r.minute) for r in got.collect()} == {i for i, x in zip(ids, far) if x}
    assert len(core) and far.any() and not far.all()


def test_crowded_cells_give_few_points(spark):
    cell = F.when(F.col("id") < 5000, 0).otherwise(F.col("id"))
    points = spark.range(5020).select(cell.alias("g0"), cell.alias("g1"), cell.alias("g2"), F.struct("id").alias("point"))
    few = {r.g0: r["count"] for r in density.few_of_each_cell(points).groupBy("g0").count().collect()}
    assert few.keys() == {0, *range(5000, 5020)}  # no cell is left out
    assert 20 < few[0] < 130 and {few[g] for g in range(5000, 5020)} == {1}


def test_softmax_reaches_its_optimum(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(x), float(y), int(rng.choice([-1, 2, 5], p=[0.5, 0.3, 0.2]) if x < 0.5 else 5), i % 5 > 0)
            for i, (x, y) in enumerate(rng.normal(0, 1, (600, 2)))]
    data = spark.createDataFrame(rows, "id long, x double, y double, label int, train boolean")
    _, classes, out = softmax_regression(data, ["x", "y"], F.col("train"))
    done = out.where("train").collect()
    assert classes == [-1, 2, 5] and out.count() == 600
    p = np.array([r.probabilities for r in done])
    truth = np.array([[r.label == c for c in classes] for r in done])
    assert np.allclose(p.sum(axis=1), 1) and all(classes[int(np.argmax(r.probabilities))] == r.prediction for r in done)
    x = np.array([[1, r.x, r.y] for r in done])
    assert np.abs(x.T @ (p - truth)).max() / len(done) < 1e-4  # the gradient of the likelihood
    alone = softmax_regression(data.where("label = 2"), ["x", "y"], F.col("train"))[2].first()
    assert (alone.probabilities, alone.prediction) == ([1.0], 2)


def test_softmax_of_nearly_separate_groups(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 3, (900, 2))
    label = np.clip(x[:, 0] + 0.3 * x[:, 1] + rng.normal(0, 0.002, 900), 0.5, 3.4).astype(int)
    data = spark.createDataFrame([(*map(float, r), int(k)) for r, k in zip(x, label)], "x double, y double, label int").coalesce(1)
    _, classes, out = softmax_regression(data, ["x", "y"], F.lit(True))
    p = np.array([r.probabilities for r in out.collect()])
    slope = np.column_stack([np.ones(900), x]).T @ (p - (label[:, None] == classes)) / 900
    assert np.abs(slope).max() < 1e-10  # gradient steps alone end far earlier


def test_least_squares_with_large_and_small_columns(spark):
    rng = np.random.default_rng(2)
    x = rng.normal([3e9, 0.001, 7], [1e6, 1e-5, 2], (300, 3))
    y = x @ [2e-6, 4e3, -1] + rng.normal(0, 0.1, 300)
    data = spark.createDataFrame([(i % 2, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))],
                                 "run int, a double, b double, c double, y double")
    for fit in least_squares(data, "run", "y", ["a", "b", "c"]).collect():
        part = np.arange(300) % 2 == fit.run
        centred = x[part] - x[part].mean(axis=0)
        want = np.linalg.lstsq(centred / centred.std(axis=0), y[part] - y[part].mean(), rcond=None)[0] / centred.std(axis=0)
        assert np.allclose(fit.weights, want, rtol=1e-6) and math.isclose(fit.mean, y[part].mean())
        assert np.allclose(fit.intercept + x[part] @ fit.weights, y[part].mean() + centred @ want, atol=1e-6)


def test_regression_experiment_equals_numpy(spark):
    root = data_dir("sf0.01")
    ids, x = values(models.host_minute_frame(spark, root))
    target = FEATURES.index("shortterm")
    y, x = x[:, target], np.delete(x, target, axis=1)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    found = []
    got = {r.run: r for r in classifiers.regression_experiment(spark, root).collect()}
    for run in range(1, 11):
        train = np.array([int(hashlib.md5(f"{h}|{m}|{run}".encode()).hexdigest()[:8], 16) % 1000 < 666 for h, m in ids])
        guess = x[~train] @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        found.append(np.corrcoef(guess, y[~train])[0, 1])
        rmse = lambda g: math.sqrt(((y[~train] - g) ** 2).mean())
        want = (train.sum(), (~train).sum(), rmse(y[train].mean()), rmse(guess), found[-1])
        assert np.allclose(tuple(got[run])[1:6], want, rtol=1e-6)
    t = np.mean(found) / math.sqrt((0.1 + 0.334 / 0.666) * np.var(found, ddof=1))
    assert all(math.isclose(r.t_stat, t, rel_tol=1e-6) for r in got.values())


def test_csv_export_is_lossless_and_refuses_bad_frames(spark, tmp_path):
    path, schema = str(tmp_path / "csv"), "v double, key long, w double"
    exact = [(5e-324, 1, 1.7976931348623157e308), (0.1 + 0.2, 2, -0.0), (1 / 3, 3, float("inf")), (2.0**53 + 2, 4, 1e23)]
    frame = spark.createDataFrame(exact, schema).repartition(3)
    for _ in range(2):
        back = write_csv_frame(frame, path, require_complete=True)
        assert back.columns == ["key", "v", "w"]
        assert sorted((repr(r.v), r.key, repr(r.w)) for r in back.collect()) == sorted((repr(v), k, repr(w)) for v, k, w in exact)
    for bad, error in ((spark.createDataFrame([], schema), EmptyFrame), (frame.drop("key"), ValueError),
                       (spark.createDataFrame([(1.0, 1, None)], schema), IncompleteRows)):
        with pytest.raises(error):
            write_csv_frame(bad, path, require_complete=True)
        assert read_csv_frame(spark, path, back.schema).count() == len(exact)
    root = data_dir("sf0.01")
    assert_matches_sql(combine.frame_csv_export(spark, root), root, combine.FINAL_WIDE_FRAME_SQL)


def test_all_kinds_of_run_share_the_anomaly_table(spark, tmp_path):
    root, path = data_dir("sf0.01"), str(tmp_path / "anomalies")
    points = wide.point_detection_job(spark, root, path, "r1").count()
    flagged = jobs.detect_with_model_job(spark, root, name="shared", out=path).count()
    table = read_anomalies(spark, path)
    assert {r.method: r["count"] for r in table.groupBy("method").count().collect()} == {
        "point": points, "isolation_forest": flagged} and points and flagged
    assert table.where("method = 'point' AND (metric IS NULL OR threshold IS NULL OR time IS NULL)").count() == 0
    assert spark.read.parquet(path).columns == table.columns
    with pytest.raises(ValueError, match="extra"):
        append_run(spark.createDataFrame([(1, 2)], "key long, extra int"), path, "point", "r2")


def scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_time_bounds_reach_the_scan(spark):
    root = data_dir("sf0.01")
    for fn in (wide.key_range_exclusive, wide.composite_filter):
        found = scans(fn(spark, root))
        assert found and all("GreaterThanOrEqual(ts," in x and "LessThan(ts," in x for x in found)
    whole = models.host_minute_frame(spark, root)
    last = whole.agg(F.max("minute")).first()[0]
    want = sorted(whole.where(F.col("minute") > last - 900_000).collect())
    assert sorted(models.latest_rows(spark, root, 900_000, 60_000).collect()) == want


def test_jobs_build_the_frame_once(spark):
    root = data_dir("sf0.01")
    for fn in (wide.mean_normalise, wide.zscore_scale, wide.denormalise, wide.label_backjoin, wide.spearman_matrix,
               wide.mean_abs_distance, wide.euclid_distance, wide.anomaly_explanation):
        assert not any("metric_docs" in x for x in scans(fn(spark, root))), fn.__name__


def test_variance_selection_writes_the_reduced_frame(spark):
    root = data_dir("sf0.01")
    kept = sorted(r.column for r in wide.variance_select(spark, root).where("kept").collect())
    table = spark.read.parquet(table_dir(spark, "variance_selected", root))
    assert sorted(table.columns) == sorted(["key", *kept]) and table.count() == wide.frame(spark, root).count()
