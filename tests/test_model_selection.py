"""Model comparison and validation jobs on the sample tables: what holds for any right result."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import cluster, relate
from gaugeworks.operators.prep import holdout_side
from gaugeworks.plans import classifiers, models, wide
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def labelled(spark):
    return classifiers.labelled(spark, data_dir("sf0.01"))


@pytest.fixture
def shared_labels(monkeypatch, labelled):
    """The jobs under test read one labelled frame instead of making their own."""
    monkeypatch.setattr(classifiers, "labelled", lambda spark, root: labelled)
    return labelled


def test_folds_cover_every_row_once(spark, shared_labels):
    rows = classifiers.kfold_scores(spark, "", folds=3).collect()
    assert [r.fold for r in rows] == [0, 1, 2] and sum(r.rows for r in rows) == shared_labels.count()
    assert all(r.accuracy > 0.9 for r in rows)  # normal rows alone are 99 %


def test_the_best_model_is_the_most_accurate(spark, shared_labels):
    rows = classifiers.model_compare(spark, "").collect()
    assert [r.method for r in rows] == list(classifiers.METHODS)
    assert [r.best for r in rows] == [r.accuracy == max(x.accuracy for x in rows) and not any(
        x.accuracy == r.accuracy for x in rows[:i]) for i, r in enumerate(rows)]


def test_validation_uses_the_later_rows(spark, shared_labels):
    split = 1772517600000
    assert classifiers.validation_score(spark, "", split).first().rows == shared_labels.where(F.col("minute") >= split).count()


def test_baseline_experiment_runs_every_fold(spark, shared_labels):
    row = classifiers.baseline_experiment(spark, "", repeats=1, folds=3).first()
    share = shared_labels.where("label = 0").count() / shared_labels.count()
    assert row.runs == 3 and abs(row.baseline_accuracy - share) < 0.01 and 0 <= row.p_value <= 1


def test_labels_follow_the_isolation_forest(spark, labelled):
    labels = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    _, scored = cluster.isolation_forest(models.stored_frame(spark, data_dir("sf0.01")), models.IDS, models.FEATURES)
    assert sum(n for label, n in labels.items() if label) == scored.where("anomaly").count()
    assert set(labels) == set(range(max(labels) + 1)) or min(set(labels) - {0}) >= 1


def test_mixture_flags_the_least_likely_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, *map(float, rng.normal(5 * (i % 2), 1, 2))) for i in range(990)] + [(990 + i, 40.0 + i, -40.0) for i in range(10)]
    _, out = cluster.gaussian_mixture(spark.createDataFrame(rows, "id long, x double, y double"), ["x", "y"], 2)
    found = out.collect()
    cut = max(r.log_likelihood for r in found if r.anomaly)
    assert all(r.anomaly == (r.log_likelihood <= cut) for r in found) and 5 <= sum(r.anomaly for r in found) <= 15


def test_holdout_sides_are_stable_and_near_their_share(spark):
    keys = spark.range(5000).withColumnRenamed("id", "key")
    side = lambda df: {r.key: r.side for r in df.select("key", holdout_side("key", 0.2, 7).alias("side")).collect()}
    assert side(keys) == side(keys.repartition(7)) and 850 < sum(s == "valid" for s in side(keys).values()) < 1150
    assert set(r.side for r in wide.holdout_split(spark, data_dir("sf0.01")).collect()) == {"train", "valid"}


def test_explanation_adds_each_anomaly_to_the_normal_rows(spark):
    rng = np.random.default_rng(4)
    data = [(i, *map(float, rng.normal(0, 1, 3)), int(i % 7 == 0)) for i in range(40)]
    got = relate.anomaly_explanation(spark.createDataFrame(data, "key long, a double, b double, c double, label int"),
                                     ["a", "b", "c"]).collect()
    normal = [r for r in data if not r[4]]
    want = {(r[0], x, y): np.mean([abs(row[i] - row[j]) for row in [*normal, r]])
            for r in data if r[4] for i, x in enumerate("abc", 1) for j, y in enumerate("abc", 1) if i < j}
    assert len(got) == len(want) and all(abs(want[r.key, r.c1, r.c2] - r[-1]) < 1e-9 for r in got)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_frame_diff_shows_what_copies_change(spark, data):
    root = data_dir(data)
    con = duck(root)
    once = wide.SYSTEM_FRAME_SQL
    frames = []
    for sql in (once, once.replace("SELECT DISTINCT * FROM metric_docs", "SELECT * FROM metric_docs")):
        rounded = ", ".join(f"round({c}, 6)" for c in wide.FRAME_COLUMNS)
        frames.append({tuple(r) for r in con.execute(f"SELECT key, {rounded} FROM ({sql})").fetchall()})
    got = wide.frame_diff(spark, root).collect()
    keys = lambda rows: sorted(r[0] for r in rows)
    assert keys(r for r in got if r.side == "a_only") == keys(frames[0] - frames[1])
    assert keys(r for r in got if r.side == "b_only") == keys(frames[1] - frames[0])
    assert all(r.copies == 1 for r in got)
