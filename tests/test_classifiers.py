"""Classifiers: held-out accuracy on a separable set, boosting, t-test and the jobs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import classify as cf
from gaugeworks.plans import classifiers as c
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def separable(spark):
    rng = np.random.default_rng(5)
    # made-up three-class data: class = band of the first feature, noise elsewhere
    x = rng.uniform(0, 3, size=(600, 3))
    y = np.floor(x[:, 0]).astype(int)
    rows = [(f"h{i % 5}", int(i), *map(float, v), int(t)) for i, (v, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "host string, minute long, a double, b double, c double, label int")
    return cf.prepared(df, ["a", "b", "c"]).withColumn("side", cf.side_of(["host", "minute"]))


@pytest.mark.parametrize("method", ["random_forest", "decision_tree", "mlp", "naive_bayes"])
def test_held_out_accuracy_beats_majority(separable, method):
    train = separable.where("side = 'train'")
    valid = separable.where("side = 'valid'")
    model = cf.estimator(method, 3, 3, 7, max_iter=300).fit(train)
    acc = cf.accuracy_value(model.transform(valid))
    assert acc > 0.6


def test_samme_not_worse_than_first_stump(separable):
    train = separable.where("side = 'train'")
    one = cf.samme(train, 3, rounds=1)
    many = cf.samme(train, 3, rounds=10)
    acc1 = cf.accuracy_value(one.transform(train))
    accn = cf.accuracy_value(many.transform(train))
    assert accn >= acc1 - 1e-9
    assert accn > 0.9


def test_samme_finds_rare_anomalies_among_normal_rows(spark):
    rng = np.random.default_rng(3)
    # made-up rows: one in five of those with a high first feature is an anomaly
    x = rng.uniform(0, 1, size=(1000, 2))
    y = (x[:, 0] > 0.9) & (np.arange(1000) % 5 == 0)
    df = spark.createDataFrame([(*map(float, v), int(t)) for v, t in zip(x, y)],
                               "a double, b double, label int")
    rows = cf.prepared(df, ["a", "b"])
    found = cf.samme(rows, 2, rounds=5).transform(rows).where("label = 1")
    assert found.where("prediction = 1").count() >= 0.8 * y.sum() > 0


def test_accuracy_counts_nulls_as_wrong(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, 1.0), (1, None)],
                               "label int, prediction double")
    r = cf.accuracy(df).first()
    assert r.rows == 4 and math.isclose(r.accuracy, 0.5)


def test_t_distribution_p_values():
    assert math.isclose(cf.t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-5)
    assert math.isclose(cf.t_two_sided_p(0.0, 5), 1.0)
    t, p = cf.corrected_paired_t([0.1, 0.12, 0.08, 0.11, 0.09], 0.2)
    assert t > 0 and 0 <= p <= 1


def test_classifier_jobs_run(spark):
    root = data_dir("odd")
    pred = c.random_forest_classifier(spark, root)
    assert set(pred.columns) >= {"host", "minute", "side", "label", "prediction", "probability"}
    acc = c.accuracy_score(spark, root).first()
    assert acc.accuracy is None or 0 <= acc.accuracy <= 1
    ranking = c.feature_importance_ranking(spark, root).collect()
    assert [r.rank for r in ranking] == list(range(1, 12))
    probs = c.membership_probability(spark, root)
    sums = probs.groupBy("host", "minute").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-6 for r in sums)
    det = c.classifier_detection(spark, root)
    assert det.columns == ["host", "minute", "anomaly_type"]


def test_perceptron_fits_as_well_as_the_estimator(spark):
    import random
    rng = random.Random(4)
    # made-up rows: three rings around the origin, with a few wrong labels
    points = [(i, rng.uniform(-3, 3), rng.uniform(-3, 3)) for i in range(600)]
    rows = cf.prepared(spark.createDataFrame(
        [(i, a, b, rng.randrange(3) if i % 50 == 0 else min(2, int((a * a + b * b) ** 0.5))) for i, a, b in points],
        "id int, a double, b double, label int").coalesce(1), ["a", "b"]).cache()
    ours = cf.accuracy_value(cf.fit("mlp", rows, 3, 2, 7, hidden=(8, 5), max_iter=60).transform(rows))
    theirs = cf.accuracy_value(cf.estimator("mlp", 3, 2, 7, hidden=(8, 5), max_iter=60).fit(rows).transform(rows))
    assert ours > 0.9 and ours >= theirs - 0.02
