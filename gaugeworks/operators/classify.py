"""Supervised classifiers on labelled feature frames, and their evaluation.

Random forest, decision tree, multilayer perceptron and Gaussian naive Bayes are
Spark ML estimators; :func:`fit` finds the perceptron's weights in numpy. The multi-class boosted ensemble (SAMME) is a driver loop
of distributed steps: each round fits a weighted decision stump, scores it with
one aggregate and updates the row weights as a column expression. Folds and
hold-out sides come from a hash of the row key and a seed, so they do not depend
on partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, MultilayerPerceptronClassifier,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators.cluster import assemble
from gaugeworks.operators.perceptron import fit_weights
from gaugeworks.session import ensure_checkpoint_dir


def row_key(cols: list[str]):
    return F.xxhash64(*[F.col(c) for c in cols])


def side_of(cols: list[str], ratio: float = 0.2, seed: int = 7):
    """'valid' for a hashed share ``ratio`` of rows, else 'train'; stable across runs."""
    h = F.pmod(F.xxhash64(row_key(cols), F.lit(seed)), F.lit(10_000))
    return F.when(h < F.lit(int(ratio * 10_000)), "valid").otherwise("train")


def fold_of(cols: list[str], folds: int, seed: int):
    return F.pmod(F.xxhash64(row_key(cols), F.lit(seed)), F.lit(folds)).cast("int")


def prepared(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    return assemble(df, features).withColumn("_y", F.col(label).cast("double"))


def estimator(method: str, classes: int, features: int, seed: int = 7, **params):
    """A Spark ML classifier by method name, reading 'features' and '_y'."""
    common = dict(featuresCol="features", labelCol="_y", predictionCol="prediction")
    if method == "random_forest":
        return RandomForestClassifier(seed=seed, numTrees=params.get("num_trees", 50),
                                      maxDepth=params.get("max_depth", 5),
                                      minInstancesPerNode=params.get("min_instances", 1),
                                      probabilityCol="probability", **common)
    if method == "decision_tree":
        return DecisionTreeClassifier(seed=seed, impurity=params.get("criterion", "gini"),
                                      maxDepth=params.get("max_depth", 5),
                                      minInstancesPerNode=params.get("min_instances", 1),
                                      probabilityCol="probability", **common)
    if method == "mlp":
        layers = [features, *params.get("hidden", (50, 20)), max(classes, 2)]
        scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
        return Pipeline(stages=[scaler, MultilayerPerceptronClassifier(
            seed=seed, layers=layers, maxIter=params.get("max_iter", 200), probabilityCol="probability",
            **common | {"featuresCol": "scaled"})])
    if method == "naive_bayes":
        return NaiveBayes(modelType="gaussian", probabilityCol="probability", **common)
    raise ValueError(f"unknown classifier {method}")


def fit(method: str, train: DataFrame, classes: int, features: int, seed: int = 7, **params):
    """A model of :func:`estimator`'s method and parameters, fitted to ``train``.

    The perceptron keeps Spark ML's scaling, first weights and model; only its passes over the rows
    run as larger matrix products.
    """
    if method != "mlp":
        return estimator(method, classes, features, seed, **params).fit(train)
    steps = params.pop("max_iter", 200)
    first = estimator(method, classes, features, seed, **params, max_iter=0)
    scaler, model = first.fit(train).stages
    sizes = first.getStages()[1].getLayers()
    weights = fit_weights(scaler.transform(train), "scaled", "_y", sizes, model.weights.toArray(), steps)
    last = first.getStages()[1].setInitialWeights(Vectors.dense(weights))
    return PipelineModel([scaler, last.fit(scaler.transform(train.limit(1)))])


def class_count(df: DataFrame, label: str = "label") -> int:
    top = df.agg(F.max(label)).first()[0]
    return int(top) + 1 if top is not None else 1


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows with prediction = label (a null on either side counts as wrong)."""
    hit = F.coalesce(F.col(prediction).cast("double") == F.col(label).cast("double"), F.lit(False))
    return pred.agg(
        F.when(F.count(F.lit(1)) > 0, F.sum(hit.cast("int")) / F.count(F.lit(1))).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"))


def side_accuracy(pred: DataFrame) -> DataFrame:
    """(side, accuracy, rows): the share of right predictions on the training and the validation rows."""
    return pred.groupBy("side").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"))


def importances(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """(feature, importance) of a tree ensemble."""
    return spark.createDataFrame([(c, float(v)) for c, v in zip(features, model.featureImportances.toArray())],
                                 "feature string, importance double")


def accuracy_value(pred: DataFrame, label: str = "label") -> float | None:
    return accuracy(pred, label).first()["accuracy"]


# ---------------------------------------------------------------- SAMME boosting


def _vote(pred_col: str, alpha: float):
    # Two-argument lambda: F.transform passes (element, index); index = class.
    return lambda v, k: v + F.when(F.col(pred_col) == k.cast("double"),
                                   F.lit(alpha)).otherwise(F.lit(0.0))


class BoostedStumps:
    """A fitted SAMME ensemble: stumps with their weights (alpha)."""

    def __init__(self, stumps: list, alphas: list[float], classes: int):
        self.stumps, self.alphas, self.classes = stumps, alphas, classes

    def transform(self, df: DataFrame) -> DataFrame:
        votes = F.array(*[F.lit(0.0)] * self.classes)
        out = df
        for i, (m, a) in enumerate(zip(self.stumps, self.alphas)):
            out = m.transform(out).withColumnRenamed("prediction", f"_p{i}").drop(
                "rawPrediction", "probability")
            votes = F.transform(votes, _vote(f"_p{i}", a))
        out = out.withColumn("_votes", votes)
        best = F.array_position(F.col("_votes"), F.array_max("_votes")) - 1
        return out.withColumn("prediction", best.cast("double")).drop(
            "_votes", *[f"_p{i}" for i in range(len(self.stumps))])


def samme(df: DataFrame, classes: int, rounds: int = 10, seed: int = 7) -> BoostedStumps:
    """Multi-class AdaBoost (SAMME) over decision stumps on prepared rows.

    All classes weigh the same at first, so that rare anomalies count as much as
    normal rows. Stops early when a stump finds no split, is no better than
    chance (err >= 1 - 1/K) or perfect; the weighted rows are checkpointed every five rounds so the plan
    does not grow with the number of rounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    k = max(classes, 2)
    sizes = {r["_y"]: r["count"] for r in df.groupBy("_y").count().collect()}  # a row per class
    share = sum(sizes.values()) / max(len(sizes), 1)
    weight = F.lit(1.0)
    for y, size in sizes.items():
        weight = F.when(F.col("_y") == y, share / size).otherwise(weight)
    cur = df.withColumn("_w", weight)
    stumps, alphas = [], []
    for m in range(rounds):
        stump = DecisionTreeClassifier(maxDepth=1, seed=seed + m, featuresCol="features",
                                       labelCol="_y", weightCol="_w").fit(cur)
        pred = stump.transform(cur)
        wrong = (F.col("prediction") != F.col("_y")).cast("double")
        err = pred.agg((F.sum(F.col("_w") * wrong) / F.sum("_w")).alias("e")).first()["e"]
        if err is None:
            break
        if err >= 1.0 - 1.0 / k or stump.numNodes == 1:
            if not stumps:
                stumps, alphas = [stump], [1.0]
            break
        alpha = math.log((1.0 - err) / max(err, 1e-12)) + math.log(k - 1)
        stumps.append(stump)
        alphas.append(alpha)
        if err <= 0:
            break
        cur = pred.select(*df.columns, (F.col("_w") * F.exp(F.lit(alpha) * wrong)).alias("_w"))
        if (m + 1) % 5 == 0:
            cur = cur.checkpoint(eager=True)
    return BoostedStumps(stumps, alphas, k)


# ---------------------------------------------------------------- statistics


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(c) > 1e-300 else 1e300
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(c) > 1e-300 else 1e300
        de = d * c
        h *= de
        if abs(de - 1.0) < 1e-12:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log(1 - x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def t_two_sided_p(t: float, dof: int) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    return _betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def corrected_paired_t(diffs: list[float], test_share: float) -> tuple[float, float]:
    """Nadeau-Bengio corrected resampled t-test on per-fold score differences.

    t = mean / sqrt((1 / k + n_test / n_train) * variance); returns (t, p).
    """
    k = len(diffs)
    mean = sum(diffs) / k
    var = sum((d - mean) ** 2 for d in diffs) / (k - 1) if k > 1 else 0.0
    ratio = test_share / (1.0 - test_share)
    denom = math.sqrt((1.0 / k + ratio) * var)
    if denom == 0:
        t = 0.0 if mean == 0 else math.copysign(float("inf"), mean)
        return t, (1.0 if mean == 0 else 0.0)
    t = mean / denom
    return t, t_two_sided_p(t, k - 1)


def probabilities(pred: DataFrame, ids: list[str]) -> DataFrame:
    """Tall (ids, class, probability) rows from a probability vector column."""
    arr = vector_to_array("probability")
    return pred.select(*ids, F.posexplode(arr).alias("class", "probability")).withColumn(
        "class", F.col("class").cast("int"))
