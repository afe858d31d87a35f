"""Softmax and least-squares regression without penalty."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.cluster import assemble

TOLERANCE = 1e-10  # of the first loss: a step that gains less ends the fit
NEWTON_WEIGHTS = 2000  # up to so many weights, their matrix of second derivatives is small (32 MB)
STEP_ROWS = 2048


def _derivatives(rows: DataFrame, weights: np.ndarray, loss: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss of the softmax ``weights`` (class, feature) on ``rows`` (class, features), summed
    over all tasks, with its first and second derivatives.

    Rows that are all but decided, measured by the ``loss`` so far, hardly bend the loss and stay
    out of the second derivatives.
    """
    classes, size = weights.shape
    names, schema = ["part", "sums"], "part int, sums binary"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, slope = np.zeros(2), np.zeros((classes, size))
        own, mixed = np.zeros((classes, size * size)), np.zeros((classes * size, classes * size))
        for batch in batches:
            every = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for at in range(0, len(every), STEP_ROWS):
                y, x = every[at:at + STEP_ROWS, 0].astype(int), every[at:at + STEP_ROWS, 1:]
                z = x @ weights.T
                z -= z.max(axis=1, keepdims=True)
                norm = np.log(np.exp(z).sum(axis=1))
                p = np.exp(z - norm[:, None])
                total += (norm - z[np.arange(len(y)), y]).sum(), len(y)
                off = p.copy()
                off[np.arange(len(y)), y] -= 1
                slope += off.T @ x
                undecided = 1 - p.max(axis=1) > 1e-6 * loss
                p, x = p[undecided], x[undecided]
                own += p.T @ (x[:, :, None] * x[:, None, :]).reshape(-1, size * size)
                both = (p[:, :, None] * x[:, None, :]).reshape(-1, classes * size)
                mixed += both.T @ both
        bend = -mixed.reshape(classes, size, classes, size)
        bend[np.arange(classes), :, np.arange(classes), :] += own.reshape(classes, size, size)
        yield pa.record_batch([pa.array(range(classes), pa.int32()), pa.array(
            [np.concatenate([total, slope[k], bend[k].ravel()]).tobytes() for k in range(classes)], pa.binary())], names=names)

    def merge(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_buffer()) for x in table["sums"])
        return pa.table([table["part"].slice(0, 1), pa.array([sums.tobytes()], pa.binary())], names=names)

    found = rows.mapInArrow(add, schema).groupBy("part").applyInArrow(merge, schema).toArrow().sort_by("part")
    sums = np.array([np.frombuffer(x.as_buffer()) for x in found["sums"]])
    count = sums[0, 1]
    return sums[0, 0] / count, sums[:, 2:2 + size].ravel() / count, sums[:, 2 + size:].reshape(
        classes * size, -1) / count


def newton_softmax(rows: DataFrame, shares: np.ndarray, size: int) -> np.ndarray:
    """Softmax weights (class, feature) that minimise the mean loss on ``rows``: a class, 1 and the
    other ``size`` - 1 features. ``shares`` are the classes' shares of the rows.

    Newton's method with damping. Each step reads the rows once, and it takes some dozens of steps
    where gradients alone need a thousand.
    """
    weights = np.zeros((len(shares), size))
    weights[:, 0] = np.log(shares)
    loss, slope, bend = _derivatives(rows, weights, 0.0)
    first, damping = loss, 0.1
    while damping < 1e12:
        scale = np.diag(bend)
        step = np.linalg.solve(bend + np.diag(damping * scale + 1e-13), -slope)
        tried = weights + step.reshape(weights.shape)
        new = _derivatives(rows, tried, loss)
        expected = -(slope @ step + step @ bend @ step / 2)
        gain = loss - new[0]
        if not gain > 0:
            if expected <= TOLERANCE * first:
                break
            damping *= 8
            continue
        damping *= 0.1 if gain > 0.5 * expected else 1 if gain > 0.2 * expected else 4
        weights, (loss, slope, bend) = tried, new
        if gain <= TOLERANCE * first:
            break
    return weights


def _newton_model(rows: DataFrame, features: list[str], classes: int) -> LogisticRegressionModel:
    """A Spark model with the weights that Newton's method finds for ``_class`` on ``rows``."""
    known = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    mean = np.array([known[f"m{i}"] for i in range(len(features))])
    spread = np.array([known[f"s{i}"] or 1.0 for i in range(len(features))])
    sizes = {int(r["_class"]): r["count"] for r in rows.groupBy("_class").count().collect()}
    z = rows.select("_class", F.lit(1.0).alias("_one"), *[
        ((F.col(c) - float(m)) / float(s)).alias(f"z{i}") for i, (c, m, s) in enumerate(zip(features, mean, spread))]).persist()
    try:
        weights = newton_softmax(z, np.array([sizes[k] for k in range(classes)]) / sum(sizes.values()), len(features) + 1)
    finally:
        z.unpersist()
    weights -= weights.mean(axis=0)  # the same for all classes, so it changes no probability
    slopes = weights[:, 1:] / spread
    start = weights[:, 0] - slopes @ mean
    sc = rows.sparkSession.sparkContext
    return LogisticRegressionModel(sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        "softmax", _py2java(sc, DenseMatrix(classes, len(features), slopes.ravel(), True)),
        _py2java(sc, DenseVector(start)), classes, True))


def softmax_regression(rows: DataFrame, features: list[str], train: Column, label: str = "label"):
    """(model, classes, rows with ``probabilities`` and ``prediction``), fitted on the ``train`` rows.

    ``probabilities`` has one entry for each label among the train rows, in ascending order, and
    ``prediction`` is the label with the largest. The fit goes on until the likelihood stops
    rising: by Newton's method, or by gradients where there are very many classes. With a single
    class there is nothing to fit: its probability is 1 and the model None.
    """
    classes = [r[0] for r in rows.where(train).select(label).distinct().orderBy(label).collect()]
    if len(classes) < 2:
        sure = rows.withColumn("probabilities", F.array(*[F.lit(1.0) for _ in classes]))
        return None, classes, sure.withColumn("prediction", F.lit(classes[0] if classes else None).cast("int"))
    known = F.array(*map(F.lit, classes))
    ready = assemble(rows, features).withColumn("_class", (F.array_position(known, F.col(label)) - 1).cast("double"))
    if len(classes) * (len(features) + 1) <= NEWTON_WEIGHTS:
        model = _newton_model(ready.where(train), features, len(classes))
    else:
        model = LogisticRegression(family="multinomial", labelCol="_class", maxIter=1000, tol=TOLERANCE).fit(ready.where(train))
    out = model.transform(ready).withColumn("probabilities", vector_to_array("probability"))
    return model, classes, out.select(*rows.columns, "probabilities", F.element_at(
        known, (F.col("prediction") + 1).cast("int")).alias("prediction"))


def least_squares(rows: DataFrame, by: str, target: str, predictors: list[str]) -> DataFrame:
    """(by, rows, mean, intercept, weights): an ordinary least-squares fit for each value of ``by``.

    One pass sums the products of all columns; each fit is then a small system of equations.
    Columns are centred and scaled by common values first, which keeps large ones from drowning
    small ones. Where the solution isn't unique, the one with the shortest weights is taken.
    """
    spark, columns = rows.sparkSession, [*predictors, target]
    scale = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    schema = f"{by} {rows.schema[by].dataType.simpleString()}, rows long, mean double, intercept double, weights array<double>"
    if scale["m0"] is None:
        return spark.createDataFrame([], schema)
    size = len(columns)
    mean = np.array([scale[f"m{i}"] for i in range(size)])
    spread = np.array([scale[f"s{i}"] or 1.0 for i in range(size)])
    z = rows.select(by, F.lit(1.0).alias("z0"), *[
        ((F.col(c) - float(m)) / float(s)).alias(f"z{i}") for i, (c, m, s) in enumerate(zip(columns, mean, spread), 1)])
    pairs = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
    sums = z.groupBy(by).agg(*[F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"p{i}_{j}") for i, j in pairs]).collect()
    fits = []
    for row in sums:
        products = np.zeros((size + 1, size + 1))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"p{i}_{j}"]
        weights = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0]
        slopes = weights[1:] * spread[-1] / spread[:-1]
        start = mean[-1] + weights[0] * spread[-1] - float(slopes @ mean[:-1])
        centre = mean[-1] + products[0, -1] / products[0, 0] * spread[-1]
        fits.append((row[by], round(products[0, 0]), float(centre), float(start), slopes.tolist()))
    return spark.createDataFrame(fits, schema)
