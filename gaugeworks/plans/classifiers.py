"""Supervised jobs: classifiers trained on generated labels of the host-minute frame,
their evaluation, model selection and the detection run with a saved model."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import classify as cf
from gaugeworks.operators.cluster import dbscan
from gaugeworks.operators.regress import least_squares, softmax_regression
from gaugeworks.plans.models import (FEATURES, IDS, label_rows, latest_rows, standardised_frame,
                                     stored_frame)
from gaugeworks.session import ensure_checkpoint_dir
from gaugeworks.sources.catalog import UnknownModel, check_columns, find_model, save_model

SEED = 7
PRED_COLUMNS = [*IDS, "side", "label", "prediction"]


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """The host-minute frame with generated labels and a stable train / valid side,
    checkpointed once so every model of a job sees the same rows."""
    ensure_checkpoint_dir(spark)
    frame = label_rows(stored_frame(spark, root), IDS, FEATURES)
    rows = cf.prepared(frame, FEATURES).withColumn("side", cf.side_of(IDS, 0.2, SEED))
    return rows.checkpoint(eager=True)


def _fit_predict(rows: DataFrame, method: str, **params):
    classes = cf.class_count(rows)
    train = rows.where(F.col("side") == "train")
    if method == "adaboost":
        model = cf.samme(train, classes, params.get("rounds", 10), SEED)
    else:
        model = cf.fit(method, train, classes, len(FEATURES), SEED, **params)
    return model, model.transform(rows)


def _predictions(pred: DataFrame, *more: str) -> DataFrame:
    return pred.select(*IDS, "side", "label", F.col("prediction").cast("int").alias("prediction"), *more)


def random_forest_classifier(spark: SparkSession, root: str, name: str = "host_minute"
                             ) -> DataFrame:
    """Random forest on the generated labels; per row its side, label, prediction and
    class probabilities. The model is saved under its method and name, with the accuracy on
    the training and the validation rows and each feature's importance."""
    model, pred = _fit_predict(labelled(spark, root), "random_forest")

    def save(path: str) -> None:
        model.write().save(f"{path}/model")
        cf.importances(spark, model, FEATURES).write.parquet(f"{path}/importances")
        cf.side_accuracy(pred).write.parquet(f"{path}/accuracy")

    save_model(spark, root, "random_forest", name, FEATURES, save)
    return _predictions(pred.withColumn("probability", cf.vector_to_array("probability")),
                        "probability")


def decision_tree_classifier(spark: SparkSession, root: str, criterion: str = "entropy",
                             max_depth: int = 8, min_instances: int = 2) -> DataFrame:
    """A single decision tree with the given split criterion and depth limits."""
    _, pred = _fit_predict(labelled(spark, root), "decision_tree", criterion=criterion,
                           max_depth=max_depth, min_instances=min_instances)
    return _predictions(pred)


def mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Multilayer perceptron with hidden layers of 50 and 20 units."""
    _, pred = _fit_predict(labelled(spark, root), "mlp", hidden=(50, 20))
    return _predictions(pred)


def adaboost_classifier(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """Multi-class boosted decision stumps (SAMME), rows reweighted each round."""
    _, pred = _fit_predict(labelled(spark, root), "adaboost", rounds=rounds)
    return _predictions(pred)


def naive_bayes_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes."""
    _, pred = _fit_predict(labelled(spark, root), "naive_bayes")
    return _predictions(pred)


def feature_importance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 11 features ranked by random-forest importance (rank 1 = most important)."""
    model, _ = _fit_predict(labelled(spark, root), "random_forest")
    imp = model.featureImportances.toArray()
    order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], FEATURES[i]))
    rows = [(r + 1, FEATURES[i], float(imp[i])) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def membership_probability(spark: SparkSession, root: str) -> DataFrame:
    """Per row and class, the random forest's predicted probability."""
    _, pred = _fit_predict(labelled(spark, root), "random_forest")
    return cf.probabilities(pred, IDS)


def accuracy_score(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the random forest on its validation rows."""
    _, pred = _fit_predict(labelled(spark, root), "random_forest")
    return cf.accuracy(pred.where(F.col("side") == "valid"))


METHODS = ("random_forest", "decision_tree", "mlp", "naive_bayes", "adaboost")


def model_compare(spark: SparkSession, root: str) -> DataFrame:
    """Every classifier scored on the same validation rows; the best is flagged (ties go
    to the earlier method in the list)."""
    rows = labelled(spark, root)
    scores = []
    for m in METHODS:
        _, pred = _fit_predict(rows, m)
        scores.append((m, cf.accuracy_value(pred.where(F.col("side") == "valid"))))
    valid = [s for s in scores if s[1] is not None]
    best = max(valid, key=lambda s: s[1])[0] if valid else None
    out = [(i, m, a, m == best) for i, (m, a) in enumerate(scores)]
    return spark.createDataFrame(out, "position int, method string, accuracy double, best boolean")


def kfold_scores(spark: SparkSession, root: str, folds: int = 10, seed: int = SEED) -> DataFrame:
    """Random-forest accuracy per fold of a 10-fold cross-validation (seed 7)."""
    rows = labelled(spark, root).withColumn("_fold", cf.fold_of(IDS, folds, seed))
    classes = cf.class_count(rows)
    out = []
    for f in range(folds):
        train, test = rows.where(F.col("_fold") != f), rows.where(F.col("_fold") == f)
        model = cf.estimator("random_forest", classes, len(FEATURES), seed).fit(train)
        out.append((f, cf.accuracy_value(model.transform(test)), test.count()))
    return spark.createDataFrame(out, "fold int, accuracy double, rows long")


GRID = {"num_trees": [5, 10, 20, 30, 40, 50], "max_depth": [3, 5, 8],
        "min_instances": [1, 2, 4]}


def grid_search(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """A 6 x 3 x 3 random-forest grid scored by 5-fold cross-validation on stable
    hash folds; one row per setting with its mean accuracy, the best flagged."""
    rows = labelled(spark, root).withColumn("_fold", cf.fold_of(IDS, folds, SEED))
    est = cf.estimator("random_forest", cf.class_count(rows), len(FEATURES), SEED)
    grid = (ParamGridBuilder().addGrid(est.numTrees, GRID["num_trees"])
            .addGrid(est.maxDepth, GRID["max_depth"])
            .addGrid(est.minInstancesPerNode, GRID["min_instances"]).build())
    ev = MulticlassClassificationEvaluator(labelCol="_y", predictionCol="prediction",
                                           metricName="accuracy")
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=ev, foldCol="_fold",
                        numFolds=folds, parallelism=4, seed=SEED).fit(rows)
    out = []
    for pm, score in zip(grid, cv.avgMetrics):
        vals = {p.name: v for p, v in pm.items()}
        out.append((int(vals["numTrees"]), int(vals["maxDepth"]),
                    int(vals["minInstancesPerNode"]), float(score)))
    best = max(range(len(out)), key=lambda i: (out[i][3], -i))
    return spark.createDataFrame(
        [(*o, i == best) for i, o in enumerate(out)],
        "num_trees int, max_depth int, min_instances int, cv_accuracy double, best boolean")


def validation_score(spark: SparkSession, root: str,
                     split_minute: int = 1772517600000) -> DataFrame:
    """Train on minutes before ``split_minute`` and score on the later frame."""
    rows = labelled(spark, root)
    early = rows.where(F.col("minute") < split_minute)
    late = rows.where(F.col("minute") >= split_minute)
    model = cf.estimator("random_forest", cf.class_count(rows), len(FEATURES), SEED).fit(early)
    return cf.accuracy(model.transform(late))


def baseline_experiment(spark: SparkSession, root: str, repeats: int = 3, folds: int = 5
                        ) -> DataFrame:
    """Majority-class baseline against a decision tree over repeated k-fold
    cross-validation, compared by the corrected paired t-test."""
    rows = labelled(spark, root)
    classes = cf.class_count(rows)
    base, tree = [], []
    for r in range(repeats):
        fr = rows.withColumn("_fold", cf.fold_of(IDS, folds, SEED + r))
        for f in range(folds):
            train, test = fr.where(F.col("_fold") != f), fr.where(F.col("_fold") == f)
            major = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()
            guess = major["label"] if major else 0
            base.append(cf.accuracy_value(test.withColumn("prediction", F.lit(guess))) or 0.0)
            model = cf.estimator("decision_tree", classes, len(FEATURES), SEED).fit(train)
            tree.append(cf.accuracy_value(model.transform(test)) or 0.0)
    t, p = cf.corrected_paired_t([b - a for a, b in zip(base, tree)], 1.0 / folds)
    return spark.createDataFrame(
        [(sum(base) / len(base), sum(tree) / len(tree), len(base), t, p)],
        "baseline_accuracy double, tree_accuracy double, runs int, t double, p_value double")


def saved_forest(spark: SparkSession, root: str, name: str = "host_minute"
                 ) -> RandomForestClassificationModel:
    """The catalogued host-minute random forest of this name, trained first when the
    catalog has none; a model trained on other columns is refused."""
    try:
        path, features = find_model(spark, root, "random_forest", name)
    except UnknownModel:
        random_forest_classifier(spark, root, name)
        path, features = find_model(spark, root, "random_forest", name)
    check_columns(list(FEATURES), features)
    return RandomForestClassificationModel.load(f"{path}/model")


def classifier_detection(spark: SparkSession, root: str, name: str = "host_minute",
                         window_ms: int = 900_000) -> DataFrame:
    """Apply the saved random forest to the host-minute rows of the last 15 minutes and
    report the rows it predicts as anomalous (class > 0) with their anomaly type."""
    model = saved_forest(spark, root, name)
    pred = model.transform(cf.assemble(latest_rows(spark, root, window_ms), FEATURES))
    return pred.where(F.col("prediction") > 0).select(
        *IDS, F.col("prediction").cast("int").alias("anomaly_type"))


def softmax_classifier(spark: SparkSession, root: str, name: str = "host_minute") -> DataFrame:
    """Softmax regression on the density clusters of the host-minute frame: each row's class
    probabilities and prediction. Saved with its classes and its accuracy on both sides."""
    ensure_checkpoint_dir(spark)
    clusters = dbscan(standardised_frame(spark, root), IDS, FEATURES).select(*IDS, *FEATURES, "label")
    rows = clusters.withColumn("side", cf.side_of(IDS, 0.2, SEED)).checkpoint()
    model, classes, out = softmax_regression(rows, FEATURES, F.col("side") == "train")

    def save(path: str) -> None:
        spark.createDataFrame([(c,) for c in classes], "label int").coalesce(1).write.parquet(f"{path}/classes")
        cf.side_accuracy(out).write.parquet(f"{path}/accuracy")
        if model is not None:
            model.write().save(f"{path}/model")

    save_model(spark, root, "softmax", name, FEATURES, save)
    return out.select(*IDS, "side", "label", "prediction", "probabilities")


def regression_experiment(spark: SparkSession, root: str, runs: int = 10) -> DataFrame:
    """Short-term load predicted by its mean and by linear regression on the other ten fields, over
    random splits: errors, correlation, and a corrected paired t-test of the correlations."""
    predictors = [c for c in FEATURES if c != "shortterm"]
    frame = stored_frame(spark, root).withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs))))
    digest = F.md5(F.concat_ws("|", "host", "minute", "run").cast("binary"))
    split = frame.withColumn("train", F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") % 1000 < 666)
    fits = least_squares(split.where("train"), "run", "shortterm", predictors)
    judged = split.where("NOT train").join(F.broadcast(fits), "run")  # one row for each run
    linear = F.col("intercept") + sum(F.col(c) * F.col("weights")[i] for i, c in enumerate(predictors))
    rmse = lambda guess: F.sqrt(F.avg((F.col("shortterm") - guess) ** 2))
    scores = judged.groupBy("run").agg(
        F.count(F.lit(1)).alias("test_rows"), rmse(F.col("mean")).alias("baseline_rmse"),
        rmse(linear).alias("linear_rmse"), F.nanvl(F.corr(linear, "shortterm"), F.lit(None)).alias("linear_correlation"))
    lines = spark.range(1, runs + 1).select(F.col("id").cast("int").alias("run")).join(
        fits.select("run", F.col("rows").alias("train_rows")), "run", "left").join(scores, "run", "left").checkpoint()
    found = [r.linear_correlation for r in lines.collect()]
    t = cf.corrected_paired_t(found, 0.334)[0] if None not in found and len(set(found)) > 1 else None
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return lines.select("run", zero("train_rows"), zero("test_rows"), "baseline_rmse", "linear_rmse",
                        "linear_correlation", F.lit(t).cast("double").alias("t_stat"))
