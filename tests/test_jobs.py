"""Model life-cycle jobs: train, save, detect per cycle, stream detection."""

from gaugeworks.plans import jobs as j
from tests.conftest import data_dir


def test_train_then_detect_isolation_forest(spark, tmp_path):
    root = data_dir("sf0.01")
    trained = j.train_cluster_model_job(spark, root, "isolation_forest", "t1")
    assert trained.count() > 0 and trained.where("anomaly").count() >= 1
    out = str(tmp_path / "anomalies")
    first = j.detect_with_model_job(spark, root, "isolation_forest", "t1", out=out,
                                    cycle="c1").count()
    # A rerun of the same cycle replaces that cycle's rows instead of adding more.
    again = j.detect_with_model_job(spark, root, "isolation_forest", "t1", out=out,
                                    cycle="c1").count()
    assert first == again
    assert spark.read.parquet(out).count() == first


def test_train_then_detect_kmeans(spark, tmp_path):
    root = data_dir("sf0.01")
    trained = j.train_cluster_model_job(spark, root, "kmeans", "t2")
    assert trained.select("cluster").distinct().count() <= 4
    got = j.detect_with_model_job(spark, root, "kmeans", "t2", out=str(tmp_path / "a"))
    assert set(got.columns) == {"key", "value", "type"}


def test_train_classifier_job_saves_importances(spark):
    root = data_dir("sf0.01")
    imp = j.train_classifier_job(spark, root, "t3").collect()
    assert len(imp) == 33
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-6 or sum(r.importance for r in imp) == 0


def test_stream_model_detection_runs(spark, tmp_path):
    root = data_dir("odd")
    got = j.stream_model_detection(spark, root, out=str(tmp_path / "o"), checkpoint=str(tmp_path / "c"))
    assert got.columns == ["host", "minute", "anomaly_type"]
    assert got.where("anomaly_type <= 0").count() == 0
