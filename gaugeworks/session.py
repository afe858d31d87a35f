"""Session construction and the shared folder that jobs write tables into."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(app: str = "gaugeworks", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow transfer on.

    On a cluster leave ``master`` unset and let the launcher choose; the shuffle
    partition count then stays at the cluster's setting unless given here, and
    AQE coalesces small partitions at run time. Streaming state (alert throttling)
    lives in RocksDB on local disk rather than on the JVM heap, so it can outgrow
    executor memory.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local session without the setting gets a private temporary folder, which is
    also registered as the checkpoint directory so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app_id = sc.applicationId
    if app_id not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "checkpoints and the tables it writes")
        _LOCAL_DIRS[app_id] = tempfile.mkdtemp(prefix="gaugeworks-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(_LOCAL_DIRS[app_id], "checkpoints"))
    return _LOCAL_DIRS[app_id]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_dir(spark, 'tables', 'anomalies')``."""
    return "/".join([shared_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a shared directory to go to."""
    shared_root(spark)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
