"""Stream sources, idempotent micro-batch sinks and finite runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.session import is_folder
from gaugeworks.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """An input table as a file stream with its declared schema (never inferred).

    A table that is a folder of parts is streamed as that folder; a single file
    is streamed from its parent folder through a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(root, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def batch_writer(out: str, fn: Callable[[DataFrame], dict[str, DataFrame]]):
    """A foreachBatch function writing each output of ``fn`` under
    ``<out>/<output>/batch_id=<n>``, replacing that folder: a retried micro-batch
    overwrites its own earlier attempt, so every batch lands exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in fn(batch).items():
            df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
    return write


def run_available(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None],
                  mode: str = "append", timeout_s: int | None = None) -> None:
    """Process everything the source holds now, then stop. A rerun resumes from the
    checkpoint: batches already committed are neither lost nor repeated."""
    q = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


def read_output(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """One output table of a stream; empty (with the schema) before the first batch."""
    path = f"{out}/{name}"
    if not is_folder(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(
        *[F.col(c.strip().split(" ")[0]) for c in schema.split(",")])
