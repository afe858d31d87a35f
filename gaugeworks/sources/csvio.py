"""CSV frames: keyed wide frames written with a header and read back with a schema.

Frames are exchanged as CSV folders (one part file per task) for tools that
read text; a frame without ``key`` or without rows is refused on write, and a
read never infers types: the caller's schema decides them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.session import ensure_checkpoint_dir
from gaugeworks.sources.sinks import EmptyFrame


class IncompleteRows(ValueError):
    """Raised when rows of a frame lack a value the header promises."""


def incomplete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a null in any of ``columns`` (all columns by default)."""
    cols = columns or df.columns
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(f"`{c}`").isNull()
    return df.where(bad)


def write_csv_frame(df: DataFrame, path: str, key: str = "key",
                    require_complete: bool = False) -> DataFrame:
    """Write ``df`` as CSV with a header, key column first, overwriting ``path``.

    With ``require_complete`` a row missing any value fails the write (each
    row must carry every header field). The frame is computed once and checked as
    a whole first, so a refused one leaves an earlier export as it was. Returns the
    frame read back.
    """
    if key not in df.columns:
        raise ValueError(f"a CSV frame needs a {key!r} column")
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    if df.isEmpty():
        raise EmptyFrame(f"refusing to write an empty frame to {path}")
    if require_complete and not incomplete_rows(df).isEmpty():
        raise IncompleteRows(f"rows with missing values in the frame for {path}")
    out = df.select(key, *[c for c in df.columns if c != key])
    out.write.mode("overwrite").option("header", True).csv(path)
    return read_csv_frame(df.sparkSession, path, out.schema)


def read_csv_frame(spark: SparkSession, path: str | list[str], schema: T.StructType,
                   with_source: bool = False) -> DataFrame:
    """Read one CSV file, a folder, a glob or a list of them with a header and ``schema``.

    A missing path is an error (Spark fails the read). With ``with_source`` each
    row carries the file it came from, so several frames read together stay
    apart.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(paths)
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df
