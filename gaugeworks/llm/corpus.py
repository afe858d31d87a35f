"""What the corpus operators share: the documents table, tables kept between steps and
Arrow batches cut to a bounded size."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.session import work_dir
from gaugeworks.sources.tables import table_path

# Bytes of text that one step inside a Python worker holds at a time; a single longer
# text is a step of its own.
STEP_BYTES = 6_000_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(root, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Cuts the lineage: what follows reads files that every executor reaches, so a lost
    executor costs only its own running tasks.
    """
    path = work_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs that run inside send Python workers Arrow batches of about ``size`` bytes at most.

    For tables with few, large rows: Spark's own limit would put many of them together.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read where the job starts and shipped to the tasks with the code.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES
          ) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``; null becomes empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        kind = batch.schema.field(at).type
        text = batch.column(at).fill_null(b"" if pa.types.is_binary(kind) else "")
        batch = batch.set_column(at, pa.field(column, kind), text)
        size = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
        start = 0
        while start < len(batch):
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + limit)))
            yield batch.slice(start, stop - start)
            start = stop


def raw(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and the n + 1 offsets of its values."""
    if len(text) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type)
    _, offsets, data = text.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[text.offset:text.offset + len(text) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each slice flat[offsets[i]:offsets[i + 1]]."""
    data = np.ascontiguousarray(flat)
    ends = (np.asarray(offsets, np.int64) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                 [None, pa.py_buffer(ends), pa.py_buffer(data)])


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices values[starts[i]:starts[i] + lengths[i]]."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    at = np.repeat(starts - ends + lengths, lengths)
    at += np.arange(total)
    return values[at]
