"""Passages that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import documents, raw, steps, stored

# A chunk ends where the top CUT_BITS of the rolling hash of 16 bytes are zero: after 2^5
# bytes on average once it has SHORTEST bytes, and at LONGEST at the latest.
CUT_BITS = 5
SHORTEST, LONGEST = 20, 256
# Fewer repeated bytes in a row than these are no passage (50 words have 200 and more).
PASSAGE_BYTES = 80
GEAR = np.random.default_rng(2027).integers(0, 2**16, 256, dtype=np.uint16)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte: h = 2 h + GEAR[byte] in 16 bits, so 16 bytes count.

    The sums over 1, 2, 4, 8 and 16 bytes are built from one another.
    """
    h = GEAR[data]
    for size in (1, 2, 4, 8):
        longer = h.copy()
        longer[size:] += h[:-size] << np.uint16(size)
        h = longer
    return h


def chunk_ends(data: np.ndarray, start: int, stop: int, cuts: np.ndarray) -> list[int]:
    """Ends of the chunks of data[start:stop]; ``cuts`` are the hash's cut positions in it."""
    ends, last = [], start
    for cut in cuts.tolist():
        if cut - last < SHORTEST:
            continue
        while cut - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if cut - last >= SHORTEST:
            ends.append(last := cut)
    while stop - last > LONGEST:
        last += LONGEST
        ends.append(last)
    return [*ends, stop] if stop > last else ends


def content_chunks(docs: DataFrame) -> DataFrame:
    """All chunks of ``docs``: row (a number of the document's row), doc_id, start and size in
    bytes of UTF-8, and a 96-bit digest. An empty or null text has none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in steps(batches):
            data, bounds = raw(batch.column(1))
            whole = data.tobytes()
            cuts = np.flatnonzero(gear_hash(data) >> np.uint16(16 - CUT_BITS) == 0) + 1
            parts = np.searchsorted(cuts, bounds, side="right")
            ends, counts = [], []
            for i in range(len(batch)):
                inner = cuts[parts[i]:parts[i + 1]]
                found = chunk_ends(data, int(bounds[i]), int(bounds[i + 1]), inner)
                ends += found
                counts.append(len(found))
            stops = np.array(ends, np.int64)
            owner = np.repeat(np.arange(len(batch)), counts)
            starts = np.append(0, stops[:-1])[:len(stops)]
            digests = [xxhash.xxh3_128_digest(whole[a:b])[:12] for a, b in zip(starts.tolist(), ends)]
            yield pa.record_batch(
                [pa.array(owner + row), batch.column(0).take(pa.array(owner)),
                 pa.array((starts - bounds[owner]).astype(np.int32)),
                 pa.array((stops - starts).astype(np.int32)), pa.array(digests, pa.binary())],
                names=["row", "doc_id", "start", "size", "digest"])
            row += len(batch)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "row long, doc_id long, start int, size int, digest binary")


def repeated_passages(docs: DataFrame, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Stretches of text that other documents have too.

    Columns: doc_id, start and size in bytes of UTF-8, first_doc_id (the document with the
    smallest id that has the passage's first chunk; it keeps it) and kept (true there, false in all later copies).
    Repeats inside a single document don't count. Copies of whole documents are passages
    too. Documents without text, and tables without repeats, give no rows.
    """
    chunks = stored(content_chunks(docs), "chunks")
    shared = chunks.groupBy("digest").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.min("row").alias("low"), F.max("row").alias("high")
    ).where("low < high")
    repeats = chunks.join(shared, "digest").select(
        "row", "doc_id", "start", "size", F.col("first.doc_id").alias("first_doc_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))
    order = Window.partitionBy("row").orderBy("start")
    apart = ~F.lag(F.col("start") + F.col("size")).over(order).eqNullSafe(F.col("start"))
    turned = apart | ~F.lag("kept").over(order).eqNullSafe(F.col("kept"))
    runs = repeats.withColumns({"apart": apart.cast("int"), "turned": turned.cast("int")}).withColumns(
        {"stretch": F.sum("apart").over(order), "run": F.sum("turned").over(order)})
    # The length that counts is that of the whole stretch, whoever keeps its parts.
    long = runs.withColumn("bytes", F.sum("size").over(Window.partitionBy("row", "stretch"))).where(
        F.col("bytes") >= passage_bytes)
    return long.groupBy("row", "run").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"),
        F.sum("size").cast("int").alias("size"),
        F.min_by("first_doc_id", "start").alias("first_doc_id"),
        F.first("kept").alias("kept")).drop("row", "run")


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per passage that repeats across documents: where it is and which document keeps it."""
    return repeated_passages(documents(spark, root))
