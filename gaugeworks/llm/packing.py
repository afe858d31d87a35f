"""Packing of tokenised documents into training sequences of one length and like cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.chunks import bpe_ids
from gaugeworks.llm.corpus import binary_array, documents, ragged, steps, tokenizer_file

BYTE_BPE = "byte_bpe_50k.json"
SEQUENCE = 1024
# Cost of a piece of n tokens: LINEAR * n for the dense layers, n * n for attention.
LINEAR = 4096
# Tokens that one task gathers before it packs them; at most one sequence of each such
# lot is left with room.
LOT_TOKENS = 4_000_000
PIECES = 256  # whose ids a task copies and hands on together


def balanced_sequences(sizes: np.ndarray, capacity: int = SEQUENCE, linear: int = LINEAR
                       ) -> np.ndarray:
    """Deal pieces of the given sizes (1 to ``capacity``) out to as few sequences as can hold them.

    Rows of (piece, start in the piece, length, sequence, offset). In descending order of
    size each piece goes whole to the sequence of lowest cost with room for it. Those that
    fit nowhere whole are cut over the room that is left, so only one sequence isn't full.
    """
    total = int(sizes.sum())
    count = -(-total // capacity)
    room = np.full(count, capacity)
    room[-1:] = total - capacity * (count - 1)
    full = room.copy()
    cost = np.zeros(count)
    placed, left = [], []
    for piece in np.argsort(-sizes, kind="stable"):
        size = sizes[piece]
        at = int(np.argmin(np.where(room >= size, cost, np.inf)))
        if room[at] < size:
            left.append(piece)
            continue
        placed.append((piece, 0, size, at, full[at] - room[at]))
        room[at] -= size
        cost[at] += size * (linear + size)
    open_ = iter(np.flatnonzero(room))
    at = next(open_, None)
    for piece in left:
        start = 0
        while start < sizes[piece]:
            if room[at] == 0:
                at = next(open_)
            size = min(sizes[piece] - start, room[at])
            placed.append((piece, start, size, at, full[at] - room[at]))
            room[at] -= size
            start += size
    return np.array(placed, np.int64).reshape(-1, 5)


def _pack_lot(ids: np.ndarray, ends: np.ndarray, capacity: int) -> np.ndarray:
    """Pieces of a lot of documents: (document, start in it, length, sequence, offset)."""
    sizes = np.diff(ends)
    whole = sizes // capacity  # these fill a sequence each
    doc = np.repeat(np.arange(len(sizes)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([doc, nth * capacity, np.full(len(doc), capacity), np.arange(len(doc)),
                     np.zeros(len(doc), np.int64)], axis=1)
    tails = np.flatnonzero(sizes % capacity)
    if len(tails) == 0:
        return full
    dealt = balanced_sequences((sizes % capacity)[tails], capacity)
    owner = tails[dealt[:, 0]]
    dealt[:, 1] += whole[owner] * capacity
    dealt[:, 3] += len(doc)
    return np.concatenate([full, np.column_stack([owner, dealt[:, 1:]])])


def pack_documents(docs: DataFrame, model: bytes, end_id: int = 0, capacity: int = SEQUENCE
                   ) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``capacity`` tokens.

    Columns: doc_id, start (ids of the document before the piece), length, doc_tokens (with
    the end id), sequence_id, offset (place in the sequence, without gaps) and ids (binary,
    little-endian unsigned 32-bit). Each document is its text's ids and ``end_id``. Each task
    packs the documents it reads, lot by lot, so nothing is shuffled. A null text is empty:
    its document is the end id alone. Repeated rows are packed one by one.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        sequence = (task.partitionId() if task else 0) << 40
        lot: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            doc_ids = pa.concat_arrays([x[0] for x in lot])
            ids = np.concatenate([x[1] for x in lot])
            ends = np.append(0, np.cumsum(np.concatenate([np.diff(x[2]) for x in lot])))
            lot.clear()
            rows = _pack_lot(ids, ends, capacity)
            for at in range(0, len(rows), PIECES):
                doc, start, length, seq, offset = rows[at:at + PIECES].T
                cut = ragged(ids, ends[doc] + start, length)
                yield pa.record_batch(
                    [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length),
                     pa.array(np.diff(ends)[doc]), pa.array(seq + sequence), pa.array(offset),
                     binary_array(cut, np.append(0, np.cumsum(length)))],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += int(rows[:, 3].max()) + 1

        held = 0
        for batch in steps(batches):
            ids, ends = bpe_ids(batch.column(1), model)
            lot.append((batch.column(0), np.insert(ids, ends[1:], end_id),
                        ends + np.arange(len(ends))))
            held += len(ids) + len(batch)
            if held >= LOT_TOKENS:
                yield from flush()
                held = 0
        if lot:
            yield from flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its place in the packed sequences and a checksum of its ids."""
    return pack_documents(documents(spark, root), tokenizer_file(BYTE_BPE)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
