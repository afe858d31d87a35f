"""Files of token ids, packed to the fewest bits that the vocabulary needs.

A file holds, in this order and little-endian:

* the packed ids, lowest bit first, in blocks of BLOCK ids. A block fills whole bytes, so
  block b begins at byte ``b * BLOCK * bits / 8`` and any range of ids is read without the rest;
* the document ids (signed 64-bit) and the n + 1 offsets of the documents' first ids (64-bit);
* ``TRAILER``: magic, bits for an id, number of documents, number of ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm.chunks import bpe_ids
from gaugeworks.llm.corpus import binary_array, documents, steps, tokenizer_file
from gaugeworks.session import ensure_checkpoint_dir, work_dir

WORD_BPE = "word_bpe_49k.json"
WORD_BPE_SIZE = 49_408
TRAILER = "<8sIQQ"
MAGIC = b"TOKPACK1"
BLOCK = 65_536
# Ids that a reader unpacks at a time.
READ_IDS = 32 * BLOCK


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (unsigned 32-bit) at ``bits`` bits each, the last block padded with zeros."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    one_by_one = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits,
                               bitorder="little")
    return np.packbits(one_by_one, bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``packed``."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count).astype(np.uint32)
    flat = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (file, hdfs, s3, gs) and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        fs.LocalFileSystem(), path)


class TokenFile:
    """A token file opened for random access."""

    def __init__(self, path: str):
        store, at = _store(path)
        self._file = store.open_input_file(at)
        trailer = struct.calcsize(TRAILER)
        size = self._file.size() - trailer
        magic, self.bits, n_docs, self.n_ids = struct.unpack(
            TRAILER, self._file.read_at(trailer, size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        index = self._file.read_at(8 * (2 * n_docs + 1), size - 8 * (2 * n_docs + 1))
        self.doc_ids = np.frombuffer(index, "<i8", n_docs)
        self.starts = np.frombuffer(index, "<i8", n_docs + 1, 8 * n_docs)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids start to stop - 1 of the file; only the bytes of their blocks of 8 are read."""
        first = start // 8 * 8
        size = -(-(stop - first) * self.bits // 8)
        packed = self._file.read_at(size, first * self.bits // 8)
        return unpack_ids(packed, self.bits, stop - first)[start - first:]

    def document(self, n: int) -> np.ndarray:
        """The ids of the file's n-th document."""
        return self.ids(int(self.starts[n]), int(self.starts[n + 1]))

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, model: bytes, folder: str, vocabulary: int, end_id: int
                      ) -> DataFrame:
    """Tokenise ``docs`` and write their ids to ``folder`` in ascending order of ``doc_id``.

    Each task writes one file under a name of its own and renames it when it is whole, so
    a task that runs again leaves the same files. Returns ``shard``, ``path``, ``n_docs``
    and ``n_ids`` per file. ``folder`` is a path or URI that all executors reach. A null
    text is empty: its document is the end id alone. Null ids come first and are written as
    -2^63; repeated rows are written each; an empty table gives no file.
    """
    bits = bits_for(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard = task.partitionId()
        store, at = _store(folder)
        path = f"{at}/{shard:06d}.tok"
        own = f"{path}.{task.taskAttemptId()}"
        doc_ids, sizes, rest, out = [], [], np.zeros(0, np.uint32), None
        for batch in steps(batches):
            if out is None:
                store.create_dir(at, recursive=True)
                out = store.open_output_stream(own)
            ids, ends = bpe_ids(batch.column(1), model)
            ids = np.concatenate([rest, np.insert(ids, ends[1:], end_id)])
            whole = len(ids) // BLOCK * BLOCK
            out.write(pack_ids(ids[:whole], bits))
            rest = ids[whole:]
            doc_ids.append(batch.column(0).fill_null(-2**63).to_numpy(zero_copy_only=False))
            sizes.append(np.diff(ends) + 1)
        if out is None:
            return
        starts = np.append(0, np.cumsum(np.concatenate(sizes)))
        n_docs, n_ids = len(starts) - 1, int(starts[-1])
        out.write(pack_ids(np.pad(rest, (0, -len(rest) % 8)), bits))
        out.write(np.concatenate(doc_ids).astype("<i8").tobytes())
        out.write(starts.astype("<i8").tobytes())
        out.write(struct.pack(TRAILER, MAGIC, bits, n_docs, n_ids))
        out.close()
        store.move(own, path)
        yield pa.record_batch([[shard], [f"{folder}/{shard:06d}.tok"], [n_docs], [n_ids]],
                              names=["shard", "path", "n_docs", "n_ids"])

    ensure_checkpoint_dir(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "shard long, path string, n_docs long, n_ids long").checkpoint()


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the files that write_token_files() lists, read by one task for each file.

    Columns: doc_id, start (ids of all documents before it, over all files) and ids
    (binary, little-endian unsigned 32-bit).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            file = TokenFile(row["path"])
            first = 0
            while first < len(file.doc_ids):
                last = max(first + 1, int(np.searchsorted(file.starts, file.starts[first] + READ_IDS)))
                last = min(last, len(file.doc_ids))
                starts = file.starts[first:last + 1]
                ids = file.ids(int(starts[0]), int(starts[-1]))
                doc_ids = file.doc_ids[first:last]
                yield pa.record_batch([pa.array(doc_ids, mask=doc_ids == -2**63),
                                       pa.array(starts[:-1] + row["before"]),
                                       binary_array(ids, starts - starts[0])],
                                      names=["doc_id", "start", "ids"])
                first = last
            file.close()

    # One row for each file: the running sum over them is a small table at any size.
    before = files.select("shard", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids"))
                          .alias("before"))
    return files.join(F.broadcast(before), "shard").select("path", "before").mapInArrow(
        read, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to token files, read them back and return each document's place,
    length and checksum."""
    folder = work_dir(spark, "llm", f"tokens-{uuid.uuid4().hex}")
    files = write_token_files(documents(spark, root), tokenizer_file(WORD_BPE), folder,
                              WORD_BPE_SIZE, end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
