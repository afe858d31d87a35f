"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.chunks import piece_ids, piece_model
from gaugeworks.llm.corpus import binary_array, documents, steps, tokenizer_file

PIECE_MODEL = "piece_bpe_32k.model"


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``ids``: begin id, the text's piece ids, end id.

    ``ids`` is binary, little-endian unsigned 32-bit, which numpy reads without a copy. Each
    distinct marked word of a step is segmented once and its ids are joined back by position.
    A null text is empty and has the begin and end id alone; a null ``doc_id`` and repeated
    rows pass through, other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp, _ = piece_model(model)
        for batch in steps(batches):
            ids, ends = piece_ids(batch.column(1), model)
            around = np.stack([ends[:-1], ends[1:]], axis=1).ravel()  # before and after each text
            whole = np.insert(ids, around, np.tile([sp.bos_id(), sp.eos_id()], len(batch)))
            yield pa.record_batch([batch.column(0), binary_array(whole, ends + 2 * np.arange(len(ends)))],
                                  names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, what the processor decodes from all its ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp, _ = piece_model(model)
        for batch in steps(batches, "ids"):
            ids = [np.frombuffer(x, np.uint32).tolist() for x in batch.column(1).to_pylist()]
            text = pa.array(sp.decode(ids, num_threads=1) if ids else [], pa.string())
            yield pa.record_batch([*batch.columns, text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of piece ids, and digests of the ids and of the decoded text."""
    model = tokenizer_file(PIECE_MODEL)
    decoded = decode_pieces(encode_pieces(documents(spark, root), model), model)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
