"""Alignment of two tokenizers: groups of tokens that cover the same bytes, and which ids go together.

Both tokenizers cut the same bytes. Where a token of each ends, a group of tokens closes. A byte
range of a long document gives a fragment: tokens before the first such place stay open in front,
those after the last stay open behind, and all between is closed. Fragments join associatively,
so the ranges are aligned in different tasks and put together in a tree.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.chunks import _byte_letters, bpe_ids, piece_ids, piece_model
from gaugeworks.llm.corpus import batch_bytes, documents, ragged, raw, steps, stored, tokenizer_file
from gaugeworks.llm.packing import BYTE_BPE
from gaugeworks.llm.pieces import PIECE_MODEL
from gaugeworks.session import work_dir

# Bytes of text aligned at once. Each such block names its distinct id pairs once.
BLOCK_BYTES = 1_000_000
# Longer documents are cut into ranges of about this size, each a row of its own.
RANGE_BYTES = 1_000_000
JOINED_TOGETHER = 8  # fragments joined by one task of the tree

# Places where no token can cross: white space behind a visible ASCII character. The second
# tokenizer only starts anew at a space, which must not be the last character.
FIRST_CUT = re.compile(rb"(?<=[!-~])[ \t-\r]")
SECOND_CUT = re.compile(rb"(?s)(?<=[!-~]) (?=.)")

BLOCK_SCHEMA = ("doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
                "n_links array<long>, groups_sha256 array<string>, pairs array<long>, "
                "uses array<long>, codes binary")


# Blocks are few and large rows: without these, Parquet gathers a hundred of them and more in memory.
LARGE_ROWS = {"parquet.block.size": 16_000_000, "parquet.page.size.row.check.min": 1,
              "parquet.page.size.row.check.max": 4}


@dataclass
class Spelling:
    """The bytes of each token id: ``flat[starts[i]:starts[i] + sizes[i]]``."""

    flat: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Spelling:
        sizes = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return ragged(self.flat, self.starts[ids], self.sizes[ids])


class Tokenizers:
    """A byte-level BPE file (first) and a SentencePiece model (second)."""

    def __init__(self, first: bytes, second: bytes):
        from tokenizers import Tokenizer

        self._models = first, second
        library = Tokenizer.from_str(first.decode())
        self._special = "|".join(re.escape(t.content) for t in library.get_added_tokens_decoder().values())
        hidden = _byte_letters()
        byte = {hidden.get(b, chr(b)): b for b in range(256)}
        names = {i: t for t, i in library.get_vocab().items()}
        sp, _ = piece_model(second)
        self.first = Spelling.of([bytes(byte[c] for c in names.get(i, "") if c in byte)
                                  for i in range(max(names) + 1)])
        self.second = Spelling.of([
            bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i)
            else sp.id_to_piece(i).replace("▁", " ").encode() for i in range(sp.get_piece_size())])
        numbers = range(max(len(self.first.sizes), len(self.second.sizes)))
        self.decimals = [Spelling.of([b"%d%c" % (i, mark) for i in numbers]) for mark in b",|;"]

    @cached_property
    def _plain(self):
        """The library's own encoder with special tokens off; few texts need it."""
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self._models[0].decode())
        library.encode_special_tokens = True
        return library

    def first_ids(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of texts; the strings of special tokens are ordinary text."""
        ids, ends = bpe_ids(text, self._models[0])
        special = pc.match_substring_regex(text, self._special) if self._special else pa.array([False])
        if not pc.any(special).as_py():
            return ids, ends
        each = np.split(ids, ends[1:-1])
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            each[i] = np.array(self._plain.encode(text[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(each), np.append(0, np.cumsum([len(x) for x in each]))

    def second_ids(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of texts, which the model itself puts a space in front of."""
        return piece_ids(text, self._models[1])


@lru_cache(maxsize=1)
def tokenizers(first: bytes, second: bytes) -> Tokenizers:
    return Tokenizers(first, second)


@dataclass
class Tokens:
    """A run of tokens of each tokenizer, and the byte positions where the two runs start."""

    a: np.ndarray
    b: np.ndarray
    a_from: int = 0
    b_from: int = 0

    def __add__(self, after: Tokens) -> Tokens:
        return Tokens(np.append(self.a, after.a), np.append(self.b, after.b), self.a_from, self.b_from)


NO_TOKENS = np.zeros(0, np.uint32)


@dataclass
class Closed:
    """Closed groups: as text ``a1,a2|b1;`` each, their number, and the id pair of every link."""

    groups: bytes = b""
    count: int = 0
    a_count: int = 0
    b_count: int = 0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, after: Closed) -> Closed:
        return Closed(self.groups + after.groups, self.count + after.count, self.a_count + after.a_count,
                      self.b_count + after.b_count, np.append(self.pairs, after.pairs))


class Aligned:
    """Tokens of both kinds over the same bytes, from a common start to a common end."""

    def __init__(self, a: np.ndarray, b: np.ndarray, both: Tokenizers):
        a_end, b_end = np.cumsum(both.first.sizes[a]), np.cumsum(both.second.sizes[b])
        size = int(a_end[-1]) if len(a_end) else 0
        ends_a, ends_b = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        ends_a[a_end] = ends_b[b_end] = True
        closes = ends_a & ends_b
        self.groups_upto = np.cumsum(closes)
        # The pieces between neighbouring ends of either kind are the overlaps, one for each link.
        self.link_ends = np.flatnonzero(ends_a | ends_b)
        in_a = np.searchsorted(a_end, self.link_ends)
        in_b = np.searchsorted(b_end, self.link_ends)
        self.pairs = a[in_a].astype(np.int64) * len(both.second.sizes) + b[in_b]
        # In the text each group's first tokens stand before its second ones.
        group_a, group_b = self.groups_upto[a_end] - closes[a_end], self.groups_upto[b_end] - closes[b_end]
        count = int(self.groups_upto[-1])
        size_a, size_b = np.bincount(group_a, minlength=count), np.bincount(group_b, minlength=count)
        at_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]
        at_b = np.arange(len(b)) + np.cumsum(size_a)[group_b]
        ids, mark = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        ids[at_a], ids[at_b] = a, b
        mark[at_a[closes[a_end]]], mark[at_b[closes[b_end]]] = 1, 2
        flat = np.concatenate([d.flat for d in both.decimals])
        width = both.decimals[0].sizes[ids]
        self.text = ragged(flat, both.decimals[0].starts[ids] + mark * len(both.decimals[0].flat), width)
        self.text_upto = np.append(0, np.cumsum(width))


@dataclass
class Fragment:
    """What is known of a byte range: open tokens in front, closed groups, open tokens behind.

    Without any common end all tokens are in front and ``closed`` is None.
    """

    front: Tokens
    closed: Closed | None
    behind: Tokens | None
    same_bytes: bool = True


def fragment(tokens: Tokens, both: Tokenizers) -> Fragment:
    """Close all groups of a run of tokens that have both their ends in it."""
    a_end = tokens.a_from + np.cumsum(both.first.sizes[tokens.a])
    b_end = tokens.b_from + np.cumsum(both.second.sizes[tokens.b])
    common = np.intersect1d(np.append(tokens.a_from, a_end), np.append(tokens.b_from, b_end))
    if len(common) == 0:
        return Fragment(tokens, None, None)
    first, last = int(common[0]), int(common[-1])
    (a1, a2), (b1, b2) = (np.searchsorted(end, [first, last], "right") for end in (a_end, b_end))
    inner = Aligned(tokens.a[a1:a2], tokens.b[b1:b2], both)
    closed = Closed(inner.text.tobytes(), int(inner.groups_upto[-1]), int(a2 - a1), int(b2 - b1), inner.pairs)
    return Fragment(Tokens(tokens.a[:a1], tokens.b[:b1], tokens.a_from, tokens.b_from), closed,
                    Tokens(tokens.a[a2:], tokens.b[b2:], last, last))


def join_fragments(left: Fragment, right: Fragment, both: Tokenizers) -> Fragment:
    """The fragment of two neighbouring ranges; it doesn't matter which of several are joined first."""
    between = fragment((left.front if left.closed is None else left.behind) + right.front, both)
    closed = [x.closed for x in (left, between, right) if x.closed is not None]
    return Fragment(between.front if left.closed is None else left.front,
                    reduce(Closed.__add__, closed) if closed else None,
                    between.behind if right.closed is None else right.behind,
                    left.same_bytes and right.same_bytes)


def _same_bytes(ids: np.ndarray, ends: np.ndarray, spelling: Spelling, text: pa.Array) -> np.ndarray:
    """Whether the tokens of each text have exactly its bytes."""
    joined, (data, upto) = spelling.join(ids), raw(text)
    at = np.append(0, np.cumsum(spelling.sizes[ids]))[ends]
    return np.array([np.array_equal(joined[a:b], data[c:d])
                     for a, b, c, d in zip(at, at[1:], upto, upto[1:])], bool)


def _block(doc_ids: pa.Array, columns: list, digests: list[str], pairs: np.ndarray) -> pa.RecordBatch:
    """One row of BLOCK_SCHEMA: values of each document, and each link as a code of its pair."""
    distinct, codes, uses = np.unique(pairs, return_inverse=True, return_counts=True)
    lists = [doc_ids, *map(pa.array, columns), pa.array(digests, pa.string()), pa.array(distinct), pa.array(uses)]
    names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
    packed = pa.compress(codes.astype(np.uint32).tobytes(), "zstd", asbytes=True)
    return pa.record_batch([*(pa.ListArray.from_arrays([0, len(x)], x) for x in lists),
                            pa.array([packed], pa.binary())], names=names)


def _align_texts(doc_ids: pa.Array, text: pa.Array, both: Tokenizers) -> pa.RecordBatch:
    """The block of some whole texts."""
    marked = pc.binary_join_element_wise(" ", text, "")
    (a, a_ends), (b, b_ends) = both.first_ids(marked), both.second_ids(text)
    good = (_same_bytes(a, a_ends, both.first, marked) & _same_bytes(b, b_ends, both.second, marked)
            & (np.diff(raw(text)[1]) > 0))
    n_a, n_b = np.diff(a_ends) * good, np.diff(b_ends) * good
    found = Aligned(a[np.repeat(good, np.diff(a_ends))], b[np.repeat(good, np.diff(b_ends))], both)
    ends = np.append(0, np.cumsum(np.diff(raw(marked)[1]) * good))
    groups = np.diff(found.groups_upto[ends])
    links = np.diff(np.searchsorted(found.link_ends, ends, "right"))
    written = found.text_upto[np.append(0, np.cumsum(n_a + n_b))]
    digests = [sha256(found.text[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(written, written[1:])]
    return _block(doc_ids, [n_a, n_b, groups, links], digests, found.pairs)


def _ranges(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into ranges of about ``size`` bytes, for each tokenizer where it starts anew."""
    for batch in steps(batches, limit=size):
        for doc_id, row, text in zip(*(c.to_pylist() for c in batch.columns)):
            data, nth, a, b = b" " + text.encode(), 0, 0, 0
            while a < len(data) or b < len(data):
                near = max(a, b) + size
                cuts = FIRST_CUT.search(data, near), SECOND_CUT.search(data, near)
                a_to, b_to = (c.start() if c else len(data) for c in cuts)
                yield pa.record_batch([pa.array([x]) for x in (doc_id, row, nth, a, data[a:a_to], b, data[b:b_to])],
                                      names=["doc_id", "row", "nth", "a_from", "a", "b_from", "b"])
                nth, a, b = nth + 1, a_to, b_to


def _long_documents(docs: DataFrame, models: tuple[bytes, bytes], size: int) -> DataFrame:
    """The blocks of documents that are aligned range by range, one block each."""
    whole = "doc_id long, row long, nth long, fragment binary"
    names = ["doc_id", "row", "nth", "fragment"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*models)
        for batch in batches:
            for doc_id, row, nth, a_from, a, b_from, b in zip(*(c.to_pylist() for c in batch.columns)):
                first, second = pa.array([a.decode()]), pa.array([b.decode()])
                (a_ids, a_ends), (b_ids, b_ends) = both.first_ids(first), both.second_ids(pa.array([b[1:].decode()]))
                found = fragment(Tokens(a_ids, b_ids, a_from, b_from), both)
                found.same_bytes = bool(_same_bytes(a_ids, a_ends, both.first, first)[0]
                                        and _same_bytes(b_ids, b_ends, both.second, second)[0])
                yield pa.record_batch([pa.array([x]) for x in (doc_id, row, nth, pickle.dumps(found))], names=names)

    def join(table: pa.Table) -> pa.Table:
        both, rows = tokenizers(*models), table.sort_by("nth").to_pylist()
        found = reduce(lambda x, y: join_fragments(x, y, both), (pickle.loads(r["fragment"]) for r in rows))
        values = rows[0]["doc_id"], rows[0]["row"], rows[0]["nth"] // JOINED_TOGETHER, pickle.dumps(found)
        return pa.table([pa.array([x]) for x in values], names=names)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, packed in zip(batch.column(0), batch.column(1).to_pylist()):
                found = pickle.loads(packed)
                closed = found.closed if found.same_bytes else Closed()
                digest = sha256(closed.groups[:-1]).hexdigest() if closed.count else ""
                yield _block(pa.array([doc_id.as_py()], pa.int64()), [
                    [closed.a_count], [closed.b_count], [closed.count], [len(closed.pairs)]], [digest], closed.pairs)

    cut = docs.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", "text").mapInArrow(
        lambda b: _ranges(b, size), "doc_id long, row long, nth long, a_from long, a binary, b_from long, b binary")
    found = stored(cut.repartition("row", "nth").mapInArrow(align, whole), "fragments")
    while (found.agg(F.max("nth")).first()[0] or 0) > 0:
        group = F.floor(F.col("nth") / JOINED_TOGETHER)
        found = stored(found.groupBy("row", group).applyInArrow(join, whole), "fragments")
    return found.select("doc_id", "fragment").mapInArrow(close, BLOCK_SCHEMA)


def aligned_blocks(docs: DataFrame, first: bytes, second: bytes, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align each text of ``docs`` (doc_id, text) with a space in front; rows of many documents each.

    A null or empty text has no tokens, and neither has one that a tokenizer changes, so that its
    tokens have other bytes. Repeated rows are aligned one by one, other columns left out.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(first, second)
        for batch in steps(batches, limit=BLOCK_BYTES):
            yield _align_texts(batch.column(0), batch.column(1), both)

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    with batch_bytes(docs.sparkSession, 4 * range_bytes):
        blocks = docs.where(~is_long).mapInArrow(align, BLOCK_SCHEMA).unionByName(
            _long_documents(docs.where(is_long), (first, second), range_bytes))
        path = work_dir(docs.sparkSession, "llm", f"aligned-{uuid.uuid4().hex}")
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
        blocks.write.options(**LARGE_ROWS).parquet(path)
        return docs.sparkSession.read.schema(blocks.schema).parquet(path)


def id_links(blocks: DataFrame, second_size: int) -> DataFrame:
    """How often each id of the first tokenizer overlaps each of the second: a_id, b_id, count, and
    ``best``, whether none of the second id's other pairs has a higher count."""
    used = blocks.select(F.explode(F.arrays_zip("pairs", "uses")).alias("x")).groupBy(
        F.col("x.pairs").alias("pair")).agg(F.sum("x.uses").alias("count"))
    counts = stored(used.select("pair", (F.col("pair") % second_size).alias("b_id"), "count"), "id-links")
    highest = counts.groupBy("b_id").agg(F.max("count").alias("highest"))  # one row for each second id
    return counts.join(F.broadcast(highest), "b_id").select(
        F.floor(F.col("pair") / second_size).alias("a_id"), "b_id", "count",
        (F.col("count") == F.col("highest")).alias("best"), "pair")


DOCUMENT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                   "count_sum long, groups_sha256 string")


def rate_documents(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """Per document: its tokens, groups and links, and how common its links are among all.

    n_best counts links that are the best of their second id; count_sum adds up their counts.
    Only the distinct pairs of each block are joined with their counts, not every link.
    """
    named = blocks.select("block", F.posexplode("pairs").alias("nth", "pair")).join(
        links.select("pair", "count", "best"), "pair")
    counts = named.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("nth", "count", "best"))).alias("x"))
    whole = blocks.drop("pairs", "uses").join(counts, "block", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "codes",
        F.col("x.count").alias("count"), F.col("x.best").alias("best"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_id, n_a, n_b, groups, links, digests = (batch.column(c)[i].values for c in range(6))
                ends = np.append(0, np.cumsum(links.to_numpy()))
                packed = batch.column(6)[i].as_py()
                codes = np.frombuffer(pa.decompress(packed, int(ends[-1]) * 4, "zstd"), np.uint32)
                sums = []
                for column in (8, 7):
                    value = batch.column(column)[i].values
                    value = np.zeros(0, np.int64) if value is None else value.to_numpy(zero_copy_only=False)
                    sums.append(np.diff(np.append(0, np.cumsum(value[codes], dtype=np.int64))[ends]))
                yield pa.record_batch([doc_id, n_a, n_b, groups, links, *map(pa.array, sums), digests],
                                      names=[c.split()[0] for c in DOCUMENT_SCHEMA.split(", ")])

    with batch_bytes(blocks.sparkSession, 2 * BLOCK_BYTES):
        return stored(whole.mapInArrow(rate, DOCUMENT_SCHEMA), "alignment")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how its byte-level and its SentencePiece tokens cover each other."""
    first, second = tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_MODEL)
    blocks = aligned_blocks(documents(spark, root), first, second)
    return rate_documents(blocks, id_links(blocks, piece_model(second)[0].get_piece_size()))
