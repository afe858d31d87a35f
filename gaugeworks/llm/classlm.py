"""A class-based bigram model: exchange clustering puts words into classes, and the steps between
classes and the words' shares of their class give a text's probability.

Words are counted exactly at any size of the vocabulary. For clustering each word belongs to a
unit: a word seen MIN_COUNT times is one by itself, at any size of the input, and moves by its own
neighbours. Rarer words share a unit with those that end alike, so unseen words have a class too.
Words and their neighbours stay in Spark tables; one byte for each unit, its class, is sent to the
tasks in each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import batch_bytes, binary_array, documents, steps, stored
from gaugeworks.llm.words import split_words

CLASSES = 64
ROUNDS = 8
MIN_COUNT = 10  # a word seen as often in training texts is a unit by itself
ENDINGS = 4096  # units of the other words, by a hash of their last ENDING_BYTES bytes
ENDING_BYTES = 3
CLASS_WEIGHT = 0.95  # of the class model; the rest is the words' plain share
PART_TOKENS = 1_000_000  # training tokens for each part of the neighbour counts
BLOCK_BYTES = 12_000_000  # of text, whose distinct words are counted and looked up together
BATCH_BYTES = 4_000_000  # of token blocks that a Python worker gets at once, one block at least
END = 0xE0D0E0D0E0D0E0D  # stands for the end of a text among the hashes of words


def token_blocks(docs: DataFrame) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text, held_out) in blocks, one row each.

    ``hashes`` and ``endings`` describe the block's distinct tokens, ``counts`` has their number
    in training texts; ``codes`` are the tokens of all its texts as places in these, ``sizes``
    their number in each text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in steps(batches, limit=BLOCK_BYTES):
            words = split_words(batch.column(1), lower=True)
            distinct = words.distinct.cast(pa.binary())
            each = type(words)(np.arange(len(distinct)), words.distinct, words.ends, words.at).hashes()
            tails = pc.binary_slice(distinct, -ENDING_BYTES, None).dictionary_encode()
            tail = type(words)(np.arange(len(tails.dictionary)), tails.dictionary, words.ends, words.at)
            endings = (tail.hashes() % np.uint64(ENDINGS)).astype(np.int32)[
                tails.indices.to_numpy(zero_copy_only=False)]
            codes = np.insert(words.codes, words.ends[1:], len(each)).astype(np.int32)
            sizes = (words.counts + 1).astype(np.int32)
            held = batch.column(2).to_numpy(zero_copy_only=False)
            counts = np.bincount(codes[np.repeat(~held, sizes)], minlength=len(each) + 1)
            one = lambda x: binary_array(x, np.array([0, len(x)]))
            yield pa.record_batch(
                [[block], pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([held.tolist()], pa.list_(pa.bool_())), one(sizes), one(codes),
                 one(np.append(each, np.uint64(END))), one(np.append(endings, np.int32(0))),
                 one(counts.astype(np.int64))],
                names=["block", "doc_ids", "held_out", "sizes", "codes", "hashes", "endings", "counts"])
            block += 1

    return docs.select("doc_id", "text", "held_out").mapInArrow(
        cut, "block long, doc_ids array<long>, held_out array<boolean>, sizes binary, codes binary, "
             "hashes binary, endings binary, counts binary")


def _array(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _vocabulary(blocks: DataFrame) -> DataFrame:
    """block, code, word (its hash), ending and count of every distinct token of every block."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                hashes = _array(batch.column(1)[i], np.int64)
                yield pa.record_batch(
                    [np.full(len(hashes), batch.column(0)[i].as_py()), np.arange(len(hashes), dtype=np.int32),
                     hashes, _array(batch.column(2)[i], np.int32), _array(batch.column(3)[i], np.int64)],
                    names=["block", "code", "word", "ending", "count"])

    return blocks.select("block", "hashes", "endings", "counts").mapInArrow(
        spread, "block long, code int, word long, ending int, count long")


@dataclass
class Units:
    """Units 0 to ``words`` - 1 are single words, the endings follow. ``sizes`` are the endings'
    tokens and ``kinds`` their distinct words in training texts; ``top`` are the largest units."""

    words: int
    sizes: np.ndarray
    kinds: np.ndarray
    top: np.ndarray

    @property
    def total(self) -> int:
        return self.words + ENDINGS


def _numbered(counts: DataFrame) -> DataFrame:
    """``counts`` with ``single``, whether a word is a unit by itself, and the ``task`` and the
    ``place`` among its single words."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            single = (batch.column(2).to_numpy() >= MIN_COUNT) | (batch.column(0).to_numpy() == END)
            place = done + np.cumsum(single) - 1
            done += int(single.sum())
            yield pa.record_batch([*batch.columns, pa.array(single), np.full(len(batch), task, np.int32), place],
                                  names=["word", "ending", "count", "single", "task", "place"])

    return counts.select("word", "ending", "count").mapInArrow(
        number, "word long, ending int, count long, single boolean, task int, place long")


def find_units(counts: DataFrame) -> tuple[Units, DataFrame]:
    """The units, and ``word``, ``count`` and ``unit`` of every word. A row for each ending and each
    task that numbered words comes to the driver, no words but the largest units."""
    tasks = counts.where("single").groupBy("task").count().toPandas().sort_values("task")
    words = int(tasks["count"].sum())
    first = counts.sparkSession.createDataFrame(
        [(int(t), int(n)) for t, n in zip(tasks["task"], tasks["count"].cumsum() - tasks["count"])],
        "task int, first long")
    units = counts.join(F.broadcast(first), "task", "left").select("word", "count", F.when(
        F.col("single"), F.col("first") + F.col("place")).otherwise(words + F.col("ending")).alias("unit"), "single")
    rest = counts.where(~F.col("single") & (F.col("count") > 0)).groupBy("ending").agg(
        F.sum("count").alias("size"), F.count(F.lit(1)).alias("kinds")).toPandas()
    sizes, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    sizes[rest["ending"]], kinds[rest["ending"]] = rest["size"], rest["kinds"]
    often = units.where("single").orderBy(F.desc("count"), "word").limit(CLASSES - 1).toPandas()
    both = np.append(often["unit"].to_numpy(np.int64), words + np.arange(ENDINGS))
    order = np.argsort(-np.append(often["count"].to_numpy(float), sizes), kind="stable")
    return Units(words, sizes, kinds, both[order[:CLASSES - 1]]), units.drop("single")


def _by_code(totals: pa.Scalar, field: int) -> np.ndarray:
    """A field of a block's (code, count, unit), in the order of the codes."""
    out = np.zeros(len(totals.values), np.int64)
    out[totals.values.field(0).to_numpy()] = totals.values.field(field).to_numpy()
    return out


def neighbour_counts(blocks: DataFrame, units: Units, tokens: int) -> DataFrame:
    """Units, their neighbours and how often these meet in training texts, packed in parts.

    Neighbours before a unit are moved up by the number of units. All pairs of a unit lie in one
    part, but those of the largest units are dealt out by the neighbour.
    """
    total, parts = units.total, 1 + tokens // PART_TOKENS
    names = ["part", "units", "others", "counts"]
    packed = "part long, units binary, others binary, counts binary"

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, sizes, codes, totals in zip(*batch.columns):
                unit = _by_code(totals, 2)[_array(codes, np.int32)]
                # The end of the text before stands in front of a text's first token.
                before = np.append(unit[-1:], unit[:-1])
                use = np.repeat(~np.array(held.as_py(), bool), _array(sizes, np.int32))
                pair, count = np.unique(before[use] * total + unit[use], return_counts=True)
                one, other = np.append(pair // total, pair % total), np.append(pair % total, pair // total + total)
                part = np.where(np.isin(one, units.top), other, one) % parts
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                yield pa.record_batch(
                    [np.arange(parts), *(binary_array(x[order], ends) for x in (
                        one.astype(np.uint32), other.astype(np.uint32), np.append(count, count).astype(np.uint32)))],
                    names=names)

    def merge(table: pa.Table) -> pa.Table:
        one, other, count = (np.concatenate([_array(x, np.uint32) for x in table[c]]) for c in names[1:])
        key = one.astype(np.uint64) << np.uint64(32) | other
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        count = np.add.reduceat(count[order].astype(np.int64), first) if len(key) else count
        key = key[first]
        pack = lambda x, kind: pa.array([x.astype(kind).tobytes()], pa.binary())
        return pa.table([table["part"].slice(0, 1), pack(key >> np.uint64(32), np.uint32),
                         pack(key & np.uint64(2**32 - 1), np.uint32), pack(count, np.int64)], names=names)

    return blocks.select("held_out", "sizes", "codes", "totals").mapInArrow(pairs, packed).groupBy(
        "part").applyInArrow(merge, packed)


@dataclass
class ClassModel:
    """Units, their classes, and the steps between classes (from, to) in training texts."""

    units: Units
    classes: np.ndarray
    steps: np.ndarray

    def step_share(self) -> np.ndarray:
        return (self.steps + 0.5) / (self.steps.sum(axis=1, keepdims=True) + 0.5 * CLASSES)

    def sizes(self) -> np.ndarray:
        return self.steps.sum(axis=0) + 0.5 * np.bincount(self.classes, minlength=CLASSES)

    def best(self, near: np.ndarray) -> np.ndarray:
        """The best class of units with ``near`` (unit, after or before, class) neighbours."""
        share, after, before = np.log(self.step_share()), near[:, 0], near[:, 1]
        gain = after @ share.T + before @ share - before.sum(axis=1)[:, None] * np.log(self.sizes() + 1)
        return gain.argmax(axis=1).astype(np.uint8)


def exchange_clusters(parts: DataFrame, units: Units, rounds: int = ROUNDS) -> ClassModel:
    """Move units to the class under which their neighbours are most likely, round by round.

    Each round moves every other unit, then the rest; before each move the steps between classes
    are counted anew.
    """
    total, top = units.total, np.sort(units.top)
    # The most frequent units begin in a class of their own, all others share the last one.
    classes = np.full(total, CLASSES - 1, np.uint8)
    classes[units.top] = np.arange(len(units.top))

    def step(turn: int | None, model: ClassModel):
        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            steps_seen, near_top = np.zeros(CLASSES**2), np.zeros((len(top), 2, CLASSES))
            moved, to = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint8)]
            for batch in batches:
                for one, other, count in zip(*batch.columns):
                    one, other, count = _array(one, np.uint32), _array(other, np.uint32), _array(count, np.int64)
                    if len(one) == 0:
                        continue
                    before = other >= total
                    group = model.classes[np.where(before, other - total, other)].astype(np.int64)
                    steps_seen += np.bincount((model.classes[one].astype(np.int64) * CLASSES + group)[~before],
                                              count[~before], CLASSES**2)
                    if turn is None:
                        continue
                    new = np.append(True, one[1:] != one[:-1])
                    unit = one[new]
                    near = np.bincount(((np.cumsum(new) - 1) * 2 + before) * CLASSES + group, count,
                                       len(unit) * 2 * CLASSES).reshape(-1, 2, CLASSES)
                    large = np.isin(unit, top)
                    near_top[np.searchsorted(top, unit[large])] += near[large]
                    turns = ~large & (unit % 2 == turn % 2)
                    moved.append(unit[turns])
                    to.append(model.best(near[turns]))
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in (
                np.concatenate(moved), np.concatenate(to), steps_seen, near_top)],
                names=["units", "classes", "steps", "top"])
        return move

    def run(turn: int | None, model: ClassModel) -> pa.Table:
        return parts.select("units", "others", "counts").mapInArrow(
            step(turn, model), "units binary, classes binary, steps binary, top binary").toArrow()

    def counted(classes: np.ndarray) -> ClassModel:
        seen = run(None, ClassModel(units, classes, np.ones((CLASSES, CLASSES))))["steps"]
        return ClassModel(units, classes, sum(
            (_array(x, float) for x in seen), np.zeros(CLASSES**2)).reshape(CLASSES, -1))

    model = counted(classes)
    for turn in range(2 * rounds):
        rows, new = run(turn, model), model.classes.copy()
        for unit, to in zip(rows["units"], rows["classes"]):
            new[_array(unit, np.uint32)] = _array(to, np.uint8)
        near = sum((_array(x, float) for x in rows["top"]), np.zeros(len(top) * 2 * CLASSES))
        turns = top % 2 == turn % 2
        new[top[turns]] = model.best(near.reshape(-1, 2, CLASSES)[turns])
        model = counted(new)
    return model


def _score_block(model: ClassModel, codes: np.ndarray, unit: np.ndarray, counts: np.ndarray,
                 tokens: int, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each token's plain share and of its probability under the model."""
    plain = (counts + 0.5) / (tokens + 0.5 * (kinds + 1))
    units, alone = model.units, unit < model.units.words
    ending = np.where(alone, 0, unit - units.words)
    size = np.where(alone, counts, units.sizes[ending])
    # A word's share of its class: its unit's share, times its own share of the unit.
    own = np.where(alone, 1, (counts + 0.5) / (size + 0.5 * (units.kinds[ending] + 1)))
    emitted = own * (size + 0.5) / model.sizes()[model.classes[unit]]
    group = model.classes[unit][codes]
    before = np.append(group[-1:], group[:-1])
    found = CLASS_WEIGHT * model.step_share()[before, group] * emitted[codes]
    return np.log10(plain)[codes], np.log10(found + (1 - CLASS_WEIGHT) * plain[codes])


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, held_out) that aren't held out, and score all.

    Columns: doc_id, held_out, n_tokens (with the end), n_known (seen in training),
    train_tokens, base_score (words' plain shares) and score (the model), both log10 of the
    text's probability. A null text is empty and has the end alone; null ``held_out`` is false;
    repeated rows count and are scored each. Without training texts all words are unseen, and
    an empty table gives no rows.
    """
    blocks = stored(token_blocks(docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))),
        "token-blocks")
    vocabulary = _vocabulary(blocks)
    counts = stored(_numbered(vocabulary.groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("count").alias("count"))), "word-counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)),
                               F.count_if(F.col("count") > 0)).first()
    units, words = find_units(counts)
    # Each block gets the total counts and units of its distinct tokens.
    answers = stored(vocabulary.select("block", "code", "word").join(words, "word").groupBy("block").agg(
        F.collect_list(F.struct("code", "count", "unit")).alias("totals")), "block-words")
    known = blocks.join(answers, "block")
    with batch_bytes(docs.sparkSession, BATCH_BYTES):
        parts = stored(neighbour_counts(known, units, tokens), "neighbours")
        model = exchange_clusters(parts, units)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, held, sizes, codes, totals in zip(*batch.columns):
                codes, sizes = _array(codes, np.int32), _array(sizes, np.int32)
                seen = _by_code(totals, 1)
                plain, found = _score_block(model, codes, _by_code(totals, 2), seen, tokens, kinds)
                at = np.cumsum(sizes) - sizes
                yield pa.record_batch(
                    [ids.values, held.values, sizes.astype(np.int64),
                     np.add.reduceat((seen > 0)[codes].astype(np.int64), at),
                     np.full(len(sizes), tokens), np.add.reduceat(plain, at), np.add.reduceat(found, at)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = known.select("doc_ids", "held_out", "sizes", "codes", "totals").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
    with batch_bytes(docs.sparkSession, BATCH_BYTES):
        return stored(scored, "text-scores")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log probability under a model of four fifths of the documents."""
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return score_texts(documents(spark, root).select("doc_id", "text", held.alias("held_out")))
