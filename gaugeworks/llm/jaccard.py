"""Similarity join of documents on their word shingles: exact Jaccard links and their components.

Two sets of sizes m and n with 100 * common >= 80 * union share one of the first
``n - ceil(0.8 n) + 1`` shingles of each, in any order that all sets follow. An index over these
prefixes therefore finds every pair. Relations between sets then save most comparisons:

* In an index list, pairs whose sizes or positions leave too few common shingles are skipped.
* Each set joins the star of a highly similar set, its centre. Lists then compare centres only.
* Sets that follow one centre are told apart by the shingles in which they differ from it. Two
  of them can only link if they share enough of these, which are few and mostly rare.
* What a member has in common with another set follows from its centre's answer up to the few
  shingles in which the two differ. Only where this leaves the answer open are sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm.components import components
from gaugeworks.llm.corpus import binary_array, documents, steps, stored
from gaugeworks.llm.words import split_words, window_hashes

SHINGLE = 5
# Shingles in over one of so many sets' places go last in the order; at most as many exist.
COMMON_SHARE = 1_000_000
SEEN_TOGETHER = 4  # a step reports shingles that so many of its sets have
FILTER_BITS = 2**25  # of the filter that keeps sets without candidates from being moved


def shingle_sets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and the n + 1 offsets.

    A text with fewer than SHINGLE words has them all as one shingle, one without words none.
    """
    words = split_words(text, lower=True)
    hashes, owner = words.hashes(), words.owners()
    windows, first = window_hashes(hashes, words.ends, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = [xxhash.xxh3_64_intdigest(hashes[words.ends[i]:words.ends[i + 1]].tobytes()) for i in short]
    sizes = np.bincount(owner[first], minlength=len(text))
    value = np.insert(windows, (np.cumsum(sizes) - sizes)[short], np.array(whole, np.uint64))
    sizes[short] = 1
    ends = np.append(0, np.cumsum(sizes))
    for start, stop in zip(ends[:-1].tolist(), ends[1:].tolist()):
        value[start:stop].sort()
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    new[ends[:-1][sizes > 0]] = True
    return value[new], np.append(0, np.cumsum(new))[ends]


def parity_bits(sets: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A bit string for each set: bit i is the parity of its shingles that fall on i.

    Two of them differ in no more bits than the sets have shingles that only one of both
    has. The length is a power of two of at least the set's size and 64.
    """
    sizes = np.diff(ends)
    length = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    base = np.append(0, np.cumsum(length))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = base[owner] + (sets & (length[owner] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(at, minlength=base[-1]) & 1).astype(bool))
    return binary_array(bits, base // 8)


def most_common(x: np.ndarray, y: np.ndarray, m: int, n: int) -> int:
    """The most shingles that sets of m and n can share by their parity bits x and y."""
    short, long = (x, y) if len(x) < len(y) else (y, x)
    apart = np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short)
    return (m + n - int(apart.sum())) // 2


def _set_ids(sets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set, signed as Spark's long; equal sets have equal ids."""
    data = sets.tobytes()
    return np.array([xxhash.xxh3_64_intdigest(data[8 * a:8 * b])
                     for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], np.uint64).view(np.int64)


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, set_id, n_shingles and parity bits per row, and what many sets of a step have in
    ``common``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sets, ends = shingle_sets(batch.column(1))
            ids = _set_ids(sets, ends)
            _, one = np.unique(ids, return_index=True)  # equal sets count once
            use = np.zeros(len(ids), bool)
            use[one] = True
            shingle, count = np.unique(sets[np.repeat(use, np.diff(ends))], return_counts=True)
            often = count >= SEEN_TOGETHER
            common = [list(zip(shingle[often].view(np.int64).tolist(), count[often].tolist()))]
            yield pa.record_batch(
                [batch.column(0), ids, np.diff(ends), parity_bits(sets, ends),
                 pa.array(common + [None] * (len(batch) - 1),
                          pa.list_(pa.struct([("shingle", pa.int64()), ("count", pa.int64())])))],
                names=["doc_id", "set_id", "n_shingles", "parity", "common"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, set_id long, n_shingles long, parity binary, "
              "common array<struct<shingle:long,count:long>>")


def common_shingles(found: DataFrame) -> np.ndarray:
    """The shingles that hold over 1 / COMMON_SHARE of all places in sets, sorted.

    Which ones are known only decides the order of the index, never its results.
    """
    places = found.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    often = found.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(
        F.sum("c.count").alias("count")).where(F.col("count") * COMMON_SHARE > places)
    return np.sort(often.select("shingle").toArrow()["shingle"].to_numpy()).view(np.uint64)


def enough(common: Column, m: Column, n: Column) -> Column:
    """Whether sets of m and n shingles with so many in common link: 100 common >= 80 union."""
    return 9 * common >= 4 * (m + n)


def _first_seen(ids: np.ndarray, seen: set[int]) -> np.ndarray:
    """Marks the ids that a task meets for the first time."""
    fresh = np.zeros(len(ids), bool)
    for i, x in enumerate(ids.tolist()):
        if x not in seen:
            seen.add(x)
            fresh[i] = True
    return fresh


def index_places(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The index lists that hold two sets and more, one row for each place: shingle, set_id, n
    and position."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in steps(batches):
            sets, ends = shingle_sets(batch.column(0))
            ids, sizes = _set_ids(sets, ends), np.diff(ends)
            owner = np.repeat(np.arange(len(ids)), sizes)
            order = np.lexsort((sets, np.isin(sets, common), owner))
            position = np.arange(len(sets)) - ends[:-1][owner]
            prefix = sizes - (4 * sizes + 4) // 5 + 1
            use = _first_seen(ids, seen)[owner] & (position < prefix[owner])
            yield pa.record_batch(
                [sets[order][use].view(np.int64), ids[owner][use], sizes[owner][use].astype(np.int32),
                 position[use].astype(np.int32)], names=["shingle", "set_id", "n", "position"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shingle and set. The last row waits for the one after it."""
        held, before = np.zeros((0, 4), np.int64), None
        for batch in _and_none(batches):
            new = held[:0] if batch is None else np.column_stack(
                [x.to_numpy(zero_copy_only=False) for x in batch.columns]).astype(np.int64)
            rows = np.concatenate([held, new])
            again = np.zeros(len(rows), bool)  # the same set from another task
            again[1:] = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
            rows = rows[~again]
            if len(rows) == 0:
                continue
            ready = len(rows) if batch is None else len(rows) - 1
            same = np.zeros(len(rows) + 1, bool)
            same[1:-1] = rows[1:, 0] == rows[:-1, 0]
            same[0] = rows[0, 0] == before
            out = rows[:ready][(same[:-1] | same[1:])[:ready]]
            before = rows[ready - 1, 0] if ready else before
            held = rows[ready:]
            yield pa.record_batch([out[:, 0], out[:, 1], out[:, 2].astype(np.int32),
                                   out[:, 3].astype(np.int32)],
                                  names=["shingle", "set_id", "n", "position"])

    kind = "shingle long, set_id long, n int, position int"
    return docs.select("text").mapInArrow(post, kind).repartition("shingle").sortWithinPartitions(
        "shingle", "set_id").mapInArrow(shared, kind)


def _and_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def wanted_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """set_id and ``shingles`` (binary, ascending unsigned 64-bit) of the sets in ``pairs``.

    They are made from the texts again, which takes less room than keeping all sets. A bit
    filter of fixed size drops most others before they are moved; what it lets through does
    no harm.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    words = ids.select(F.expr(f"pmod(id, {FILTER_BITS}) >> 6").alias("word"), F.expr(
        f"shiftleft(1L, cast(pmod(id, {FILTER_BITS}) & 63 as int))").alias("bit")).groupBy(
        "word").agg(F.bit_or("bit").alias("bits")).toArrow()
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in steps(batches):
            sets, ends = shingle_sets(batch.column(0))
            ids = _set_ids(sets, ends)
            at = ids % FILTER_BITS
            use = np.flatnonzero((filled[at >> 6] >> (at & 63)) & 1 & _first_seen(ids, seen))
            yield pa.record_batch([ids[use], binary_array(sets, ends).take(pa.array(use))],
                                  names=["set_id", "shingles"])

    return docs.select("text").mapInArrow(keep, "set_id long, shingles binary").join(
        ids.distinct(), F.col("set_id") == F.col("id"), "left_semi").dropDuplicates(["set_id"])


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of a as x and that of b as y."""
    side = lambda name, to: sets.select(F.col("set_id").alias(name), F.col(column).alias(to))
    return pairs.join(side("b", "y"), "b").join(side("a", "x"), "a").select(*pairs.columns, "x", "y")


def compare(pairs: DataFrame, sizes: DataFrame, docs: DataFrame, apart: bool = False) -> DataFrame:
    """The ``pairs`` (a, b, need) of sets with their sizes m and n and the shingles in ``common``.

    ``sizes`` has set_id, n_shingles and parity of all sets. Pairs that can't have ``need``
    shingles in common by their parity bits are left out; the others are compared in full.
    With ``apart``, a column of this name lists the shingles of b alone, then those of a alone.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            need, m, n = (batch.column(i).to_pylist() for i in (2, 3, 4))
            use = [most_common(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8),
                               m[i], n[i]) >= need[i]
                   for i, (x, y) in enumerate(zip(batch.column(5), batch.column(6)))]
            yield batch.select(["a", "b", "m", "n"]).filter(pa.array(use, pa.bool_()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, differ = [], []
            for x, y in zip(batch.column(4), batch.column(5)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                short, long = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(long, short), len(long) - 1)
                common.append(int((long[at] == short).sum()))
                if apart:
                    differ.append(np.concatenate([np.setdiff1d(y, x, assume_unique=True),
                                                  np.setdiff1d(x, y, assume_unique=True)]).view(np.int64))
            found = [*batch.columns[:4], pa.array(common, pa.int64())]
            yield pa.record_batch(found + [pa.array(differ, pa.list_(pa.int64()))] * apart,
                                  names=["a", "b", "m", "n", "common"] + ["apart"] * apart)

    size = lambda name, to: sizes.select(F.col("set_id").alias(name), F.struct("n_shingles", "parity").alias(to))
    left = stored(pairs, "pairs").join(size("b", "y"), "b").join(size("a", "x"), "a").select(
        "a", "b", F.coalesce("need", F.ceil(4 * (F.col("x.n_shingles") + F.col("y.n_shingles")) / 9)).alias("need"),
        F.col("x.n_shingles").alias("m"), F.col("y.n_shingles").alias("n"),
        F.col("x.parity").alias("p"), F.col("y.parity").alias("q")).mapInArrow(
        possible, "a long, b long, m long, n long")
    left = stored(left, "possible-pairs")
    kind = "a long, b long, m long, n long, common long" + ", apart array<long>" * apart
    if left.isEmpty():
        return docs.sparkSession.createDataFrame([], kind)
    return stored(_with_both(left, wanted_sets(docs, left), "shingles").mapInArrow(count, kind), "compared-pairs")


def _likely_centres(places: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set b with the set that most often is the centre of its lists.

    A list's centre for sets of about one size is the one with the largest part of its own
    prefix in the index: a text that others were made from shares all of it. A second pair has
    the set that this one follows in turn. No more than two pairs a set, however many similar
    sets there are; links that these miss are found between centres afterwards. The pair has
    to share four fifths of b, which all links do.
    """
    sized = places.select(
        "shingle", "set_id", "n", (F.count(F.lit(1)).over(Window.partitionBy("set_id")) / F.col("n")).alias("share"),
        F.floor(F.log("n") / F.log(F.lit(1.25))).alias("band"))
    led = F.max_by("set_id", F.struct("share", "set_id")).over(Window.partitionBy("shingle", "band"))
    pairs = stored(sized.select("set_id", "n", led.alias("lead")).where("lead != set_id").groupBy("set_id", "lead").agg(
        F.count(F.lit(1)).alias("lists"), F.first("n").alias("n")).groupBy(F.col("set_id").alias("b")).agg(
        F.max_by("lead", F.struct("lists", "lead")).alias("a"),
        F.ceil(4 * F.first("n") / 5).alias("need")), "likely-centres")
    onward = pairs.join(pairs.select(F.col("b").alias("a"), F.col("a").alias("next")), "a").where("next != b")
    return pairs.select("a", "b", "need").unionByName(onward.select(F.col("next").alias("a"), "b", "need"))


def _followers(close: DataFrame) -> DataFrame:
    """The pairs of ``close`` whose b follows a, with ``inner``: whether the two link.

    The inner followers of a centre are its star. Others follow a set that follows none and
    have no followers of their own.
    """
    ids = lambda df, column, name: df.select(F.col(column).alias(name)).distinct()
    nearest = lambda df: df.groupBy("b").agg(F.max_by(F.struct(*[c for c in df.columns if c != "b"]), F.struct(
        "common", "a")).alias("best")).select("b", "best.*")
    links = close.where("inner")
    star = stored(nearest(links.join(ids(links, "b", "a"), "a", "left_anti")), "stars")
    near = stored(close.where("NOT inner").join(ids(star, "b", "b"), "b", "left_anti").join(
        ids(star, "a", "b"), "b", "left_anti").join(ids(star, "b", "a"), "a", "left_anti"), "near-sets")
    # Where none of a group links with another, those that most follow lead it.
    led = near.groupBy("a").count().join(ids(star, "a", "a").withColumn("star", F.lit(True)), "a", "left")
    rank = led.select("a", F.struct(F.coalesce("star", F.lit(False)), "count", "a").alias("rank"))
    up = stored(near.join(rank, "a").join(rank.select(F.col("a").alias("b"), F.col("rank").alias("own")), "b", "left").where(
        "own IS NULL OR rank > own").drop("rank", "own"), "near-centres")
    return star.unionByName(nearest(up.join(ids(up, "b", "a"), "a", "left_anti")))


def _differences(followers: DataFrame) -> DataFrame:
    """How the centres and their followers differ from their group's usual set, which has what
    over half of the group has.

    Columns: centre, set_id, m (the usual set's size), added and lacking (sorted shingles).
    A centre that has oddities of its own would seem to differ from all its followers alike.
    """
    group = followers.groupBy("a").agg((F.count(F.lit(1)) + 1).alias("sets"))
    parted = followers.select("a", "b", "m", F.expr("slice(apart, 1, cast(n - common as int))").alias("more"),
                              F.expr("slice(apart, cast(n - common + 1 as int), cast(m - common as int))").alias("less"))
    most = lambda side: parted.select("a", F.explode(side).alias("shingle")).groupBy("a", "shingle").count().where(
        "count > 1").join(group, "a").where("2 * count > sets").groupBy("a").agg(F.collect_list("shingle").alias(f"most_{side}"))
    usual = group.select("a").join(most("more"), "a", "left").join(most("less"), "a", "left")
    none = F.array().cast("array<long>")
    centres = followers.groupBy("a").agg(F.first("m").alias("m")).select(
        "a", F.col("a").alias("b"), "m", none.alias("more"), none.alias("less"))
    return parted.unionByName(centres).join(usual, "a").withColumns(
        {c: F.coalesce(c, none) for c in ("most_more", "most_less")}).select(
        F.col("a").alias("centre"), F.col("b").alias("set_id"),
        (F.col("m") + F.size("most_more") - F.size("most_less")).alias("m"),
        F.expr("array_sort(concat(array_except(more, most_more), array_except(most_less, less)))").alias("added"),
        F.expr("array_sort(concat(array_except(less, most_less), array_except(most_more, more)))").alias("lacking"))


def _follower_pairs(followers: DataFrame) -> DataFrame:
    """Pairs (a, b) that join all sets which follow one centre and link, in any number of steps.

    A set that lacks d of the usual set's m shingles and adds e has the weight 5 d + 4 e. Two
    sets link if their weights together are m + 9 k at most, where k counts the differences
    that they share. With k = 0 both then link with the lightest set too, so pairs with that
    one are enough. All other links have a k of over a ninth of what either weighs more than
    the lightest; so one of the first differences of each, added shingles first, is shared.
    """
    weighed = _differences(followers).select("*", (5 * F.size("lacking") + 4 * F.size("added")).alias("weight"))
    lightest = weighed.groupBy("centre").agg(F.min(F.struct("weight", "set_id")).alias("light"))
    placed = stored(weighed.join(lightest, "centre").select(
        "centre", "set_id", "m", "weight", "light", (F.col("weight") + F.col("light.weight") <= F.col("m")).alias("inner"),
        F.concat("added", "lacking").alias("apart")).withColumn("q", F.size("apart")), "weighed-sets")
    direct = placed.where("inner AND light.set_id != set_id AND light.set_id != centre").select(
        F.col("light.set_id").alias("a"), F.col("set_id").alias("b"))
    few, many = "q - (weight - light.weight) div 9", "q + 1 - (weight + light.weight - m + 8) div 9"
    keys = stored(placed.select("*", F.posexplode(F.expr(
        f"slice(apart, 1, cast(greatest(0, if(inner, {few}, {many})) as int))")).alias("position", "shingle")).select(
        "centre", "shingle", "set_id", "m", "inner", "weight", F.expr("q - position").alias("rest"),
        F.expr(f"position < {few}").alias("early")), "differences")
    outer = keys.where("NOT inner")
    enough_left = "x.centre = y.centre AND x.shingle = y.shingle AND " \
                  "x.m + 9 * least(x.rest, y.rest) >= x.weight + y.weight"
    inside = keys.where("inner").alias("x").join(outer.alias("y"), F.expr(enough_left))
    outside = outer.where("early").alias("x").join(
        outer.where("early").alias("y"), F.expr(enough_left + " AND x.set_id < y.set_id"))
    both = lambda df: df.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    return direct.unionByName(both(inside)).unionByName(both(outside)).distinct().withColumn(
        "need", F.lit(None).cast("long"))


def _open_pairs(places: DataFrame, followers: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of centres (a, b) that share an index list but are in different components so far,
    and the shingles they ``need`` in common for two of their members to link.

    A list is left out if one component or the followers of one centre have it all, and a pair
    if both follow one centre, or if sizes or positions in the list leave its members too few
    shingles in common.
    """
    known = followers.select(
        F.col("b").alias("set_id"), F.col("a").alias("hub"), F.when(F.col("inner"), F.col("a")).alias("centre"),
        F.when(F.col("inner"), F.col("n") - F.col("common")).alias("slack")).join(
        labels.select(F.col("node").alias("set_id"), "label"), "set_id", "full")
    placed = places.join(known, "set_id", "left").select(
        "shingle", "n", "position", F.coalesce("centre", "set_id").alias("centre"),
        F.coalesce("hub", "set_id").alias("hub"),
        F.coalesce("label", "set_id").alias("label"), F.coalesce("slack", F.lit(0)).alias("slack"))
    # Whole lists move once; most of them are dropped where they arrive.
    per_centre = placed.repartition("shingle").groupBy("shingle", "centre").agg(
        F.first("label").alias("label"), F.first("hub").alias("hub"), F.min("n").alias("low"), F.max("n").alias("high"),
        F.max("slack").alias("slack"),
        F.max("position").alias("before"), F.max(F.col("n") - F.col("position")).alias("after"))
    whole = Window.partitionBy("shingle")
    varied = lambda column: F.min(column).over(whole) < F.max(column).over(whole)
    mine = stored(per_centre.withColumn("mixed", varied("label") & varied("hub")).where("mixed").drop("mixed"),
                  "mixed-lists")
    return mine.alias("x").join(mine.alias("y"), F.expr("""
        x.shingle = y.shingle AND x.centre < y.centre AND x.label != y.label AND x.hub != y.hub
        AND 5 * x.high >= 4 * y.low AND 5 * y.high >= 4 * x.low
        AND 9 * (least(x.before, y.before) + least(x.after, y.after)) >= 4 * (x.low + y.low)""")).select(
        F.col("x.centre").alias("a"), F.col("y.centre").alias("b"),
        (F.ceil(4 * (F.col("x.low") + F.col("y.low")) / 9) - F.col("x.slack") - F.col("y.slack")).alias("need")
    ).groupBy("a", "b").agg(F.min("need").alias("need"))


def _member_pairs(compared: DataFrame, stars: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of members (a, b) whose link the answers of their centres leave open.

    Two members have at most their centres' common shingles and their own slack in common.
    """
    label = lambda name: labels.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))
    apart = compared.join(label("a"), "a", "left").join(label("b"), "b", "left").where(
        F.coalesce("a_label", "a") != F.coalesce("b_label", "b"))
    own = compared.select(F.col("a").alias("member"), F.col("m").alias("n")).unionByName(
        compared.select(F.col("b").alias("member"), "n")).distinct().select(
        "member", F.col("member").alias("centre"), F.lit(0).cast("long").alias("slack"), "n")
    members = stars.select("member", "centre", "slack", "n").unionByName(own)
    widest = members.groupBy("centre").agg(F.max("slack").alias("widest"), F.min("n").alias("least"))
    side = lambda name: members.select(F.col("centre").alias(name), F.struct("member", "slack", "n").alias(f"{name}_"))
    hull = lambda name: widest.select(F.col("centre").alias(name), F.col("widest").alias(f"{name}_wide"),
                                      F.col("least").alias(f"{name}_least"))
    near = apart.select("a", "b", "common").join(hull("a"), "a").join(hull("b"), "b").where(
        9 * (F.col("common") + F.col("a_wide") + F.col("b_wide")) >= 4 * (F.col("a_least") + F.col("b_least")))
    half = near.join(side("a"), "a").where(
        9 * (F.col("common") + F.col("a_.slack") + F.col("b_wide")) >= 4 * (F.col("a_.n") + F.col("b_least")))
    return half.join(side("b"), "b").where(enough(
        F.col("common") + F.col("a_.slack") + F.col("b_.slack"), F.col("a_.n"), F.col("b_.n"))).where(
        (F.col("a_.member") != F.col("a")) | (F.col("b_.member") != F.col("b"))).select(
        F.col("a_.member").alias("a"), F.col("b_.member").alias("b")).distinct().withColumn(
        "need", F.lit(None).cast("long"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, set_id and component_id, the smallest doc_id that
    links of Jaccard similarity 0.8 and more lead to.

    Words are compared with A-Z in lower case. Texts without words, and null texts, have
    empty sets and link with nothing. Rows with equal sets are one group, repeated rows too.
    A null doc_id is only a group's name if the group has no other.
    """
    found = stored(document_sets(docs), "document-sets")
    places = stored(index_places(docs, common_shingles(found)), "index-places")
    sizes = stored(found.where("n_shingles > 0").select("set_id", "n_shingles", "parity").dropDuplicates(
        ["set_id"]), "set-sizes")
    linked = enough(F.col("common"), F.col("m"), F.col("n"))
    close = compare(_likely_centres(places), sizes, docs, apart=True).withColumn("inner", linked)
    followers = stored(_followers(close.drop("apart")), "followers")
    # A centre and its only follower have been compared already.
    several = followers.groupBy("a").count().where("count > 1").select("a")
    differing = stored(followers.join(several, "a").join(close.select("a", "b", "apart"), ["a", "b"]),
                       "follower-differences")
    stars = followers.where("inner").select(
        F.col("b").alias("member"), F.col("a").alias("centre"), (F.col("n") - F.col("common")).alias("slack"), "n")
    links = close.where("inner").drop("apart", "inner")
    between = compare(_open_pairs(places, followers, components(links)).unionByName(
        _follower_pairs(differing)), sizes, docs)
    links = links.unionByName(between.where(linked))
    labels = components(links)
    rest = compare(_member_pairs(between, stars, labels), sizes, docs).where(linked)
    if not rest.isEmpty():
        labels = components(links.unionByName(rest))
    named = found.join(labels.select(F.col("node").alias("set_id"), "label"), "set_id", "left").select(
        "doc_id", "n_shingles", "set_id", F.coalesce("label", "set_id").alias("label"))
    names = named.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return named.join(names, "label", "left").select(
        "doc_id", "n_shingles", "set_id",
        F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones in ``docs``, the one with the largest ``doc_id``.

    Documents without words all stay. Of rows that repeat a ``doc_id`` all stay or none.
    """
    kept = similar_groups(docs).groupBy("component_id").agg(F.max("doc_id").alias("doc_id")).select(
        F.struct("doc_id").alias("kept")).distinct()
    return docs.alias("docs").join(kept.alias("groups"), F.expr("docs.doc_id <=> groups.kept.doc_id"), "left_semi")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its shingle set and its component of similar documents."""
    return similar_groups(documents(spark, root)).select("doc_id", "n_shingles", "component_id")
