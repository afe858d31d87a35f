"""Mixing of sources to target weights: scarce sources are repeated, plentiful ones thinned out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import documents, stored
from gaugeworks.operators.series import dense_row_ids

# Weights of the sources in ascending order of their names, over and over.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """What each source of ``sized`` (source, size) gives to a mix as large as all sizes together.

    Columns: source, source_size, target. Sources take the weights in turn, by name in code
    point order, null last. No target exceeds ``most`` times its source's size: what is above
    goes to the other sources by weight, until none is above. Only sums over the sources come
    back to Spark's driver, so there may be any number of them.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = dense_row_ids(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    weighed = stored(placed.select("source", "source_size", weight.alias("weight")), "source-sizes")
    limit, whole = F.col("source_size") * most, weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1  # words for each unit of weight, and the sources at their limit
    while True:
        at_limit = limit <= F.col("weight") * share
        count, taken, open_weight = weighed.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, limit)),
            F.sum(F.when(~at_limit, F.col("weight")))).first()
        if count == full or not open_weight:
            break
        full, share = count, (whole - (taken or 0)) / open_weight
    return weighed.select("source", "source_size",
                          F.least(limit.cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def copies_of(key: Column, rate: Column, seed: int) -> Column:
    """floor(rate) copies, and one more with the rest as its probability, drawn from a hash of ``key``."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2**53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
             seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Columns: doc_id, source, size (words), source_size, target (both of the source) and
    ``copies``, at most ``most``. The same documents give the same plan at every run; rows that
    share a ``doc_id`` and source are taken alike. A null text is empty, null sources are one
    source, and an empty table gives an empty plan. A source without words gives nothing.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, most), "targets").withColumnRenamed("source", "name")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    return sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target",
        copies_of(F.col("doc_id"), rate, seed).alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                  seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, with all their columns, as often as it takes them."""
    sized = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = stored(source_targets(sized, weights, most), "targets")
    rates = targets.where("source_size > 0").select(
        F.struct("source", (F.col("target") / F.col("source_size")).alias("rate")).alias("mix"))
    joined = docs.select(F.struct("*").alias("row")).join(
        rates, F.col("row.source").eqNullSafe(F.col("mix.source")))
    times = copies_of(F.col("row.doc_id"), F.col("mix.rate"), seed).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    return mix_plan(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
