"""Exact de-duplication of texts: frequent digests are settled by a broadcast, the rest by
an ordinary shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import documents
from gaugeworks.session import ensure_checkpoint_dir

# Digests that the frequent-items sketch tracks, and the most it reports. Every digest with
# more than 3.5 / TRACKED of all rows is among those reported.
TRACKED, REPORTED = 8192, 2400


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with A-Z in lower case and all else as it is; null is empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), upper, lower), 256)


def frequent_winners(keyed: DataFrame) -> DataFrame:
    """The frequent digests of ``keyed`` (doc_id, digest) with ``keep_id`` and ``group_size``.

    A Misra-Gries sketch, merged over all tasks, names the candidates; their sizes and
    winners are then counted exactly. At most REPORTED rows at any size of the input.
    """
    sketch = keyed.select(F.explode(F.expr(
        f"approx_top_k(digest, {REPORTED}, {TRACKED})")).alias("top"))
    candidates = sketch.where("top.count > 1").select(F.col("top.item").alias("digest"))
    return (keyed.join(F.broadcast(candidates), "digest", "left_semi")
            .groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                   F.count(F.lit(1)).alias("group_size")))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they differ in the case of A-Z at most. Of equal texts the row
    with the largest ``doc_id`` stays; null ids lose against all others. Rows that repeat both
    text and id are one document and are all marked as kept. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    winners = F.broadcast(frequent_winners(keyed).checkpoint())
    settled = keyed.join(winners, "digest")
    group = Window.partitionBy("digest")
    rest = keyed.join(winners, "digest", "left_anti").select(
        "digest", "doc_id", F.max("doc_id").over(group).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"))
    return settled.unionByName(rest).select(
        "doc_id", "digest", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, the one with the largest ``doc_id``, with all columns of ``docs``.

    Rows of a frequent text that do not win are dropped where they are read; only what
    is left is shuffled. Rows equal in text and id leave one of them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digest, winner, place = (_free_name(docs, x) for x in ("digest", "winner", "place"))
    keyed = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    winners = frequent_winners(keyed).checkpoint().select(
        F.col("digest").alias(digest), F.struct("keep_id").alias(winner))
    left = docs.withColumn(digest, text_digest(F.col("text"))).join(
        F.broadcast(winners), digest, "left").where(
        F.col(winner).isNull() | F.col("doc_id").eqNullSafe(F.col(winner)["keep_id"]))
    order = Window.partitionBy(digest).orderBy(F.col("doc_id").desc_nulls_last())
    return (left.withColumn(place, F.row_number().over(order)).where(F.col(place) == 1)
            .select(*docs.columns))


def _free_name(df: DataFrame, name: str) -> str:
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: which document of its group of equal texts stays, and the group's size."""
    return exact_groups(documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


# The same result as plain SQL, for a database that holds the documents table.
EXACT_COPIES_SQL = """
WITH keyed AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents),
sized AS (
  SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size, text_sha256
  FROM keyed WINDOW g AS (PARTITION BY text_sha256))
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM sized
"""
