"""Nested date-histogram responses flattened into rows.

A response holds an array of buckets, each with an array of aggregations or of
terms. Flattening is a map-only explode: no shuffle, and every element is
looked up with higher-order array functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_FAMILIES = ("load", "interface", "packets")
MEMORY_TERMS = ("used", "free", "cached", "buffered")


def _first(arr: Column) -> Column:
    """First element of an array, null when it is empty (never an index error)."""
    return F.try_element_at(arr, F.lit(1))


def flatten_buckets(responses: DataFrame, families: tuple[str, ...] = PLAIN_FAMILIES) -> DataFrame:
    """One row per (response, bucket, aggregation): the field its agg_id is mapped to
    by ``agg_fields`` (the agg_id itself when unmapped) and the value as given."""
    rows = (responses.where(F.col("family").isin(*families))
            .select("response_id", "host", "family", "agg_fields",
                    F.explode("buckets").alias("b"))
            .select("response_id", "host", "family", "agg_fields",
                    F.col("b.key").alias("key"), F.col("b.doc_count").alias("doc_count"),
                    F.explode("b.aggs").alias("a")))
    mapped = _first(F.filter("agg_fields", lambda f: f["agg_id"] == F.col("a.agg_id")))["field"]
    return rows.select("response_id", "host", "family", "key", "doc_count",
                       F.coalesce(mapped, F.col("a.agg_id")).alias("field"),
                       F.col("a.value").alias("value"))


def _term_is(name: str):
    # One-argument lambda: F.filter passes the element index to two-argument ones.
    return lambda t: t["term"] == F.lit(name)


def flatten_terms(responses: DataFrame, family: str = "memory",
                  terms: tuple[str, ...] = MEMORY_TERMS) -> DataFrame:
    """One row per (response, bucket) with a column per term: the avg of the term's
    first occurrence in the bucket, null when it is missing."""
    rows = (responses.where(F.col("family") == family)
            .select("response_id", "host", "interval_ms", F.explode("buckets").alias("b")))
    cols = [_first(F.filter("b.terms", _term_is(n)))["avg"].alias(n) for n in terms]
    return rows.select("response_id", "host", "interval_ms", F.col("b.key").alias("key"),
                       F.col("b.doc_count").alias("doc_count"), *cols)
