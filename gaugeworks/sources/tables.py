"""Declared schemas of the input tables and readers that never infer a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _TS, _B = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


METRIC_DOCS = _struct(
    ("doc_id", _L), ("ts", _TS), ("host", _S), ("plugin", _S), ("collectd_type", _S),
    ("type_instance", _S), ("service_type", _S), ("service_metrics", _S), ("doc_type", _S),
    ("process_name", _S), ("metric", _S), ("value", _D), ("ingest_ts", _TS))

NODE_ROSTER = _struct(
    ("host", _S), ("roles", T.ArrayType(_S)), ("rack", _S), ("cluster", _S), ("registered_at", _TS))

CEP_EVENTS = _struct(
    ("event_id", _L), ("ts", _TS), ("ms", _D), ("component", _S), ("host", _S), ("ship", _S),
    ("method", _S))

BUCKET_RESPONSES = _struct(
    ("response_id", _L), ("host", _S), ("family", _S), ("gte", _L), ("lte", _L), ("interval_ms", _L),
    ("agg_fields", T.ArrayType(_struct(("agg_id", _S), ("field", _S)))),
    ("buckets", T.ArrayType(_struct(
        ("key", _L), ("key_as_string", _S), ("doc_count", _L),
        ("aggs", T.ArrayType(_struct(("agg_id", _S), ("value", _D)))),
        ("terms", T.ArrayType(_struct(("term", _S), ("doc_count", _L), ("avg", _D))))))))

WATCH_FIRES = _struct(("fire_id", _L), ("rule", _S), ("host", _S), ("ts", _TS), ("value", _D))

THRESHOLD_RULES = _struct(
    ("rule_id", _L), ("metric", _S), ("bound", _S), ("threshold", _D), ("enabled", _B))

RULE_SPECS = _struct(("spec_id", _L), ("spec", _S))

QUERY_SPECS = _struct(("spec_id", _L), ("spec", _S))

SCHEMAS: dict[str, T.StructType] = {
    "metric_docs": METRIC_DOCS,
    "node_roster": NODE_ROSTER,
    "cep_events": CEP_EVENTS,
    "bucket_responses": BUCKET_RESPONSES,
    "watch_fires": WATCH_FIRES,
    "threshold_rules": THRESHOLD_RULES,
    "rule_specs": RULE_SPECS,
    "query_specs": QUERY_SPECS,
}


def table_path(root: str, name: str) -> str:
    """Tables lie as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, no footer merge)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def metric_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_docs")


def unique_docs(df: DataFrame) -> DataFrame:
    """Keep each delivered metric row once.

    Rows that share ``doc_id`` and ``metric`` are copies of one delivery, equal
    in every column. Callers filter and project first (keeping ``doc_id`` and
    ``metric``): filtering copies before de-duplication is exact, the filter
    reaches the Parquet scan and the shuffle carries only the projected columns.
    A plain DISTINCT over the projection is then the same as one row per
    (doc_id, metric), and it runs as a hash aggregate with a map-side step; the
    shuffle hashes columns that include doc_id, so no value is hot.
    """
    if "doc_id" not in df.columns or "metric" not in df.columns:
        raise ValueError("de-duplication needs doc_id and metric in the projection")
    return df.distinct()
