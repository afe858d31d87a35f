"""Relations between columns: correlation and distance matrices, anomaly explanation.

Every matrix is computed by one aggregate holding an expression per column pair
(partial aggregates per task, one row at the end), then turned into tall
(c1, c2, value) rows. Only Spearman needs ranks, computed by MLlib's
distributed sort rather than a single-partition window.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.prep import with_constants


def column_pairs(columns: list[str]) -> list[tuple[str, str]]:
    """Pairs c1 < c2 in byte order."""
    cols = sorted(columns, key=lambda s: s.encode())
    return list(combinations(cols, 2))


def _tall(one: DataFrame, pairs: list[tuple[str, str]], name: str) -> DataFrame:
    entries = [F.struct(F.lit(a).alias("c1"), F.lit(b).alias("c2"),
                        F.col(f"`{a}\u0001{b}`").cast("double").alias(name)) for a, b in pairs]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _nan_to_null(c: str):
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(c1, c2, r): null when a column is constant or there are fewer than 2 rows."""
    pairs = column_pairs(columns)
    aggs = []
    for a, b in pairs:
        ok = (F.stddev_pop(a) > 0) & (F.stddev_pop(b) > 0) & (F.count(F.lit(1)) >= 2)
        aggs.append(F.when(ok, F.corr(a, b)).alias(f"{a}\u0001{b}"))
    out = _tall(df.agg(*aggs), pairs, "r")
    return out.withColumn("r", _nan_to_null("r"))


def spearman_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(c1, c2, rho): Pearson correlation of average ranks (ties share the mean rank).

    MLlib ranks each column with a distributed sort; the d x d result is a small
    summary. Constant columns, or fewer than 2 rows, give null.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = df.sparkSession
    pairs = column_pairs(columns)
    cols = sorted(columns, key=lambda s: s.encode())
    info = df.agg(F.count(F.lit(1)).alias("n"),
                  *[(F.min(c) != F.max(c)).alias(c) for c in cols]).first()
    schema = "c1 string, c2 string, rho double"
    if info["n"] < 2:
        return spark.createDataFrame([(a, b, None) for a, b in pairs], schema)
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(df.select(*cols))
    m = Correlation.corr(vec, "_v", "spearman").first()[0].toArray()
    idx = {c: i for i, c in enumerate(cols)}
    rows = []
    for a, b in pairs:
        v = float(m[idx[a], idx[b]])
        ok = info[a] and info[b] and v == v
        rows.append((a, b, max(-1.0, min(1.0, v)) if ok else None))
    return spark.createDataFrame(rows, schema)


def mean_abs_distance(df: DataFrame, columns: list[str]) -> DataFrame:
    """(c1, c2, distance) = sum |c1 - c2| / rows; null for an empty frame."""
    pairs = column_pairs(columns)
    aggs = [(F.sum(F.abs(F.col(a) - F.col(b))) / F.count(F.lit(1))).alias(f"{a}\u0001{b}")
            for a, b in pairs]
    return _tall(df.agg(*aggs), pairs, "distance")


def euclid_distance(df: DataFrame, columns: list[str]) -> DataFrame:
    """(c1, c2, distance) = sqrt(sum (c1 - c2)^2); 0 for an empty frame."""
    pairs = column_pairs(columns)
    aggs = [F.sqrt(F.coalesce(F.sum(F.pow(F.col(a) - F.col(b), 2)), F.lit(0.0)))
            .alias(f"{a}\u0001{b}") for a, b in pairs]
    return _tall(df.agg(*aggs), pairs, "distance")


def anomaly_explanation(df: DataFrame, columns: list[str], label: str = "label",
                        key: str = "key") -> DataFrame:
    """Per anomalous row a and pair: (sum over normal rows |c1 - c2| + |a.c1 - a.c2|) / (N + 1).

    The normal-row sums are one aggregate row inlined into the anomalous rows,
    so no normal x anomalous pair is ever formed.
    """
    pairs = column_pairs(columns)
    normal = df.where(F.col(label) == 0).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.coalesce(F.sum(F.abs(F.col(a) - F.col(b))), F.lit(0.0)).alias(f"{a}\u0001{b}")
          for a, b in pairs])
    anomalies = df.where(F.col(label) == 1)
    joined = with_constants(anomalies, normal)
    entries = [F.struct(F.lit(a).alias("c1"), F.lit(b).alias("c2"),
                        ((F.col(f"`{a}\u0001{b}`") + F.abs(F.col(a) - F.col(b)))
                         / (F.col("_n") + F.lit(1))).alias("distance")) for a, b in pairs]
    return (joined.select(key, F.explode(F.array(*entries)).alias("e"))
            .select(key, "e.c1", "e.c2", "e.distance"))
