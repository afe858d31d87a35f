"""As-of join with a time limit: each row of one table takes the newest earlier row of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: list[str], limit_us: int, tie: Column,
              ts: str = "ts", out: str = "match") -> DataFrame:
    """``left`` with ``out``: the struct of the newest row of ``right`` with equal ``by`` and a
    ``ts`` at most ``limit_us`` before the left row's own, null if there is none.

    Of several right rows at one instant the one with the largest ``tie`` counts. Every left row
    stays, also with a null key, which matches nothing.

    Time is cut into slots as long as the limit, so what a row needs lies in its own slot or is
    the last row of the one before. That row alone is copied into the next slot; a busy key
    therefore spreads over as many tasks as it has slots.
    """
    def slot(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / F.lit(limit_us))

    keyed = F.lit(True)
    for c in by:
        keyed = keyed & F.col(c).isNotNull()
    rows = right.where(keyed & F.col(ts).isNotNull()).select(
        *by, F.struct(F.col(ts).alias("at"), tie.alias("tie"), F.struct("*").alias("row")).alias("r"),
        slot(F.col(ts)).alias("slot"))
    last = rows.groupBy(*by, "slot").agg(F.max_by("r", F.struct("r.at", "r.tie")).alias("r")).select(
        *by, "r", (F.col("slot") + 1).alias("slot"))
    events = left.select(*by, slot(F.col(ts)).alias("slot"), F.struct("*").alias("l"))
    both = events.unionByName(rows.unionByName(last), allowMissingColumns=True)
    order = [F.coalesce(F.col(f"l.{ts}"), F.col("r.at")), F.col("r").isNull(), F.col("r.tie")]
    newest = F.last("r", ignorenulls=True).over(
        Window.partitionBy(*by, "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    seen = both.withColumn("r", newest).where(F.col("l").isNotNull())
    near = F.unix_micros(F.col(f"l.{ts}")) - F.unix_micros("r.at") <= F.lit(limit_us)
    return seen.select("l.*", F.when(near, F.col("r.row")).alias(out))
