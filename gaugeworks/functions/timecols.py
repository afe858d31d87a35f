"""Column functions for epoch keys, buckets and zone-explicit time text.

All are built from Spark expressions, so they stay inside whole-stage codegen.
Formatting never depends on the session time zone: timestamps are turned into
wall-clock values of an explicit zone before they are printed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(_c(ts))


def ms_between(ts: str | Column, lo_ms: int | None, hi_ms: int | None) -> Column:
    """lo <= epoch ms of ts <= hi (either bound optional), written on the timestamp itself
    so the comparison folds to literals and reaches the Parquet scan."""
    c = _c(ts)
    pred = F.lit(True)
    if lo_ms is not None:
        pred = pred & (c >= F.timestamp_millis(F.lit(int(lo_ms))))
    if hi_ms is not None:
        pred = pred & (c < F.timestamp_millis(F.lit(int(hi_ms) + 1)))
    return pred


def bucket_key(ms: str | Column, width_ms: int | Column) -> Column:
    """Start of the fixed-width bucket holding an epoch-ms value: ms - (ms mod width)."""
    m = _c(ms)
    w = width_ms if isinstance(width_ms, Column) else F.lit(int(width_ms))
    return m - F.pmod(m, w)


def wall_clock(ts: str | Column, tz: str = "UTC") -> Column:
    """The wall-clock time of an instant in zone ``tz``, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), _c(ts).cast("timestamp_ntz"))


def wall_to_ms(ntz: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds of a wall-clock time read in zone ``tz``."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz)
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc)


def time_text(ts: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC") -> Column:
    """Format an instant in an explicit zone (default UTC)."""
    return F.date_format(wall_clock(ts, tz), fmt)


def key_text(ms: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC") -> Column:
    """Format an epoch-ms key in an explicit zone: human time of an anomaly record."""
    return time_text(F.timestamp_millis(_c(ms)), fmt, tz)


def local_day(ts: str | Column, tz: str) -> tuple[Column, Column]:
    """(day text, epoch ms of local midnight) of an instant in zone ``tz``."""
    wall = wall_clock(ts, tz)
    midnight = F.date_trunc("day", wall).cast("timestamp_ntz")
    return F.date_format(wall, "yyyy-MM-dd"), wall_to_ms(midnight, tz)


def utc_day(ts: str | Column) -> Column:
    return time_text(ts, "yyyy-MM-dd")
