"""Column functions (time keys, formatting, names, wildcards, durations)."""
from gaugeworks.functions.timecols import (bucket_key, epoch_ms, key_text, local_day,
                                           time_text, utc_day, wall_clock, wall_to_ms)

__all__ = [
    "bucket_key", "epoch_ms",
    "key_text", "local_day", "time_text",
    "utc_day", "wall_clock", "wall_to_ms",
]
