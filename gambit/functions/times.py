"""Time arithmetic on game columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds to a UTC instant; NULL outside years 1-9999 (so milliseconds give NULL)."""
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def duration_seconds(start, end) -> Column:
    """Seconds from start to end as a double; negative when end is earlier; NULL if either is."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("double")
