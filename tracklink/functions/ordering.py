"""Sort keys shared by the deduplication and numbering steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ value, free of any time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def newest_first(ts: Column) -> list[Column]:
    """Ascending key columns that order a timestamp descending with nulls last.

    They can be put in a struct and compared with ``min``, which keeps the
    ordering inside a partial (map-side) aggregation.
    """
    return [ts.isNull(), -micros(ts)]
