"""Timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    extract,
    lit,
    make_dt_interval,
    timestamp_add,
    trunc,
    unix_micros,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# Options for text-based formats, which truncate timestamps to milliseconds by default.
MICROSECOND_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def moment(at: datetime, data_type: DataType = TimestampNTZType()) -> Column:
    """Return `at` as a literal of either timestamp type. A naive datetime is interpreted as UTC."""
    if at.tzinfo:
        at = at.astimezone(timezone.utc).replace(tzinfo=None)
    tz_suffix = "Z" if isinstance(data_type, TimestampType) else ""
    return lit(at.isoformat() + tz_suffix).cast(data_type)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC.

    Offsetting from the epoch bypasses the session time zone, where DST can make one hour a year ambiguous.
    """
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), moment(datetime(1970, 1, 1))
    )


def round_to_second(timestamp: Column) -> Column:
    """Round a TIMESTAMP_NTZ to the nearest second, with ties rounding up."""
    shifted = timestamp_add("MILLISECOND", lit(500), timestamp)
    return shifted - make_dt_interval(secs=extract(lit("SECOND"), shifted) % 1)


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the month for a TIMESTAMP_NTZ column."""
    return trunc(col(timestamp_col).cast("date"), "month")
