"""Event time display in a fixed server time zone, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVER_TIME_ZONE = "America/Chicago"
DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss"


def wall_clock(epoch_ms: Column, zone: str = SERVER_TIME_ZONE) -> Column:
    """Local wall-clock text of an epoch-millisecond instant; milliseconds truncated."""
    utc_wall = F.timestamp_add("MILLISECOND", epoch_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.date_format(local, DISPLAY_FORMAT)
