"""Event-time parsing and formatting, always in UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def parse_utc(text: Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Timestamp of ``text`` read wholly as ``fmt`` in UTC, NULL when it does not parse.

    The offset is part of the parsed text, so clock changes of the session zone
    play no role.  A fraction with fewer digits than the pattern reads as a
    decimal (``.8`` is 800 ms); impossible dates, trailing text and other
    layouts give NULL.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(f"{fmt}XXX"))


def format_utc(ts: Column) -> Column:
    """Text of a timestamp in UTC with milliseconds, as ``parse_utc`` reads it."""
    seconds = F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))
    wall = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds
    millis = F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string")
    return F.concat(F.substring(wall.cast("string"), 1, 19), F.lit("."), F.lpad(millis, 3, "0"))
