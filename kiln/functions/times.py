"""Truncation of wall-clock times.

``date_trunc`` goes through the session's time zone and moves times near a
daylight-saving change; subtracting the smaller parts does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_hour(name: str) -> Column:
    """The TIMESTAMP_NTZ column ``name`` truncated to the hour."""
    time = F.col(name)
    return time - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.extract(F.lit("SECOND"), time))


def wall_clock_second(name: str) -> Column:
    """The TIMESTAMP_NTZ column ``name`` truncated to the second."""
    time = F.col(name)
    fraction = F.extract(F.lit("SECOND"), time) - F.second(time)
    return time - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)
