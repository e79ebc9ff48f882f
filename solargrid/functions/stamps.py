"""Hourly time stamps of the service, ``yyyyMMdd:HHmm`` with no zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stamp form of the hourly series: eight date digits, a colon, four time digits.
STAMP_PATTERN = r"^[0-9]{8}:[0-9]{4}\z"


def parse_stamp(raw: Column) -> Column:
    """The stamp as TIMESTAMP_NTZ, or null when it is not a valid stamp.

    Valid means exactly ``yyyyMMdd:HHmm`` with a real calendar date, hour
    00-23 and minute 00-59. The parts are assembled with
    ``try_make_timestamp_ntz``, so no session time zone can shift an hour and
    invalid dates give null instead of an error.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(raw, start, length).try_cast("int")

    built = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), F.lit(0)
    )
    hour_ok = part(10, 2) <= 23
    minute_ok = part(12, 2) <= 59
    return F.when(raw.rlike(STAMP_PATTERN) & hour_ok & minute_ok, built)


def stamp_reject_reason(raw: Column) -> Column:
    """Why a stamp is rejected (null for a valid stamp)."""
    hour = F.substring(raw, 10, 2).try_cast("int")
    minute = F.substring(raw, 12, 2).try_cast("int")
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.length(raw) == 0, F.lit("empty"))
        .when(~raw.rlike(STAMP_PATTERN), F.lit("malformed"))
        .when(hour > 23, F.lit("hour out of range"))
        .when(minute > 59, F.lit("minute out of range"))
        .when(parse_stamp(raw).isNull(), F.lit("invalid date"))
    )
