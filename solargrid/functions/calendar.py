"""Calendar helpers for periods of a year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of a non-leap year, used by the 365-day daily statistics.
DAYS_PER_YEAR = 365


def month_of_day(day_of_year: Column) -> Column:
    """Month (1-12) of a day number in a non-leap year (2001 is one)."""
    return F.month(F.date_add(F.lit("2001-01-01").cast("date"), (day_of_year - 1).cast("int")))


def hours_in_year(year: Column) -> Column:
    """8784 in leap years, else 8760 (Gregorian rule)."""
    leap = ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (F.pmod(year, F.lit(400)) == 0)
    return F.when(leap, F.lit(8784)).otherwise(F.lit(8760)).cast("bigint")


def month_metric(prefix: str, month: Column, suffix: str = "") -> Column:
    """Zero-padded metric names such as E_m01 or E_m01_mean."""
    return F.concat(F.lit(prefix), F.lpad(month.cast("string"), 2, "0"), F.lit(suffix))
