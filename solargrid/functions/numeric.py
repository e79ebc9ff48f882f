"""Null-safe arithmetic, bands and labels used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null for a zero or null denominator.

    ``try_divide`` keeps Spark's ANSI mode from raising on a zero divisor.
    """
    return F.try_divide(numerator, denominator)


def percent_of(part: Column, whole: Column) -> Column:
    """part / whole * 100, null when whole is 0 or null."""
    return ratio(part, whole) * F.lit(100.0)


def sample_std(c: Column) -> Column:
    """Sample standard deviation (n - 1) that is 0 for a single sample.

    Spark returns null for one sample; the statistics tables report 0 there.
    The result is null only when there is no non-null input at all.
    """
    return F.when(F.count(c) > 0, F.coalesce(F.stddev_samp(c), F.lit(0.0)))


def lower_band(mean: Column, std: Column, clip: bool = True) -> Column:
    """mean - std, replaced by 0 when negative if ``clip``; null stays null.

    ``greatest(x, 0)`` is avoided on purpose: it would turn a null into 0.
    """
    low = mean - std
    if not clip:
        return low
    return F.when(low < 0, F.lit(0.0)).otherwise(low)


def upper_band(mean: Column, std: Column) -> Column:
    """mean + std; null when either is null."""
    return mean + std


def not_nan(c: Column) -> Column:
    """True for a value that is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def sigfig_label(value: Column, digits: int = 3) -> Column:
    """Heatmap label with ``digits`` significant digits.

    decimals = max(0, digits - 1 - floor(log10(|v|))); the exact binary value
    is rounded half-even to that many decimals, integer digits are never
    dropped and no thousands separator is written. 0, null and NaN print "0".
    ``format_number`` takes a per-row scale (``round`` does not).
    """
    magnitude = F.floor(F.log10(F.abs(value)))
    decimals = F.greatest(F.lit(0), F.lit(digits - 1) - magnitude).cast("int")
    text = F.regexp_replace(F.call_function("format_number", value, decimals), ",", "")
    return F.when(value.isNull() | F.isnan(value) | (value == 0), F.lit("0")).otherwise(text)
