"""Statistics of hourly series merged from partial results, so that the facts are read once.

One pass reduces the facts to two kinds of rows: one per series and day, and one per series, month of a year and
hour of the day. Each carries counts, sums and moments that can be merged: coarser tables are built from these
rows, and exactly, as the squared deviations of merged groups follow from those of their parts and the distances
of their means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.sources.hourly import SERIES_KEY

# Days have a day_of_year only, hours of the day in a month of a year have a month and an hour.
_PERIODS = ["year", "month", "hour", "day_of_year"]
# P_squares: the sum of squared deviations from P_mean.
PARTIAL_DDL = (
    "site_id STRING, dataset_id BIGINT, tilt INT, azimuth INT, year INT, month INT, hour INT, day_of_year INT, "
    "n_facts BIGINT, n BIGINT, P_sum DOUBLE, P_mean DOUBLE, P_squares DOUBLE, P_min DOUBLE, P_max DOUBLE"
)


def partial_statistics(facts: DataFrame) -> DataFrame:
    """Mergeable results of ``facts`` per day and per month and hour, in one pass (``PARTIAL_DDL``).

    ``n_facts`` counts all facts and ``n`` those with power, which alone enter the other values.
    """
    t, p = F.col("time"), F.col("P")
    periods = {"year": F.year(t), "month": F.month(t), "hour": F.hour(t), "day_of_year": F.dayofyear(t)}
    rows = facts.select(*SERIES_KEY, *[c.cast("int").alias(name) for name, c in periods.items()], "P")
    grains = [[*SERIES_KEY, "year", "day_of_year"], [*SERIES_KEY, "year", "month", "hour"]]
    return rows.groupingSets(grains, *SERIES_KEY, *_PERIODS).agg(
        F.count("*").alias("n_facts"), F.count(p).alias("n"), F.sum(p).alias("P_sum"), F.avg(p).alias("P_mean"),
        (F.var_pop(p) * F.count(p)).alias("P_squares"), F.min(p).alias("P_min"), F.max(p).alias("P_max"),
    )


def _energy(rows: DataFrame, period: Sequence[str], name: str) -> DataFrame:
    """Energy in kWh per series and period; null where no fact has power."""
    return rows.groupBy(*SERIES_KEY, *period).agg(
        (F.sum("P_sum") / F.lit(1000.0)).alias(name), F.sum("n_facts").cast("bigint").alias("n_facts")
    )


def yearly_energy(partial: DataFrame) -> DataFrame:
    """Energy and number of facts per series and year."""
    return _energy(partial.where(F.col("hour").isNotNull()), ["year"], "E_y")


def monthly_energy(partial: DataFrame) -> DataFrame:
    """Energy per series, year and calendar month."""
    return _energy(partial.where(F.col("hour").isNotNull()), ["year", "month"], "E_m").drop("n_facts")


def daily_energy(partial: DataFrame) -> DataFrame:
    """Energy per series, year and day of the year."""
    days = partial.where(F.col("day_of_year").isNotNull())
    return days.select(*SERIES_KEY, "year", "day_of_year", (F.col("P_sum") / F.lit(1000.0)).alias("E_d"))


def profile(partial: DataFrame, period: Sequence[str]) -> DataFrame:
    """Mean, sample deviation, least and largest P per series and ``period`` (hour, or month and hour).

    A group merges at most one part per month and year. The deviation is 0 for a single value.
    """
    part = F.struct("n", F.col("P_mean").alias("mean"), F.col("P_squares").alias("squares"))
    merged = partial.where(F.col("hour").isNotNull() & (F.col("n") > 0)).groupBy(*SERIES_KEY, *period).agg(
        F.sum("n").alias("n"), (F.sum("P_sum") / F.sum("n")).alias("P_mean"), F.collect_list(part).alias("_parts"),
        F.min("P_min").alias("P_min"), F.max("P_max").alias("P_max"),
    )
    apart = lambda total, x: total + x["squares"] + x["n"] * (x["mean"] - F.col("P_mean")) * (x["mean"] - F.col("P_mean"))
    squares = F.aggregate("_parts", F.lit(0.0), apart)
    std = F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))).otherwise(F.lit(0.0))
    return merged.select(*SERIES_KEY, *period, "P_mean", std.alias("P_std"), "P_min", "P_max")
