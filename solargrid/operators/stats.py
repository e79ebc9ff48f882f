"""Energy per period and across-year statistics of hourly series.

Energy is the sum of hourly power / 1000: kWh per kWp for a 1 kWp series,
one row per hour assumed. A partial year counts as a year; an absent period
has no row (it is never zero-filled). Standard deviations are sample
deviations (n - 1) and 0 for a single sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.calendar import DAYS_PER_YEAR
from solargrid.functions.numeric import percent_of, sample_std
from solargrid.sources.hourly import SERIES_KEY

# Period columns added to the series key for each energy grain.
GRAIN_COLUMNS = {
    "year": ["year"],
    "month": ["year", "month"],
    "day": ["year", "day_of_year"],
}
ENERGY_NAME = {"year": "E_y", "month": "E_m", "day": "E_d"}


def _period_columns(facts: DataFrame) -> DataFrame:
    t = F.col("time")
    return facts.withColumns(
        {
            "year": F.year(t).cast("int"),
            "month": F.month(t).cast("int"),
            "day_of_year": F.dayofyear(t).cast("int"),
            "hour": F.hour(t).cast("int"),
        }
    )


def period_energy(facts: DataFrame, grain: str, with_counts: bool = False) -> DataFrame:
    """Energy per series and period (``grain`` is year, month or day).

    Null P is skipped; the energy is null when every P of the period is null.
    ``with_counts`` adds ``n_facts``, the number of facts in the period.
    """
    keys = [*SERIES_KEY, *GRAIN_COLUMNS[grain]]
    aggs = [(F.sum("P") / F.lit(1000.0)).alias(ENERGY_NAME[grain])]
    if with_counts:
        # Facts with and without power. Counting through P keeps the power
        # column in a plan branch that only needs counts, so that branch
        # shuffles exactly what the statistics shuffle and Spark reuses the
        # exchange instead of scanning the facts twice.
        aggs.append((F.count("P") + F.count_if(F.col("P").isNull())).alias("n_facts"))
    return _period_columns(facts).groupBy(*keys).agg(*aggs)


def _across_years(energy: DataFrame, value: str, period: list[str], prefix: str) -> DataFrame:
    v = F.col(value)
    return (
        energy.where(v.isNotNull())
        .groupBy(*SERIES_KEY, *period)
        .agg(
            F.count(v).alias("n_years"),
            F.avg(v).alias(f"{prefix}_mean"),
            sample_std(v).alias(f"{prefix}_std"),
        )
    )


def annual_stats(yearly: DataFrame) -> DataFrame:
    """Count, mean and sample std of the non-null yearly totals per series."""
    return _across_years(yearly, "E_y", [], "E_y")


def annual_stats_with_counts(yearly_counts: DataFrame) -> DataFrame:
    """Annual statistics per series with ``n_facts``, its facts over all years.

    A series whose yearly totals are all null keeps a row (``n_years`` 0,
    null mean), so summing ``n_facts`` per dataset counts every fact; the
    dataset choice and the choices made within it can then come from this
    one table.
    """
    v = F.col("E_y")
    return yearly_counts.groupBy(*SERIES_KEY).agg(
        F.sum("n_facts").cast("bigint").alias("n_facts"),
        F.count(v).alias("n_years"),
        F.avg(v).alias("E_y_mean"),
        sample_std(v).alias("E_y_std"),
    )


def variation_coefficient(annual: DataFrame) -> DataFrame:
    """Year-to-year variation of annual energy in percent of the mean, per series."""
    return annual.select(
        *SERIES_KEY, "E_y_mean", "E_y_std", percent_of(F.col("E_y_std"), F.col("E_y_mean")).alias("cv_pct")
    )


def monthly_stats(monthly: DataFrame) -> DataFrame:
    """Mean and std across years of each calendar month's total per series."""
    return _across_years(monthly, "E_m", ["month"], "E_m")


def daily_stats(daily: DataFrame) -> DataFrame:
    """Mean and std across years of each day's total, days 1 to 365.

    Day 366 is dropped, which is 31 December of a leap year, so from day 60
    on leap years are one calendar day out of step; the daily means need not
    add up to the annual mean.
    """
    return _across_years(daily.where(F.col("day_of_year") <= DAYS_PER_YEAR), "E_d", ["day_of_year"], "E_d")


def _profile(facts: DataFrame, period: list[str]) -> DataFrame:
    p = F.col("P")
    return (
        _period_columns(facts)
        .where(p.isNotNull())
        .groupBy(*SERIES_KEY, *period)
        .agg(
            F.avg(p).alias("P_mean"),
            sample_std(p).alias("P_std"),
            F.min(p).alias("P_min"),
            F.max(p).alias("P_max"),
        )
    )


def diurnal_profile(facts: DataFrame) -> DataFrame:
    """Mean, sample std, min and max of P per series and hour of day.

    Pooled over all days and years, night zeros included, so the spread mixes
    day-to-day and year-to-year variation.
    """
    return _profile(facts, ["hour"])


def diurnal_by_month(facts: DataFrame) -> DataFrame:
    """The hour-of-day profile per series and calendar month."""
    return _profile(facts, ["month", "hour"])


def dataset_overview(yearly_counts: DataFrame, annual: DataFrame) -> DataFrame:
    """Per hourly dataset: facts, distinct years, orientations, best mean.

    Works on the per-series-year energy with ``n_facts`` (a table of series x
    years rows), so the overview never re-reads the facts.
    """
    per_dataset = yearly_counts.groupBy("site_id", "dataset_id").agg(
        F.sum("n_facts").cast("bigint").alias("n_rows"),
        F.count_distinct("year").alias("n_years"),
        F.count_distinct("tilt", "azimuth").alias("n_orientations"),
    )
    best = annual.groupBy("site_id", "dataset_id").agg(F.max("E_y_mean").alias("best_E_y_mean"))
    return per_dataset.join(best, ["site_id", "dataset_id"], "left")


def dataset_rows(yearly_counts: DataFrame) -> DataFrame:
    """Number of facts per (site_id, dataset_id)."""
    return yearly_counts.groupBy("site_id", "dataset_id").agg(F.sum("n_facts").cast("bigint").alias("n_rows"))


def select_months(df: DataFrame, months) -> DataFrame:
    """Rows of the given calendar month(s); an absent month gives no rows."""
    wanted = [months] if isinstance(months, int) else list(months)
    return df.where(F.col("month").isin(wanted))
