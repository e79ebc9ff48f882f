"""A typical year made of real months: each calendar month comes from the year whose energy is the middle one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.joins import bounded_broadcast
from solargrid.functions.numeric import not_nan
from solargrid.sources.hourly import SERIES_KEY


def typical_months(monthly: DataFrame, best: DataFrame) -> DataFrame:
    """Per site and calendar month the year to take: ``site_id, dataset_id, month, year``.

    The best orientation decides for all of a site, so that they share the month's weather. Its years are
    ordered by energy, then year; of two middle years the second counts. Months without energies are absent.
    """
    energies = monthly.where(not_nan(F.col("E_m"))).join(best.select(*SERIES_KEY), SERIES_KEY, "left_semi")
    years = energies.groupBy("site_id", "dataset_id", "month").agg(F.sort_array(F.collect_list(F.struct("E_m", "year"))).alias("_years"))
    middle = F.get("_years", F.floor(F.size("_years") / 2).cast("int"))
    return years.select("site_id", "dataset_id", "month", middle["year"].alias("year"))


def in_typical_months(hours: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of ``hours`` in the chosen month of their dataset, without 29 February."""
    dated = hours.withColumns({"month": F.month("time"), "year": F.year("time")})
    leap_day = (F.col("month") == 2) & (F.dayofmonth("time") == 29)
    return dated.where(~leap_day).join(bounded_broadcast(months), months.columns, "left_semi").select(*hours.columns)
