"""When in the day an orientation produces, and how evenly.

East-facing panels produce earlier, west-facing later, and steep or split
orientations spread their output over more hours. Each series' hour-of-day
mean power is read as a distribution of the day's energy over the clock:

* ``centroid_hour``: the energy-weighted mean hour (local clock), morning
  or evening production at a glance;
* ``spread_hours``: the energy-weighted standard deviation of the hour, the
  width of the production day; wider means a more even daily utilisation;
* ``peak_hour_share``: the share of the day's energy in the strongest hour;
* ``daily_kwh``: the mean energy of a day, the sum of the hourly means.

Hours are taken at their stamps' hour, moved by ``utc_offset_hours`` to the
local clock on a 0-23 line (output never spans local midnight at ordinary
offsets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.numeric import not_nan, percent_of, ratio
from solargrid.sources.hourly import SERIES_KEY


def output_timing(diurnal_profile: DataFrame, utc_offset_hours: int = 1) -> DataFrame:
    """Per series: centroid hour, spread in hours, peak-hour share, daily energy.

    ``diurnal_profile`` holds ``P_mean`` per series and hour. One aggregate
    over the 24 rows of a series gives the first and second moments; the
    profile is clustered by series, so this adds no shuffle. A series whose
    profile holds no energy gets null moments.
    """
    h = F.pmod(F.col("hour") + F.lit(int(utc_offset_hours)), F.lit(24)).cast("double")
    w = F.col("P_mean")
    moments = diurnal_profile.where(w.isNotNull()).groupBy(*SERIES_KEY).agg(
        F.sum(w).alias("_s0"),
        F.sum(w * h).alias("_s1"),
        F.sum(w * h * h).alias("_s2"),
        F.max(w).alias("_peak"),
    )
    energy = F.when(F.col("_s0") > 0, F.col("_s0"))
    centroid = ratio(F.col("_s1"), energy)
    variance = ratio(F.col("_s2"), energy) - centroid * centroid
    return moments.select(
        *SERIES_KEY,
        centroid.alias("centroid_hour"),
        F.sqrt(F.when(variance < 0, F.lit(0.0)).otherwise(variance)).alias("spread_hours"),
        ratio(F.col("_peak"), energy).alias("peak_hour_share"),
        (F.col("_s0") / F.lit(1000.0)).alias("daily_kwh"),
    )


def most_even_output(timing: DataFrame) -> DataFrame:
    """Per site: the orientation with the widest production day.

    ``timing`` holds one dataset per site. Ties go to the lowest tilt, then
    the lowest azimuth. The daily energy of that orientation is set against
    the site's best daily energy, the price of the even day. Both come from
    the same hour-of-day profile, so one aggregate per site answers it.
    """
    spread, energy = F.col("spread_hours"), F.col("daily_kwh")
    row = F.struct("tilt", "azimuth", "centroid_hour", "spread_hours", "peak_hour_share", "daily_kwh")
    per_site = timing.groupBy("site_id", "dataset_id").agg(
        F.min_by(row, F.when(not_nan(spread), F.struct(-spread, F.col("tilt"), F.col("azimuth")))).alias("_even"),
        F.max(F.when(not_nan(energy), energy)).alias("best_daily_kwh"),
    )
    even = F.col("_even")
    return per_site.where(even.isNotNull()).select(
        "site_id",
        "dataset_id",
        even["tilt"].alias("tilt"),
        even["azimuth"].alias("azimuth"),
        even["centroid_hour"].alias("centroid_hour"),
        even["spread_hours"].alias("spread_hours"),
        even["peak_hour_share"].alias("peak_hour_share"),
        even["daily_kwh"].alias("daily_kwh"),
        "best_daily_kwh",
        (F.lit(100.0) - percent_of(even["daily_kwh"], F.col("best_daily_kwh"))).alias("yield_loss_pct"),
    )
