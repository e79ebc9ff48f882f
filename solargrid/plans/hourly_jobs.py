"""Jobs over the hourly facts: energy, statistics, orientation choice.

Every job reads ``pv_hourly`` (and small side tables) under ``tables_dir``,
conforms it, and returns a DataFrame in the documented column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.functions.numeric import lower_band, percent_of, upper_band
from solargrid.operators import compare, plant, requests, stats
from solargrid.operators import output_timing as timing
from solargrid.operators import self_consumption as selfuse
from solargrid.plans.analysis import HourlyAnalysis
from solargrid.session import new_run_dir
from solargrid.sources.hourly import conform_hourly, hourly_rejects as reject_rows
from solargrid.sources.tables import read_table

SERIES = ["site_id", "dataset_id", "tilt", "azimuth"]


def _analysis(spark: SparkSession, tables_dir: str) -> HourlyAnalysis:
    return HourlyAnalysis.from_tables(spark, tables_dir)


def _stored_analysis(spark: SparkSession, tables_dir: str, job: str) -> HourlyAnalysis:
    """For jobs that join several statistics: partial results stored once, so the facts are read once."""
    return HourlyAnalysis.staged(spark, _analysis(spark, tables_dir).facts, new_run_dir(spark, job))


def hourly_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hourly rows whose stamp cannot be parsed."""
    return reject_rows(read_table(spark, tables_dir, "pv_hourly")).select(
        "site_id", "dataset_id", "tilt", "azimuth", "raw_time", "loaded_at"
    )


def yearly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).yearly.select(*SERIES, "year", "E_y")


def monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).monthly.select(*SERIES, "year", "month", "E_m")


def daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).daily.select(*SERIES, "year", "day_of_year", "E_d")


def annual_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).annual_stats.select(*SERIES, "n_years", "E_y_mean", "E_y_std")


def monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).monthly_stats.select(*SERIES, "month", "n_years", "E_m_mean", "E_m_std")


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).daily_stats.select(
        *SERIES, "day_of_year", "n_years", "E_d_mean", "E_d_std"
    )


def diurnal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).diurnal_profile.select(*SERIES, "hour", "P_mean", "P_std", "P_min", "P_max")


def diurnal_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).diurnal_by_month.select(
        *SERIES, "month", "hour", "P_mean", "P_std", "P_min", "P_max"
    )


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).dataset_overview.select(
        "site_id", "dataset_id", "n_rows", "n_years", "n_orientations", "best_E_y_mean"
    )


def most_complete_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).most_complete_dataset.select("site_id", "dataset_id", "n_rows")


def variation_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-year variation of annual energy in percent of the mean."""
    return stats.variation_coefficient(_analysis(spark, tables_dir).annual_stats)


def annual_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean annual energy -/+ one std, the lower edge clipped at zero."""
    a = _analysis(spark, tables_dir).annual_stats
    m, s = F.col("E_y_mean"), F.col("E_y_std")
    return a.select(*SERIES, "E_y_mean", lower_band(m, s).alias("lower"), upper_band(m, s).alias("upper"))


def best_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).best_orientation.select(
        "site_id", "dataset_id", "tilt", "azimuth", "n_years", "E_y_mean", "E_y_std"
    )


def best_orientation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: the best orientation, its mean annual yield and variation."""
    best = _analysis(spark, tables_dir).best_orientation
    return best.select(
        "site_id", "dataset_id", "tilt", "azimuth", "n_years", "E_y_mean", "E_y_std",
        percent_of(F.col("E_y_std"), F.col("E_y_mean")).alias("cv_pct"),
    )


def _reference(spark: SparkSession, tables_dir: str, analysis: HourlyAnalysis) -> DataFrame:
    return analysis.reference_orientation(read_table(spark, tables_dir, "reference_overrides"))


def reference_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = _analysis(spark, tables_dir)
    return _reference(spark, tables_dir, analysis).select("site_id", "dataset_id", "tilt", "azimuth", "source")


def reference_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = _analysis(spark, tables_dir)
    return compare.reference_profile(analysis.diurnal_profile, _reference(spark, tables_dir, analysis))


def reference_profile_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = _analysis(spark, tables_dir)
    return compare.reference_profile_by_month(analysis.diurnal_by_month, _reference(spark, tables_dir, analysis))


def orientation_peak_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.orientation_peak(reference_profile_by_month(spark, tables_dir)).select(
        "site_id", "tilt", "azimuth", "peak_P"
    )


def compare_orientations_diurnal(spark: SparkSession, tables_dir: str, months: tuple[int, ...] = (1, 6)) -> DataFrame:
    analysis = _stored_analysis(spark, tables_dir, "compare_orientations_diurnal")
    return compare.compare_diurnal(
        analysis.diurnal_by_month,
        _reference(spark, tables_dir, analysis),
        read_table(spark, tables_dir, "comparison_presets"),
        months,
    )


def compare_orientations_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = _stored_analysis(spark, tables_dir, "compare_orientations_monthly")
    return compare.compare_monthly(
        analysis.monthly_stats,
        _reference(spark, tables_dir, analysis),
        read_table(spark, tables_dir, "comparison_presets"),
    )


def best_worst_yield_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = _analysis(spark, tables_dir)
    return analysis.best_worst_ratio.select(
        "site_id", "best_E_y_mean", "worst_E_y_mean", "n_orientations", "ratio"
    )


def select_orientation(spark: SparkSession, tables_dir: str, tilt: int = 35, azimuth: int = 0) -> DataFrame:
    """One orientation's hour-of-day profile at every site (default 35, 0)."""
    analysis = _analysis(spark, tables_dir)
    return compare.select_orientation(analysis.chosen(analysis.diurnal_profile), tilt, azimuth)


def series_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = conform_hourly(read_table(spark, tables_dir, "pv_hourly"), ["P"])
    return requests.series_completeness(facts, read_table(spark, tables_dir, "pv_datasets"))


def _self_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    capacity = plant.plant_capacity(plant.prepare_strings(read_table(spark, tables_dir, "plant_strings")))
    profile = selfuse.household_load_profile(read_table(spark, tables_dir, "household_load"))
    yearly = selfuse.yearly_self_consumption(
        _analysis(spark, tables_dir).facts,
        read_table(spark, tables_dir, "pv_datasets"),
        selfuse.metered_plants(profile, capacity),
    )
    return selfuse.self_consumption_scores(yearly)


def self_consumption_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series of a metered plant's site, scored by the energy the household uses of its output.

    The load is the plant's own, as metered; the table behind a
    self-consumption heatmap of each plant and dataset.
    """
    return _self_consumption(spark, tables_dir).where(F.col("n_years") > 0).select(
        "plant_id", *SERIES, "n_years", "self_kwh_mean", "self_kwh_std", "produced_kwh_mean", "load_kwh_mean",
        "self_consumption_pct", "self_sufficiency_pct",
    )


def self_consumption_optimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metered plant: the single orientation whose output covers most of its measured load.

    Scored in the most complete dataset of the plant's site.
    """
    return selfuse.self_consumption_optimum(_self_consumption(spark, tables_dir))


def output_timing(spark: SparkSession, tables_dir: str, utc_offset_hours: int = selfuse.UTC_OFFSET_HOURS) -> DataFrame:
    """Per series: when in the (local) day it produces and how evenly."""
    profile = _analysis(spark, tables_dir).diurnal_profile
    return timing.output_timing(profile, utc_offset_hours).select(
        *SERIES, "centroid_hour", "spread_hours", "peak_hour_share", "daily_kwh"
    )


def most_even_output(spark: SparkSession, tables_dir: str, utc_offset_hours: int = selfuse.UTC_OFFSET_HOURS) -> DataFrame:
    """Per site: the orientation spreading its output over the widest day.

    For loads that run all day (a heat pump), with the daily energy it gives
    up against the site's best orientation; in each site's most complete
    dataset.
    """
    analysis = _analysis(spark, tables_dir)
    return timing.most_even_output(timing.output_timing(analysis.chosen(analysis.diurnal_profile), utc_offset_hours))
