"""Jobs that make new series and surfaces out of the loaded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solargrid.functions.joins import bounded_broadcast
from solargrid.operators import combined_series, selection, stats, surface_estimate, typical_year
from solargrid.plans.analysis import ANALYSED_MEASURES, HourlyAnalysis, staging_path
from solargrid.session import new_run_dir
from solargrid.sources.files import remove_tree
from solargrid.sources.hourly import MEASURES, SERIES_KEY, conform_hourly, latest_copies, parse_hourly
from solargrid.sources.tables import read_table


def combine_site_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joins the downloads of each site into one series per orientation; returns where each year came from.

    The combined hourly series is written as Parquet below the run's folder, the years beside it.
    """
    root = new_run_dir(spark, "combine_site_datasets")
    datasets = combined_series.comparable_datasets(read_table(spark, tables_dir, "pv_datasets"), read_table(spark, tables_dir, "pv_sites"))
    keys = bounded_broadcast(datasets.select("site_id", "dataset_id"))
    raw = read_table(spark, tables_dir, "pv_hourly").join(keys, ["site_id", "dataset_id"], "left_semi")
    yearly = HourlyAnalysis(conform_hourly(raw, ANALYSED_MEASURES)).yearly_counts
    combined_series.dataset_of_each_year(yearly, datasets).write.parquet(f"{root}/years")
    chosen = spark.read.parquet(f"{root}/years")
    hours = combined_series.facts_of_years(conform_hourly(raw), chosen)
    hours.sortWithinPartitions("site_id", "tilt", "azimuth", "time").write.parquet(f"{root}/hourly")
    return chosen.select("site_id", "tilt", "azimuth", "year", "dataset_id", "n_hours", "E_y")


def typical_year_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typical year of hourly power and weather per site, made of twelve real months.

    The months are chosen from power alone. Only their hours are then read with all measures, and the others
    are left out before the copies are compared.
    """
    root = new_run_dir(spark, "typical_year_series")
    analysis = HourlyAnalysis.staged(spark, HourlyAnalysis.from_tables(spark, tables_dir).facts, root)
    typical_year.typical_months(analysis.monthly, analysis.best_orientation).write.parquet(f"{root}/months")
    remove_tree(spark, staging_path(root))
    raw = read_table(spark, tables_dir, "pv_hourly")
    hours = parse_hourly(raw).dropna(subset=[*SERIES_KEY, "time"])
    chosen = typical_year.in_typical_months(hours, spark.read.parquet(f"{root}/months"))
    return latest_copies(chosen, raw.count()).select("site_id", "tilt", "azimuth", "time", *MEASURES)


def complete_statistics_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual yield of every grid orientation of each site, estimated from its partial download."""
    root = new_run_dir(spark, "complete_statistics_surface")
    HourlyAnalysis.from_tables(spark, tables_dir).yearly_counts.write.parquet(f"{root}/years")
    yearly = spark.read.parquet(f"{root}/years")
    chosen = selection.most_complete_dataset(stats.dataset_rows(yearly))
    measured = selection.in_datasets(surface_estimate.measured_yields(yearly), chosen)
    return surface_estimate.complete_surface(chosen, measured)
