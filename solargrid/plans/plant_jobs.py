"""Jobs that turn plant string definitions into expected output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.operators import energy_balance, plant, requests, selection, stats
from solargrid.operators.self_consumption import household_load_profile as load_profile
from solargrid.plans.analysis import HourlyAnalysis, staging_path
from solargrid.plans.yield_jobs import yield_surface_table
from solargrid.session import new_run_dir
from solargrid.sources.files import remove_tree
from solargrid.sources.tables import read_table

log = logging.getLogger(__name__)


def _strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plant_strings")


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plant.prepare_strings(_strings(spark, tables_dir))


def snap_to_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plant.snap_to_grid(_strings(spark, tables_dir))


def prepare_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir)


def plant_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plant.plant_capacity(_prepared(spark, tables_dir)).select("plant_id", "site_id", "n_strings", "kwp_total")


def snap_to_loaded_angles(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    return plant.snap_to_loaded_angles(_strings(spark, tables_dir), analysis.chosen(analysis.annual_stats))


def plant_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly series still to download so that every plant's output can be calculated."""
    analysis = HourlyAnalysis.staged(
        spark, HourlyAnalysis.from_tables(spark, tables_dir).facts, new_run_dir(spark, "plant_fetch_plan")
    )
    return requests.plant_fetch_plan(
        _prepared(spark, tables_dir), analysis.most_complete_dataset, analysis.chosen(analysis.annual_stats),
        read_table(spark, tables_dir, "pv_datasets"), read_table(spark, tables_dir, "pv_sites"),
    )


def roof_orientation_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly yield of each module string's orientation against the best at its site."""
    return plant.roof_orientation_loss(_prepared(spark, tables_dir), yield_surface_table(spark, tables_dir))


def household_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean metered load per plant, calendar month and hour of day."""
    return load_profile(read_table(spark, tables_dir, "household_load"))


def plant_self_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected output of each metered plant against its measured load, per calendar month."""
    readings = read_table(spark, tables_dir, "household_load")
    metered = _prepared(spark, tables_dir).join(readings.select("plant_id").distinct(), "plant_id", "left_semi")
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    output = energy_balance.hourly_output(metered, analysis.chosen(analysis.facts), read_table(spark, tables_dir, "pv_datasets"))
    return energy_balance.monthly_balance(metered, output, load_profile(readings))


def scale_strings_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    return plant.scale_strings(
        _prepared(spark, tables_dir), analysis.chosen(analysis.monthly_stats), ["month"], ["E_m_mean", "E_m_std"]
    )


def plant_diurnal(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    return plant.plant_diurnal(_prepared(spark, tables_dir), analysis.chosen(analysis.diurnal_profile))


def plant_diurnal_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    return plant.plant_diurnal_by_month(_prepared(spark, tables_dir), analysis.chosen(analysis.diurnal_by_month))


def plant_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    return plant.plant_daily(_prepared(spark, tables_dir), analysis.chosen(analysis.daily_stats))


def plant_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    return plant.plant_monthly(_prepared(spark, tables_dir), analysis.chosen(analysis.monthly_stats))


def plant_breakdown_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy per string and plant; the facts are reduced once, to monthly energies stored for all parts."""
    root = new_run_dir(spark, "plant_breakdown_monthly")
    facts = HourlyAnalysis.from_tables(spark, tables_dir).facts
    stats.period_energy(facts, "month", with_counts=True).write.parquet(f"{root}/months")
    months = spark.read.parquet(f"{root}/months")
    chosen = selection.most_complete_dataset(stats.dataset_rows(months))
    monthly = selection.in_datasets(stats.monthly_stats(months), chosen)
    prepared = _prepared(spark, tables_dir)
    scaled = plant.scale_strings(prepared, monthly, ["month"], ["E_m_mean", "E_m_std"])
    return plant.plant_breakdown_monthly(scaled, plant.plant_monthly(prepared, monthly))


def plant_peak_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plant.plant_peak_power(plant_diurnal_by_month(spark, tables_dir))


def plant_annual_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    return plant.plant_annual_yield(_prepared(spark, tables_dir), analysis.chosen(analysis.annual_stats))


def run_plant_report(spark: SparkSession, strings: DataFrame, analysis: HourlyAnalysis, out_dir: str) -> DataFrame:
    """Writes the four plant grains for all plants and returns the report.

    Prepared strings are persisted because each of the four outputs and the
    report reuse them; every output is written whole, and a plant with
    unmatched strings only gets null totals and a warning.
    """
    prepared = plant.prepare_strings(strings).persist()
    outputs = {
        "plant_diurnal": plant.plant_diurnal(prepared, analysis.chosen(analysis.diurnal_profile)),
        "plant_diurnal_by_month": plant.plant_diurnal_by_month(prepared, analysis.chosen(analysis.diurnal_by_month)),
        "plant_daily": plant.plant_daily(prepared, analysis.chosen(analysis.daily_stats)),
        "plant_monthly": plant.plant_monthly(prepared, analysis.chosen(analysis.monthly_stats)),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    report = plant.plant_report(prepared, analysis.chosen(analysis.annual_stats))
    report.write.mode("overwrite").parquet(f"{out_dir}/plant_report")
    prepared.unpersist()
    stored = spark.read.parquet(f"{out_dir}/plant_report")
    warnings = stored.where(F.col("n_unmatched") > 0).select(
        "plant_id",
        "site_id",
        F.format_string("plant %d has %d of %d strings without statistics", "plant_id", "n_unmatched", "n_strings").alias(
            "warning"
        ),
    )
    warnings.write.mode("overwrite").parquet(f"{out_dir}/plant_warnings")
    n_warned = spark.read.parquet(f"{out_dir}/plant_warnings").count()
    if n_warned:
        log.warning("%d plants have unmatched strings; one warning per plant in %s/plant_warnings", n_warned, out_dir)
    return stored


def plant_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole plant job for every plant in one run."""
    out_dir = new_run_dir(spark, "plant_report_job")
    facts = HourlyAnalysis.from_tables(spark, tables_dir).facts
    report = run_plant_report(spark, _strings(spark, tables_dir), HourlyAnalysis.staged(spark, facts, out_dir), out_dir)
    remove_tree(spark, staging_path(out_dir))
    return report
