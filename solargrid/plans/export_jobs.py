"""Export jobs: statistics tables as CSV and surfaces as matrix CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.functions.grid import AZIMUTH_AXIS
from solargrid.operators import surfaces
from solargrid.plans.analysis import HourlyAnalysis, staging_path
from solargrid.plans.yield_jobs import statistics_surface_table, yield_surface_table
from solargrid.session import new_run_dir
from solargrid.sources.files import remove_tree
from solargrid.sources import csv_files

COLUMN_OF = {a: surfaces.azimuth_column(a) for a in AZIMUTH_AXIS.values()}


def write_matrices(surface_table: DataFrame, out_dir: str) -> None:
    """Pivots surfaces (failing on duplicate cells) and writes the matrices."""
    csv_files.write_surface_matrices(surfaces.pivot_surface(surface_table), out_dir, COLUMN_OF)


def matrix_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per written matrix: distinct tilt rows and non-null cells."""
    long = csv_files.read_surface_matrices(spark, out_dir)
    return long.groupBy("site_id", "metric").agg(
        F.count_distinct("tilt").alias("n_rows"), F.count("value").alias("n_cells")
    )


def export_surface_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yield and statistics surface as one matrix CSV per site and metric."""
    out_dir = new_run_dir(spark, "export_surface_matrices")
    both = yield_surface_table(spark, tables_dir).unionByName(statistics_surface_table(spark, tables_dir))
    write_matrices(both, out_dir)
    return matrix_report(spark, out_dir)


def read_surface_round_trip(spark: SparkSession, out_dir: str) -> DataFrame:
    """Matrices read back into long form; a site without 'E_y' fails.

    Month surfaces that were not written are simply absent.
    """
    long = csv_files.read_surface_matrices(spark, out_dir)
    has_annual = long.groupBy("site_id").agg(F.max((F.col("metric") == "E_y").cast("int")).alias("_has_ey"))
    checked = long.join(has_annual, "site_id", "left")
    message = F.concat(F.lit("no annual E_y surface for site "), F.col("site_id"))
    value = F.when(F.col("_has_ey") == 0, F.raise_error(message).cast("double")).otherwise(F.col("value"))
    return checked.select("site_id", "metric", "tilt", "azimuth", value.alias("value"))


def surface_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yield surfaces written as matrices and read back into long form."""
    out_dir = new_run_dir(spark, "surface_csv_round_trip")
    write_matrices(yield_surface_table(spark, tables_dir), out_dir)
    return read_surface_round_trip(spark, out_dir)


def write_statistics_exports(analysis: HourlyAnalysis, out_dir: str) -> None:
    """The five statistics tables as header CSV in tilt, azimuth, period order."""
    tables = {
        "annual_stats": analysis.annual_stats,
        "monthly_stats": analysis.monthly_stats,
        "daily_stats": analysis.daily_stats,
        "diurnal_profile": analysis.diurnal_profile,
        "diurnal_by_month": analysis.diurnal_by_month,
    }
    for name, df in tables.items():
        columns = csv_files.STATISTICS_COLUMNS[name]
        order = ["site_id", "dataset_id", "tilt", "azimuth", *csv_files.PERIOD_COLUMNS[name]]
        split = "month" if name == "diurnal_by_month" else None
        csv_files.write_statistics_csv(df.select(*columns), f"{out_dir}/{name}", order, split_by=split)


def export_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written per table, and per month for the split table."""
    frames = []
    for name in ("annual_stats", "monthly_stats", "daily_stats", "diurnal_profile"):
        table = csv_files.read_statistics_csv(spark, f"{out_dir}/{name}", name)
        frames.append(
            table.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("int").alias("month"), "n_rows"
            )
        )
    split = csv_files.read_split_statistics_csv(spark, f"{out_dir}/diurnal_by_month", "diurnal_by_month")
    frames.append(
        split.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("diurnal_by_month").alias("table_name"), "month", "n_rows"
        )
    )
    report = frames[0]
    for f in frames[1:]:
        report = report.unionByName(f)
    return report


def export_statistics_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "export_statistics_csv")
    facts = HourlyAnalysis.from_tables(spark, tables_dir).facts
    write_statistics_exports(HourlyAnalysis.staged(spark, facts, out_dir), out_dir)
    remove_tree(spark, staging_path(out_dir))
    return export_report(spark, out_dir)


def statistics_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month x hour profile exported per month and read back typed."""
    out_dir = new_run_dir(spark, "statistics_csv_round_trip")
    analysis = HourlyAnalysis.from_tables(spark, tables_dir)
    name = "diurnal_by_month"
    csv_files.write_statistics_csv(
        analysis.diurnal_by_month.select(*csv_files.STATISTICS_COLUMNS[name]),
        f"{out_dir}/{name}",
        ["site_id", "dataset_id", "tilt", "azimuth", "month", "hour"],
        split_by="month",
    )
    return csv_files.read_split_statistics_csv(spark, f"{out_dir}/{name}", name)
