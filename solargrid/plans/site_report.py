"""The site report: every table behind a site's charts, for all sites in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.operators import compare, stats, surfaces
from solargrid.plans.analysis import HourlyAnalysis, staging_path
from solargrid.plans.yield_jobs import yield_surface_table
from solargrid.session import new_run_dir
from solargrid.sources.files import remove_tree
from solargrid.sources.tables import read_table

SEASONS = (1, 6)


def write_site_report(
    spark: SparkSession, analysis: HourlyAnalysis, yields: DataFrame, overrides: DataFrame, presets: DataFrame, out_dir: str
) -> DataFrame:
    """Writes all report tables below ``out_dir`` and returns one row of headline figures per site.

    ``analysis`` should rest on stored partial results, and ``yields`` are the
    yield surfaces of each site's newest run. Tables are written whole, so a
    rerun replaces them. A site that lacks the hourly series or a yearly run has
    null in the columns of that source. An override without data fails the job.
    """

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    reference = store("reference_orientation", analysis.reference_orientation(overrides))
    surface = store("yield_surfaces", yields)
    store("annotate_surface", surfaces.annotate_surface(surface))
    store("season_comparison", surfaces.season_comparison(surface, *SEASONS))
    store("season_ratio", surfaces.season_ratio(surface, *SEASONS))
    annual = analysis.chosen(analysis.annual_stats)
    store("statistics_surfaces", surfaces.statistics_surfaces(annual, analysis.chosen(analysis.monthly_stats)))
    variation = store("variation_coefficient", stats.variation_coefficient(analysis.annual_stats))
    store("reference_profile", compare.reference_profile(analysis.diurnal_profile, reference))
    by_month = store("reference_profile_by_month", compare.reference_profile_by_month(analysis.diurnal_by_month, reference))
    store("compare_orientations_diurnal", compare.compare_diurnal(analysis.diurnal_by_month, reference, presets, SEASONS))
    store("compare_orientations_monthly", compare.compare_monthly(analysis.monthly_stats, reference, presets))

    hourly = (
        reference.join(variation, compare.ORIENTATION_KEY, "left")
        .join(compare.orientation_peak(by_month).select("site_id", "peak_P"), "site_id", "left")
        .join(analysis.best_worst_ratio.select("site_id", F.col("ratio").alias("best_worst_ratio")), "site_id", "left")
        .select("site_id", "tilt", "azimuth", "E_y_mean", "cv_pct", "peak_P", "best_worst_ratio")
    )
    best = surfaces.surface_optimum(surface).where(F.col("metric") == "E_y").select(
        "site_id", F.col("tilt").alias("run_tilt"), F.col("azimuth").alias("run_azimuth"), F.col("value").alias("run_E_y")
    )
    with_run = surface.select("site_id").distinct().join(best, "site_id", "left")
    return store("headlines", hourly.join(with_run, "site_id", "full"))


def site_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report from the stored input tables; the hourly rows are read once."""
    out_dir = new_run_dir(spark, "site_report_job")
    facts = HourlyAnalysis.from_tables(spark, tables_dir).facts
    overrides, presets = (read_table(spark, tables_dir, name) for name in ("reference_overrides", "comparison_presets"))
    analysis = HourlyAnalysis.staged(spark, facts, out_dir)
    report = write_site_report(spark, analysis, yield_surface_table(spark, tables_dir), overrides, presets, out_dir)
    remove_tree(spark, staging_path(out_dir))
    return report
