"""The site report holds the tables of the single jobs and headline figures taken from them."""

import pytest

from solargrid.plans import hourly_jobs, site_report, yield_jobs
from solargrid.plans.analysis import HourlyAnalysis
from solargrid.session import new_run_dir
from solargrid.sources.tables import read_table
from tests.compare import compare

TABLES = {
    "annotate_surface": yield_jobs.annotate_surface, "season_comparison": yield_jobs.season_comparison, "season_ratio": yield_jobs.season_ratio,
    "statistics_surfaces": yield_jobs.statistics_surface_table, "variation_coefficient": hourly_jobs.variation_coefficient,
    "reference_profile": hourly_jobs.reference_profile, "reference_profile_by_month": hourly_jobs.reference_profile_by_month,
    "compare_orientations_diurnal": hourly_jobs.compare_orientations_diurnal, "compare_orientations_monthly": hourly_jobs.compare_orientations_monthly,
}


@pytest.fixture(scope="module")
def report(spark, data_dir):
    tables = f"{data_dir}/odd"
    out_dir = new_run_dir(spark, "test-site-report")
    analysis = HourlyAnalysis.staged(spark, HourlyAnalysis.from_tables(spark, tables).facts, out_dir)
    inputs = [yield_jobs.yield_surface_table(spark, tables), *(read_table(spark, tables, n) for n in ("reference_overrides", "comparison_presets"))]
    for _ in range(2):  # a rerun replaces everything
        headlines = site_report.write_site_report(spark, analysis, *inputs, out_dir)
    return tables, out_dir, headlines


def test_tables_are_those_of_the_single_jobs(spark, report):
    tables, out_dir, _ = report
    for name, job in TABLES.items():
        wanted = job(spark, tables)
        stored = spark.read.parquet(f"{out_dir}/{name}")
        assert compare(stored.collect(), wanted.columns, wanted.toPandas()) is None, name


def test_headlines_agree_with_the_single_jobs(spark, report):
    tables, _, headlines = report
    assert headlines.columns == ["site_id", "tilt", "azimuth", "E_y_mean", "cv_pct", "peak_P", "best_worst_ratio", "run_tilt", "run_azimuth", "run_E_y"]
    rows = {r.site_id: r for r in headlines.collect()}
    reference = {r.site_id: r for r in hourly_jobs.reference_orientation(spark, tables).collect()}
    variation = {tuple(r)[:4]: r.cv_pct for r in hourly_jobs.variation_coefficient(spark, tables).collect()}
    peaks = {r.site_id: r.peak_P for r in hourly_jobs.orientation_peak_power(spark, tables).collect()}
    ratios = {r.site_id: r.ratio for r in hourly_jobs.best_worst_yield_ratio(spark, tables).collect()}
    best = {r.site_id: (r.tilt, r.azimuth, r.value) for r in yield_jobs.surface_optimum(spark, tables).where("metric = 'E_y'").collect()}
    assert set(rows) == set(reference) | {r.site_id for r in yield_jobs.yield_surface_table(spark, tables).select("site_id").distinct().collect()}
    for site, r in rows.items():
        chosen = reference.get(site)
        assert (r.tilt, r.azimuth) == ((chosen.tilt, chosen.azimuth) if chosen else (None, None))
        assert r.cv_pct == pytest.approx(variation.get((site, chosen.dataset_id, chosen.tilt, chosen.azimuth)) if chosen else None)
        assert r.peak_P == pytest.approx(peaks.get(site)) and r.best_worst_ratio == pytest.approx(ratios.get(site))
        assert (r.run_tilt, r.run_azimuth, r.run_E_y) == best.get(site, (None, None, None))
