"""Statistics merged from partial results equal those computed from the facts themselves."""

import tempfile

import pytest

from solargrid.operators import partials
from solargrid.plans.analysis import HourlyAnalysis
from solargrid.sources.hourly import conform_hourly
from solargrid.sources.tables import read_table
from tests.compare import compare

TABLES = ["yearly_counts", "monthly", "daily", "annual_stats", "monthly_stats", "daily_stats", "diurnal_profile", "diurnal_by_month", "dataset_overview", "most_complete_dataset"]


@pytest.fixture(scope="module")
def analyses(spark, data_dir):
    facts = conform_hourly(read_table(spark, f"{data_dir}/odd", "pv_hourly"), ["P"])
    return HourlyAnalysis(facts), HourlyAnalysis.staged(spark, facts, tempfile.mkdtemp(prefix="run-partials-", dir="/tmp"))


@pytest.mark.parametrize("name", TABLES)
def test_merged_table_equals_the_direct_one(analyses, name):
    direct, merged = (getattr(a, name) for a in analyses)
    assert compare(merged.select(*direct.columns).collect(), direct.columns, direct.toPandas()) is None


def test_equal_values_have_no_spread_and_null_power_no_row(spark):
    rows = [("s", 1, 0, 0, f"20{y}-0{m}-11 12:10:00", 0.1 if y != 21 else None) for y in (19, 20, 21) for m in (1, 2)]
    rows += [("s", 1, 0, 0, "2021-03-01 13:10:00", None), ("s", 1, 5, 0, "2021-03-01 13:10:00", 7.0)]
    facts = spark.createDataFrame(rows, "site_id string, dataset_id long, tilt int, azimuth int, time string, P double")
    found = partials.profile(partials.partial_statistics(facts.withColumn("time", facts.time.cast("timestamp_ntz"))), ["hour"])
    (one, two) = sorted(found.collect(), key=lambda r: r.tilt)
    assert (one.tilt, one.hour, one.P_mean, one.P_min, one.P_max) == (0, 12, pytest.approx(0.1), 0.1, 0.1) and one.P_std < 1e-12
    assert (two.tilt, two.hour, two.P_mean, two.P_std) == (5, 13, 7.0, 0.0)
