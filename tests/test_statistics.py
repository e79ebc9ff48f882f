"""Closed-form checks of the energy and statistics operators."""

import pytest
from pyspark.sql import functions as F

from solargrid.plans.analysis import HourlyAnalysis
from solargrid.sources.hourly import conform_hourly
from solargrid.functions.stamps import parse_stamp

HOURS_2019_2020 = 17544


@pytest.fixture(scope="module")
def closed_form(spark):
    """Every hour of 2019 and 2020 for one orientation.

    P is 100 W in 2019 and 200 W in 2020 for hours 10-13, and 0 otherwise.
    """
    t = F.timestamp_add("HOUR", F.col("id"), F.lit("2019-01-01 00:10:00").cast("timestamp_ntz"))
    p = F.when(F.hour(t).between(10, 13), F.when(F.year(t) == 2019, 100.0).otherwise(200.0)).otherwise(0.0)
    raw = spark.range(HOURS_2019_2020).select(
        F.lit("site-a").alias("site_id"),
        F.lit(1).cast("bigint").alias("dataset_id"),
        F.lit(35).alias("tilt"),
        F.lit(0).alias("azimuth"),
        F.date_format(t, "yyyyMMdd:HHmm").alias("time"),
        p.alias("P"),
        *[F.lit(None).cast("double").alias(c) for c in ["Gb_i", "Gd_i", "Gr_i", "H_sun", "T2m", "WS10m"]],
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("loaded_at"),
    )
    return HourlyAnalysis(conform_hourly(raw))


def test_yearly_totals(closed_form):
    rows = {r.year: r.E_y for r in closed_form.yearly.collect()}
    assert rows[2019] == pytest.approx(146.0)
    assert rows[2020] == pytest.approx(292.8)


def test_annual_stats(closed_form):
    r = closed_form.annual_stats.collect()[0]
    assert r.n_years == 2
    assert r.E_y_mean == pytest.approx(219.4)
    assert r.E_y_std == pytest.approx(103.803275, abs=1e-6)


def test_monthly_stats_february(closed_form):
    r = closed_form.monthly_stats.where("month = 2").collect()[0]
    assert r.E_m_mean == pytest.approx(17.2)
    assert r.E_m_std == pytest.approx(8.485281, abs=1e-6)


def test_daily_stats_drop_day_366(closed_form):
    rows = closed_form.daily_stats.collect()
    assert len(rows) == 365
    assert all(r.E_d_mean == pytest.approx(0.6) and r.E_d_std == pytest.approx(0.282843, abs=1e-6) for r in rows)
    assert sum(r.E_d_mean for r in rows) == pytest.approx(219.0)


def test_diurnal_profile_hour_12(closed_form):
    r = closed_form.diurnal_profile.where("hour = 12").collect()[0]
    assert r.P_mean == pytest.approx(150.068399, abs=1e-6)
    assert r.P_std == pytest.approx(50.034188, abs=1e-6)
    assert (r.P_min, r.P_max) == (100.0, 200.0)


def test_diurnal_by_month_february_hour_12(closed_form):
    r = closed_form.diurnal_by_month.where("month = 2 AND hour = 12").collect()[0]
    assert r.P_mean == pytest.approx(150.877193, abs=1e-6)
    assert r.P_std == pytest.approx(50.436690, abs=1e-6)


def test_single_year_has_zero_std(closed_form):
    one_year = HourlyAnalysis(closed_form.facts.where(F.year("time") == 2019))
    r = one_year.annual_stats.collect()[0]
    assert (r.n_years, r.E_y_mean, r.E_y_std) == (1, pytest.approx(146.0), 0.0)


def test_variation_coefficient(closed_form):
    r = closed_form.annual_stats.select((F.col("E_y_std") / F.col("E_y_mean") * 100).alias("cv")).collect()[0]
    assert r.cv == pytest.approx(47.312341, abs=1e-6)


def test_months_add_up_to_year(closed_form):
    months = closed_form.monthly.groupBy("year").agg(F.sum("E_m").alias("s"))
    years = closed_form.yearly.join(months, "year").collect()
    assert all(r.E_y == pytest.approx(r.s) for r in years)


def test_stamp_parsing(spark):
    # Made-up stamps covering each way a stamp can be wrong.
    stamps = ["20190101:0010", "20200229:2310", "", "20080728:05", "2008-09-18 16:10", "20120220:2410",
              "20190230:0110", " 20190101:0010", "20190101:0060", None]
    df = spark.createDataFrame([(s,) for s in stamps], "t string").select("t", parse_stamp(F.col("t")).alias("ts"))
    parsed = {r.t: r.ts for r in df.collect()}
    assert str(parsed["20190101:0010"]) == "2019-01-01 00:10:00"
    assert str(parsed["20200229:2310"]) == "2020-02-29 23:10:00"
    assert all(parsed[s] is None for s in stamps[2:])
