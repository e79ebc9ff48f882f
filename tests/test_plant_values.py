"""Plant totals, string scaling and orientation profiles on hand-computed numbers."""

import pytest

from solargrid.operators import compare, plant, requests
from tests.test_rules import PROFILE, STRINGS

# A plant made up for the test: 4 x 0.5 = 2 kWp facing south and 6 x 0.5 = 3 kWp facing west.
ROWS = [(1, 9, "s", "low", 4, 0.5, 30.0, 0.0), (2, 9, "s", "high", 6, 0.5, 30.0, 90.0)]
CELL = "site_id string, tilt int, azimuth int, "


@pytest.fixture
def prepared(spark):
    return plant.prepare_strings(spark.createDataFrame(ROWS, STRINGS))


@pytest.fixture
def monthly(spark):
    rows = [("s", 30, 0, 1, 10.0, 4.0), ("s", 30, 90, 1, 20.0, 10.0), ("s", 30, 0, 2, 50.0, 1.0), ("s", 60, 0, 1, 999.0, 9.0)]
    return spark.createDataFrame(rows, CELL + "month int, E_m_mean double, E_m_std double")


def test_power_by_month_and_hour_and_its_peak(spark, prepared):
    rows = [("s", 30, 0, 6, 12, 100.0, 60.0), ("s", 30, 90, 6, 12, 50.0, 70.0), ("s", 30, 0, 7, 13, 110.0, 10.0), ("s", 30, 90, 7, 13, 60.0, 20.0)]
    profile = spark.createDataFrame(rows, CELL + "month int, hour int, P_mean double, P_std double")
    power = plant.plant_diurnal_by_month(prepared, profile)
    found = {(r.month, r.hour): (r.P_mean, r.P_std, r.lower, r.upper) for r in power.collect()}
    assert len(found) == 288
    assert found[6, 12] == (350.0, 330.0, 20.0, 680.0)
    assert found[7, 13] == (400.0, 80.0, 320.0, 480.0)
    assert found[1, 0] == (None, None, None, None)
    # The highest mean is in July, the highest mean plus spread in June.
    assert [tuple(r) for r in plant.plant_peak_power(power).collect()] == [(9, 680.0, 6, 12)]


def test_energy_per_day(spark, prepared):
    rows = [("s", 30, 0, 32, 1.0, 2.0), ("s", 30, 90, 32, 2.0, 3.0)]
    daily = plant.plant_daily(prepared, spark.createDataFrame(rows, CELL + "day_of_year int, E_d_mean double, E_d_std double"))
    found = {r.day_of_year: r for r in daily.collect()}
    day = found[32]
    assert len(found) == 365
    assert (day.month, day.n_matched, day.E_d_mean, day.E_d_std, day.lower, day.upper) == (2, 2, 8.0, 13.0, 0.0, 21.0)


def test_energy_per_month_with_its_strings(prepared, monthly):
    totals = plant.plant_monthly(prepared, monthly)
    found = {r.month: (r.n_matched, r.E_m_mean, r.E_m_std, r.lower, r.upper) for r in totals.collect()}
    assert found[1] == (2, 80.0, 38.0, 42.0, 118.0)
    assert found[2] == (1, None, None, None, None)
    strings = plant.scale_strings(prepared, monthly, ["month"], ["E_m_mean", "E_m_std"])
    assert sorted((r.string_id, r.month, r.E_m_mean, r.E_m_std) for r in strings.collect()) == [
        (1, 1, 20.0, 8.0), (1, 2, 100.0, 2.0), (2, 1, 60.0, 30.0),
    ]
    january = plant.plant_breakdown_monthly(strings, totals).where("month = 1").collect()
    assert {(r.string_id, r.is_total, r.E_m_mean) for r in january} == {(1, False, 20.0), (2, False, 60.0), (None, True, 80.0)}


def test_annual_yield_per_installed_power(spark, prepared):
    annual = spark.createDataFrame([("s", 30, 0, 1000.0, 50.0), ("s", 30, 90, 800.0, 40.0)], CELL + "E_y_mean double, E_y_std double")
    found = plant.plant_annual_yield(prepared, annual).collect()[0]
    assert (found.E_y_mean, found.E_y_std, found.kwp_total, found.specific_yield) == (4400.0, 220.0, 5.0, 880.0)


def test_profile_of_one_orientation(spark):
    rows = [("s", 1, 35, 0, 12, 9.0, 1.0, 7.0, 11.0), ("s", 1, 35, 10, 12, 8.0, 1.0, 6.0, 10.0), ("r", 2, 35, 0, 11, 5.0, 2.0, 3.0, 7.0)]
    found = compare.select_orientation(spark.createDataFrame(rows, PROFILE), 35, 0)
    assert [tuple(r) for r in found.collect()] == [("r", 11, 5.0, 2.0, 3.0, 7.0), ("s", 12, 9.0, 1.0, 7.0, 11.0)]


def test_totals_are_unknown_when_a_capacity_is(spark, monthly):
    rows = [*ROWS, (3, 8, "s", "a", 4, 0.5, 30.0, 0.0), (4, 8, "s", "b", 4, None, 30.0, 90.0)]
    prepared = plant.prepare_strings(spark.createDataFrame(rows, STRINGS))
    found = {r.plant_id: (r.n_matched, r.E_m_mean, r.E_m_std, r.lower, r.upper) for r in plant.plant_monthly(prepared, monthly).where("month = 1").collect()}
    assert found == {9: (2, 80.0, 38.0, 42.0, 118.0), 8: (2, None, None, None, None)}
    profile = spark.createDataFrame([("s", 30, a, 6, 12, 100.0, 60.0) for a in (0, 90)], CELL + "month int, hour int, P_mean double, P_std double")
    peaks = plant.plant_peak_power(plant.plant_diurnal_by_month(prepared, profile)).collect()
    assert {r.plant_id: r.peak_W for r in peaks} == {9: 800.0, 8: None}


def test_yield_requests_cover_the_grid_and_mark_cached_cells(spark):
    sites = spark.createDataFrame([("s", 48.5, 9.5, 1.0, 14.0)], "site_id string, lat double, lon double, peakpower double, loss double")
    cached = [("s", 2019, 30, -90), ("s", 2019, 30, -90), ("s", 2020, 35, 0), ("s", None, 40, 0), ("other", 2019, 0, 0)]
    found = requests.yield_request_manifest(sites, spark.createDataFrame(cached, "site_id string, year int, tilt int, azimuth int"), 2019).collect()
    assert len({(r.tilt, r.azimuth) for r in found}) == len(found) == 703
    assert {(r.lat, r.loss, r.startyear, r.endyear) for r in found} == {(48.5, 14.0, 2019, 2019)}
    assert [(r.tilt, r.azimuth) for r in found if r.is_cached] == [(30, -90)]
