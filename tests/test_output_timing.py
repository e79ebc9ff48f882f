"""Closed-form checks of the output timing moments and the even-output choice."""

import pytest

from solargrid.operators import output_timing as timing

PROFILE_SCHEMA = "site_id string, dataset_id bigint, tilt int, azimuth int, hour int, P_mean double"


def _profile_rows():
    """Hour-of-day means (UTC hours) of four series of one site.

    South (35, 0): 100 W at 10 and 12. East (35, -90): 300 W at 6 only.
    Split (35, 90): 100 W at 8, 200 W at 12, 100 W at 16, null at 13.
    Dark (90, 180): zeros all day.
    """
    rows = [("s", 1, 35, 0, h, 100.0 if h in (10, 12) else 0.0) for h in range(24)]
    rows += [("s", 1, 35, -90, h, 300.0 if h == 6 else 0.0) for h in range(24)]
    rows += [("s", 1, 35, 90, h, {8: 100.0, 12: 200.0, 16: 100.0}.get(h, 0.0)) for h in range(24) if h != 13]
    rows += [("s", 1, 35, 90, 13, None)]
    rows += [("s", 1, 90, 180, h, 0.0) for h in range(24)]
    return rows


@pytest.fixture(scope="module")
def moments(spark):
    profile = spark.createDataFrame(_profile_rows(), PROFILE_SCHEMA)
    return {(r.tilt, r.azimuth): r for r in timing.output_timing(profile, utc_offset_hours=1).collect()}


def test_two_equal_hours(moments):
    r = moments[(35, 0)]
    assert r.centroid_hour == pytest.approx(12.0)
    assert r.spread_hours == pytest.approx(1.0)
    assert r.peak_hour_share == pytest.approx(0.5)
    assert r.daily_kwh == pytest.approx(0.2)


def test_single_hour_has_no_spread(moments):
    r = moments[(35, -90)]
    assert r.centroid_hour == pytest.approx(7.0)
    assert r.spread_hours == pytest.approx(0.0)
    assert r.peak_hour_share == pytest.approx(1.0)


def test_wide_day(moments):
    r = moments[(35, 90)]
    # Local hours 9, 13, 17 weighted 1:2:1: variance (16 + 0 + 16) / 4 = 8.
    assert r.centroid_hour == pytest.approx(13.0)
    assert r.spread_hours == pytest.approx(8.0 ** 0.5)
    assert r.peak_hour_share == pytest.approx(0.5)


def test_no_energy_gives_null_moments(moments):
    r = moments[(90, 180)]
    assert r.centroid_hour is None and r.spread_hours is None and r.peak_hour_share is None


def test_most_even_output_prices_the_choice(spark):
    # Without its hour 16 the split series holds 0.3 kWh at local 9 and 13
    # (spread about 1.9 h); east gets a second hour and holds 0.6 kWh at local
    # 7 and 8 (spread 0.5 h); south 0.2 kWh (spread 1 h). The widest day is
    # the split one, at half the best daily energy.
    rows = [r for r in _profile_rows() if not (r[2:4] == (35, 90) and r[4] == 16)]
    rows += [("s", 1, 35, -90, 7, 300.0)]
    profile = spark.createDataFrame(rows, PROFILE_SCHEMA)
    got = timing.most_even_output(timing.output_timing(profile, 1)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.tilt, r.azimuth) == (35, 90)
    assert r.daily_kwh == pytest.approx(0.3)
    assert r.best_daily_kwh == pytest.approx(0.6)
    assert r.yield_loss_pct == pytest.approx(50.0)
