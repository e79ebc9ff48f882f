"""Self-consumption scores of metered plants against a row-by-row computation in plain Python."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from solargrid.operators import self_consumption as selfuse
from solargrid.sources.hourly import conform_hourly

RAW_SCHEMA = (
    "site_id string, dataset_id bigint, tilt int, azimuth int, time string, P double, "
    "Gb_i double, Gd_i double, Gr_i double, H_sun double, T2m double, WS10m double, loaded_at timestamp_ntz"
)
LOAD_SCHEMA = "plant_id bigint, hour_start timestamp_ntz, load_kwh double, sent_at timestamp_ntz"
CAPACITY_SCHEMA = "plant_id bigint, site_id string, kwp_total double"
DATASET_SCHEMA = "dataset_id bigint, site_id string, peakpower double"
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)

# Plants 1 and 2 share site a; plant 4 has no known capacity and plant 5 no meter.
CAPACITY = [(1, "a", 10.0), (2, "a", 2.5), (3, "b", 1.0), (4, "a", None), (5, "a", 5.0)]
SIZES = {1: 5.0, 9: 1.0}


def _raw_rows():
    """Two sites, hand-built hours with odd rows among them.

    Site a: a 5 kWp dataset (1), two orientations. East (35, -90) produces in the
    morning, south (35, 0) at noon; one south hour was loaded twice with a
    corrected value, one hour has no power and one stamp is bad. Site b: a
    1 kWp dataset (9) with two orientations of equal output.
    """
    rows = []

    def add(site, ds, tilt, azi, stamp, p, loaded=EARLY):
        rows.append((site, ds, tilt, azi, stamp, p, None, None, None, None, None, None, loaded))

    for year in (2019, 2020):
        for hour, p in [(6, 1500.0), (7, 2500.0), (11, 500.0)]:
            add("a", 1, 35, -90, f"{year}0615:{hour:02d}10", p)
        for hour, p in [(6, 200.0), (11, 4000.0), (12, 4500.0)]:
            add("a", 1, 35, 0, f"{year}0615:{hour:02d}10", p)
    add("a", 1, 35, 0, "20190615:1210", 3000.0, LATE)  # the later copy wins
    add("a", 1, 35, 0, "20190615:1310", None)
    add("a", 1, 35, 0, "2019-06-15 14:10", 999.0)
    add("a", 1, 35, 0, "20190715:1210", 4000.0)  # no load was measured in July
    for azi in (-10, 10):
        add("b", 9, 30, azi, "20200601:2310", 80.0)
        add("b", 9, 30, azi, "20200601:1110", 300.0)
    return rows


def _load_rows():
    """Plant 1 uses most in the morning, plant 2 at noon; readings of one June day."""
    use = {1: {6: 3.0, 7: 4.0, 11: 0.5, 12: 0.5}, 2: {6: 0.1, 7: 0.1, 11: 2.0, 12: 2.0}, 3: {11: 0.2, 23: 0.2}, 4: {11: 1.0}}
    return [(plant, datetime(2023, 6, 1, hour), kwh, EARLY) for plant, hours in use.items() for hour, kwh in hours.items()]


def _brute_force():
    """Energies per plant, series and year, hour by hour, from the raw rows."""
    latest = {}
    for site, ds, tilt, azi, stamp, p, *_, loaded in _raw_rows():
        try:
            t = datetime.strptime(stamp, "%Y%m%d:%H%M")
        except ValueError:
            continue
        key = (site, ds, tilt, azi, t)
        if key not in latest or loaded > latest[key][1]:
            latest[key] = (p, loaded)
    loads = {(plant, t.month, t.hour): kwh for plant, t, kwh, _ in _load_rows()}
    yearly = {}
    for plant, plant_site, kwp in CAPACITY:
        for (site, ds, tilt, azi, t), (p, _) in latest.items():
            need = loads.get((plant, t.month, t.hour))
            if site != plant_site or None in (p, kwp, need):
                continue
            output = p / 1000.0 / SIZES[ds] * kwp
            acc = yearly.setdefault((plant, ds, tilt, azi, t.year), [0.0, 0.0, 0.0])
            acc[0] += output
            acc[1] += min(output, need)
            acc[2] += need
    return yearly


def _yearly(spark, raw, loads, capacity, sizes):
    datasets = spark.createDataFrame([(ds, "", kwp) for ds, kwp in sizes.items()], DATASET_SCHEMA)
    profile = selfuse.household_load_profile(spark.createDataFrame(loads, LOAD_SCHEMA))
    plants = selfuse.metered_plants(profile, spark.createDataFrame(capacity, CAPACITY_SCHEMA))
    facts = conform_hourly(spark.createDataFrame(raw, RAW_SCHEMA), ["P"])
    return selfuse.yearly_self_consumption(facts, datasets, plants)


def _optimum(yearly):
    return {r.plant_id: r for r in selfuse.self_consumption_optimum(selfuse.self_consumption_scores(yearly)).collect()}


def test_yearly_matches_brute_force(spark):
    got = {
        (r.plant_id, r.dataset_id, r.tilt, r.azimuth, r.year): (r.produced_kwh, r.self_kwh, r.load_kwh)
        for r in _yearly(spark, _raw_rows(), _load_rows(), CAPACITY, SIZES).where(F.col("self_kwh").isNotNull()).collect()
    }
    want = _brute_force()
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(tuple(values), rel=1e-12), key


def test_each_plant_gets_the_orientation_for_its_own_load(spark):
    rows = _optimum(_yearly(spark, _raw_rows(), _load_rows(), CAPACITY, SIZES))
    assert set(rows) == {1, 2, 3}
    # Same site and same sun: the morning load is best met by east, the noon load by south.
    assert (rows[1].site_id, rows[1].tilt, rows[1].azimuth) == ("a", 35, -90)
    assert (rows[2].site_id, rows[2].tilt, rows[2].azimuth) == ("a", 35, 0)
    # East at 10 kWp: 3 + 5 + 1 kWh a year, of which 3 + 4 + 0.5 are used.
    assert rows[1].output_kwh == pytest.approx(9.0)
    assert rows[1].used_kwh == pytest.approx(7.5)
    assert rows[1].self_consumption_pct == pytest.approx(7.5 / 9.0 * 100)
    # Equal output: the tie goes to the lower azimuth.
    assert (rows[3].tilt, rows[3].azimuth) == (30, -10)


def test_highest_yield_wins_when_load_exceeds_output(spark):
    loads = [(1, datetime(2023, 6, 1, hour), 1000.0, EARLY) for hour in range(24)]
    r = _optimum(_yearly(spark, _raw_rows(), loads, CAPACITY, SIZES))[1]
    assert (r.tilt, r.azimuth) == (35, 0)
    assert r.self_consumption_pct == pytest.approx(100.0)


def test_optimum_uses_the_most_complete_dataset(spark):
    """Dataset 3 has two hours of strong output; dataset 4 has three facts,
    two of them without power, so it holds more facts and is the one scored.
    """
    rows = [
        ("c", 3, 30, 0, "20200601:1110", 5000.0),
        ("c", 3, 30, 0, "20200601:1210", 5000.0),
        ("c", 4, 40, 10, "20200601:1110", 100.0),
        ("c", 4, 40, 10, "20200601:1210", None),
        ("c", 4, 40, 10, "20200601:1310", None),
    ]
    raw = [(*r, None, None, None, None, None, None, EARLY) for r in rows]
    loads = [(7, datetime(2023, 6, 1, hour), 1.0, EARLY) for hour in range(24)]
    got = _optimum(_yearly(spark, raw, loads, [(7, "c", 1.0)], {3: 1.0, 4: 1.0}))
    assert (got[7].tilt, got[7].azimuth) == (40, 10)
    assert got[7].output_kwh == pytest.approx(0.1)
    # Without the size of that dataset's system its output is unknown; the other dataset is no substitute.
    assert _optimum(_yearly(spark, raw, loads, [(7, "c", 1.0)], {3: 1.0, 4: 0.0})) == {}


def test_load_profile_takes_the_reading_sent_last(spark):
    hour = datetime(2023, 6, 1, 8)
    readings = [
        (1, hour, 1.0, EARLY), (1, hour, 3.0, LATE), (1, hour, 3.0, LATE), (1, hour, None, datetime(2024, 3, 1)),
        (1, datetime(2023, 6, 2, 8), 5.0, EARLY), (1, datetime(2023, 6, 3, 8), float("nan"), EARLY),
    ]
    got = selfuse.household_load_profile(spark.createDataFrame(readings, LOAD_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, 6, 8, 2, 4.0)]
