"""Hourly energy balance and snapping to loaded angles against plain Python loops."""

import collections
import itertools
import random
from datetime import datetime, timedelta

import pytest

from solargrid.operators import energy_balance, plant
from tests.test_rules import STRINGS

FACTS = "site_id string, dataset_id long, tilt int, azimuth int, time timestamp_ntz, P double"


def test_balance_equals_a_loop_over_hours(spark):
    rng = random.Random(4)
    start = [datetime(2019, 6, 30, 20, 10), datetime(2020, 6, 30, 20, 10)]
    facts = {
        (t, a, at + timedelta(hours=h)): None if rng.random() < 0.1 else rng.choice([0.0, float(rng.randint(1, 4000))])
        for t, a in itertools.product((30, 60), (0, 90)) for at in start for h in range(8) if rng.random() < 0.9
    }
    # Plants made up for the test: strings at one cell, at several, one of unknown capacity, one off the data, one without angle.
    strings = [(1, 1, 4, 0.5, 30.0, 0.0), (2, 1, 2, 0.5, 31.0, 1.0), (3, 1, 6, 0.5, 60.0, 90.0), (4, 2, 4, 0.4, 30.0, 90.0),
               (5, 3, 4, 0.4, 30.0, 0.0), (6, 3, 4, None, 30.0, 0.0), (7, 4, 4, 0.4, 30.0, 0.0), (8, 4, 4, 0.4, 0.0, 0.0), (9, 5, 4, 0.4, 30.0, None)]
    loads = {(p, m, h): rng.random() * 3 for p in range(1, 6) for m in (6, 7) for h in range(24) if rng.random() < 0.8}
    prepared = plant.prepare_strings(spark.createDataFrame([(i, p, "s", "", n, kwp, t, a) for i, p, n, kwp, t, a in strings], STRINGS))
    output = energy_balance.hourly_output(
        prepared, spark.createDataFrame([("s", 1, t, a, at, p) for (t, a, at), p in facts.items()], FACTS),
        spark.createDataFrame([(1, 5.0)], "dataset_id long, peakpower double"),
    )
    load = spark.createDataFrame([(*k, v) for k, v in loads.items()], "plant_id long, month int, hour int, load_kwh double")
    found = {(r.plant_id, r.month): r for r in energy_balance.monthly_balance(prepared, output, load).collect()}
    assert set(found) == set(itertools.product(range(1, 6), range(1, 13)))

    cells = {(30.0, 0.0): (30, 0), (31.0, 1.0): (30, 0), (60.0, 90.0): (60, 90), (30.0, 90.0): (30, 90), (0.0, 0.0): (0, 0)}
    sums = collections.defaultdict(lambda: [set(), 0.0, 0.0, 0.0])
    for p, at in itertools.product(range(1, 6), sorted({k[2] for k in facts})):
        parts = [(facts.get((*cells.get((t, a), (None, None)), at)), n * kwp if kwp else None) for _, q, n, kwp, t, a in strings if q == p]
        use = loads.get((p, at.month, at.hour))
        if use is None or any(None in part for part in parts):
            continue
        made = sum(power / 1000 / 5.0 * kwp for power, kwp in parts)
        total = sums[p, at.month]
        total[0].add(at.year)
        for k, value in enumerate((made, use, min(made, use)), 1):
            total[k] += value
    assert {p for p, _ in sums} == {1, 2}
    for key, r in found.items():
        years, *totals = sums.get(key, (set(),))
        assert r.n_years == len(years)
        if not years:
            assert (r.output_kwh, r.load_kwh, r.used_kwh, r.self_consumption_pct) == (None,) * 4
            continue
        made, use, used = (total / len(years) for total in totals)
        assert (r.output_kwh, r.load_kwh, r.used_kwh, r.feed_in_kwh, r.grid_kwh) == pytest.approx((made, use, used, made - used, use - used))
        assert r.self_sufficiency_pct == pytest.approx(used / use * 100) and r.self_consumption_pct == pytest.approx(used / made * 100)


def test_angles_move_to_the_nearest_loaded_ones(spark):
    axes = {"a": ([0, 7, 30], [-90, 0, 30]), "b": ([45], [180])}
    loaded = {("a", 0, -90), ("a", 7, 0), ("a", 30, 30), ("b", 45, 180)}
    annual = spark.createDataFrame(sorted(loaded), "site_id string, tilt int, azimuth int")
    angles = [15.0, 16.0, 200.0, -45.0, 3.5, 18.5, 0.0, None, float("nan")]
    rows = [(i, 1, site, "", 1, 1.0, t, a) for i, (site, t, a) in enumerate(itertools.product("abc", angles, angles))]
    found = {r.string_id: r for r in plant.snap_to_loaded_angles(spark.createDataFrame(rows + rows[:5], STRINGS), annual).collect()}
    near = lambda axis, x: None if x is None or x != x or not axis else min(axis, key=lambda v: (abs(v - x), v))
    for i, _, site, _, _, _, t, a in rows:
        tilts, azimuths = axes.get(site, ([], []))
        cell = (near(tilts, t), near(azimuths, a))
        assert (found[i].tilt_near, found[i].azimuth_near, found[i].has_data) == (*cell, (site, *cell) in loaded)
    assert len(found) == len(rows)


def test_a_full_grid_gives_the_grid_cells(spark, data_dir):
    from solargrid.operators.requests import with_grid
    from solargrid.sources.tables import read_table

    strings = read_table(spark, f"{data_dir}/odd", "plant_strings")
    full = with_grid(strings.select("site_id").distinct())
    cells = lambda df, tilt, azimuth: sorted(map(str, df.select("string_id", tilt, azimuth).collect()))
    found = plant.snap_to_loaded_angles(strings, full).withColumnsRenamed({"tilt_near": "t", "azimuth_near": "a"})
    wanted = plant.snap_to_grid(strings).withColumnsRenamed({"tilt_grid": "t", "azimuth_grid": "a"})
    assert cells(found, "t", "a") == cells(wanted, "t", "a")
