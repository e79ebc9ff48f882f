"""Combined series, typical years, estimated surfaces, fetch plans and roof losses on small hand-made rows."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from solargrid.functions.grid import AZIMUTH_AXIS, TILT_AXIS
from solargrid.operators import combined_series, plant, requests, surface_estimate, typical_year
from solargrid.plans import series_jobs
from tests.compare import duckdb_rows

SERIES = "site_id string, dataset_id bigint, tilt int, azimuth int"
OLD, NEW = datetime(2020, 1, 1), datetime(2022, 1, 1)


def test_each_year_comes_from_the_fullest_dataset(spark):
    yearly = [
        ("a", 1, 30, 0, 2010, 5, 1.0), ("a", 2, 30, 0, 2010, 7, 2.0),  # more facts
        ("a", 1, 30, 0, 2011, 7, 3.0), ("a", 2, 30, 0, 2011, 7, 4.0),  # equal: the newer dataset
        ("a", 3, 30, 0, 2011, 7, 5.0),  # as new: the smaller id
        ("a", 1, 30, 0, 2012, 1, None), ("a", 9, 30, 0, 2010, 99, 9.0),  # dataset 9 isn't comparable
    ]
    datasets = spark.createDataFrame(
        [(1, "a", 1.0, 14.0, OLD), (2, "a", 1.0, 14.0, NEW), (3, "a", 1.0, 14.0, NEW), (9, "a", 5.0, 14.0, NEW), (8, "b", None, 14.0, NEW)],
        "dataset_id bigint, site_id string, peakpower double, loss double, created_at timestamp_ntz",
    )
    sites = spark.createDataFrame([("a", 1.0, 14.0), ("b", None, 14.0)], "site_id string, peakpower double, loss double")
    comparable = combined_series.comparable_datasets(datasets, sites)
    assert {r.dataset_id for r in comparable.collect()} == {1, 2, 3}
    counts = spark.createDataFrame(yearly, f"{SERIES}, year int, n_facts bigint, E_y double")
    chosen = combined_series.dataset_of_each_year(counts, comparable)
    got = {r.year: (r.dataset_id, r.n_hours, r.E_y) for r in chosen.collect()}
    assert got == {2010: (2, 7, 2.0), 2011: (2, 7, 4.0), 2012: (1, 1, None)}
    facts = spark.createDataFrame(
        [("a", ds, 30, 0, datetime(year, 5, 1), 1.0) for ds in (1, 2) for year in (2010, 2011, 2012)], f"{SERIES}, time timestamp_ntz, P double"
    )
    kept = {(r.dataset_id, r.time.year) for r in combined_series.facts_of_years(facts, chosen).collect()}
    assert kept == {(2, 2010), (2, 2011), (1, 2012)}


def test_typical_month_has_the_middle_energy(spark):
    energies = [(1, 2001, 30.0), (1, 2002, 10.0), (1, 2003, 20.0), (1, 2004, 40.0), (2, 2004, 5.0), (2, 2005, None), (3, 2001, float("nan"))]
    monthly = [("a", 1, 35, 0, year, month, e) for month, year, e in energies]
    monthly += [("a", 1, 90, 0, 2009, 1, 25.0), ("a", 2, 35, 0, 2008, 1, 25.0)]  # another orientation, another dataset
    best = spark.createDataFrame([("a", 1, 35, 0)], SERIES)
    months = typical_year.typical_months(spark.createDataFrame(monthly, f"{SERIES}, year int, month int, E_m double"), best)
    assert {(r.month, r.year) for r in months.collect()} == {(1, 2001), (2, 2004)}
    times = [datetime(2001, 1, 31, 23), datetime(2002, 1, 1), datetime(2004, 2, 28), datetime(2004, 2, 29), datetime(2001, 3, 1)]
    hours = spark.createDataFrame([("a", 1, 90, 0, t) for t in times], f"{SERIES}, time timestamp_ntz")
    assert {r.time for r in typical_year.in_typical_months(hours, months).collect()} == {times[0], times[2]}


def _sky(tilt, azimuth):
    """Yield under a made-up sky: the sun on a grid of hours and seasons, and even light from above."""
    t, a = np.radians(tilt), np.radians(azimuth)
    total = 400.0 * (1 + np.cos(t)) / 2
    for height in (15, 30, 45, 60):
        for side in (-80, -40, 0, 40, 80):
            h, s = np.radians(height), np.radians(side)
            facing = np.cos(t) * np.sin(h) + np.sin(t) * np.cos(h) * np.cos(a - s)
            total = total + 60.0 * np.maximum(facing, 0.0)
    return total


@pytest.fixture(scope="module")
def grid():
    cells = pd.DataFrame([("a", t, a) for t in TILT_AXIS.values() for a in AZIMUTH_AXIS.values()], columns=["site_id", "tilt", "azimuth"])
    truth = _sky(cells["tilt"], cells["azimuth"])
    known = np.random.default_rng(3).random(len(cells)) < 0.06
    return cells.assign(E_y_measured=truth.where(known)), truth


def test_surface_is_estimated_from_the_other_orientations(grid):
    cells, truth = grid
    got = surface_estimate.estimate_site(cells)["E_y_estimate"]
    known = cells["E_y_measured"].notna()
    assert 20 <= known.sum() < 70
    for part in (known, ~known):
        errors = ((got - truth).abs() / truth)[part]
        assert errors.quantile(0.5) < 0.02 and errors.quantile(0.9) < 0.10
    flat = got[(cells["tilt"] == 0) & ~known]
    assert flat.max() == pytest.approx(flat.min())
    # A wrong measurement changes the other estimates but not its own.
    first = known.idxmax()
    wrong = cells.copy()
    wrong.loc[first, "E_y_measured"] *= 3
    again = surface_estimate.estimate_site(wrong)["E_y_estimate"]
    assert again[first] == pytest.approx(got[first])
    assert abs(again[~known] - got[~known]).max() > 1


def test_surface_covers_every_site_and_cell(spark, grid):
    cells, _ = grid
    measured = cells.dropna()
    few = measured.head(5).assign(site_id="few")
    rows = spark.createDataFrame(pd.concat([measured, few])).withColumns({"tilt": F.col("tilt").cast("int"), "azimuth": F.col("azimuth").cast("int")})
    sites = spark.createDataFrame([("a",), ("few",), ("none",)], "site_id string")
    got = surface_estimate.complete_surface(sites, rows).groupBy("site_id").agg(
        F.count("*").alias("cells"), F.count("E_y_measured").alias("measured"), F.count("E_y_estimate").alias("estimates")
    )
    assert {tuple(r) for r in got.collect()} == {("a", 703, len(measured), 703), ("few", 703, 5, 0), ("none", 703, 0, 0)}


def test_cut_off_series_are_not_measured(spark):
    yearly = [("a", 1, 30, 0, 2010, 8760, 900.0), ("a", 1, 30, 0, 2012, 8700, 1100.0), ("a", 1, 40, 0, 2010, 8760, 900.0), ("a", 1, 40, 0, 2011, 4000, 300.0)]
    got = surface_estimate.measured_yields(spark.createDataFrame(yearly, f"{SERIES}, year int, n_facts bigint, E_y double"))
    assert [tuple(r) for r in got.collect()] == [("a", 1, 30, 0, 1000.0)]


def test_fetch_plan_lists_missing_cells_once(spark):
    strings = [(1, 1, "a", 30, 0), (2, 1, "a", 35, 0), (3, 2, "a", 35, 0), (4, 2, "a", 35, None), (5, 3, "new", 90, 10), (6, 3, "old", 5, 0)]
    prepared = spark.createDataFrame(strings, "string_id bigint, plant_id bigint, site_id string, tilt_grid int, azimuth_grid int")
    chosen = spark.createDataFrame([("a", 7), ("old", 8)], "site_id string, dataset_id bigint")
    annual = spark.createDataFrame([("a", 7, 30, 0)], SERIES)
    datasets = spark.createDataFrame([(7, 2010, 2012, 5.0, 8.0)], "dataset_id bigint, start_year int, end_year int, peakpower double, loss double")
    sites = spark.createDataFrame([("a", 1.0, 2.0, 1.0, 14.0), ("new", 3.0, 4.0, 1.5, 14.0)], "site_id string, lat double, lon double, peakpower double, loss double")
    got = {tuple(r) for r in requests.plant_fetch_plan(prepared, chosen, annual, datasets, sites).collect()}
    assert got == {
        ("a", 35, 0, 2, 2, 7, 2010, 2012, 1.0, 2.0, 5.0, 8.0),
        ("new", 90, 10, 1, 1, None, 2005, 2020, 3.0, 4.0, 1.5, 14.0),
        ("old", 5, 0, 1, 1, 8, None, None, None, None, None, None),
    }


def test_roof_loss_against_the_best_orientation(spark):
    strings = [(1, 1, "a", 3.0, 90, 0), (2, 1, "a", 3.0, 35, 0), (3, 1, "a", None, 30, 0), (4, 1, "a", 3.0, 35, None), (5, 2, "b", 3.0, 35, 0), (6, 2, "zero", 3.0, 0, 0)]
    prepared = spark.createDataFrame(strings, "string_id bigint, plant_id bigint, site_id string, kwp double, tilt_grid int, azimuth_grid int")
    cells = [("a", "E_y", 90, 0, 900.0), ("a", "E_y", 35, 0, 1000.0), ("a", "E_y", 30, 0, 950.0), ("a", "E_y", 60, 0, float("nan")), ("a", "E_m01", 60, 0, 5000.0), ("zero", "E_y", 0, 0, 0.0)]
    surfaces = spark.createDataFrame(cells, "site_id string, metric string, tilt int, azimuth int, value double")
    got = {r.string_id: (r.E_y, r.best_tilt, r.best_E_y, r.loss_pct, r.is_tolerable) for r in plant.roof_orientation_loss(prepared, surfaces).collect()}
    assert got == {
        1: (900.0, 35, 1000.0, 10.0, False), 2: (1000.0, 35, 1000.0, 0.0, True), 3: (950.0, 35, 1000.0, 5.0, True),
        4: (None, 35, 1000.0, None, None), 5: (None, None, None, None, None), 6: (0.0, 0, 0.0, None, None),
    }


_FACTS = """
    SELECT site_id, dataset_id, tilt, azimuth, strptime(time, '%Y%m%d:%H%M') AS time, max_by(coalesce(P, 'nan'::DOUBLE), loaded_at) AS P
    FROM pv_hourly WHERE regexp_full_match(time, '[0-9]{8}:[0-9]{4}') AND try_strptime(time, '%Y%m%d:%H%M') IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_typical_year_keeps_whole_months(spark, data_dir, folder):
    """Every fact of a chosen month and dataset is there once, and no other."""
    tables = f"{data_dir}/{folder}"
    got = series_jobs.typical_year_series(spark, tables).toPandas()
    months = got.assign(month=got["time"].dt.month, year=got["time"].dt.year)
    assert (months.groupby(["site_id", "month"])["year"].nunique() == 1).all()
    assert not got.duplicated(["site_id", "tilt", "azimuth", "time"]).any()
    facts = duckdb_rows(tables, _FACTS)
    fullest = facts.groupby(["site_id", "dataset_id"]).size().reset_index(name="n").sort_values(["n", "dataset_id"], ascending=[False, True])
    facts = facts.merge(fullest.drop_duplicates("site_id")[["site_id", "dataset_id"]])
    facts = facts.assign(month=facts["time"].dt.month, year=facts["time"].dt.year)
    facts = facts[~((facts["month"] == 2) & (facts["time"].dt.day == 29))]
    want = facts.merge(months[["site_id", "month", "year"]].drop_duplicates())
    assert len(got) == len(want)
    assert got["P"].sum() == pytest.approx(want["P"].sum())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_combined_years_hold_the_facts_they_count(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = series_jobs.combine_site_datasets(spark, tables).toPandas()
    facts = duckdb_rows(tables, _FACTS)
    facts = facts.assign(year=facts["time"].dt.year).groupby(["site_id", "dataset_id", "tilt", "azimuth", "year"])["P"].agg(["size", "sum"])
    both = got.merge(facts.reset_index())
    assert len(both) == len(got) and not got.duplicated(["site_id", "tilt", "azimuth", "year"]).any()
    assert (both["n_hours"] == both["size"]).all()
    assert np.allclose(both["E_y"].astype(float).fillna(0), both["sum"] / 1000)
