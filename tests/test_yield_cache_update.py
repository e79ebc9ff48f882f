"""New answers are added to saved caches and never replace what is cached."""

from datetime import datetime

import pytest

from solargrid.sources import yield_cache

MONTHS = [float(m) for m in range(12)]
CACHE = (
    "cache_id long, site_id string, meta struct<lat:double,lon:double,year:int,peakpower:double,loss:double,fetched_at:string>, "
    "data map<string,struct<E_y:double,E_m:array<double>>>, saved_at timestamp_ntz"
)
ANSWERS = "site_id string, year int, tilt int, azimuth int, E_y double, E_m array<double>, run_id long, run_ts timestamp_ntz"


@pytest.fixture
def merged(spark):
    meta = lambda year, loss: (48.0, 9.0, year, 1.0, loss, None)
    rows = [
        (1, "a", meta(2020, 14.0), {"tilt_30_azi_-90": (700.0, MONTHS), "tilt_30_azi_0": (None, None)}, datetime(2024, 1, 1)),
        (2, "a", meta(2020, 99.0), {"tilt_30_azi_0": (1.0, MONTHS), "tilt_5_azi_0": (800.0, None)}, datetime(2024, 1, 2)),
        (3, "a", meta(None, 10.0), {"tilt_0_azi_0": (5.0, MONTHS)}, datetime(2024, 1, 3)),
        (4, "c", meta(2020, 10.0), {}, datetime(2024, 1, 3)),
    ]
    return yield_cache.merge_yield_cache(spark.createDataFrame(rows, CACHE))


@pytest.fixture
def answers(spark):
    early, late = datetime(2024, 5, 1, 8), datetime(2024, 6, 1)
    rows = [
        ("a", 2020, 30, 0, 900.0, MONTHS, 7, early),  # cached without values: stays as it is
        ("a", 2020, 35, 0, 950.0, MONTHS, 9, late), ("a", 2020, 35, 0, 960.0, MONTHS, 8, early), ("a", 2020, 35, 0, 970.0, MONTHS, 7, early),
        ("a", 2021, 0, 0, 1.0, MONTHS, 7, early), ("b", 2020, 0, 10, 2.0, MONTHS, 9, late),
    ]
    return spark.createDataFrame(rows, ANSWERS)


@pytest.fixture
def sites(spark):
    return spark.createDataFrame([("a", 48.0, 9.0, 2.0, 14.0)], "site_id string, lat double, lon double, peakpower double, loss double")


def values(entries):
    return {(r.site_id, r.year, r.key): (r.value.E_y, r.is_new) for r in entries.collect()}


def test_only_missing_cells_are_added(merged, answers):
    assert values(yield_cache.updated_entries(merged, answers)) == {
        ("a", 2020, "tilt_30_azi_-90"): (700.0, False), ("a", 2020, "tilt_30_azi_0"): (None, False), ("a", 2020, "tilt_5_azi_0"): (800.0, False),
        ("a", 2020, "tilt_35_azi_0"): (970.0, True), ("a", None, "tilt_0_azi_0"): (5.0, False),
        ("a", 2021, "tilt_0_azi_0"): (1.0, True), ("b", 2020, "tilt_0_azi_10"): (2.0, True),
    }


def test_documents_keep_their_metadata_and_a_second_run_adds_nothing(merged, answers, sites):
    entries = yield_cache.updated_entries(merged, answers)
    documents = yield_cache.updated_documents(merged, entries, sites)
    found = {(r.site_id, r.year): (r.n_entries, r.meta.peakpower, r.meta.loss, r.meta.fetched_at) for r in documents.collect()}
    assert found == {
        ("a", 2020): (4, 1.0, 14.0, None), ("a", None): (1, 1.0, 10.0, None), ("c", 2020): (0, 1.0, 10.0, None),
        ("a", 2021): (1, 2.0, 14.0, "2024-05-01T08:00:00"), ("b", 2020): (1, None, None, "2024-06-01T00:00:00"),
    }
    again = yield_cache.updated_entries(documents, answers)
    assert values(again) == {cell: (energy, False) for cell, (energy, _) in values(entries).items()}
