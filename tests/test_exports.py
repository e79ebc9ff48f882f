"""Round trips of CSV exports and the yield cache merge laws."""

import tempfile

import pytest
from pyspark.sql import functions as F

from solargrid.plans import export_jobs, yield_jobs
from solargrid.plans.analysis import HourlyAnalysis
from solargrid.sources import csv_files, yield_cache
from solargrid.sources.tables import read_table


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_surface_matrices_round_trip(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    surfaces = yield_jobs.yield_surface_table(spark, tables)
    out = fresh("run-matrix-")
    export_jobs.write_matrices(surfaces, out)
    back = csv_files.read_surface_matrices(spark, out).where(F.col("value").isNotNull())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, surfaces.where(F.col("value").isNotNull()).collect()))


def test_matrix_file_layout(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    out = fresh("run-matrix-")
    export_jobs.write_matrices(yield_jobs.yield_surface_table(spark, tables), out)
    text = spark.read.text(out + "/*/metric=E_y/*.csv").collect()
    header = text[0].value.split(",")
    assert header[:3] == ["tilt", "-180", "-170"] and header[-1] == "180"
    tilts = [int(r.value.split(",")[0]) for r in text[1:]]
    assert tilts == sorted(tilts, reverse=True)


def test_statistics_csv_round_trip_keeps_month(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    analysis = HourlyAnalysis.from_tables(spark, tables)
    out = fresh("run-stats-")
    export_jobs.write_statistics_exports(analysis, out)
    report = {(r.table_name, r.month): r.n_rows for r in export_jobs.export_report(spark, out).collect()}
    assert report[("annual_stats", None)] == analysis.annual_stats.count()
    assert sum(v for (t, _), v in report.items() if t == "diurnal_by_month") == analysis.diurnal_by_month.count()
    back = csv_files.read_split_statistics_csv(spark, f"{out}/diurnal_by_month", "diurnal_by_month")
    cols = back.columns
    want = analysis.diurnal_by_month.select(*cols)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_statistics_csv_without_min_max_reads_null(spark):
    out = fresh("run-minmax-")
    df = spark.createDataFrame(
        [("s", 1, 30, 0, 12, 1.0, 0.5)], "site_id string, dataset_id bigint, tilt int, azimuth int, hour int, P_mean double, P_std double"
    )
    df.write.option("header", True).csv(f"{out}/month=3")
    back = csv_files.read_split_statistics_csv(spark, out, "diurnal_by_month").collect()[0]
    assert (back.month, back.P_min, back.P_max, back.P_mean) == (3, None, None, 1.0)


def test_merge_yield_cache_laws(spark, data_dir):
    cache = read_table(spark, f"{data_dir}/odd", "yield_cache")
    merged = yield_cache.merge_yield_cache(cache)
    again = yield_cache.merge_yield_cache(cache.unionByName(cache.withColumn("cache_id", F.col("cache_id") + 10**12)))
    key = lambda r: (r.site_id, r.year)
    a = sorted(merged.collect(), key=key)
    b = sorted(again.collect(), key=key)
    assert [(r.site_id, r.year, r.n_entries, sorted(r.data.items())) for r in a] == [
        (r.site_id, r.year, r.n_entries, sorted(r.data.items())) for r in b
    ]
    entries = yield_cache.read_yield_cache(cache).select("site_id", "year", "tilt", "azimuth").distinct().count()
    assert sum(r.n_entries for r in a) == entries


def test_merge_keeps_earliest_entry(spark):
    schema = (
        "cache_id bigint, site_id string, meta struct<lat:double,lon:double,year:int,peakpower:double,loss:double,fetched_at:string>, "
        "data map<string,struct<E_y:double,E_m:array<double>>>, saved_at timestamp_ntz"
    )
    from datetime import datetime

    meta1 = (50.0, 10.0, 2020, 1.0, 14.0, "first")
    meta2 = (50.0, 10.0, 2020, 1.0, 14.0, "second")
    docs = spark.createDataFrame(
        [
            (1, "s", meta1, {"tilt_30_azi_-90": (78.0, [1.0] * 12)}, datetime(2024, 1, 1)),
            (2, "s", meta2, {"tilt_30_azi_-90": (99.0, [2.0] * 12), "tilt_0_azi_0": (5.0, None)}, datetime(2024, 2, 1)),
        ],
        schema,
    )
    r = yield_cache.merge_yield_cache(docs).collect()[0]
    assert r.meta.fetched_at == "first" and r.n_entries == 2
    assert r.data["tilt_30_azi_-90"].E_y == 78.0 and r.data["tilt_0_azi_0"].E_m is None
    flat = {(x.tilt, x.azimuth, x.cache_id) for x in yield_cache.read_yield_cache(docs).collect()}
    assert flat == {(30, -90, 1), (30, -90, 2), (0, 0, 2)}


def test_seasonal_balance_spread(spark):
    rows = []
    for t, a, w, s in [(30, 0, 10.0, 40.0), (90, 0, 20.0, 20.0), (0, 0, 5.0, 50.0)]:
        for m in (12, 1, 2):
            rows.append(("s", f"E_m{m:02d}", t, a, w / 3))
        for m in (6, 7, 8):
            rows.append(("s", f"E_m{m:02d}", t, a, s / 3))
    from solargrid.operators import surfaces

    df = spark.createDataFrame(rows, "site_id string, metric string, tilt int, azimuth int, value double")
    r = surfaces.balance_spread(surfaces.seasonal_balance(df)).collect()[0]
    assert r.max_balance == pytest.approx(1.0) and r.min_balance == pytest.approx(0.1)
    assert (r.max_tilt, r.min_tilt) == (90, 0) and r.spread == pytest.approx(10.0)
