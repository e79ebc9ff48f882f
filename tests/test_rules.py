"""Hand-computed cases of ties, snapping, bands, ratios, labels and pivots."""

import pytest
from pyspark.sql import functions as F

from solargrid.functions.grid import AZIMUTH_AXIS, TILT_AXIS, snap
from solargrid.functions.numeric import lower_band, ratio, sigfig_label, upper_band
from solargrid.functions.stamps import parse_stamp
from solargrid.operators import plant, selection, surfaces
from solargrid.sources.tables import YIELD_PAYLOADS_DDL
from solargrid.sources.yield_payloads import parse_payloads

ANNUAL = "site_id string, dataset_id bigint, tilt int, azimuth int, n_years bigint, E_y_mean double, E_y_std double"


def test_best_orientation_ties_take_lowest_tilt_then_azimuth(spark):
    rows = [("s", 1, t, a, 2, 10.0, 0.0) for t, a in [(30, -90), (30, 90), (60, -90), (60, 90)]]
    rows += [("s", 1, 0, 0, 2, 5.0, 0.0), ("s", 1, 5, 0, 2, float("nan"), 0.0)]
    best = selection.best_orientation(spark.createDataFrame(rows, ANNUAL)).collect()[0]
    assert (best.tilt, best.azimuth) == (30, -90)


def test_surface_optimum_ties_take_highest_tilt_then_lowest_azimuth(spark):
    rows = [("s", "E_y", t, a, 10.0) for t, a in [(30, -90), (30, 90), (60, -90), (60, 90)]]
    rows.append(("s", "E_y", 0, 0, None))
    df = spark.createDataFrame(rows, "site_id string, metric string, tilt int, azimuth int, value double")
    best = surfaces.surface_optimum(df).collect()[0]
    assert (best.tilt, best.azimuth) == (60, -90)
    flags = {(r.tilt, r.azimuth): r.is_optimum for r in surfaces.annotate_surface(df).collect()}
    assert [k for k, v in flags.items() if v] == [(60, -90)]


def test_snapping_examples(spark):
    az = spark.createDataFrame([(x,) for x in [75.0, -15.0, 175.0, 200.0, -185.0, None]], "x double")
    assert [r[0] for r in az.select(snap(F.col("x"), AZIMUTH_AXIS)).collect()] == [70, -20, 170, 180, -180, None]
    tilt = spark.createDataFrame([(x,) for x in [2.5, 2.6, 95.0, -3.0]], "x double")
    assert [r[0] for r in tilt.select(snap(F.col("x"), TILT_AXIS)).collect()] == [0, 5, 90, 0]


def test_snapping_a_grid_value_changes_nothing(spark):
    values = [(float(v),) for v in AZIMUTH_AXIS.values()]
    df = spark.createDataFrame(values, "x double").select("x", snap(F.col("x"), AZIMUTH_AXIS).alias("g"))
    assert all(r.x == r.g for r in df.collect())


def test_brute_force_snapping_agrees(spark):
    xs = [i / 10.0 for i in range(-2100, 2100, 7)]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", snap(F.col("x"), AZIMUTH_AXIS).alias("g"))
    grid = AZIMUTH_AXIS.values()
    for r in df.collect():
        assert r.g == min(grid, key=lambda g: (abs(g - r.x), g))


STRINGS = "string_id bigint, plant_id bigint, site_id string, string_name string, module_count int, module_kwp double, tilt double, azimuth double"
PROFILE = "site_id string, dataset_id bigint, tilt int, azimuth int, hour int, P_mean double, P_std double, P_min double, P_max double"


def test_plant_spreads_add_linearly(spark):
    strings = spark.createDataFrame(
        [(1, 9, "s", "a", 4, 0.5, 30.0, 0.0), (2, 9, "s", "b", 6, 0.5, 30.0, 90.0)], STRINGS
    )
    profile = spark.createDataFrame(
        [("s", 1, 30, 0, 12, 100.0, 30.0, 0.0, 0.0), ("s", 1, 30, 90, 12, 50.0, 20.0, 0.0, 0.0)], PROFILE
    )
    out = plant.plant_diurnal(plant.prepare_strings(strings), profile)
    noon = out.where("hour = 12").collect()[0]
    assert (noon.P_mean, noon.P_std, noon.n_matched, noon.n_strings) == (350.0, 120.0, 2, 2)
    assert out.count() == 24


def test_plant_with_missing_string_gets_null_totals(spark):
    strings = spark.createDataFrame(
        [(1, 9, "s", "a", 4, 0.5, 30.0, 0.0), (2, 9, "s", "b", 6, 0.5, 60.0, 0.0)], STRINGS
    )
    profile = spark.createDataFrame([("s", 1, 30, 0, 12, 100.0, 30.0, 0.0, 0.0)], PROFILE)
    noon = plant.plant_diurnal(plant.prepare_strings(strings), profile).where("hour = 12").collect()[0]
    assert (noon.n_strings, noon.n_matched, noon.P_mean, noon.lower) == (2, 1, None, None)


def test_plant_capacity_adds_rounded_strings(spark):
    # A plant made up for the test: 3 x 0.35 = 1.05, 7 x 0.41 = 2.87 and 10 x 0.3 = 3.0 kWp.
    strings = spark.createDataFrame(
        [(1, 1, "s", "barn", 3, 0.35, 12.4, 101.0), (2, 1, "s", "shed", 7, 0.41, 33.0, -64.0), (3, 1, "s", "wall", 10, 0.3, 88.0, 3.0)],
        STRINGS,
    )
    prepared = plant.prepare_strings(strings)
    cells = sorted((r.tilt_grid, r.azimuth_grid) for r in prepared.collect())
    assert cells == [(10, 100), (35, -60), (90, 0)]
    assert plant.plant_capacity(prepared).collect()[0].kwp_total == pytest.approx(6.92)


def test_ratio_and_bands(spark):
    df = spark.createDataFrame([(10.0, 40.0), (0.0, 40.0), (10.0, 0.0), (10.0, None)], "a double, b double")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [0.25, 0.0, None, None]
    band = spark.createDataFrame([(10.0, 25.0), (None, 5.0)], "m double, s double").select(
        lower_band(F.col("m"), F.col("s")), upper_band(F.col("m"), F.col("s")), lower_band(F.col("m"), F.col("s"), clip=False)
    )
    assert [tuple(r) for r in band.collect()] == [(0.0, 35.0, -15.0), (None, None, None)]


def test_labels(spark):
    values = [0.0, None, float("nan"), 1234.5, 99.96, 2.675, 0.012345, 987.6, 88.46, 7.456, -1234.5, 12345678.9]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(sigfig_label(F.col("v")))
    assert [r[0] for r in df.collect()] == [
        "0", "0", "0", "1234", "100.0", "2.67", "0.0123", "988", "88.5", "7.46", "-1234", "12345679",
    ]


def test_pivot_fails_on_duplicate_cell(spark):
    df = spark.createDataFrame(
        [("s", "E_y", 30, 0, 1.0), ("s", "E_y", 30, 0, 2.0)], "site_id string, metric string, tilt int, azimuth int, value double"
    )
    with pytest.raises(Exception, match="duplicate surface cell"):
        surfaces.pivot_surface(df).collect()


def test_pivot_fails_on_azimuth_off_the_grid(spark):
    df = spark.createDataFrame([("s", "E_y", 30, 45, 1.0)], "site_id string, metric string, tilt int, azimuth int, value double")
    with pytest.raises(Exception, match="azimuth off the grid: 45"):
        surfaces.pivot_surface(df).collect()


def test_stamp_with_a_line_break_is_not_valid(spark):
    df = spark.createDataFrame([("20200101:0010",), ("20200101:0010\n",)], "t string").select(parse_stamp(F.col("t")).isNotNull())
    assert [r[0] for r in df.collect()] == [True, False]


def test_answers_must_be_whole_json_with_a_number(spark):
    # Answers made up for the test.
    months = ",".join(['{"E_m": 1.0}'] * 12)
    body = '{"outputs": {"totals": {"fixed": {"E_y": %s}}, "monthly": {"fixed": [' + months + "]}}}%s"
    rows = [(i, 1, "s", 2020, i, 0, None, 200, body % x) for i, x in enumerate([("12.0", ""), ("12.0", " more"), ('"NaN"', "")])]
    found = parse_payloads(spark.createDataFrame(rows, YIELD_PAYLOADS_DDL)).orderBy("request_id").collect()
    assert [r.good for r in found] == [True, False, False]


def test_pivot_puts_cells_in_columns(spark):
    df = spark.createDataFrame(
        [("s", "E_y", 30, -90, 700.0), ("s", "E_y", 30, 0, 900.0), ("s", "E_y", 0, 90, 800.0)],
        "site_id string, metric string, tilt int, azimuth int, value double",
    )
    rows = {r.tilt: r for r in surfaces.pivot_surface(df).collect()}
    assert (rows[30].a_m90, rows[30].a_0, rows[30].a_p90, rows[0].a_p90) == (700.0, 900.0, None, 800.0)
    assert len(rows[30]) == 3 + 37


def test_reference_orientation_fails_on_override_without_data(spark):
    annual = spark.createDataFrame([("s", 1, 30, 0, 2, 10.0, 1.0), ("s", 1, 60, 0, 2, 12.0, 1.0)], ANNUAL)
    overrides = spark.createDataFrame([("s", 45, 0)], "site_id string, tilt int, azimuth int")
    with pytest.raises(Exception, match="override orientation has no annual statistics"):
        selection.reference_orientation(annual, overrides).collect()
    half = spark.createDataFrame([("s", 45, None)], "site_id string, tilt int, azimuth int")
    r = selection.reference_orientation(annual, half).collect()[0]
    assert (r.tilt, r.azimuth, r.source) == (60, 0, "optimum")
    given = spark.createDataFrame([("s", 30, 0)], "site_id string, tilt int, azimuth int")
    r = selection.reference_orientation(annual, given).collect()[0]
    assert (r.tilt, r.azimuth, r.source) == (30, 0, "override")


def test_doubling_capacity_doubles_plant_mean_and_spread(spark):
    profile = spark.createDataFrame(
        [("s", 1, 30, 0, h, 100.0 + h, 10.0 + h, 0.0, 0.0) for h in range(24)], PROFILE
    )
    one = spark.createDataFrame([(1, 9, "s", "a", 4, 0.5, 30.0, 0.0)], STRINGS)
    two = spark.createDataFrame([(1, 9, "s", "a", 8, 0.5, 30.0, 0.0)], STRINGS)
    a = {r.hour: r for r in plant.plant_diurnal(plant.prepare_strings(one), profile).collect()}
    b = {r.hour: r for r in plant.plant_diurnal(plant.prepare_strings(two), profile).collect()}
    assert all(b[h].P_mean == pytest.approx(2 * a[h].P_mean) and b[h].P_std == pytest.approx(2 * a[h].P_std) for h in range(24))


def test_adding_a_site_leaves_other_sites_unchanged(spark, data_dir):
    from solargrid.plans.analysis import HourlyAnalysis
    from solargrid.sources.hourly import conform_hourly
    from solargrid.sources.tables import read_table

    raw = read_table(spark, f"{data_dir}/sf0.001", "pv_hourly")
    sites = [r.site_id for r in raw.select("site_id").distinct().collect()]
    kept = raw.where(F.col("site_id") != sites[0])

    def best(df):
        rows = HourlyAnalysis(conform_hourly(df, ["P"])).best_orientation.collect()
        return {r.site_id: (r.dataset_id, r.tilt, r.azimuth, round(r.E_y_mean, 9)) for r in rows}

    with_all, without = best(raw), best(kept)
    assert all(with_all[s] == without[s] for s in without)
