"""Expected output of plants made of several module strings.

A string is a group of modules sharing one orientation. Its angles are
snapped to the grid, its capacity is module_count x module_kwp, and its
statistics are those of its grid cell scaled by capacity. Strings of one
plant share the weather, so their spreads add linearly (not root-sum-square).
A plant whose strings are not all matched, or not all of known capacity, gets
null totals, while every other plant still gets its answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solargrid.functions.calendar import DAYS_PER_YEAR, month_of_day
from solargrid.functions.grid import AZIMUTH_AXIS, TILT_AXIS, Axis, snap
from solargrid.functions.numeric import lower_band, not_nan, ratio, upper_band
from solargrid.functions.ranking import pick_one
from solargrid.operators.surfaces import surface_optimum

CELL_KEY = ["site_id", "tilt_grid", "azimuth_grid"]


def snap_to_grid(strings: DataFrame, tilt_axis: Axis = TILT_AXIS, azimuth_axis: Axis = AZIMUTH_AXIS) -> DataFrame:
    """Each distinct string row with its angles moved to the nearest cell."""
    return strings.distinct().select(
        "string_id",
        "plant_id",
        "tilt",
        "azimuth",
        snap(F.col("tilt"), tilt_axis).alias("tilt_grid"),
        snap(F.col("azimuth"), azimuth_axis).alias("azimuth_grid"),
    )


def prepare_strings(
    strings: DataFrame, tilt_axis: Axis = TILT_AXIS, azimuth_axis: Axis = AZIMUTH_AXIS, keep_angles: bool = False
) -> DataFrame:
    """Strings ready for scaling: capacity, grid cell and a moved flag.

    Exact repeated rows count once. kwp = round(module_count x module_kwp, 4)
    (null when module_kwp is null). was_snapped is true when either grid value
    differs from the stored angle and null when an angle is null. With
    ``keep_angles`` the stored ``tilt`` and ``azimuth`` are kept as well.
    """
    tilt_grid = snap(F.col("tilt"), tilt_axis)
    azimuth_grid = snap(F.col("azimuth"), azimuth_axis)
    moved = (tilt_grid.cast("double") != F.col("tilt")) | (azimuth_grid.cast("double") != F.col("azimuth"))
    return strings.distinct().select(
        "string_id",
        "plant_id",
        "site_id",
        "string_name",
        "module_count",
        "module_kwp",
        F.round(F.col("module_count") * F.col("module_kwp"), 4).alias("kwp"),
        tilt_grid.alias("tilt_grid"),
        azimuth_grid.alias("azimuth_grid"),
        F.when(F.col("tilt").isNull() | F.col("azimuth").isNull(), F.lit(None).cast("boolean"))
        .otherwise(moved)
        .alias("was_snapped"),
        *([F.col("tilt"), F.col("azimuth")] if keep_angles else []),
    )


def snap_to_loaded_angles(strings: DataFrame, annual: DataFrame) -> DataFrame:
    """Each distinct string row with the nearest angles that its site's data has.

    ``annual`` holds the annual statistics of one dataset per site. Its
    distinct tilts and azimuths are the site's axes, at any spacing. Each angle
    moves on its own, by plain distance; a tie goes to the smaller value.
    ``has_data`` tells whether the two meet in a loaded orientation. Angles
    that are null or NaN, and sites without data, give null.
    """
    axes = annual.groupBy(F.col("site_id").alias("_site")).agg(F.collect_set("tilt").alias("_tilts"), F.collect_set("azimuth").alias("_azimuths"))

    def nearest(axis: str, angle: str) -> Column:
        distances = F.transform(axis, lambda v: F.struct(F.abs(v - F.col(angle)).alias("apart"), v.alias("v")))
        return F.when(not_nan(F.col(angle)), F.array_min(distances)["v"])

    moved = strings.distinct().join(axes, F.col("site_id") == F.col("_site"), "left").select(
        "string_id", "plant_id", "site_id", "tilt", "azimuth",
        nearest("_tilts", "tilt").alias("tilt_near"), nearest("_azimuths", "azimuth").alias("azimuth_near"),
    )
    loaded = annual.select("site_id", F.col("tilt").alias("tilt_near"), F.col("azimuth").alias("azimuth_near"), F.lit(True).alias("_loaded"))
    return moved.join(loaded, ["site_id", "tilt_near", "azimuth_near"], "left").select(
        *moved.columns, F.col("_loaded").isNotNull().alias("has_data")
    )


def roof_orientation_loss(prepared: DataFrame, surfaces: DataFrame, limit_pct: float = 5.0) -> DataFrame:
    """What each string's orientation costs against the best one at its site, by yearly yield.

    ``surfaces`` are yield surfaces, of which ``E_y`` counts. Every row of ``prepared`` appears. Its yield is null
    without a value at its cell, the loss also where the best yield is not positive. ``is_tolerable`` marks losses
    of at most ``limit_pct`` percent.
    """
    yearly = surfaces.where((F.col("metric") == "E_y") & not_nan(F.col("value")))
    best = surface_optimum(yearly).select(
        "site_id", F.col("tilt").alias("best_tilt"), F.col("azimuth").alias("best_azimuth"), F.col("value").alias("best_E_y")
    )
    cells = yearly.select(
        "site_id", F.col("tilt").alias("tilt_grid"), F.col("azimuth").alias("azimuth_grid"), F.col("value").alias("E_y")
    )
    e, top = F.col("E_y"), F.col("best_E_y")
    known = e.isNotNull() & (top > 0)
    return prepared.join(cells, ["site_id", "tilt_grid", "azimuth_grid"], "left").join(best, "site_id", "left").select(
        "string_id", "plant_id", "site_id", "kwp", "tilt_grid", "azimuth_grid", "E_y", "best_tilt", "best_azimuth", "best_E_y",
        F.when(known, ratio(top - e, top) * 100.0).alias("loss_pct"),
        F.when(known, e >= top * F.lit(1.0 - limit_pct / 100.0)).alias("is_tolerable"),
    )


def plant_capacity(prepared: DataFrame) -> DataFrame:
    """Installed kWp per plant: the sum of rounded string capacities.

    Null when any string's kwp is null. All strings count, however many.
    """
    kwp = F.col("kwp")
    return prepared.groupBy("plant_id").agg(
        F.first("site_id").alias("site_id"),
        F.count_distinct("string_id").alias("n_strings"),
        F.when(F.count(kwp) == F.count(F.lit(1)), F.sum(kwp)).alias("kwp_total"),
    )


def plant_strings_count(prepared: DataFrame) -> DataFrame:
    """Number of distinct strings per plant, and whether each string's capacity is known."""
    return prepared.groupBy("plant_id").agg(
        F.count_distinct("string_id").alias("n_strings"), (F.count("kwp") == F.count("*")).alias("_known")
    )


def _cell_stats(stats: DataFrame, period: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return stats.select(
        "site_id",
        F.col("tilt").alias("tilt_grid"),
        F.col("azimuth").alias("azimuth_grid"),
        *period,
        *measures,
    )


def scale_strings(prepared: DataFrame, stats: DataFrame, period: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Each string's statistics of its cell times its kWp, per period row.

    Strings without a match give no rows.
    """
    scaled = prepared.join(_cell_stats(stats, period, measures), CELL_KEY, "inner")
    return scaled.select(
        "string_id", "plant_id", *period, "kwp", *[(F.col(m) * F.col("kwp")).alias(m) for m in measures]
    )


def _plant_periods(prepared: DataFrame, period_values: Column, period: Sequence[str]) -> DataFrame:
    """Every plant with every period of the output grain (generated, no join)."""
    counts = plant_strings_count(prepared)
    exploded = counts.select("plant_id", "n_strings", "_known", F.inline(period_values))
    return exploded.select("plant_id", *period, "n_strings", "_known")


def plant_totals(
    prepared: DataFrame,
    stats: DataFrame,
    period: Sequence[str],
    measures: Sequence[str],
    period_values: Column | None,
) -> DataFrame:
    """Sum of measure x kWp per plant and period with n_strings and n_matched.

    Totals are null when fewer strings matched than the plant has, or when
    any string's capacity is unknown. When
    ``period_values`` (an array of structs over ``period``) is given, every
    plant gets a row for every period, matched or not.
    """
    strings = prepared.where(F.col("tilt_grid").isNotNull() & F.col("azimuth_grid").isNotNull()).select(
        "plant_id", "string_id", "kwp", *CELL_KEY
    )
    joined = strings.join(_cell_stats(stats, period, measures), CELL_KEY, "inner")
    matched = joined.groupBy("plant_id", *period).agg(
        F.count_distinct("string_id").alias("n_matched"),
        *[F.sum(F.col(m) * F.col("kwp")).alias(m) for m in measures],
    )
    if period_values is None:
        base = plant_strings_count(prepared)
        out = base.join(matched, "plant_id", "left")
    else:
        base = _plant_periods(prepared, period_values, period)
        out = base.join(matched, ["plant_id", *period], "left")
    n_matched = F.coalesce(F.col("n_matched"), F.lit(0).cast("bigint"))
    complete = (n_matched >= F.col("n_strings")) & F.col("_known")
    return out.select(
        "plant_id",
        *period,
        "n_strings",
        n_matched.alias("n_matched"),
        *[F.when(complete, F.col(m)).alias(m) for m in measures],
    )


def _hours() -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.struct(h.alias("hour")))


def _months_hours() -> Column:
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(12)),
            lambda m: F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.struct(m.alias("month"), h.alias("hour"))),
        )
    )


def _months() -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.struct(m.alias("month")))


def _days() -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(DAYS_PER_YEAR)), lambda d: F.struct(d.alias("day_of_year")))


def _banded(df: DataFrame, mean: str, std: str, clip: bool) -> DataFrame:
    m, s = F.col(mean), F.col(std)
    return df.withColumns({"lower": lower_band(m, s, clip), "upper": upper_band(m, s)})


def plant_diurnal(prepared: DataFrame, profile: DataFrame) -> DataFrame:
    """Plant power per hour of day (W), spreads added linearly."""
    totals = plant_totals(prepared, profile, ["hour"], ["P_mean", "P_std"], _hours())
    return _banded(totals, "P_mean", "P_std", clip=True)


def plant_diurnal_by_month(prepared: DataFrame, profile_by_month: DataFrame) -> DataFrame:
    """Plant power per month and hour of day (288 rows per plant)."""
    totals = plant_totals(prepared, profile_by_month, ["month", "hour"], ["P_mean", "P_std"], _months_hours())
    return _banded(totals, "P_mean", "P_std", clip=True)


def plant_daily(prepared: DataFrame, daily: DataFrame) -> DataFrame:
    """Plant energy (kWh) for each day of a 365-day year."""
    totals = plant_totals(prepared, daily, ["day_of_year"], ["E_d_mean", "E_d_std"], _days())
    banded = _banded(totals, "E_d_mean", "E_d_std", clip=True)
    return banded.select(
        "plant_id",
        "day_of_year",
        month_of_day(F.col("day_of_year")).alias("month"),
        "n_strings",
        "n_matched",
        "E_d_mean",
        "E_d_std",
        "lower",
        "upper",
    )


def plant_monthly(prepared: DataFrame, monthly: DataFrame) -> DataFrame:
    """Plant energy (kWh) per calendar month with unclipped error bars."""
    totals = plant_totals(prepared, monthly, ["month"], ["E_m_mean", "E_m_std"], _months())
    return _banded(totals, "E_m_mean", "E_m_std", clip=False)


def plant_breakdown_monthly(scaled_monthly: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Per-string monthly rows and plant totals (string_id null) in one table."""
    strings = scaled_monthly.select(
        "plant_id", "string_id", "month", F.lit(False).alias("is_total"), "E_m_mean", "E_m_std"
    )
    totals = monthly_totals.select(
        "plant_id",
        F.lit(None).cast("bigint").alias("string_id"),
        "month",
        F.lit(True).alias("is_total"),
        "E_m_mean",
        "E_m_std",
    )
    return strings.unionByName(totals)


def plant_peak_power(by_month: DataFrame) -> DataFrame:
    """Per plant, the largest P_mean + P_std over its month x hour rows.

    Null rows are skipped; ties go to the earliest month, then hour.
    """
    peak = F.col("P_mean") + F.col("P_std")
    candidates = by_month.select("plant_id", "month", "hour", peak.alias("peak_W"))
    best = pick_one(
        candidates.where(F.col("peak_W").isNotNull()),
        ["plant_id"],
        [-F.col("peak_W"), F.col("month"), F.col("hour")],
        ["peak_W", "month", "hour"],
    )
    plants = by_month.select("plant_id").distinct()
    return plants.join(best, "plant_id", "left").select("plant_id", "peak_W", "month", "hour")


def plant_annual_yield(prepared: DataFrame, annual: DataFrame) -> DataFrame:
    """Per plant: expected annual energy and spread, capacity, specific yield."""
    totals = plant_totals(prepared, annual, [], ["E_y_mean", "E_y_std"], None)
    capacity = plant_capacity(prepared).select("plant_id", "kwp_total")
    out = totals.join(capacity, "plant_id", "inner")
    specific = F.when(F.col("kwp_total") != 0, ratio(F.col("E_y_mean"), F.col("kwp_total")))
    return out.select(
        "plant_id", "n_strings", "n_matched", "E_y_mean", "E_y_std", "kwp_total", specific.alias("specific_yield")
    )


def plant_report(prepared: DataFrame, annual: DataFrame) -> DataFrame:
    """Per plant: site, capacity, strings, snapped strings and unmatched strings.

    A string is unmatched when its grid cell has no annual statistics row.
    """
    cells = annual.select(
        "site_id", F.col("tilt").alias("tilt_grid"), F.col("azimuth").alias("azimuth_grid"), F.lit(True).alias("_m")
    )
    flagged = prepared.join(cells, CELL_KEY, "left")
    per_plant = flagged.groupBy("plant_id").agg(
        F.first("site_id").alias("site_id"),
        F.count_distinct("string_id").alias("n_strings"),
        F.count_distinct(F.when(F.col("was_snapped"), F.col("string_id"))).alias("n_snapped"),
        F.count_distinct(F.when(F.col("_m").isNull(), F.col("string_id"))).alias("n_unmatched"),
    )
    capacity = plant_capacity(prepared).select("plant_id", "kwp_total")
    return per_plant.join(capacity, "plant_id").select(
        "plant_id", "site_id", "kwp_total", "n_strings", "n_snapped", "n_unmatched"
    )
