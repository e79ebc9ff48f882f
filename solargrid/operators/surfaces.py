"""Yield surfaces: one measure over the tilt x azimuth grid of a site.

Surfaces are kept long, (site_id, metric, tilt, azimuth, value), and are
pivoted into matrices only for export. Two tie orders exist: surface optima
take the first cell of a tilt-descending matrix (highest tilt, then lowest
azimuth), while the best orientation of the statistics takes the lowest tilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solargrid.functions.calendar import month_metric
from solargrid.functions.grid import AZIMUTH_AXIS, Axis
from solargrid.functions.numeric import not_nan, ratio, sigfig_label
from solargrid.functions.ranking import pick_one

SURFACE_KEY = ["site_id", "metric"]
MONTHS = range(1, 13)


def yield_surfaces(summary: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Annual and monthly surfaces of each site's newest run, stacked by metric.

    Each summary row gives 13 rows: 'E_y' and 'E_m01' .. 'E_m12'.
    """
    rows = summary.join(latest_runs.select("site_id", "run_id"), ["site_id", "run_id"], "left_semi")
    stacked = F.array(
        F.struct(F.lit("E_y").alias("metric"), F.col("E_y").alias("value")),
        *[
            F.struct(F.lit(f"E_m{m:02d}").alias("metric"), F.try_element_at(F.col("E_m"), F.lit(m)).alias("value"))
            for m in MONTHS
        ],
    )
    return rows.select("site_id", "tilt", "azimuth", F.inline(stacked)).select(
        "site_id", "metric", "tilt", "azimuth", "value"
    )


def statistics_surfaces(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Across-year mean and std surfaces of the annual and monthly energy.

    Metrics 'E_y_mean', 'E_y_std' and 'E_mMM_mean', 'E_mMM_std' (26 in all;
    absent months give no rows).
    """
    a = annual.select(
        "site_id",
        "tilt",
        "azimuth",
        F.inline(
            F.array(
                F.struct(F.lit("E_y_mean").alias("metric"), F.col("E_y_mean").alias("value")),
                F.struct(F.lit("E_y_std").alias("metric"), F.col("E_y_std").alias("value")),
            )
        ),
    )
    m = monthly.select(
        "site_id",
        "tilt",
        "azimuth",
        F.inline(
            F.array(
                F.struct(month_metric("E_m", F.col("month"), "_mean").alias("metric"), F.col("E_m_mean").alias("value")),
                F.struct(month_metric("E_m", F.col("month"), "_std").alias("metric"), F.col("E_m_std").alias("value")),
            )
        ),
    )
    return a.unionByName(m).select("site_id", "metric", "tilt", "azimuth", "value")


def surface_range(surfaces: DataFrame) -> DataFrame:
    """Per surface: cells with a value, and the min and max of those values."""
    v = F.col("value")
    valid = F.when(not_nan(v), v)
    return surfaces.groupBy(*SURFACE_KEY).agg(
        F.count(valid).alias("n_cells"), F.min(valid).alias("min_value"), F.max(valid).alias("max_value")
    )


def _matrix_order() -> list[Column]:
    return [-F.col("value"), -F.col("tilt"), F.col("azimuth")]


def surface_optimum(surfaces: DataFrame) -> DataFrame:
    """The best cell of each surface; ties highest tilt, then lowest azimuth."""
    return pick_one(
        surfaces.where(not_nan(F.col("value"))), SURFACE_KEY, _matrix_order(), ["tilt", "azimuth", "value"]
    )


def annotate_surface(surfaces: DataFrame, digits: int = 3) -> DataFrame:
    """Every cell with its surface's range, an optimum flag and a label.

    One window per surface (a surface has at most one row per grid cell)
    yields min, max and the smallest ordering struct, so the optimum flag
    needs no second pass.
    """
    v = F.col("value")
    valid = F.when(not_nan(v), v)
    w = Window.partitionBy(*SURFACE_KEY)
    rank_key = F.when(not_nan(v), F.struct(*_matrix_order()))
    return (
        surfaces.withColumns(
            {
                "min_value": F.min(valid).over(w),
                "max_value": F.max(valid).over(w),
                "_best": F.min(rank_key).over(w),
            }
        )
        .withColumn("is_optimum", F.coalesce(rank_key == F.col("_best"), F.lit(False)))
        .select(
            "site_id", "metric", "tilt", "azimuth", "value", "min_value", "max_value", "is_optimum",
            sigfig_label(v, digits).alias("label"),
        )
    )


def _flag_optimum(cells: DataFrame, value: str, flag: str) -> DataFrame:
    """Marks the cell with the largest valid ``value`` per site."""
    v = F.col(value)
    w = Window.partitionBy("site_id")
    rank_key = F.when(not_nan(v), F.struct(-v, -F.col("tilt"), F.col("azimuth")))
    return cells.withColumn("_best", F.min(rank_key).over(w)).withColumn(
        flag, F.coalesce(rank_key == F.col("_best"), F.lit(False))
    ).drop("_best")


def season_comparison(surfaces: DataFrame, a: int = 1, b: int = 6) -> DataFrame:
    """Two months' surfaces side by side per cell, each with its own optimum.

    Only sites with both surfaces take part; cells of either month appear.
    """
    is_a, is_b = (F.col("metric") == F.lit(f"E_m{m:02d}") for m in (a, b))
    cells = surfaces.where(is_a | is_b).groupBy("site_id", "tilt", "azimuth").agg(
        F.max(F.when(is_a, F.col("value"))).alias("value_a"), F.max(F.when(is_b, F.col("value"))).alias("value_b"),
        F.bool_or(is_a).alias("_in_a"), F.bool_or(is_b).alias("_in_b"),
    )
    site = Window.partitionBy("site_id")
    has_both = F.bool_or("_in_a").over(site) & F.bool_or("_in_b").over(site)
    cells = cells.withColumn("_both", has_both).where("_both")
    flagged = _flag_optimum(_flag_optimum(cells, "value_a", "is_optimum_a"), "value_b", "is_optimum_b")
    return flagged.select("site_id", "tilt", "azimuth", "value_a", "value_b", "is_optimum_a", "is_optimum_b")


def season_ratio(surfaces: DataFrame, a: int = 1, b: int = 6) -> DataFrame:
    """Cell-wise value_a / value_b and the cell where it is largest.

    The ratio is null for a zero denominator or an absent value.
    """
    cells = season_comparison(surfaces, a, b).select("site_id", "tilt", "azimuth", "value_a", "value_b")
    with_ratio = cells.withColumn("ratio", ratio(F.col("value_a"), F.col("value_b")))
    return _flag_optimum(with_ratio, "ratio", "is_optimum").select(
        "site_id", "tilt", "azimuth", "value_a", "value_b", "ratio", "is_optimum"
    )


def near_optimum_cells(surfaces: DataFrame, limit_pct: float = 5.0, metric: str = "E_y") -> DataFrame:
    """Cells whose value is within ``limit_pct`` percent of the site's best."""
    rows = surfaces.where((F.col("metric") == F.lit(metric)) & not_nan(F.col("value")))
    best = rows.groupBy("site_id").agg(F.max("value").alias("_best")).where(F.col("_best") > 0)
    joined = rows.join(best, "site_id", "inner")
    threshold = F.col("_best") * F.lit(1.0 - limit_pct / 100.0)
    return joined.where(F.col("value") >= threshold).select(
        "site_id",
        "tilt",
        "azimuth",
        "value",
        ((F.col("_best") - F.col("value")) / F.col("_best") * F.lit(100.0)).alias("loss_pct"),
    )


def azimuth_column(azimuth: int) -> str:
    """Matrix column name of an azimuth: a_m180 .. a_0 .. a_p180."""
    if azimuth < 0:
        return f"a_m{-azimuth}"
    if azimuth > 0:
        return f"a_p{azimuth}"
    return "a_0"


def pivot_surface(surfaces: DataFrame, azimuth_axis: Axis = AZIMUTH_AXIS, name=azimuth_column) -> DataFrame:
    """One row per (site, metric, tilt), one column per grid azimuth.

    Absent cells are null. Two rows for one cell, or a cell whose azimuth has no column, fail the job: the check is
    folded into each column's aggregate, so it costs no extra pass. The
    azimuth list is given, so no job is spent discovering pivot values.
    """
    az = F.col("azimuth")
    off_grid = F.max(F.when(~az.isin([*azimuth_axis.values()]) | az.isNull(), F.concat(F.lit("azimuth off the grid: "), F.coalesce(az.cast("string"), F.lit("null")))))
    columns = []
    for a in azimuth_axis.values():
        here = az == F.lit(a)
        duplicate = F.count(F.when(here, F.lit(1))) > 1
        message = F.concat(
            F.lit("duplicate surface cell: site "), F.first("site_id"), F.lit(" metric "), F.first("metric"),
            F.lit(f" azimuth {a} tilt "), F.first("tilt").cast("string"),
        )
        value = F.first(F.when(here, F.col("value")), ignorenulls=True)
        checked = F.when(duplicate, F.raise_error(message).cast("double")).when(off_grid.isNotNull(), F.raise_error(off_grid).cast("double"))
        columns.append(checked.otherwise(value).alias(name(a)))
    return surfaces.groupBy("site_id", "metric", "tilt").agg(*columns)


def seasonal_balance(surfaces: DataFrame, winter: tuple[int, ...] = (12, 1, 2), summer: tuple[int, ...] = (6, 7, 8)) -> DataFrame:
    """Per cell, winter energy over summer energy of the monthly surfaces."""
    names = {f"E_m{m:02d}": "winter" for m in winter} | {f"E_m{m:02d}": "summer" for m in summer}
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    season = mapping[F.col("metric")]
    rows = surfaces.where(F.col("metric").isin(list(names))).withColumn("season", season)
    per_cell = rows.groupBy("site_id", "tilt", "azimuth").agg(
        F.sum(F.when(F.col("season") == "winter", F.col("value"))).alias("winter_kwh"),
        F.sum(F.when(F.col("season") == "summer", F.col("value"))).alias("summer_kwh"),
        F.count(F.when(F.col("season") == "winter", F.col("value"))).alias("_nw"),
        F.count(F.when(F.col("season") == "summer", F.col("value"))).alias("_ns"),
    )
    complete = (F.col("_nw") == len(winter)) & (F.col("_ns") == len(summer))
    return per_cell.select(
        "site_id",
        "tilt",
        "azimuth",
        F.when(complete, F.col("winter_kwh")).alias("winter_kwh"),
        F.when(complete, F.col("summer_kwh")).alias("summer_kwh"),
        F.when(complete, ratio(F.col("winter_kwh"), F.col("summer_kwh"))).alias("balance"),
    )


def balance_spread(balance: DataFrame) -> DataFrame:
    """Per site, the spread of the seasonal balance across orientations."""
    v = F.col("balance")
    valid = F.when(not_nan(v) & (v > 0), v)
    best = F.max_by(F.struct("tilt", "azimuth"), F.struct(valid, -F.col("tilt"), -F.col("azimuth")))
    worst = F.min_by(F.struct("tilt", "azimuth"), F.struct(valid, F.col("tilt"), F.col("azimuth")))
    agg = balance.where(valid.isNotNull()).groupBy("site_id").agg(
        F.count(valid).alias("n_orientations"),
        F.max(valid).alias("max_balance"),
        F.min(valid).alias("min_balance"),
        best.alias("_hi"),
        worst.alias("_lo"),
    )
    return agg.select(
        "site_id",
        "n_orientations",
        "min_balance",
        F.col("_lo.tilt").alias("min_tilt"),
        F.col("_lo.azimuth").alias("min_azimuth"),
        "max_balance",
        F.col("_hi.tilt").alias("max_tilt"),
        F.col("_hi.azimuth").alias("max_azimuth"),
        ratio(F.col("max_balance"), F.col("min_balance")).alias("spread"),
    )
