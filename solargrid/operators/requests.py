"""Download requests, resumption and load validation.

A request is one orientation of the grid for one site, dataset or yield run.
Requests are generated on the executors by exploding the grid axes onto each
row, so their number grows only with the rows that carry them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.calendar import hours_in_year
from solargrid.functions.grid import AZIMUTH_AXIS, TILT_AXIS, Axis

SERIES_ID = ["dataset_id", "tilt", "azimuth"]
# The years that the hourly service covers.
FIRST_YEAR = 2005
LAST_YEAR = 2020


def with_grid(df: DataFrame, tilt_axis: Axis = TILT_AXIS, azimuth_axis: Axis = AZIMUTH_AXIS) -> DataFrame:
    """Each row repeated for every grid cell, with int tilt and azimuth."""
    tilts = F.sequence(F.lit(tilt_axis.lo), F.lit(tilt_axis.hi), F.lit(tilt_axis.step))
    azimuths = F.sequence(F.lit(azimuth_axis.lo), F.lit(azimuth_axis.hi), F.lit(azimuth_axis.step))
    exploded = df.withColumn("tilt", F.explode(tilts)).withColumn("azimuth", F.explode(azimuths))
    return exploded.withColumns({"tilt": F.col("tilt").cast("int"), "azimuth": F.col("azimuth").cast("int")})


def request_manifest(sites: DataFrame, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR) -> DataFrame:
    """One hourly download request per site and grid orientation."""
    return with_grid(sites.select("site_id", "lat", "lon", "peakpower", "loss")).select(
        "site_id",
        "tilt",
        "azimuth",
        "lat",
        "lon",
        "peakpower",
        "loss",
        F.lit(start_year).cast("int").alias("startyear"),
        F.lit(end_year).cast("int").alias("endyear"),
    )


def yield_request_manifest(sites: DataFrame, cached: DataFrame, year: int) -> DataFrame:
    """One request for the yearly yield of ``year`` per site and grid orientation.

    ``cached(site_id, year, tilt, azimuth)`` holds the entries of saved caches,
    in any number; ``is_cached`` marks what a download can leave out.
    """
    saved = cached.where(F.col("year") == year).select("site_id", "tilt", "azimuth").distinct().withColumn("_saved", F.lit(True))
    marked = request_manifest(sites, year, year).join(saved, ["site_id", "tilt", "azimuth"], "left")
    return marked.withColumn("is_cached", F.col("_saved").isNotNull()).drop("_saved")


def plant_fetch_plan(prepared: DataFrame, chosen: DataFrame, annual: DataFrame, datasets: DataFrame, sites: DataFrame) -> DataFrame:
    """The series still to download so that every plant's output can be calculated.

    One row per grid cell that strings of ``prepared`` need and for which ``annual``, the annual statistics of the
    ``chosen`` dataset of each site, has no row. The request continues that dataset with its years and system
    settings. A site without facts starts anew, with its own settings and the default years. Strings without both
    angles need no cell.
    """
    cell = ["site_id", "tilt_grid", "azimuth_grid"]
    needed = prepared.dropna(subset=cell).groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n_strings"), F.count_distinct("plant_id").alias("n_plants")
    )
    loaded = annual.select("site_id", F.col("tilt").alias("tilt_grid"), F.col("azimuth").alias("azimuth_grid"))
    settings = datasets.select("dataset_id", "start_year", "end_year", F.col("peakpower").alias("_kwp"), F.col("loss").alias("_loss"))
    rows = (
        needed.join(loaded, cell, "left_anti")
        .join(chosen.select("site_id", "dataset_id"), "site_id", "left")
        .join(settings, "dataset_id", "left")
        .join(sites.select("site_id", "lat", "lon", "peakpower", "loss"), "site_id", "left")
    )
    is_new = F.col("dataset_id").isNull()
    either = lambda new, continued: F.when(is_new, new).otherwise(F.col(continued))
    return rows.select(
        *cell, "n_strings", "n_plants", "dataset_id",
        either(F.lit(FIRST_YEAR), "start_year").cast("int").alias("start_year"),
        either(F.lit(LAST_YEAR), "end_year").cast("int").alias("end_year"),
        "lat", "lon",
        either(F.col("peakpower"), "_kwp").alias("peakpower"), either(F.col("loss"), "_loss").alias("loss"),
    )


def dataset_requests(datasets: DataFrame) -> DataFrame:
    """Each dataset with each grid orientation."""
    return with_grid(datasets.select("site_id", "dataset_id", "start_year", "end_year"))


def latest_fetch_log(log: DataFrame) -> DataFrame:
    """One row per logged series with its latest load time.

    Appending rows already present changes nothing, so a log kept this way is
    an idempotent upsert over an append-only history.
    """
    return log.groupBy("site_id", "dataset_id", "tilt", "azimuth").agg(F.max("fetched_at").alias("fetched_at"))


def _logged(log: DataFrame) -> DataFrame:
    return log.groupBy(*SERIES_ID).agg(F.max("fetched_at").alias("fetched_at"))


def pending_requests(datasets: DataFrame, log: DataFrame) -> DataFrame:
    """Requests of each dataset with no fetch-log row yet (an anti join)."""
    return dataset_requests(datasets).join(_logged(log), SERIES_ID, "left_anti").select(
        "site_id", "dataset_id", "tilt", "azimuth", "start_year", "end_year"
    )


def loaded_requests(datasets: DataFrame, log: DataFrame) -> DataFrame:
    """Requests a resumed run skips, with the latest log time.

    Log rows of unknown datasets or off-grid angles match no request.
    """
    return dataset_requests(datasets).join(_logged(log), SERIES_ID, "inner").select(
        "site_id", "dataset_id", "tilt", "azimuth", "fetched_at"
    )


def ingest_summary(datasets: DataFrame, log: DataFrame, facts_series: DataFrame) -> DataFrame:
    """Per dataset: requests, logged, loaded but not logged, and missing.

    ``facts_series`` holds the distinct (dataset_id, tilt, azimuth) having at
    least one valid-stamp hourly row.
    """
    logged = log.select(*SERIES_ID).distinct().withColumn("_logged", F.lit(True))
    loaded = facts_series.select(*SERIES_ID).distinct().withColumn("_loaded", F.lit(True))
    marked = dataset_requests(datasets).join(logged, SERIES_ID, "left").join(loaded, SERIES_ID, "left")
    is_logged = F.col("_logged").isNotNull()
    is_loaded = F.col("_loaded").isNotNull()
    return marked.groupBy("site_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(is_logged).alias("n_logged"),
        F.count_if(~is_logged & is_loaded).alias("n_loaded_unlogged"),
        F.count_if(~is_logged & ~is_loaded).alias("n_missing"),
    )


def series_completeness(facts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Hours present against hours expected per series and dataset year.

    Years of the dataset without facts give n_hours 0; facts outside the
    dataset's years are ignored.
    """
    per_year = (
        facts.withColumn("year", F.year("time").cast("int"))
        .groupBy("dataset_id", "tilt", "azimuth", "year")
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.count_if(F.col("P").isNull()).alias("n_null_p"),
        )
    )
    series = facts.select("site_id", "dataset_id", "tilt", "azimuth").distinct()
    years = datasets.select(
        "dataset_id", F.explode(F.sequence(F.col("start_year"), F.col("end_year"))).alias("year")
    )
    expected = series.join(years, "dataset_id", "inner")
    joined = expected.join(per_year, ["dataset_id", "tilt", "azimuth", "year"], "left")
    n_hours = F.coalesce(F.col("n_hours"), F.lit(0).cast("bigint"))
    exp = hours_in_year(F.col("year"))
    return joined.select(
        "site_id",
        "dataset_id",
        "tilt",
        "azimuth",
        "year",
        n_hours.alias("n_hours"),
        exp.alias("expected"),
        F.coalesce(F.col("n_null_p"), F.lit(0).cast("bigint")).alias("n_null_p"),
        (n_hours == exp).alias("complete"),
    )


def run_requests(runs: DataFrame) -> DataFrame:
    """Each yield run with each grid orientation."""
    return with_grid(runs.select("run_id", "site_id", "year", "n_payloads"))


def pending_yield_requests(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Grid orientations of each run without a good answer yet."""
    joined = run_requests(runs).join(
        outcomes.select("run_id", "tilt", "azimuth", "has_good"), ["run_id", "tilt", "azimuth"], "left"
    )
    return joined.where(~F.coalesce(F.col("has_good"), F.lit(False))).select(
        "run_id", "site_id", "year", "tilt", "azimuth", F.col("has_good").isNotNull().alias("attempted")
    )


def yield_ingest_summary(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per run: grid requests answered, failed and never asked.

    ``n_payloads`` counts every payload row of the run, retries and
    off-grid requests included.
    """
    joined = run_requests(runs).join(
        outcomes.select("run_id", "tilt", "azimuth", "has_good"), ["run_id", "tilt", "azimuth"], "left"
    )
    good = F.coalesce(F.col("has_good"), F.lit(False))
    attempted = F.col("has_good").isNotNull()
    return joined.groupBy("run_id", "site_id", "year", "n_payloads").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(good).alias("n_good"),
        F.count_if(attempted & ~good).alias("n_failed"),
        F.count_if(~attempted).alias("n_missing"),
    ).select("run_id", "site_id", "year", "n_requests", "n_good", "n_failed", "n_missing", "n_payloads")
