"""Choosing datasets, runs and orientations per site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solargrid.functions.numeric import not_nan, ratio
from solargrid.functions.ranking import pick_one


def most_complete_dataset(rows_per_dataset: DataFrame) -> DataFrame:
    """Per site, the dataset with the most facts; a tie goes to the smaller id.

    ``rows_per_dataset`` has site_id, dataset_id, n_rows.
    """
    return pick_one(
        rows_per_dataset,
        ["site_id"],
        [-F.col("n_rows"), F.col("dataset_id")],
        ["dataset_id", "n_rows"],
    )


def _dataset_rows(annual: DataFrame) -> Column:
    """Facts of a dataset when ``annual`` carries ``n_facts``, else 0.

    Without ``n_facts`` the table must already hold one dataset per site.
    """
    return F.sum("n_facts") if "n_facts" in annual.columns else F.lit(0).cast("bigint")


def _in_most_complete(per_dataset: DataFrame, columns: list[str]) -> DataFrame:
    """Per site, the ``columns`` of its dataset with the most facts (``n_rows``)."""
    return pick_one(per_dataset, ["site_id"], [-F.col("n_rows"), F.col("dataset_id")], ["dataset_id", *columns])


def in_datasets(stats: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows of ``stats`` that belong to one of ``datasets`` (a semi join)."""
    return stats.join(datasets.select("site_id", "dataset_id"), ["site_id", "dataset_id"], "left_semi")


def best_orientation(annual: DataFrame) -> DataFrame:
    """Per site, the row with the largest E_y_mean in its most complete dataset.

    ``annual`` either holds one dataset per site or carries ``n_facts`` (see
    ``stats.annual_stats_with_counts``); then one aggregate per dataset
    finds its fact count and best cell, and one per site keeps the dataset
    with the most facts (ties: smaller id). Both reduce by partial
    aggregation, so no join and no second pass over the facts is needed.
    Null and NaN means are skipped (Spark would rank NaN highest). Ties go
    to the lowest tilt, then the lowest azimuth, so -180 beats 180.
    """
    mean = F.col("E_y_mean")
    cell = F.struct("tilt", "azimuth", "n_years", "E_y_mean", "E_y_std")
    per_dataset = annual.groupBy("site_id", "dataset_id").agg(
        _dataset_rows(annual).alias("n_rows"),
        F.min_by(cell, F.when(not_nan(mean), F.struct(-mean, F.col("tilt"), F.col("azimuth")))).alias("_best"),
    )
    best = _in_most_complete(per_dataset, ["_best"]).where(F.col("_best").isNotNull())
    return best.select(
        "site_id", "dataset_id", *[F.col(f"_best.{c}").alias(c) for c in ["tilt", "azimuth", "n_years", "E_y_mean", "E_y_std"]]
    )


def reference_orientation(annual: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per site, the user's override when both angles are given, else the best.

    ``annual`` holds the annual statistics of one dataset per site, or of
    all datasets with ``n_facts``; then the dataset with the most facts is
    kept. An override is taken as stored, not snapped. One aggregate per
    dataset finds the best cell (largest non-NaN mean; ties lowest tilt,
    then lowest azimuth) and whether the override cell has annual
    statistics, one per site keeps the dataset. An override without
    statistics fails the job; the check sits in the ``tilt`` expression so
    no projection can prune it away.
    """
    chosen = overrides.where(F.col("tilt").isNotNull() & F.col("azimuth").isNotNull()).select(
        "site_id", F.col("tilt").alias("o_tilt"), F.col("azimuth").alias("o_azimuth")
    )
    rows = annual.join(chosen, "site_id", "left")
    mean = F.col("E_y_mean")
    order = F.when(not_nan(mean), F.struct(-mean, F.col("tilt"), F.col("azimuth")))
    has_stats = F.col("n_years") > 0
    at_override = (F.col("tilt") == F.col("o_tilt")) & (F.col("azimuth") == F.col("o_azimuth")) & has_stats
    per_dataset = rows.groupBy("site_id", "dataset_id").agg(
        _dataset_rows(annual).alias("n_rows"),
        F.min_by(F.struct("tilt", "azimuth"), order).alias("_best"),
        F.max(F.coalesce(at_override, F.lit(False))).alias("_has_cell"),
        F.max(has_stats).alias("_has_stats"),
        F.max("o_tilt").alias("o_tilt"),
        F.max("o_azimuth").alias("o_azimuth"),
    )
    columns = ["_best", "_has_cell", "_has_stats", "o_tilt", "o_azimuth"]
    per_site = _in_most_complete(per_dataset, columns).where(F.col("_has_stats"))
    has_override = F.col("o_tilt").isNotNull()
    missing = has_override & ~F.col("_has_cell")
    message = F.concat(
        F.lit("override orientation has no annual statistics: site "),
        F.col("site_id"),
        F.lit(" tilt "),
        F.col("o_tilt").cast("string"),
        F.lit(" azimuth "),
        F.col("o_azimuth").cast("string"),
    )
    tilt = (
        F.when(missing, F.raise_error(message).cast("int"))
        .when(has_override, F.col("o_tilt"))
        .otherwise(F.col("_best.tilt"))
    )
    return per_site.select(
        "site_id",
        "dataset_id",
        tilt.alias("tilt"),
        F.when(has_override, F.col("o_azimuth")).otherwise(F.col("_best.azimuth")).alias("azimuth"),
        F.when(has_override, F.lit("override")).otherwise(F.lit("optimum")).alias("source"),
    )


def best_worst_ratio(annual: DataFrame) -> DataFrame:
    """Per site: largest and smallest mean annual energy and their ratio.

    ``annual`` holds one dataset per site, or all datasets with ``n_facts``;
    then the dataset with the most facts is kept.
    """
    v = F.col("E_y_mean")
    per_dataset = annual.groupBy("site_id", "dataset_id").agg(
        _dataset_rows(annual).alias("n_rows"),
        F.max(v).alias("best_E_y_mean"),
        F.min(v).alias("worst_E_y_mean"),
        F.count(v).alias("n_orientations"),
    )
    chosen = _in_most_complete(per_dataset, ["best_E_y_mean", "worst_E_y_mean", "n_orientations"])
    return chosen.where(F.col("n_orientations") > 0).withColumn(
        "ratio", ratio(F.col("best_E_y_mean"), F.col("worst_E_y_mean"))
    )


def yield_runs(payloads: DataFrame) -> DataFrame:
    """One row per yield run (run_id with its site and year), any status.

    ``run_ts`` is the run's earliest request time; ``n_payloads`` its rows.
    """
    return payloads.groupBy("run_id", "site_id", "year").agg(
        F.min("requested_at").alias("run_ts"), F.count(F.lit(1)).alias("n_payloads")
    )


def latest_yield_run(runs: DataFrame) -> DataFrame:
    """Per site, the run with the highest year, then latest run_ts, then id.

    The data year outranks the fetch time.
    """
    return pick_one(
        runs,
        ["site_id"],
        [F.col("year"), F.col("run_ts"), F.col("run_id")],
        ["run_id", "year", "run_ts"],
        largest=True,
    )
