"""Profiles of a site's reference orientation and labelled comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.joins import bounded_broadcast
from solargrid.functions.numeric import lower_band, upper_band

ORIENTATION_KEY = ["site_id", "dataset_id", "tilt", "azimuth"]


def at_orientations(stats: DataFrame, orientations: DataFrame) -> DataFrame:
    """Statistics rows at the chosen (site, dataset, tilt, azimuth) cells.

    ``orientations`` has one row per site (or per site and label); the join
    is left to the planner, which broadcasts it when its runtime size allows.
    """
    extra = [c for c in orientations.columns if c not in ORIENTATION_KEY]
    return stats.join(orientations.select(*ORIENTATION_KEY, *extra), ORIENTATION_KEY, "inner")


def with_band(df: DataFrame, mean: str, std: str, clip: bool = True) -> DataFrame:
    """Adds ``lower`` (mean - std, clipped at 0 when ``clip``) and ``upper``."""
    m, s = F.col(mean), F.col(std)
    return df.withColumns({"lower": lower_band(m, s, clip), "upper": upper_band(m, s)})


def reference_profile(profile: DataFrame, reference: DataFrame) -> DataFrame:
    """Whole-year hour-of-day profile of each site's reference orientation."""
    rows = at_orientations(profile, reference.select(*ORIENTATION_KEY))
    return with_band(rows, "P_mean", "P_std").select(
        "site_id", "tilt", "azimuth", "hour", "P_mean", "P_std", "lower", "upper"
    )


def reference_profile_by_month(profile_by_month: DataFrame, reference: DataFrame) -> DataFrame:
    """Month x hour profile of each site's reference orientation with min/max."""
    rows = at_orientations(profile_by_month, reference.select(*ORIENTATION_KEY))
    return with_band(rows, "P_mean", "P_std").select(
        "site_id", "tilt", "azimuth", "month", "hour", "P_mean", "P_std", "P_min", "P_max", "lower", "upper"
    )


def labelled_rows(stats: DataFrame, reference: DataFrame, presets: DataFrame) -> DataFrame:
    """Statistics rows of the reference orientation and of every preset.

    The reference rows are labelled 'reference'; preset rows keep their label
    as stored, and a label may name two cells. Presets are matched with an
    equi-join on (tilt, azimuth), so no site x preset product is built. That
    key has at most one value per grid cell, so a shuffle join would leave
    most tasks idle: the preset table is broadcast once its row count is
    checked. Preset rows are taken from the reference's dataset of each site
    (a semi join on site and dataset), so ``stats`` may hold every dataset
    and needs no separate dataset choice.
    Candidates without data give no rows.
    """
    ref_rows = at_orientations(stats, reference.select(*ORIENTATION_KEY)).withColumn("label", F.lit("reference"))
    labels = bounded_broadcast(presets.select("label", "tilt", "azimuth"))
    datasets = reference.select("site_id", "dataset_id")
    preset_rows = stats.join(datasets, ["site_id", "dataset_id"], "left_semi").join(labels, ["tilt", "azimuth"], "inner")
    return ref_rows.unionByName(preset_rows)


def compare_diurnal(
    profile_by_month: DataFrame, reference: DataFrame, presets: DataFrame, months: Sequence[int] = (1, 6)
) -> DataFrame:
    """Month x hour profiles of the candidate orientations in ``months``."""
    rows = labelled_rows(profile_by_month.where(F.col("month").isin(list(months))), reference, presets)
    return with_band(rows, "P_mean", "P_std").select(
        "site_id", "label", "tilt", "azimuth", "month", "hour", "P_mean", "P_std", "lower", "upper"
    )


def compare_monthly(monthly: DataFrame, reference: DataFrame, presets: DataFrame) -> DataFrame:
    """Monthly mean energy with unclipped error bars of each candidate."""
    rows = labelled_rows(monthly, reference, presets)
    return with_band(rows, "E_m_mean", "E_m_std", clip=False).select(
        "site_id", "label", "tilt", "azimuth", "month", "E_m_mean", "E_m_std", "lower", "upper"
    )


def orientation_peak(profile_by_month: DataFrame) -> DataFrame:
    """Per site, the largest P_max over months and hours (P_mean if absent)."""
    peak = F.coalesce(F.col("P_max"), F.col("P_mean"))
    return profile_by_month.groupBy("site_id", "tilt", "azimuth").agg(F.max(peak).alias("peak_P"))


def select_orientation(profile: DataFrame, tilt: int, azimuth: int) -> DataFrame:
    """One orientation's hour-of-day profile at every site that has it.

    The angles are matched exactly (not snapped); 180 and -180 differ.
    """
    return (
        profile.where((F.col("tilt") == F.lit(tilt)) & (F.col("azimuth") == F.lit(azimuth)))
        .select("site_id", "hour", "P_mean", "P_std", "P_min", "P_max")
        .orderBy("site_id", "hour")
    )
