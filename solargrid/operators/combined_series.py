"""One long hourly series per orientation, joined from several downloads of a site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.ranking import pick_one
from solargrid.sources.hourly import SERIES_KEY


def comparable_datasets(datasets: DataFrame, sites: DataFrame) -> DataFrame:
    """Datasets made with the system size and loss of their site; others' energies can't be compared."""
    return datasets.join(sites, ["site_id", "peakpower", "loss"], "left_semi").select("site_id", "dataset_id", "created_at")


def dataset_of_each_year(yearly_counts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per orientation and year, the dataset with the most facts; ties newest dataset, then smallest id.

    A whole year comes from one dataset, so no hour appears twice and a year's weather stays together.
    """
    newest_first = F.struct("n_facts", "created_at", -F.col("dataset_id"))
    chosen = pick_one(
        yearly_counts.join(datasets, ["site_id", "dataset_id"]),
        ["site_id", "tilt", "azimuth", "year"], [newest_first], ["dataset_id", "n_facts", "E_y"], largest=True,
    )
    return chosen.withColumnRenamed("n_facts", "n_hours")


def facts_of_years(facts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The facts in the years that ``chosen`` takes from their dataset, unchanged.

    The years are gathered to one row per series, so the facts keep their clustering by series.
    """
    years = chosen.groupBy(*SERIES_KEY).agg(F.collect_set("year").alias("_years"))
    return facts.join(years, SERIES_KEY).where(F.array_contains("_years", F.year("time"))).select(*facts.columns)
