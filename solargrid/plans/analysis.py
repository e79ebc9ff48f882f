"""The statistics chain over conformed hourly facts, built once and shared.

All derived frames come from one ``facts`` frame, so a plan that needs
several of them reuses the single series-clustered shuffle of the facts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.operators import partials, selection, stats
from solargrid.sources.hourly import SERIES_KEY, conform_hourly
from solargrid.sources.tables import read_table


# Only power is analysed; the weather columns are stored but never read here.
ANALYSED_MEASURES = ["P"]


def staging_path(folder: str) -> str:
    """Where ``HourlyAnalysis.staged`` writes the partial results."""
    return f"{folder.rstrip('/')}/staged"


class HourlyAnalysis:
    """Energy, statistics and dataset choice derived from one facts frame."""

    def __init__(self, facts: DataFrame, dataset_choice: DataFrame | None = None):
        """``dataset_choice``, when given, is a stored most complete dataset per site."""
        self.facts = facts
        self._dataset_choice = dataset_choice

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> HourlyAnalysis:
        return cls(conform_hourly(read_table(spark, tables_dir, "pv_hourly"), ANALYSED_MEASURES))

    @classmethod
    def from_fact_store(cls, spark: SparkSession, facts_path: str) -> HourlyAnalysis:
        """Analysis over a fact table written by the hourly load.

        Stored facts are already one row per series hour, so no
        de-duplicating shuffle is needed; each grain is reduced by partial
        aggregation before it shuffles, and counting facts per dataset reads
        only key columns.
        """
        facts = spark.read.parquet(facts_path).select("site_id", "dataset_id", "tilt", "azimuth", "time", *ANALYSED_MEASURES)
        return cls(facts)

    @classmethod
    def staged(cls, spark: SparkSession, facts: DataFrame, folder: str) -> HourlyAnalysis:
        """Analysis over partial results of ``facts``, written once as Parquet below ``folder``.

        For jobs that derive several tables from the same facts: one pass over
        them leaves about a dozenth of their rows, from which every table is
        merged. The lineage to the facts is cut, so a lost executor costs a
        re-read instead of a recomputation, and no executor memory holds
        anything. The caller removes ``staging_path(folder)`` when its outputs
        are written.
        """
        path = staging_path(folder)
        partials.partial_statistics(facts).write.mode("overwrite").parquet(path)
        return PartialAnalysis(spark.read.schema(partials.PARTIAL_DDL).parquet(path))

    @cached_property
    def yearly_counts(self) -> DataFrame:
        return stats.period_energy(self.facts, "year", with_counts=True)

    @cached_property
    def yearly(self) -> DataFrame:
        return self.yearly_counts.drop("n_facts")

    @cached_property
    def monthly(self) -> DataFrame:
        return stats.period_energy(self.facts, "month")

    @cached_property
    def daily(self) -> DataFrame:
        return stats.period_energy(self.facts, "day")

    @cached_property
    def annual_stats(self) -> DataFrame:
        return stats.annual_stats(self.yearly)

    @cached_property
    def monthly_stats(self) -> DataFrame:
        return stats.monthly_stats(self.monthly)

    @cached_property
    def daily_stats(self) -> DataFrame:
        return stats.daily_stats(self.daily)

    @cached_property
    def diurnal_profile(self) -> DataFrame:
        return stats.diurnal_profile(self.facts)

    @cached_property
    def diurnal_by_month(self) -> DataFrame:
        return stats.diurnal_by_month(self.facts)

    @cached_property
    def dataset_overview(self) -> DataFrame:
        return stats.dataset_overview(self.yearly_counts, self.annual_stats)

    @cached_property
    def most_complete_dataset(self) -> DataFrame:
        if self._dataset_choice is not None:
            return self._dataset_choice
        return selection.most_complete_dataset(stats.dataset_rows(self.yearly_counts))

    def chosen(self, table: DataFrame) -> DataFrame:
        """Rows of ``table`` in each site's most complete dataset."""
        return selection.in_datasets(table, self.most_complete_dataset)

    @cached_property
    def annual_counts(self) -> DataFrame:
        """Annual statistics of every series with its number of facts.

        Choices within each site's most complete dataset (best and reference
        orientation, best-to-worst ratio) reduce this one table, so the facts
        are aggregated once for them.
        """
        return stats.annual_stats_with_counts(self.yearly_counts)

    @cached_property
    def best_orientation(self) -> DataFrame:
        return selection.best_orientation(self.annual_counts)

    def reference_orientation(self, overrides: DataFrame) -> DataFrame:
        return selection.reference_orientation(self.annual_counts, overrides)

    @cached_property
    def best_worst_ratio(self) -> DataFrame:
        return selection.best_worst_ratio(self.annual_counts)


class PartialAnalysis(HourlyAnalysis):
    """The same tables, merged from stored partial results instead of the facts."""

    def __init__(self, stored: DataFrame):
        """``stored`` comes from ``partials.partial_statistics``."""
        self._partials = stored
        self._dataset_choice = None

    @cached_property
    def yearly_counts(self) -> DataFrame:
        return partials.yearly_energy(self._partials)

    @cached_property
    def monthly(self) -> DataFrame:
        return partials.monthly_energy(self._partials)

    @cached_property
    def daily(self) -> DataFrame:
        return partials.daily_energy(self._partials)

    @cached_property
    def diurnal_profile(self) -> DataFrame:
        return partials.profile(self._partials, ["hour"])

    @cached_property
    def diurnal_by_month(self) -> DataFrame:
        return partials.profile(self._partials, ["month", "hour"])


class StoredStatistics:
    """The statistics tables written by the analysis job, read back.

    Offers the same tables and choices as ``HourlyAnalysis``, so reports
    (plants, reference profiles, comparisons) can run from the stored tables
    without touching the facts again.
    """

    NAMES = ("annual_stats", "monthly_stats", "daily_stats", "diurnal_profile", "diurnal_by_month")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    @property
    def annual_stats(self) -> DataFrame:
        return self.table("annual_stats")

    @property
    def monthly_stats(self) -> DataFrame:
        return self.table("monthly_stats")

    @property
    def daily_stats(self) -> DataFrame:
        return self.table("daily_stats")

    @property
    def diurnal_profile(self) -> DataFrame:
        return self.table("diurnal_profile")

    @property
    def diurnal_by_month(self) -> DataFrame:
        return self.table("diurnal_by_month")

    @property
    def most_complete_dataset(self) -> DataFrame:
        return self.table("most_complete_dataset")

    def chosen(self, table: DataFrame) -> DataFrame:
        """Rows of ``table`` in each site's most complete dataset."""
        return selection.in_datasets(table, self.most_complete_dataset)

    @property
    def best_orientation(self) -> DataFrame:
        return selection.best_orientation(self.chosen(self.annual_stats))

    def reference_orientation(self, overrides: DataFrame) -> DataFrame:
        return selection.reference_orientation(self.chosen(self.annual_stats), overrides)
