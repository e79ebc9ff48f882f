"""Repair after a stopped hourly load: the fetch log brought in line with the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.functions.calendar import hours_in_year
from solargrid.sources.fact_store import LOG_PARTITION, FactStore
from solargrid.sources.hourly import SERIES_KEY
from solargrid.sources.table_versions import write_version

# What becomes of a series: its log entry stands, it gets one, or it has to be downloaded again.
DONE, RELOGGED, REFETCH = "done", "relogged", "refetch"


def stored_series(facts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each series with its facts, its latest load time, and whether every hour of its dataset's years is there.

    A series whose dataset isn't listed is not complete, as nobody knows its years.
    """
    per_year = facts.groupBy(*SERIES_KEY, F.year("time").alias("year")).agg(
        F.count("*").alias("n_hours"), F.max("loaded_at").alias("loaded_at")
    )
    years = datasets.select("dataset_id", F.sequence("start_year", "end_year").alias("years"))
    full = F.array_contains("years", F.col("year")) & (F.col("n_hours") == hours_in_year(F.col("year")))
    return per_year.join(years, "dataset_id", "left").groupBy(*SERIES_KEY).agg(
        F.sum("n_hours").alias("n_facts"),
        F.max("loaded_at").alias("loaded_at"),
        F.coalesce(F.count_if(full) == F.max(F.size("years")), F.lit(False)).alias("is_complete"),
    )


def reconcile(series: DataFrame, log: DataFrame) -> DataFrame:
    """One row per series with facts or a log entry: ``n_facts``, ``state``, ``fetched_at``.

    A logged series with facts is done. A complete one that was never logged gets the time of its last load.
    All others have to be fetched again: logged ones without facts, and unlogged ones with gaps.
    """
    joined = series.join(log, SERIES_KEY, "full")
    n_facts = F.coalesce("n_facts", F.lit(0).cast("bigint"))
    state = (
        F.when(F.col("fetched_at").isNotNull() & (n_facts > 0), DONE)
        .when(F.col("fetched_at").isNull() & F.col("is_complete"), RELOGGED)
        .otherwise(REFETCH)
    )
    kept = F.when(state == DONE, F.col("fetched_at")).when(state == RELOGGED, F.col("loaded_at"))
    return joined.select(*SERIES_KEY, n_facts.alias("n_facts"), state.alias("state"), kept.alias("fetched_at"))


def repair_fetch_log(spark: SparkSession, store: FactStore, datasets: DataFrame, report_path: str) -> DataFrame:
    """Replaces the fetch log of ``store`` by one that agrees with its facts; returns what became of each series.

    The report is stored at ``report_path``. The new log is a new version of the table: until it is complete
    the old one counts, whole. Series left out of it become pending again. Facts are not changed, and a second
    repair gives the same log.
    """
    reconcile(stored_series(store.read_facts(spark), datasets), store.read_fetch_log(spark)).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    kept = report.where(F.col("state") != REFETCH).select(*SERIES_KEY, "fetched_at")
    write_version(spark, kept, store.fetch_log, LOG_PARTITION)
    return report
