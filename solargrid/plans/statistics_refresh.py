"""Statistics tables kept current after each hourly load.

The five tables are partitioned by dataset, like the facts. A refresh reads the facts of the datasets that a load
touched, in one pass, and replaces the rows of the series it touched; everything else stays as it is.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.operators import partials
from solargrid.plans.analysis import PartialAnalysis
from solargrid.session import new_run_dir
from solargrid.sources.fact_store import PARTITION_COLUMNS, STORED_DDL, FactStore, load_hourly
from solargrid.sources.hourly import SERIES_KEY, parse_hourly
from solargrid.sources.table_merge import finish_stopped, partition_folders, read_partitions, replace_partitions
from solargrid.sources.tables import read_table

# Row order in each table's files.
TABLE_ORDER = {
    "annual_stats": ["tilt", "azimuth"],
    "monthly_stats": ["tilt", "azimuth", "month"],
    "daily_stats": ["tilt", "azimuth", "day_of_year"],
    "diurnal_profile": ["tilt", "azimuth", "hour"],
    "diurnal_by_month": ["tilt", "azimuth", "month", "hour"],
}

REPORT_DDL = (
    "site_id STRING, dataset_id BIGINT, tilt INT, azimuth INT, n_new BIGINT, E_y_mean_before DOUBLE, n_years BIGINT, "
    "E_y_mean DOUBLE, E_y_std DOUBLE"
)


def _dataset_folders(series: DataFrame, path: str) -> list[str]:
    """The partitions of the datasets in ``series``, as folders of a table; found by writing their keys once."""
    series.select(*PARTITION_COLUMNS, "tilt").write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    return partition_folders(series.sparkSession, path, len(PARTITION_COLUMNS))


def refresh_statistics(spark: SparkSession, raw: DataFrame, store: FactStore, stats_dir: str, work_dir: str) -> DataFrame:
    """Loads ``raw`` hourly rows into ``store`` and brings the tables in ``stats_dir`` up to date.

    Returns one row per series with a valid row in ``raw``: ``n_new`` facts at
    times it lacked before, and its annual statistics before and after. A series
    without rows in ``raw`` keeps its statistics, and datasets without any are
    neither read nor written. Repeating a load changes nothing. After a stop, run
    the same load again. Intermediate tables go to ``work_dir``.
    """
    work = f"{work_dir}/{uuid.uuid4().hex}"
    parse_hourly(raw).where(F.col("time").isNotNull()).select(*SERIES_KEY).distinct().write.parquet(f"{work}/series")
    series = spark.read.parquet(f"{work}/series")
    touched = _dataset_folders(series, f"{work}/datasets")
    if not touched:
        return spark.createDataFrame([], REPORT_DDL)
    of_load = lambda table: table.join(series, SERIES_KEY, "left_semi")

    finish_stopped(spark, store.facts, STORED_DDL, PARTITION_COLUMNS, [])
    facts = lambda: of_load(read_partitions(spark, store.facts, STORED_DDL, touched))
    facts().groupBy(*SERIES_KEY).agg(F.count("*").alias("n_before")).write.parquet(f"{work}/before")
    load_hourly(spark, raw, store)
    partials.partial_statistics(facts()).write.parquet(f"{work}/partials")
    fresh = PartialAnalysis(spark.read.schema(partials.PARTIAL_DDL).parquet(f"{work}/partials"))

    for name, order in TABLE_ORDER.items():
        path, rows = f"{stats_dir}/{name}", getattr(fresh, name)
        finish_stopped(spark, path, rows.schema, PARTITION_COLUMNS, order)
        stored = read_partitions(spark, path, rows.schema, touched).select(*rows.columns)
        if name == "annual_stats":
            of_load(stored).write.parquet(f"{work}/annual_before")
        replace_partitions(spark, stored.join(series, SERIES_KEY, "left_anti").unionByName(rows), path, PARTITION_COLUMNS, order)

    now = fresh.yearly_counts.groupBy(*SERIES_KEY).agg(F.sum("n_facts").alias("n_now"))
    before = spark.read.parquet(f"{work}/annual_before").select(*SERIES_KEY, F.col("E_y_mean").alias("E_y_mean_before"))
    report = now.join(spark.read.parquet(f"{work}/before"), SERIES_KEY, "left").join(before, SERIES_KEY, "left")
    return report.join(fresh.annual_stats, SERIES_KEY, "left").select(
        *SERIES_KEY, (F.col("n_now") - F.coalesce("n_before", F.lit(0))).alias("n_new"), "E_y_mean_before", "n_years", "E_y_mean", "E_y_std"
    )


def refresh_statistics_tables(spark: SparkSession, tables_dir: str, load_from: datetime = datetime(2023, 1, 1)) -> DataFrame:
    """Builds the statistics of all rows of ``pv_hourly`` loaded before ``load_from``, then adds the others as a new load."""
    root = new_run_dir(spark, "refresh_statistics_tables")
    raw, is_old = read_table(spark, tables_dir, "pv_hourly"), F.col("loaded_at") < F.lit(load_from).cast("timestamp_ntz")
    store = FactStore(f"{root}/store")
    refresh_statistics(spark, raw.where(is_old), store, f"{root}/stats", f"{root}/work")
    return refresh_statistics(spark, raw.where(~is_old), store, f"{root}/stats", f"{root}/work")
