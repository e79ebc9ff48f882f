"""The hourly load job: raw rows into the idempotent fact store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solargrid.session import new_run_dir
from solargrid.sources.fact_store import FactStore, load_hourly
from solargrid.sources.hourly import FACT_COLUMNS
from solargrid.sources.tables import read_table


def ingest_into(spark: SparkSession, raw: DataFrame, store: FactStore) -> DataFrame:
    """Loads ``raw`` into ``store`` and returns the stored facts."""
    load_hourly(spark, raw, store)
    return store.read_facts(spark).select(*FACT_COLUMNS)


def ingest_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all of ``pv_hourly`` into a fresh fact store and returns it."""
    store = FactStore(new_run_dir(spark, "ingest_hourly_series"))
    return ingest_into(spark, read_table(spark, tables_dir, "pv_hourly"), store)
