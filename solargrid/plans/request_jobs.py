"""Jobs that plan, resume and audit downloads of hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.operators import requests
from solargrid.sources.hourly import parse_hourly
from solargrid.sources.tables import read_table
from solargrid.sources.yield_cache import read_yield_cache


def request_manifest(spark: SparkSession, tables_dir: str, start_year: int = 2005, end_year: int = 2020) -> DataFrame:
    return requests.request_manifest(read_table(spark, tables_dir, "pv_sites"), start_year, end_year)


def yield_request_manifest(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    cached = read_yield_cache(read_table(spark, tables_dir, "yield_cache"))
    return requests.yield_request_manifest(read_table(spark, tables_dir, "pv_sites"), cached, year)


def latest_fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.latest_fetch_log(read_table(spark, tables_dir, "fetch_log")).select(
        "site_id", "dataset_id", "tilt", "azimuth", "fetched_at"
    )


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.pending_requests(
        read_table(spark, tables_dir, "pv_datasets"), read_table(spark, tables_dir, "fetch_log")
    )


def loaded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.loaded_requests(
        read_table(spark, tables_dir, "pv_datasets"), read_table(spark, tables_dir, "fetch_log")
    )


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: requests in total, logged, loaded but unlogged, missing.

    Loaded series only need one valid-stamp row, so the raw rows are reduced
    to distinct series without de-duplicating every hour.
    """
    valid = parse_hourly(read_table(spark, tables_dir, "pv_hourly")).where(F.col("time").isNotNull())
    series = valid.select("dataset_id", "tilt", "azimuth").distinct()
    return requests.ingest_summary(
        read_table(spark, tables_dir, "pv_datasets"), read_table(spark, tables_dir, "fetch_log"), series
    ).select("site_id", "dataset_id", "n_requests", "n_logged", "n_loaded_unlogged", "n_missing")
