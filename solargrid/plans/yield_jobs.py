"""Jobs over the yearly yield service answers and yield caches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.operators import requests, selection, surfaces
from solargrid.plans.analysis import HourlyAnalysis
from solargrid.session import new_run_dir
from solargrid.sources import yield_cache, yield_payloads
from solargrid.sources.tables import read_table
from solargrid.sources.yield_store import YieldStore, load_yield_payloads


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yield_payloads.parse_payloads(read_table(spark, tables_dir, "yield_payloads"))


def ingest_yield_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all answers into a fresh yield store and returns its summary.

    The summary holds the good answers, one per run and orientation (latest
    request wins); failed answers go to the store's quarantine.
    """
    store = YieldStore(new_run_dir(spark, "ingest_yield_payloads"))
    load_yield_payloads(spark, read_table(spark, tables_dir, "yield_payloads"), store)
    return store.read_summary(spark)


def yield_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good answers, one per run and orientation, computed without writing."""
    return yield_payloads.yield_summary(_parsed(spark, tables_dir))


def yield_payload_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yield_payloads.payload_failures(_parsed(spark, tables_dir))


def yield_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yield_payloads.yield_wide(yield_summary_table(spark, tables_dir))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.yield_runs(read_table(spark, tables_dir, "yield_payloads"))


def latest_yield_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.latest_yield_run(_runs(spark, tables_dir)).select("site_id", "run_id", "year", "run_ts")


def pending_yield_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    outcomes = yield_payloads.request_outcomes(_parsed(spark, tables_dir))
    return requests.pending_yield_requests(_runs(spark, tables_dir), outcomes)


def yield_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    outcomes = yield_payloads.request_outcomes(_parsed(spark, tables_dir))
    return requests.yield_ingest_summary(_runs(spark, tables_dir), outcomes)


def yield_surface_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual and monthly yield surfaces of each site's newest run."""
    summary = yield_summary_table(spark, tables_dir)
    latest = selection.latest_yield_run(_runs(spark, tables_dir))
    return surfaces.yield_surfaces(summary, latest)


def statistics_surface_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and std surfaces of each site's most complete hourly dataset.

    The facts are reduced once to stored partial results, which all of it is merged from.
    """
    facts = HourlyAnalysis.from_tables(spark, tables_dir).facts
    analysis = HourlyAnalysis.staged(spark, facts, new_run_dir(spark, "statistics_surfaces"))
    return surfaces.statistics_surfaces(analysis.chosen(analysis.annual_stats), analysis.chosen(analysis.monthly_stats))


def surface_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surfaces.surface_range(yield_surface_table(spark, tables_dir))


def surface_optimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surfaces.surface_optimum(yield_surface_table(spark, tables_dir)).select(
        "site_id", "metric", "tilt", "azimuth", "value"
    )


def annotate_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surfaces.annotate_surface(yield_surface_table(spark, tables_dir))


def season_comparison(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 6) -> DataFrame:
    return surfaces.season_comparison(yield_surface_table(spark, tables_dir), a, b)


def season_ratio(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 6) -> DataFrame:
    return surfaces.season_ratio(yield_surface_table(spark, tables_dir), a, b)


def near_optimum_cells(spark: SparkSession, tables_dir: str, limit_pct: float = 5.0) -> DataFrame:
    return surfaces.near_optimum_cells(yield_surface_table(spark, tables_dir), limit_pct)


def pivot_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surfaces.pivot_surface(yield_surface_table(spark, tables_dir))


def seasonal_balance_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, how far the winter/summer balance spreads across the grid.

    balance = (Dec + Jan + Feb energy) / (Jun + Jul + Aug energy) of each
    orientation of the newest run; spread = largest / smallest balance, with
    the orientations where each occurs.
    """
    balance = surfaces.seasonal_balance(yield_surface_table(spark, tables_dir))
    return surfaces.balance_spread(balance)


def yield_hourly_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service yield against the energy summed from hourly series."""
    service = yield_summary_table(spark, tables_dir).select(
        "site_id", "year", "tilt", "azimuth", "run_id", F.col("E_y").alias("E_y_service")
    )
    hourly = HourlyAnalysis.from_tables(spark, tables_dir).yearly.select(
        "site_id", "year", "tilt", "azimuth", "dataset_id", F.col("E_y").alias("E_y_hourly")
    )
    pairs = service.join(hourly, ["site_id", "year", "tilt", "azimuth"], "inner")
    rel = F.try_divide(F.col("E_y_hourly") - F.col("E_y_service"), F.col("E_y_service"))
    return pairs.select(
        "site_id", "year", "tilt", "azimuth", "run_id", "dataset_id", "E_y_service", "E_y_hourly",
        F.when(F.col("E_y_service") != 0, rel).alias("rel_diff"),
    )


def read_yield_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yield_cache.read_yield_cache(read_table(spark, tables_dir, "yield_cache"))


def merge_yield_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged cache documents, written as JSON by site and returned."""
    merged = yield_cache.merge_yield_cache(read_table(spark, tables_dir, "yield_cache"))
    yield_cache.write_yield_cache(merged, new_run_dir(spark, "merge_yield_cache"))
    return merged


def update_yield_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the answers of all yield runs to the saved caches; returns every entry.

    The updated documents are written as JSON by site. Nothing that is cached
    changes, and orientations without a good answer stay absent.
    """
    root = new_run_dir(spark, "update_yield_cache")
    merged = yield_cache.merge_yield_cache(read_table(spark, tables_dir, "yield_cache"))
    runs = _runs(spark, tables_dir).groupBy("run_id").agg(F.min("run_ts").alias("run_ts"))
    answers = yield_summary_table(spark, tables_dir).join(runs, "run_id")
    yield_cache.updated_entries(merged, answers).write.parquet(f"{root}/entries")
    entries = spark.read.parquet(f"{root}/entries")
    documents = yield_cache.updated_documents(merged, entries, read_table(spark, tables_dir, "pv_sites"))
    yield_cache.write_yield_cache(documents, f"{root}/documents")
    return entries.select(
        "site_id", "year", *yield_cache.entry_angles("key"), F.col("value.E_y").alias("E_y"), F.col("value.E_m").alias("E_m"), "is_new"
    )
