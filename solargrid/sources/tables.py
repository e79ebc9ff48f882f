"""Access to the stored input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns read from each input table; naming them keeps scans pruned and the
# schema stable when a file carries extra columns.
TABLE_COLUMNS: dict[str, list[str]] = {
    "pv_sites": ["site_id", "site_name", "lat", "lon", "peakpower", "loss"],
    "pv_datasets": ["dataset_id", "site_id", "start_year", "end_year", "peakpower", "loss", "created_at", "note"],
    "pv_hourly": [
        "site_id", "dataset_id", "tilt", "azimuth", "time",
        "P", "Gb_i", "Gd_i", "Gr_i", "H_sun", "T2m", "WS10m", "loaded_at",
    ],
    "fetch_log": ["site_id", "dataset_id", "tilt", "azimuth", "fetched_at"],
    "yield_payloads": [
        "request_id", "run_id", "site_id", "year", "tilt", "azimuth", "requested_at", "http_status", "body",
    ],
    "yield_cache": ["cache_id", "site_id", "meta", "data", "saved_at"],
    "plant_strings": [
        "string_id", "plant_id", "site_id", "string_name", "module_count", "module_kwp", "tilt", "azimuth",
    ],
    "comparison_presets": ["label", "tilt", "azimuth"],
    "reference_overrides": ["site_id", "tilt", "azimuth"],
    "household_load": ["plant_id", "hour_start", "load_kwh", "sent_at"],
}

# Schema of the raw hourly table, for streaming reads that need it up front.
PV_HOURLY_DDL = (
    "site_id STRING, dataset_id BIGINT, tilt INT, azimuth INT, time STRING, P DOUBLE, Gb_i DOUBLE, "
    "Gd_i DOUBLE, Gr_i DOUBLE, H_sun DOUBLE, T2m DOUBLE, WS10m DOUBLE, loaded_at TIMESTAMP_NTZ"
)
FETCH_LOG_DDL = "site_id STRING, dataset_id BIGINT, tilt INT, azimuth INT, fetched_at TIMESTAMP_NTZ"
YIELD_PAYLOADS_DDL = (
    "request_id BIGINT, run_id BIGINT, site_id STRING, year INT, tilt INT, azimuth INT, "
    "requested_at TIMESTAMP_NTZ, http_status INT, body STRING"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``tables_dir`` with its known columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df
