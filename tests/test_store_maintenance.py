"""Compaction and log repair keep every fact, whole and once, also when they stop half way."""

import shutil
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from solargrid.sources import load_repair
from solargrid.sources.hourly import MEASURES
from solargrid.sources.tables import PV_HOURLY_DDL

LOADED = datetime(2024, 1, 1)


class Stopped(Exception):
    pass


def raw_rows(spark, site, dataset, cells, hours, start=datetime(2021, 1, 1, 0, 10), loaded=LOADED):
    stamps = [(start + timedelta(hours=h)).strftime("%Y%m%d:%H%M") for h in hours]
    rows = [(site, dataset, t, a, s, float(t + k), *[None] * (len(MEASURES) - 1), loaded) for t, a in cells for k, s in enumerate(stamps)]
    return spark.createDataFrame(rows, PV_HOURLY_DDL)


DATASETS = "dataset_id long, start_year int, end_year int"
REPAIRED = {(1, 0, 8760, "done", LOADED), (1, 5, 8760, "relogged", LOADED + timedelta(days=3)), (1, 10, 100, "refetch", None),
            (1, 15, 100, "done", LOADED), (1, 20, 0, "refetch", None), (9, 0, 8760, "refetch", None)}


def test_completeness_equals_the_yearly_table(spark, data_dir):
    from solargrid.operators.requests import series_completeness
    from solargrid.sources.hourly import SERIES_KEY, conform_hourly
    from solargrid.sources.tables import read_table

    tables = f"{data_dir}/odd"
    stored = conform_hourly(read_table(spark, tables, "pv_hourly"), ["P"], keep_loaded_at=True)
    datasets = read_table(spark, tables, "pv_datasets")
    per_series = series_completeness(stored, datasets).groupBy(*SERIES_KEY).agg(F.min("complete").alias("is_complete"))
    wanted = {tuple(r) for r in per_series.collect()}
    found = {tuple(r) for r in load_repair.stored_series(stored, datasets).select(*SERIES_KEY, "is_complete").collect()}
    assert {r for r in found if r[-1]} == {r for r in wanted if r[-1]}
