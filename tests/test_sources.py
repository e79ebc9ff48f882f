"""Readers of answer files and stored-fact scans."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from solargrid.operators.stats import select_months
from solargrid.sources import hourly
from solargrid.sources.hourly import conform_hourly
from solargrid.sources.responses import read_hourly_responses, read_yield_responses


def write_doc(root: str, folders: str, doc: dict) -> None:
    path = os.path.join(root, folders)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "answer.json"), "w") as f:
        json.dump(doc, f, indent=2)


def test_hourly_answers_become_raw_rows(spark):
    root = tempfile.mkdtemp(prefix="run-hourly-", dir="/tmp")
    # Made-up hourly answer: an unknown field is dropped and absent measures read as null.
    doc = {"outputs": {"hourly": [{"time": "20190101:1010", "P": 100.0, "T2m": 2.5},
                                  {"time": "20190101:1110", "P": 140.0, "T2m": 3.0, "extra": 1}]}}
    write_doc(root, "site_id=s/dataset_id=7/tilt=30/azimuth=-90", doc)
    rows = read_hourly_responses(spark, root)
    facts = conform_hourly(rows).orderBy("time").collect()
    assert [(r.tilt, r.azimuth, str(r.time), r.P, r.T2m, r.Gb_i) for r in facts] == [
        (30, -90, "2019-01-01 10:10:00", 100.0, 2.5, None),
        (30, -90, "2019-01-01 11:10:00", 140.0, 3.0, None),
    ]


def test_yield_answers_give_totals_and_months(spark):
    root = tempfile.mkdtemp(prefix="run-yield-", dir="/tmp")
    # Made-up yearly answers: one complete, one with only 11 months.
    months = [{"month": m, "E_m": float(m)} for m in range(1, 13)]
    write_doc(root, "site_id=s/run_id=1/tilt=30/azimuth=-90", {"outputs": {"totals": {"fixed": {"E_y": 78.0}}, "monthly": {"fixed": months}}})
    write_doc(root, "site_id=s/run_id=1/tilt=30/azimuth=90", {"outputs": {"totals": {"fixed": {"E_y": 70.0}}, "monthly": {"fixed": months[:11]}}})
    got = {r.azimuth: r for r in read_yield_responses(spark, root).collect()}
    assert got[-90].good and got[-90].E_y == 78.0 and got[-90].E_m == [float(m) for m in range(1, 13)]
    assert not got[90].good


def test_select_months(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "month int")
    assert select_months(df, [1, 6]).count() == 2 and select_months(df, 13).count() == 0


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(hourly, "ROWS_PER_TASK", 200)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    spark.sql(
        "SELECT 's' site_id, 1L dataset_id, CAST(s.id AS INT) tilt, 0 azimuth, concat('20200101:', lpad(h.id, 2, '0'), '10') time, "
        "1D P, TIMESTAMP_NTZ '2024-01-01 00:00:00' loaded_at FROM range(400) s CROSS JOIN range(24) h"
    ).write.parquet(path)
    per_task = hourly.conform_hourly(spark.read.parquet(path), ["P"]).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 9600
    # A series is never split, so tasks are only about equal.
    assert max(r["count"] for r in per_task) <= 3 * 200
