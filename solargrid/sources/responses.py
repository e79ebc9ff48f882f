"""Readers of downloaded service answers stored as JSON files.

Answers are filed one document per request in ``key=value`` folders, e.g.
``.../site_id=st-1/dataset_id=7/tilt=30/azimuth=-90/answer.json``; the
request's identity comes from the folders (partition discovery), not from
the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.sources.hourly import MEASURES
from solargrid.sources.yield_payloads import MONTHS_PER_YEAR, YIELD_BODY_DDL

# The part of an hourly answer that is read; other fields are ignored and
# absent measures come back null.
HOURLY_BODY_DDL = (
    "outputs STRUCT<hourly: ARRAY<STRUCT<time: STRING, P: DOUBLE, Gb_i: DOUBLE, Gd_i: DOUBLE, Gr_i: DOUBLE, "
    "H_sun: DOUBLE, T2m: DOUBLE, WS10m: DOUBLE>>>"
)


def _with_partitions(spark: SparkSession, path: str, ddl: str, keys: str) -> DataFrame:
    return spark.read.schema(f"{ddl}, {keys}").option("multiLine", True).json(path)


def read_yield_responses(
    spark: SparkSession, path: str, keys: str = "site_id STRING, run_id BIGINT, tilt INT, azimuth INT"
) -> DataFrame:
    """One row per yearly answer file: E_y and the 12 monthly E_m in order.

    ``keys`` declares the folder keys. A file without the expected fields
    gives null E_y or an E_m array that is not 12 long, and ``good`` false.
    """
    raw = _with_partitions(spark, path, YIELD_BODY_DDL, keys)
    months = F.col("outputs.monthly.fixed")
    e_m = F.transform(months, lambda m: m["E_m"])
    good = F.col("outputs.totals.fixed.E_y").isNotNull() & F.coalesce(
        (F.size(months) == MONTHS_PER_YEAR) & F.forall(months, lambda m: m["E_m"].isNotNull()), F.lit(False)
    )
    key_columns = [c.strip().split(" ")[0] for c in keys.split(",")]
    return raw.select(*key_columns, F.col("outputs.totals.fixed.E_y").alias("E_y"), e_m.alias("E_m"), good.alias("good"))


def read_hourly_responses(
    spark: SparkSession, path: str, keys: str = "site_id STRING, dataset_id BIGINT, tilt INT, azimuth INT"
) -> DataFrame:
    """One raw hourly row per element of ``outputs.hourly`` of each file.

    The rows have the raw hourly table's shape (stamp still a string), so
    they go through the same conforming and quarantine as stored rows;
    ``loaded_at`` is the time the files are read.
    """
    raw = _with_partitions(spark, path, HOURLY_BODY_DDL, keys)
    key_columns = [c.strip().split(" ")[0] for c in keys.split(",")]
    rows = raw.select(*key_columns, F.inline(F.col("outputs.hourly")))
    return rows.select(*key_columns, "time", *MEASURES, F.localtimestamp().alias("loaded_at"))
