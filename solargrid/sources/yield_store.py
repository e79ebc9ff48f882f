"""The stored yield summary and its quarantine, loaded idempotently.

Good answers are upserted into a summary partitioned by site (one row per
run and orientation, the latest request winning); failed answers are kept
in a quarantine with their raw body. A failed key never enters the summary,
so it stays pending and a resumed run asks for it again. Batch loads and
stream micro-batches use the same merge, so the result does not depend on
how answers are split or replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.functions.ranking import pick_one
from solargrid.sources.table_merge import merge_into
from solargrid.sources.yield_payloads import REQUEST_KEY, SUMMARY_COLUMNS, parse_payloads

# The summary keeps the request behind each row, so a later load can tell
# whether its answer is newer.
STORED_SUMMARY = [*SUMMARY_COLUMNS, "requested_at", "request_id"]
# Declared, as a summary without a good answer has no file to infer it from.
STORED_DDL = (
    "run_id BIGINT, site_id STRING, year INT, tilt INT, azimuth INT, E_y DOUBLE, E_m ARRAY<DOUBLE>, "
    "requested_at TIMESTAMP_NTZ, request_id BIGINT"
)


@dataclass(frozen=True)
class YieldStore:
    root: str

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def read_summary(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STORED_DDL).parquet(self.summary).select(*SUMMARY_COLUMNS)


def latest_answer(df: DataFrame) -> DataFrame:
    """One row per (run_id, tilt, azimuth): latest request, ties smaller id."""
    keep = [c for c in STORED_SUMMARY if c not in REQUEST_KEY]
    return pick_one(df, REQUEST_KEY, [F.col("requested_at"), -F.col("request_id")], keep, largest=True)


def load_yield_payloads(spark: SparkSession, payloads: DataFrame, store: YieldStore) -> None:
    """Upserts good answers into the summary and quarantines the others."""
    parsed = parse_payloads(payloads).persist()
    good = parsed.where(F.col("good")).select(*STORED_SUMMARY)
    merge_into(spark, good, store.summary, ["site_id"], latest_answer)
    failed = payloads.join(parsed.where(~F.col("good")).select("request_id"), "request_id", "left_semi")
    merge_into(spark, failed, store.quarantine, ["site_id"], lambda df: df.dropDuplicates(["request_id"]))
    parsed.unpersist()
