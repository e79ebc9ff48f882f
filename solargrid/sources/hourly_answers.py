"""Whole answers of the hourly service: good ones become facts, failed ones are kept apart with the reason.

An answer is one JSON document with all hours of a series. It is good when the document is complete, has hours,
and every hour has a valid stamp. One bad stamp fails the whole answer, since it shows that the series can't be
trusted. A series without a good answer is not logged and so stays pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.functions.stamps import parse_stamp
from solargrid.sources.fact_store import FactStore, load_facts, log_series
from solargrid.sources.hourly import MEASURES, SERIES_KEY
from solargrid.sources.responses import HOURLY_BODY_DDL
from solargrid.sources.table_merge import merge_into

_CORRUPT = "_corrupt_record"
HOUR_TYPE = "array<struct<time:string," + ",".join(f"{m}:double" for m in MEASURES) + ">>"
PARSED_DDL = f"site_id STRING, dataset_id BIGINT, tilt INT, azimuth INT, loaded_at TIMESTAMP_NTZ, reason STRING, body STRING, hours {HOUR_TYPE}"


def parse_answers(answers: DataFrame) -> DataFrame:
    """Each of ``answers(site_id, dataset_id, tilt, azimuth, loaded_at, body)`` with its hours or its ``reason`` to fail.

    Good answers have ``hours`` and no ``body``, failed ones a ``body`` and no ``hours``.
    """
    found = F.from_json("body", f"{HOURLY_BODY_DDL}, {_CORRUPT} STRING", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    hours = F.col("_found.outputs.hourly")
    reason = (
        F.when(F.col("body").isNull() | F.col("_found").isNull() | F.col(f"_found.{_CORRUPT}").isNotNull(), "incomplete document")
        .when(F.coalesce(F.size(hours), F.lit(0)) == 0, "no hours")
        .when(F.exists(hours, lambda hour: parse_stamp(hour["time"]).isNull()), "invalid time")
    )
    parsed = answers.withColumn("_found", found).withColumn("reason", reason)
    return parsed.select(
        *SERIES_KEY, "loaded_at", "reason",
        F.when(F.col("reason").isNotNull(), F.coalesce("body", F.lit(""))).alias("body"),
        F.when(F.col("reason").isNull(), hours).cast(HOUR_TYPE).alias("hours"),
    )


def load_answers(spark: SparkSession, answers: DataFrame, store: FactStore, work_dir: str) -> DataFrame:
    """Loads ``answers`` into ``store``: facts, quarantine, then the log; returns one row per series asked for.

    Result: ``n_answers``, ``n_failed``, ``n_facts`` and ``P_sum`` of the stored facts, and ``is_pending`` for a
    series without a good answer. Neither the order of answers nor a repeated load matters. Each answer is parsed
    once, into a new table at ``work_dir``.
    """
    parse_answers(answers).write.parquet(work_dir)
    parsed = spark.read.schema(PARSED_DDL).parquet(work_dir)
    good = parsed.where(F.col("reason").isNull())
    load_facts(spark, good.select(*SERIES_KEY, "loaded_at", F.inline("hours")), store)
    failed = parsed.where(F.col("reason").isNotNull()).select(*SERIES_KEY, "loaded_at", "reason", "body")
    merge_into(spark, failed, store.failed_answers, ["site_id", "dataset_id"], lambda df: df.distinct())
    log_series(spark, good.groupBy(*SERIES_KEY).agg(F.max("loaded_at").alias("fetched_at")), store)

    asked = parsed.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_answers"), F.count("reason").alias("n_failed"))
    stored = store.read_facts(spark).groupBy(*SERIES_KEY).agg(F.count("*").alias("n_facts"), F.sum("P").alias("P_sum"))
    return asked.join(stored, SERIES_KEY, "left").select(
        *SERIES_KEY, "n_answers", "n_failed", F.coalesce("n_facts", F.lit(0)).cast("bigint").alias("n_facts"), "P_sum",
        (F.col("n_answers") == F.col("n_failed")).alias("is_pending"),
    )
