"""Parsing raw answers of the yearly yield service.

A good answer has HTTP status 200 and a JSON body with a number at
``outputs.totals.fixed.E_y`` and exactly 12 objects with a number ``E_m`` at
``outputs.monthly.fixed`` (position 1 is January). Everything else in the
body is ignored. Failed answers are kept apart so a resumed run asks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.ranking import pick_one

# The part of a yield answer that is read; other fields are ignored.
YIELD_BODY_DDL = (
    "outputs STRUCT<totals: STRUCT<fixed: STRUCT<E_y: DOUBLE>>, monthly: STRUCT<fixed: ARRAY<STRUCT<E_m: DOUBLE>>>>"
)
MONTHS_PER_YEAR = 12
REQUEST_KEY = ["run_id", "tilt", "azimuth"]
SUMMARY_COLUMNS = ["run_id", "site_id", "year", "tilt", "azimuth", "E_y", "E_m"]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with E_y, the E_m array and a ``good`` flag.

    Cut-off JSON parses to nulls (permissive mode), so it is simply not good.
    """
    body = F.from_json(F.col("body"), YIELD_BODY_DDL, {"mode": "PERMISSIVE"})
    months = body["outputs"]["monthly"]["fixed"]
    e_y = body["outputs"]["totals"]["fixed"]["E_y"]
    e_m = F.transform(months, lambda m: m["E_m"])
    complete = (F.size(months) == MONTHS_PER_YEAR) & F.forall(months, lambda m: m.isNotNull() & m["E_m"].isNotNull())
    # from_json stops after the first value; as the only entry of an array, the body must be JSON to its end.
    whole = F.coalesce(F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1, F.lit(False))
    good = (F.col("http_status") == 200) & whole & e_y.isNotNull() & ~F.isnan(e_y) & F.coalesce(complete, F.lit(False))
    return payloads.select(
        "request_id", "run_id", "site_id", "year", "tilt", "azimuth", "requested_at", "http_status",
        e_y.alias("E_y"), e_m.alias("E_m"), good.alias("good"),
    )


def yield_summary(parsed: DataFrame) -> DataFrame:
    """One good answer per (run_id, tilt, azimuth): the latest request wins.

    Ties on requested_at go to the smaller request_id.
    """
    good = parsed.where(F.col("good"))
    return pick_one(
        good,
        REQUEST_KEY,
        [F.col("requested_at"), -F.col("request_id")],
        ["site_id", "year", "E_y", "E_m"],
        largest=True,
    ).select(*SUMMARY_COLUMNS)


def request_outcomes(parsed: DataFrame) -> DataFrame:
    """Per requested (run_id, tilt, azimuth): attempts and whether any was good."""
    return parsed.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.col("good").cast("int")).alias("_good"),
        F.max((F.col("http_status") == 200).cast("int")).alias("_ok_status"),
        F.max("requested_at").alias("last_requested_at"),
        F.first("site_id").alias("site_id"),
        F.first("year").alias("year"),
    ).select(
        *REQUEST_KEY,
        "site_id",
        "year",
        "n_attempts",
        (F.col("_good") == 1).alias("has_good"),
        (F.col("_ok_status") == 1).alias("has_ok_status"),
        "last_requested_at",
    )


def payload_failures(parsed: DataFrame) -> DataFrame:
    """Requests with payloads but no good one, with the reason.

    reason is 'http' when no payload of the key has status 200, else 'body'.
    """
    outcomes = request_outcomes(parsed).where(~F.col("has_good"))
    return outcomes.select(
        "run_id", "site_id", "year", "tilt", "azimuth",
        F.when(F.col("has_ok_status"), F.lit("body")).otherwise(F.lit("http")).alias("reason"),
        "n_attempts",
        "last_requested_at",
    )


def yield_wide(summary: DataFrame) -> DataFrame:
    """Summaries with the monthly array spread into E_m01 .. E_m12."""
    months = [F.try_element_at(F.col("E_m"), F.lit(m)).alias(f"E_m{m:02d}") for m in range(1, MONTHS_PER_YEAR + 1)]
    return summary.select("run_id", "site_id", "year", "tilt", "azimuth", "E_y", *months)
