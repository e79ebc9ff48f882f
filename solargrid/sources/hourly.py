"""Conforming raw hourly rows into facts, and their quarantine.

A series is (dataset_id, tilt, azimuth); a fact is one series hour. Raw rows
can repeat (replayed chunks with a later ``loaded_at``), carry bad stamps or
arrive out of order, so every hourly query starts from ``conform_hourly``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.stamps import parse_stamp, stamp_reject_reason

# Identity of one series; site_id rides along with its dataset.
SERIES_KEY = ["site_id", "dataset_id", "tilt", "azimuth"]
# Hash clustering used for all per-series work: a series is bounded by the
# hours of its year range, so no partition can grow with a hot site.
SERIES_CLUSTER = ["dataset_id", "tilt", "azimuth"]
# Rows that one task compares; with all measures they take about 500 MB of its memory.
ROWS_PER_TASK = 500_000
MEASURES = ["P", "Gb_i", "Gd_i", "Gr_i", "H_sun", "T2m", "WS10m"]
FACT_COLUMNS = [*SERIES_KEY, "time", *MEASURES]


def parse_hourly(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Raw rows with ``time`` parsed to TIMESTAMP_NTZ (null for a bad stamp)."""
    return raw.select(*SERIES_KEY, parse_stamp(F.col("time")).alias("time"), *measures, "loaded_at")


def cluster_by_series(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows``, about ``n_rows`` of them, dealt out by series to tasks of about ``ROWS_PER_TASK``.

    The number of tasks follows the rows. Left to the size of the shuffled
    data, it would be too small: hourly series compress to a few bytes a row,
    but take many times that in the memory of an aggregate.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*SERIES_CLUSTER)
    n_tasks = max(math.ceil(n_rows / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(n_tasks, *SERIES_CLUSTER)


def latest_copies(parsed: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One row per series hour: the copy with the latest ``loaded_at``.

    ``n_rows`` is the number of rows, or a little more, where the caller knows
    it; otherwise they are counted.

    Rows are hash-clustered by series first. The de-duplication and every
    later per-series aggregation (year, month, day, hour grains) are clustered
    on a superset of these columns, so the whole statistics plan shuffles the
    facts once. One ``max_by`` per measure keeps fixed-width buffers, so this
    plans as a hash aggregate instead of sorting every fact. Copies with equal
    ``loaded_at`` are equal rows, so any of them may win.
    """
    carried = [c for c in parsed.columns if c not in (*SERIES_KEY, "time", "loaded_at")]
    latest = [F.max_by(F.col(c), F.col("loaded_at")).alias(c) for c in carried]
    return (
        cluster_by_series(parsed, parsed.count() if n_rows is None else n_rows)
        .groupBy(*SERIES_KEY, "time")
        .agg(*latest, F.max("loaded_at").alias("loaded_at"))
    )


def conform_hourly(raw: DataFrame, measures: Sequence[str] = MEASURES, keep_loaded_at: bool = False) -> DataFrame:
    """The conformed facts: valid stamps only, one row per series hour.

    Valid means exactly ``yyyyMMdd:HHmm`` with a real date, hour 00-23 and
    minute 00-59. Measures are unchanged; a null ``P`` is kept. Rows without
    series keys cannot belong to a series and are dropped; stating that
    filter here also keeps it identical in every branch of a plan, so Spark
    can reuse the facts' shuffle between branches. Passing only
    the measures a job needs keeps the others out of the Parquet scan: the
    de-duplicating aggregate would otherwise carry them all.
    """
    keys_present = F.col("time").isNotNull()
    for key in SERIES_KEY:
        keys_present = keys_present & F.col(key).isNotNull()
    # Raw rows are counted, not parsed ones: for a stored table that reads no column.
    facts = latest_copies(parse_hourly(raw, measures).where(keys_present), raw.count())
    return facts if keep_loaded_at else facts.select(*SERIES_KEY, "time", *measures)


def hourly_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows whose stamp is not valid, with the stamp as stored and why.

    Repeated raw rows stay repeated; the raw string keeps its white space.
    """
    return raw.where(parse_stamp(F.col("time")).isNull()).select(
        *SERIES_KEY,
        F.col("time").alias("raw_time"),
        "loaded_at",
        stamp_reject_reason(F.col("time")).alias("reason"),
    )
