"""Positions and running totals over a global order, without a window over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solargrid.llm.tables import stage

# monotonically_increasing_id() holds the partition above bit 33 and the row number below it.
_ROW_BITS = 33


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: dict[str, str], position: str = "position"
) -> DataFrame:
    """``df`` in ``order`` with the row's ``position`` from 0 and, for each ``{name: column}`` of
    ``amounts``, in ``name`` the sum of ``column`` over all earlier rows.

    The rows are range-sorted and stored once. Totals of whole partitions, a table of at most one row
    per partition, are summed up and added to the sums within each partition, so no task sees more
    than its own range. ``order`` must end in a unique column for reruns to agree. Null amounts count
    as 0; an empty table stays empty.
    """
    ordered = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    stored = stage(ordered, "ordered-rows").withColumn("_part", F.shiftright("_row", _ROW_BITS))
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_{name}") for name, c in amounts.items()]
    parts = stored.groupBy("_part").agg(F.count("*").alias("_rows"), *sums)
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_part",
        *[F.coalesce(F.sum(c).over(before_part), F.lit(0)).alias(c) for c in ["_rows", *[f"_{n}" for n in amounts]]],
    )
    # One row per partition: the bound is the number of shuffle partitions.
    joined = stored.join(F.broadcast(parts), "_part")
    row_in_part = F.col("_row") - F.shiftleft(F.col("_part"), _ROW_BITS)
    earlier = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    totals = [
        (F.col(f"_{name}") + F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(earlier), F.lit(0))).alias(name)
        for name, c in amounts.items()
    ]
    return joined.select(*df.columns, (F.col("_rows") + row_in_part).alias(position), *totals)


def with_position(df: DataFrame, order: Sequence[Column | str], position: str = "position") -> DataFrame:
    """``df`` with each row's position from 0 in ``order``."""
    return with_running_totals(df, order, {}, position)
