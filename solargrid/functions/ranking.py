"""Top-1 per group as an aggregate instead of a sorted window.

``min_by(row, ordering)`` is a hash aggregate with partial aggregation, so a
group that holds a large share of the rows is reduced on the map side and
never sorted in one task, unlike ``row_number() over (partition by ...)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is smallest.

    With ``largest`` the row with the largest ``order`` struct wins instead.
    Rows whose order terms are null should be filtered out by the caller.
    """
    row = F.struct(*[F.col(c) for c in columns])
    chooser = F.max_by if largest else F.min_by
    picked = chooser(row, F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
