"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast on the strength of a row count (a lookup table of a
# few columns; well below the executors' broadcast budget).
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast only after its row count is checked.

    Counting a lookup table is a small job; above ``max_rows`` the frame is
    returned unmarked and the planner chooses the join by measured size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
