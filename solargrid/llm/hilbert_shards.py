"""Shards in which documents with like metadata lie together, ordered along a Hilbert curve.

Each metadata column is quantised by rank, so that every step holds about the same number of rows; the
steps are the coordinates of a cell, and the cell's index on the curve is the sort key. Equal runs of the
sorted rows are the shards. Readers that filter on any of the columns can then skip most files.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.ordering import with_position, with_running_totals
from solargrid.llm.tables import read_documents, stage

SHARDS = 16
STEP_BITS = 4


def curve_index(cell: tuple[int, ...], bits: int) -> int:
    """The place on the Hilbert curve of a cell with coordinates of ``bits`` bits each."""
    x = list(cell)
    for level in reversed(range(1, bits)):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            if x[i] & high:
                x[0] ^= low  # mirror
            else:
                swap = (x[0] ^ x[i]) & low  # exchange two axes
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = reduce(lambda t, level: t ^ ((1 << level) - 1) if x[-1] >> level & 1 else t, range(1, bits), 0)
    x = [v ^ flip for v in x]
    return reduce(lambda index, bit: index << 1 | bit, (v >> level & 1 for level in reversed(range(bits)) for v in x), 0)


def _with_step(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """Adds ``_step_<column>``: 2**bits steps of the column's values, each with a like share of the rows."""
    counts = with_running_totals(rows.groupBy(column).agg(F.count("*").alias("_n")), [column], {"_before": "_n"})
    total = rows.count()
    steps = counts.select(
        F.col(column).alias("_value"),
        F.floor(F.col("_before") * (1 << bits) / F.lit(max(total, 1))).cast("int").alias(f"_step_{column}"),
    )
    return rows.join(steps, rows[column].eqNullSafe(steps["_value"])).drop("_value")


def place_on_curve(rows: DataFrame, dimensions: list[str], ties: list[str], bits: int = STEP_BITS) -> DataFrame:
    """``rows`` with ``cell``, the curve index of their ``dimensions``, and ``position``, their place in curve order.

    ``ties`` orders the rows of a cell and must end in a unique column for reruns to agree. A null is a
    value of its own, before all others. An empty table stays empty.
    """
    own = rows.columns
    for column in dimensions:
        rows = _with_step(rows, column, bits)
    # The curve's 2**(bits * dimensions) cells as one constant array, looked up by coordinates.
    cells = product(range(1 << bits), repeat=len(dimensions))
    curve = F.split(F.lit(",".join(str(curve_index(cell, bits)) for cell in cells)), ",")
    flat = reduce(lambda at, c: at * (1 << bits) + F.col(f"_step_{c}"), dimensions, F.lit(0))
    placed = stage(rows.select(*own, F.get(curve, flat).cast("int").alias("cell")), "curve-cells")
    return with_position(placed, ["cell", *ties])


def cut_runs(placed: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot``: runs of consecutive positions, their row counts at most one apart."""
    total = F.lit(placed.count())
    shard = F.floor((F.col("position") * shards + shards - 1) / total)
    # The shard is the one whose first position, floor(shard * total / shards), is the last at or below.
    first = lambda s: F.floor(s * total / shards)
    guess = F.least(shard, F.lit(shards - 1))
    exact = F.when(first(guess) > F.col("position"), guess - 1).otherwise(guess)
    return placed.withColumn("shard", exact.cast("int")).withColumn("slot", F.col("position") - first(F.col("shard")))


def write_shards(rows: DataFrame, path: str) -> None:
    """Writes rows with ``shard`` and ``slot`` as one folder per shard, in slot order, for pruned reads."""
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot by language, source and size; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, tables_dir).select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = place_on_curve(stage(rows, "document-sizes"), ["lang", "source", "size"], ["text_crc32", "doc_id"])
    return cut_runs(placed, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "cell",
    )
