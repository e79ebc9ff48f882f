"""A filter of fixed size that keeps most rows without a partner out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 512 bitmaps of 32,768 bits, as ``bitmap_construct_agg`` makes them: 2 MB, whatever the size of the tables.
BITMAPS = 512
BITMAP_BITS = 32_768


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` may occur in ``members``: all that do, and some others.

    A key's hash names one bit, set if any member has it. With a million members about one in seventeen
    other rows passes as well; with very many members, all do. An exact join has to follow. Null keys
    are treated like any value.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITMAPS * BITMAP_BITS))
    number, bit = F.floor(place / BITMAP_BITS).cast("int"), F.pmod(place, F.lit(BITMAP_BITS))
    marked = members.select(number.alias("_bitmap"), bit.alias("_bit")).repartition("_bitmap")
    bitmaps = marked.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1
    return rows.join(F.broadcast(bitmaps), (number == F.col("_bitmap")) & is_set, "left_semi")
