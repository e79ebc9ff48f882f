"""The orientation grid and snapping of free angles onto it.

Angles are degrees. Tilt 0 is flat and 90 vertical. Azimuth 0 is south,
-90 east, +90 west and +-180 north; -180 and 180 are separate grid cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Axis:
    """A regular axis lo..hi (both ends included) in steps of ``step``."""

    lo: int
    hi: int
    step: int

    def values(self) -> list[int]:
        return list(range(self.lo, self.hi + 1, self.step))


# Default grid of the yield service requests: tilt 0..90 step 5 and
# azimuth -180..180 step 10, which makes 19 x 37 = 703 cells.
TILT_AXIS = Axis(0, 90, 5)
AZIMUTH_AXIS = Axis(-180, 180, 10)


def snap(value: Column, axis: Axis) -> Column:
    """Nearest axis value by plain distance; an exact midpoint goes down.

    No wrap-around (175 goes to 170 or 180, never -180); values beyond the
    axis take its end; null stays null. The two neighbouring cells are
    computed and compared by distance, so a tie resolves to the smaller one
    and a grid value snaps to itself.
    """
    x = value.cast("double")
    lo = F.lit(float(axis.lo))
    step = F.lit(float(axis.step))
    below = lo + F.floor((x - lo) / step) * step
    above = below + step
    nearest = F.when((above - x) < (x - below), above).otherwise(below)
    clamped = F.when(x <= lo, lo).when(x >= F.lit(float(axis.hi)), F.lit(float(axis.hi))).otherwise(nearest)
    return F.when(x.isNull(), F.lit(None)).otherwise(clamped).cast("int")
