"""Annual yield of orientations that were not downloaded, estimated from those that were.

Yield changes smoothly with the direction that a module faces. Each site's measured yields are fitted by a few
smooth terms of tilt and azimuth, all of which agree for every azimuth of a flat module and for both ends of the
azimuth axis. A measured orientation is estimated without its own value, which shows how far the others can be
trusted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.calendar import hours_in_year
from solargrid.functions.numeric import not_nan
from solargrid.operators.requests import with_grid
from solargrid.sources.hourly import SERIES_KEY

# A series cut off or with gaps understates its year; this share of the hours must be there.
LEAST_HOURS = 0.98
# Twice the number of terms. With fewer measured orientations there is no estimate.
LEAST_MEASURED = 14
# Keeps terms small that the measured orientations say little about.
_DAMPING = 1e-4


def measured_yields(yearly_counts: DataFrame) -> DataFrame:
    """Mean annual energy of every series whose years are all complete: series key and ``E_y_measured``."""
    whole = F.col("n_facts") >= hours_in_year(F.col("year")) * LEAST_HOURS
    series = yearly_counts.groupBy(*SERIES_KEY).agg(F.avg("E_y").alias("E_y_measured"), F.every(whole).alias("_whole"))
    return series.where(F.col("_whole") & not_nan(F.col("E_y_measured"))).drop("_whole")


def _terms(tilt: np.ndarray, azimuth: np.ndarray) -> np.ndarray:
    """The module's direction (up, south, west) and products of its parts."""
    t, a = np.radians(tilt), np.radians(azimuth)
    up, south, west = np.cos(t), np.sin(t) * np.cos(a), np.sin(t) * np.sin(a)
    return np.stack([np.ones(len(t)), up, south, west, up * up, south * up, south * south - west * west], axis=1)


def estimate_site(cells: pd.DataFrame) -> pd.DataFrame:
    """Adds ``E_y_estimate`` to the grid cells of one site; null if too few of them are measured."""
    y = cells["E_y_measured"].to_numpy(float, na_value=np.nan)
    known = ~np.isnan(y)
    estimate = np.full(len(cells), np.nan)
    if known.sum() >= LEAST_MEASURED:
        terms = _terms(cells["tilt"].to_numpy(float), cells["azimuth"].to_numpy(float))
        x = terms[known]
        damping = np.diag([0.0] + [_DAMPING * len(x)] * (x.shape[1] - 1))
        solve = np.linalg.pinv(x.T @ x + damping) @ x.T
        estimate = terms @ (solve @ y[known])
        # Leaving a value out moves its own estimate by its residual times its influence.
        influence = np.minimum(np.einsum("ij,ji->i", x, solve), 1 - 1e-9)
        estimate[known] = y[known] - (y[known] - estimate[known]) / (1 - influence)
        estimate = np.maximum(estimate, 0.0)
    return cells.assign(E_y_estimate=estimate)


def complete_surface(sites: DataFrame, measured: DataFrame) -> DataFrame:
    """Every grid cell of ``sites(site_id)`` with its measured yield and an estimate from the other cells.

    ``measured`` holds one dataset per site. A site is one group of at most as many rows as the grid has cells.
    """
    cells = with_grid(sites.select("site_id")).join(
        measured.select("site_id", "tilt", "azimuth", "E_y_measured"), ["site_id", "tilt", "azimuth"], "left"
    )
    return cells.groupBy("site_id").applyInPandas(
        estimate_site, "site_id STRING, tilt INT, azimuth INT, E_y_measured DOUBLE, E_y_estimate DOUBLE"
    )
