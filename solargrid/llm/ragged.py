"""Lists of numbers of different lengths, held flat in NumPy arrays."""

from __future__ import annotations

import numpy as np


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Where each list begins in the flat array, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def take_lists(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The lists ``flat[start : start + length]`` one after another."""
    shift = starts - bounds_of(lengths)[:-1]
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]
