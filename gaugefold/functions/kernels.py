"""Change point detection for daily series. It is iterative, so it runs in NumPy in Spark tasks."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Split gains within this relative tolerance differ only by rounding error and count as ties.
_TIE_TOLERANCE = 1e-12


def binary_segmentation(
    values: np.ndarray, min_size: int, max_ratio: float
) -> list[tuple[int, int]]:
    """Split ``values`` until no split reduces the squared error enough; return the index ranges."""
    segments, stack = [], [(0, len(values))]
    while stack:
        start, stop = stack.pop()
        if split := _find_best_split(values[start:stop], min_size, max_ratio):
            stack += [(start + split, stop), (start, start + split)]
        else:
            segments.append((start, stop))
    return segments


def _find_best_split(values: np.ndarray, min_size: int, max_ratio: float) -> int | None:
    count = len(values)
    if count < 2 * min_size or values.min() == values.max():
        return None
    centred = values - values.mean()
    centred -= centred.mean()
    left_sizes = np.arange(min_size, count - min_size + 1)
    # Centred values sum to zero, so the left sum alone determines a split's error reduction.
    gains = (
        np.cumsum(centred)[left_sizes - 1] ** 2
        * count
        / (left_sizes * (count - left_sizes))
    )
    best_idx = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
    min_gain = (1 - max_ratio) * np.square(centred).sum()
    return (
        int(left_sizes[best_idx])
        if gains[best_idx] > min_gain * (1 + _TIE_TOLERANCE)
        else None
    )
