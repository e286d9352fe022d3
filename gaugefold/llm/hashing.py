"""Word and sliding-window hashing utilities for use inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest


def build_translation_table(separators: Iterable[int] = ()) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = ord(" ")
    return bytes(table)


def hash_byte_strings(strings: list[bytes]) -> np.ndarray:
    """Hash each byte string to a signed 64-bit integer, matching Spark's ``LongType``."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings)).view(
        np.int64
    )


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``window_size``, at most doubling each step."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        yield step
        current_size += step


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of 64-bit values. Input shorter than a window yields no hashes."""
    for level, step in enumerate(_doubling_steps(window_size)):
        multiplier = xxh3_64_intdigest(b"", seed=level) >> 1 | 3
        values = values[:-step] * multiplier + values[step:]
    return values


def winnow(hashes: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the minimum hash in each sliding window, breaking ties by leftmost position.

    Returns the distinct selected positions and the first window that selected each. Selection
    depends only on a window's contents, so identical windows always select the same relative offset.
    """
    # Rank by the upper 32 bits of each hash and store its position in the lower 32 bits.
    sort_keys = hashes & -(1 << 32) | np.arange(len(hashes))
    for step in _doubling_steps(window_size):
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
    first_windows = np.flatnonzero(run_start_mask(sort_keys))
    return sort_keys[first_windows] & (1 << 32) - 1, first_windows


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start
