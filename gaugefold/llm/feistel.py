"""A keyed permutation of ``range(size)`` for any size, computed without a lookup table or sort.

A Feistel network permutes a domain whose size is a power of four. Cycle walking reapplies it to
out-of-range results until they fall within the target range (Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", 2002). It is intended for shuffling, not for cryptographic use.
"""

from hashlib import blake2b

import numpy as np

_ROUNDS = 8

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` to their positions in the permutation of ``range(size)`` defined by ``key``."""
    if np.any((indices < 0) | (indices >= size)):
        raise ValueError(f"Only numbers from 0 to {size - 1} can be permuted.")
    round_keys = np.frombuffer(
        blake2b(key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
    )
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (_mix(right + round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
