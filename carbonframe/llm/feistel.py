"""A keyed permutation of the integers in [0, size), computed without a lookup table.

A Feistel network permutes the range up to the next power of four. Cycle walking reapplies it to
out-of-range values until they are in range (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). It is suitable for shuffling but is not cryptographically secure.
"""

from __future__ import annotations

import hashlib

import numpy as np

_NUM_ROUNDS = 8


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation selected by ``key``, or its inverse, to each index."""
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Only the numbers from 0 to {size - 1} are permuted.")
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    low_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    subkeys = np.frombuffer(
        hashlib.blake2b(key.encode(), digest_size=8 * _NUM_ROUNDS).digest(), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & low_mask
        for subkey in subkeys[::-1] if inverse else subkeys:
            left, right = right, left ^ (
                _splitmix64_finalize(right + subkey) & low_mask
            )
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published shifts and multipliers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
