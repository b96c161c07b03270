"""Suffix sorting to a fixed depth by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
All buckets at the same depth are refined together so that sorting is vectorized in NumPy.
"""

import numpy as np

_GRAM_BYTES = 8


def pack_prefix_bytes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Pack ``n_bytes`` bytes (at most 8) from each position into an integer, padding with zeros."""
    padded = np.concatenate([data, np.zeros(_GRAM_BYTES, np.uint8)])
    prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    return prefixes >> np.uint64(8 * (_GRAM_BYTES - n_bytes))


def suffix_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket pointer: the start index of its bucket in the suffix array.

    Suffixes of at least ``depth`` bytes share a bucket if and only if their first ``depth`` bytes
    are equal.
    """
    prefix_len = min(depth, _GRAM_BYTES)
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = np.arange(len(data))
    unsorted = _split_buckets(
        pointers, suffixes, suffixes, pack_prefix_bytes(data, prefix_len)
    )
    _refine_buckets(pointers, *unsorted, prefix_len, depth)
    return pointers[: len(data)]


def _refine_buckets(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    positions: np.ndarray,
    prefix_len: int,
    depth: int,
) -> None:
    """Recursively sort buckets sharing ``prefix_len`` bytes by the pointers at a later offset.

    Each level's pointers become the next level's sort keys, doubling the compared prefix length.
    """
    if prefix_len == depth or not len(suffixes):
        return
    offset = min(prefix_len, depth - prefix_len)
    keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
    _refine_buckets(
        pointers,
        *_split_buckets(pointers, suffixes, positions, keys),
        prefix_len + offset,
        depth
    )


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, update ``pointers`` in place, and return tied suffixes and their positions."""
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    pointers[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
    tied_indices = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
    return suffixes[tied_indices], positions[tied_indices]
