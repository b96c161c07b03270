"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, followed by where the last ends."""
    if not isinstance(sizes, np.ndarray):
        sizes = np.fromiter(sizes, np.int64)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with so many parts each: every part's item, and its number within the item."""
    items = np.repeat(np.arange(len(counts)), counts)
    return items, np.arange(len(items)) - sizes_to_offsets(counts)[items]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any column; the first always does."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def rolling_reduce(
    values: np.ndarray, width: int, join: Callable[..., np.ndarray]
) -> np.ndarray:
    """Fold each run of ``width`` values. A pass joins two runs, which may overlap, into one."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = join(values[:-step], values[step:])
        covered = covered + step
    return values


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two values in this order."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(
        0xD6E8FEB86659FD93
    )
    return mixed ^ mixed >> np.uint64(32)


def chunk_slices(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive pieces whose sizes add up to at most ``limit``; a larger piece comes alone."""
    first = 0
    while first < len(bounds) - 1:
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, end)
        first = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``limit`` bytes of ``text``, or to a single row."""
    for batch in batches:
        for rows in chunk_slices(
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy()), limit
        ):
            yield batch[rows]
