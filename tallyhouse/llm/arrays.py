"""NumPy helpers for hashing, run-length encoding and ranges."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct inputs produce distinct hashes."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _FIRST_MULTIPLIER
    mixed = (mixed ^ (mixed >> 27)) * _SECOND_MULTIPLIER
    return mixed ^ (mixed >> 31)


def rolling_hashes(
    values: np.ndarray, width: int, dtype: type = np.uint64
) -> np.ndarray:
    """Hash each sliding window of ``width`` values in O(log width) passes. The high bits are the best mixed."""
    multipliers = iter(mix64(np.arange(width.bit_length() + 1)).astype(dtype) | 1)
    hashes, current_width = values.astype(dtype), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * next(multipliers)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    hashes *= next(multipliers)
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_range_start], max_stops[np.roll(is_range_start, -1)]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    match_indices = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[match_indices]] = mask[order[match_indices + 1]] = True
    return mask
