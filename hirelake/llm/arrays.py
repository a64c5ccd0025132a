"""NumPy helpers for the work within one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

Arrays = tuple[np.ndarray, ...]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_equal_runs(
    places: np.ndarray, values: np.ndarray, most: int
) -> Iterator[np.ndarray]:
    """Cut the places into runs of at most ``most``, within which their values are equal."""
    for run in np.split(places, np.flatnonzero(np.diff(values.take(places))) + 1):
        yield from (run[start : start + most] for start in range(0, len(run), most))


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct rows as they first appear; also give the first row of each number."""
    labels = pd.factorize(columns[0])[0]
    for column in columns[1:]:
        labels = pd.factorize(labels * len(labels) + pd.factorize(column)[0])[0]
    return labels, np.flatnonzero(np.diff(np.maximum.accumulate(labels), prepend=-1))


def min_per_label(
    labels: np.ndarray, firsts: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """The least value of each label of ``label_equal``."""
    least = values[firsts]
    np.minimum.at(least, labels, values)
    return least


def distinct_pairs(firsts: np.ndarray, seconds: np.ndarray) -> Arrays:
    """The different pairs of two arrays of 31-bit numbers, in ascending order."""
    pairs = np.sort(firsts << 32 | seconds)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def concatenate_columns(parts: Iterable[Arrays]) -> Arrays:
    """Join the first arrays of all parts, then the second ones, and so on."""
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def narrowed(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest unsigned type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
