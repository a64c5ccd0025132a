"""Per-symbol binary trees with one leaf for each vocabulary token.

A symbol's tokens are grouped into frequency bands and ranked within each band. The upper nodes
select a band using a Huffman code, so frequent tokens have short paths. The lower nodes select a
rank, one bit at a time. A token's path is therefore determined by its symbol, count and rank, and
the tree's representation has a bounded size regardless of vocabulary size.
"""

from collections import defaultdict
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from math import log
from typing import NamedTuple

import numpy as np

from hirelake.llm.arrays import (
    split_equal_runs,
    mix64,
    narrowed,
    lengths_to_offsets,
    concat_ranges,
)

# Counts in the same band share their leading bit and this many following bits.
_BAND_BITS = 4
_BANDS = 64 << _BAND_BITS
# Computing a path needs several times the memory of the result, so paths are built in batches.
_PATH_BATCH_SIZE = 4096
# The "way" field packs a node id followed by one bit for the branch direction.
_STEP_DTYPE = np.dtype([("way", np.uint32), ("log_odds", np.float32)])


class Paths(NamedTuple):
    """Flattened tree paths: path i is the ``depths[i]`` entries of ``steps`` at ``starts[i]``.

    Each step packs a hashed node id, the branch taken (1 or -1), and that branch's prior log odds
    into one integer, so a single memory read fetches all three.
    """

    starts: np.ndarray
    depths: np.ndarray
    steps: np.ndarray

    @property
    def forks(self) -> np.ndarray:
        return self.steps.view(_STEP_DTYPE)["way"] >> 1

    @property
    def turns(self) -> np.ndarray:
        return _branch_signs(self.steps.view(_STEP_DTYPE)["way"] & 1)

    @property
    def log_odds(self) -> np.ndarray:
        return self.steps.view(_STEP_DTYPE)["log_odds"]

    def take(self, indices: np.ndarray) -> "Paths":
        """Select paths by index, storing their steps in the same order."""
        starts = self.starts.take(indices)
        depths = self.depths.take(indices).astype(np.int64)
        return Paths(
            lengths_to_offsets(depths)[:-1],
            depths,
            self.steps.take(concat_ranges(starts, depths)),
        )

    def abreast(self, indices: np.ndarray) -> np.ndarray:
        """Return the steps of equal-depth paths as a matrix with one row per level."""
        levels = np.arange(self.depths[indices[0]], dtype=np.int64)[:, None]
        return self.steps.take(self.starts.take(indices) + levels)


class TokenTree(NamedTuple):
    """Sorted band ``keys``, the number of tokens in each band, and the path to each band."""

    keys: np.ndarray
    sizes: np.ndarray
    to_bands: Paths

    def paths(
        self, symbols: np.ndarray, counts: np.ndarray, ranks: np.ndarray
    ) -> Paths:
        """Compute the path from each token's symbol to its leaf."""
        keys = symbols * _BANDS + frequency_band(counts)
        key_to_index = np.zeros(self.keys[-1] + 1, np.int32)
        key_to_index[self.keys] = np.arange(len(self.keys))
        bands = key_to_index.take(keys)
        band_depths = narrowed(self.to_bands.depths).take(bands)
        rank_depths = narrowed(_rank_depths(self.sizes.take(bands), ranks))
        depths = narrowed(band_depths.astype(np.int64) + rank_depths)
        # Batch paths that have the same band depth and the same rank depth.
        shape_keys = narrowed(band_depths.astype(np.int64) << 8 | rank_depths)
        starts = np.empty_like(keys)
        steps = np.empty(depths.sum(), np.int64)
        offset = 0
        for batch in split_equal_runs(
            np.argsort(shape_keys, kind="stable"), shape_keys, _PATH_BATCH_SIZE
        ):
            rank_steps = _rank_paths(
                keys[batch],
                self.sizes[bands[batch]],
                ranks[batch],
                int(rank_depths[batch[0]]),
            )
            batch_steps = np.concatenate(
                [self.to_bands.abreast(bands[batch]), rank_steps]
            )
            starts[batch] = offset + len(batch_steps) * np.arange(len(batch))
            steps[offset : offset + batch_steps.size].reshape(batch_steps.T.shape)[
                :
            ] = batch_steps.T
            offset += batch_steps.size
        return Paths(starts, depths, steps)


def frequency_band(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale bands. Each small count, including 0, gets its own band."""
    counts = counts.astype(np.int64)
    shift = np.maximum(np.frexp(counts)[1] - 1 - _BAND_BITS, 0)
    return (shift << _BAND_BITS) + (counts >> shift)


def build_token_tree(bands: Iterable[tuple[int, int, int, float]]) -> TokenTree:
    """Build the tree from (symbol, band, number of tokens, total weight) tuples."""
    bands, heaps = sorted(bands), defaultdict(list)
    for index, (symbol, _, _, weight) in enumerate(bands):
        heaps[symbol].append((weight, [index]))
    steps = [[] for _ in bands]
    for symbol, heap in heaps.items():
        heapify(heap)
        while len(heap) > 1:
            (left_weight, left), (right_weight, right) = heappop(heap), heappop(heap)
            for sign, subtree in ((1, left), (-1, right)):
                for index in subtree:
                    steps[index].append(
                        (
                            -1 - symbol,
                            len(heap),
                            sign,
                            sign * log(left_weight / right_weight),
                        )
                    )
            heappush(heap, (left_weight + right_weight, left + right))
    roots, node_offsets, signs, log_odds = np.reshape(
        [step for path in steps for step in path], (-1, 4)
    ).T
    node_ids = _base_node_ids(roots) + node_offsets.astype(np.uint32)
    depths = np.array([len(path) for path in steps])
    band_paths = Paths(
        lengths_to_offsets(depths)[:-1],
        depths,
        _pack_steps(node_ids, signs < 0, log_odds),
    )
    keys = np.array([symbol * _BANDS + band for symbol, band, _, _ in bands])
    sizes = np.array([size for _, _, size, _ in bands])
    return TokenTree(keys, sizes, band_paths)


def _rank_depths(sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    full_levels = np.frexp(sizes)[1].astype(np.int64) - 1
    return full_levels + (ranks | 1 << full_levels < sizes)


def _rank_paths(
    keys: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Build paths within bands. Each node splits ranks with the same low bits on the next bit."""
    depths = _rank_depths(sizes, ranks)
    levels = np.arange(depth)[:, None]
    bits = 1 << levels
    low_bits = ranks & (bits - 1)
    branch_bits = ranks & bits > 0
    leaf_counts = (sizes - low_bits + (bits - 1)) >> levels
    log_odds = _branch_signs(branch_bits) * np.log(
        ((leaf_counts + 1) >> 1) / (leaf_counts >> 1), dtype=np.float32
    )
    return _pack_steps(
        _base_node_ids(keys) + (bits + low_bits).astype(np.uint32),
        branch_bits,
        log_odds,
    )


def _base_node_ids(roots: np.ndarray) -> np.ndarray:
    """Hash each root to a base id. Its nodes get consecutive ids to keep their weights adjacent."""
    return mix64(roots.astype(np.int64).view(np.uint64)).astype(np.uint32)


def _branch_signs(branch_bits: np.ndarray) -> np.ndarray:
    return 1 - 2 * branch_bits.astype(np.float32)


def _pack_steps(
    node_ids: np.ndarray, branch_bits: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    steps = np.empty(node_ids.shape, _STEP_DTYPE)
    steps["way"], steps["log_odds"] = node_ids << 1 | branch_bits, log_odds
    return steps.view(np.int64)
