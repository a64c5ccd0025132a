"""A hashed maximum-entropy model of the next token, with a class-factored softmax.

There are ``width`` classes of ``width`` symbols each, and P(symbol | context) is the product of
P(class | context) and P(symbol | class, context) (Goodman, "Classes for Fast Maximum Entropy
Training", 2001). When tokens share a symbol, P(token | symbol, context) is a hierarchical softmax
over the nodes of a ``token_tree``. Each context feature is hashed to one weight row per softmax
and one weight per node, so a position accesses few weights regardless of vocabulary size.
"""

from collections.abc import Iterator
from math import gcd
from typing import NamedTuple

import numpy as np

from hirelake.llm.arrays import (
    GOLDEN_GAMMA,
    split_equal_runs,
    mix64,
    narrowed,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from hirelake.llm.token_tree import Paths

_MINIBATCH_SIZE = 4096
_LEARNING_RATE = 0.7
# Pseudo-count added to each row's update count, which keeps the weights of rare features small.
_PRIOR_EXAMPLES = 50
# Cap a row's update at this multiple of its mean gradient, however often it occurs in a minibatch.
_MAX_STEP_SIZE = 1.5
_CACHE_LINE_BYTES = 64
# A tile of this many rows stays in the L1 cache while it is updated column by column.
_ROWS_PER_TILE = 256
# Not a dtype object: ``np.add.at`` is about 30 times slower with one that was pickled for a task.
_NODE_DTYPE = [("weight", np.float32), ("uses", np.uint32)]


class Features(NamedTuple):
    """``patterns`` are lookback distances: (1,) and (1, 2) are n-grams, (2,) and (3,) skip-grams."""

    patterns: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 16
    hash_bits: int = 18

    @property
    def symbols(self) -> int:
        return self.width**2

    @property
    def rows(self) -> int:
        """Number of weight rows: the first half for tree nodes, the second for the softmaxes."""
        return 2 << self.hash_bits

    @property
    def fork_mask(self) -> int:
        """Bit mask that maps a hash to the index of a tree node's weight."""
        return (1 << (self.rows * self.width // 2).bit_length() - 1) - 1


class Tokens(NamedTuple):
    """The token label at each position, plus the hash and tree path for each label."""

    labels: np.ndarray
    hashes: np.ndarray
    paths: Paths


class MaxEnt(NamedTuple):
    """Maximum-entropy model that reduces to the symbol ``prior`` when all ``weights`` are zero.

    If ``tokens`` is omitted, each symbol is treated as one token.
    """

    features: Features
    prior: np.ndarray
    weights: np.ndarray

    def __reduce__(self) -> tuple:
        """Ensure the weights are cache-aligned when a task unpickles the model."""
        return self._restored, tuple(self)

    @classmethod
    def _restored(
        cls, features: Features, prior: np.ndarray, weights: np.ndarray
    ) -> "MaxEnt":
        return cls(features, prior, _cache_aligned_copy(weights))

    def log10_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray, tokens: Tokens | None = None
    ) -> np.ndarray:
        """Return log10 P(token | context) for concatenated sequences of the given lengths."""
        result = np.zeros(len(symbols))
        mask = self.features.fork_mask
        node_weights, row_weights = np.split(self.weights, 2)
        softmaxes = _ClassFactoredSoftmax(self.features, self.prior, row_weights)
        contexts = _Contexts(self.features, symbols, lengths, tokens)
        depths = (
            tokens.paths.depths.take(tokens.labels)
            if tokens
            else np.zeros_like(symbols)
        )
        # Batch by depth so the paths form a matrix, and sort by symbol for cache locality.
        for positions in split_equal_runs(
            np.lexsort([narrowed(symbols), depths]), depths, _MINIBATCH_SIZE
        ):
            keys, log_probs = contexts.keys(positions), np.zeros(len(positions))
            for _, exp_logits, normalizers, targets in softmaxes.predict(
                keys, symbols.take(positions)
            ):
                log_probs += np.log10(exp_logits.take(targets) / normalizers)
            if depth := int(depths[positions[0]]):
                paths = tokens.paths.take(tokens.labels.take(positions))
                nodes = (
                    (paths.forks & mask).astype(np.int64).reshape(len(positions), depth)
                )
                weight_indices = (
                    key[:, None] ^ nodes for key in keys.view(np.int64) & mask
                )
                weight_sums = sum(
                    node_weights.take(indices.ravel(), mode="wrap")
                    for indices in weight_indices
                )
                inverse_odds = _odds_against(weight_sums, paths.turns, paths.log_odds)
                log_probs -= np.log10(1 + inverse_odds).reshape(nodes.shape) @ np.ones(
                    depth
                )
            result[positions] = log_probs
        return result


class SgdTrainer:
    """Minibatch gradient ascent on a copy of a model's weights.

    Training is bound by memory latency, so each node's weight is stored next to its update count,
    which is incremented on read. Indices are always in range; ``wrap`` is used only for speed.
    """

    def __init__(self, start: MaxEnt):
        node_weights, row_weights = np.split(start.weights, 2)
        self._features = start.features
        self._forks = np.zeros(node_weights.size, _NODE_DTYPE)
        self._forks["weight"] = node_weights.ravel()
        self._softmaxes = _ClassFactoredSoftmax(
            start.features, start.prior, _cache_aligned_copy(row_weights)
        )
        self._row_uses = np.zeros(len(row_weights), np.uint32)

    def learn(self, symbols: np.ndarray, lengths: np.ndarray, tokens: Tokens) -> None:
        """Train for one pass over concatenated sequences of the given lengths."""
        contexts = _Contexts(self._features, symbols, lengths, tokens)
        order = np.random.default_rng(0).permutation(len(symbols))
        for offset in range(0, len(order), _MINIBATCH_SIZE):
            positions = np.sort(order[offset : offset + _MINIBATCH_SIZE])
            keys = contexts.keys(positions)
            for prediction in self._softmaxes.predict(keys, symbols.take(positions)):
                self._move_rows(*prediction)
            self._move_forks(keys, tokens.paths.take(tokens.labels.take(positions)))

    def change_from(self, weights: np.ndarray) -> np.ndarray:
        """Return the learned weights minus ``weights``, in half precision."""
        rows = self._softmaxes.weights
        delta = np.empty(weights.shape, np.float16)
        learned = self._forks["weight"].reshape(rows.shape), rows
        for current, baseline, out in zip(
            learned, np.split(weights, 2), np.split(delta, 2), strict=True
        ):
            np.subtract(current, baseline, out=out)
        return delta

    def _move_rows(
        self,
        rows: np.ndarray,
        exp_logits: np.ndarray,
        normalizers: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        gradient = np.divide(exp_logits, -normalizers[:, None], out=exp_logits)
        gradient.ravel()[targets] += 1
        # View the weights as complex numbers to update two per addition.
        pairs = self._softmaxes.weights.view(np.complex64)
        num_columns = self._features.width // 2
        tile_size = gcd(len(gradient), _ROWS_PER_TILE)
        tiles = (
            gradient.view(np.complex64)
            .reshape(-1, tile_size, num_columns)
            .mT.copy()
            .view(np.float32)
        )
        for row in rows:
            counts_before = self._row_uses.take(row, mode="wrap")
            np.add.at(self._row_uses, row, np.uint32(1))
            rates = _learning_rates(
                counts_before, self._row_uses.take(row, mode="wrap")
            )
            steps = tiles * np.column_stack([rates, rates]).reshape(
                -1, 1, 2 * tile_size
            )
            indices = (row * num_columns).reshape(-1, 1, tile_size) + np.arange(
                num_columns
            )[:, None]
            np.add.at(pairs.ravel(), indices.ravel(), steps.view(np.complex64).ravel())

    def _move_forks(self, keys: np.ndarray, paths: Paths) -> None:
        mask = self._features.fork_mask
        path_indices = lengths_to_parent_indices(paths.depths)
        nodes = (paths.forks & mask).astype(np.int64)
        records = self._forks.view(np.int64)
        weight_sums = np.zeros(len(path_indices), np.float32)
        updates = []
        for key in keys.view(np.int64) & mask:
            indices = key.take(path_indices, mode="wrap")
            indices ^= nodes
            before = records.take(indices, mode="wrap").view(_NODE_DTYPE)
            np.add.at(self._forks["uses"], indices[::-1], np.uint32(1))
            after = records.take(indices, mode="wrap").view(_NODE_DTYPE)
            weight_sums += before["weight"]
            updates.append((indices, _learning_rates(before["uses"], after["uses"])))
        branch_signs = paths.turns
        gradient = branch_signs - branch_signs / (
            1 + _odds_against(weight_sums, branch_signs, paths.log_odds)
        )
        for indices, rates in updates:
            rates *= gradient
            np.add.at(self._forks["weight"], indices, rates)


class _ClassFactoredSoftmax:
    """Softmax over classes, then over a class's symbols, using the second half of the weights."""

    def __init__(self, features: Features, prior: np.ndarray, weights: np.ndarray):
        prior = prior.reshape(features.width, features.width)
        self.features, self.weights = features, weights
        self._class_bias = np.log(prior.sum(axis=1)).astype(np.float32)[None]
        self._member_bias = np.log(prior / prior.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def predict(self, keys: np.ndarray, symbols: np.ndarray) -> Iterator[tuple]:
        """Yield each softmax's row indices, exp(logits), normalizers and flat target indices."""
        width = self.features.width
        bits = self.features.hash_bits
        classes = symbols.astype(np.int64) // width
        offsets = np.arange(len(symbols)) * width
        members = symbols - classes * width
        factors = (
            (keys, self._class_bias.repeat(len(symbols), 0), classes),
            (
                keys + (classes + 1).astype(np.uint64),
                self._member_bias.take(classes, 0),
                members,
            ),
        )
        for keys, logits, targets in factors:
            rows = (keys * GOLDEN_GAMMA >> (64 - bits)).view(np.int64)
            for row in rows:
                logits += self.weights.take(row, axis=0)
            exp_logits = np.exp(logits, out=logits)
            yield rows, exp_logits, exp_logits @ np.ones(
                width, np.float32
            ), offsets + targets


class _Contexts:
    """The preceding tokens of each position. Sequences are left-padded with a start token."""

    def __init__(
        self,
        features: Features,
        symbols: np.ndarray,
        lengths: np.ndarray,
        tokens: Tokens | None,
    ):
        self._patterns = features.patterns
        self._seeds = mix64(np.arange(1, len(self._patterns) + 1, dtype=np.uint64))[
            :, None
        ]
        self._distances = {
            distance for pattern in self._patterns for distance in pattern
        }
        max_distance = max(self._distances, default=0)
        self._gaps = narrowed(max_distance * np.arange(1, len(lengths) + 1)).repeat(
            lengths
        )
        hashes = (
            tokens.hashes.take(tokens.labels) if tokens else symbols.astype(np.uint64)
        )
        self._hashes = np.insert(
            hashes,
            lengths_to_offsets(lengths)[:-1].repeat(max_distance),
            features.symbols,
        )

    def keys(self, positions: np.ndarray) -> np.ndarray:
        """Return the context hashes at ``positions``, one row per pattern."""
        keys = self._seeds.repeat(len(positions), axis=1)
        padded_positions = positions + self._gaps.take(positions)
        lagged_hashes = {
            distance: self._hashes.take(padded_positions - distance)
            for distance in self._distances
        }
        for key, pattern in zip(keys, self._patterns, strict=True):
            for distance in pattern:
                key[:] = mix64(key + lagged_hashes[distance])
        return keys


def _odds_against(
    weights: np.ndarray, branch_signs: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    return np.exp(-(weights * branch_signs + log_odds))


def _learning_rates(counts_before: np.ndarray, counts_after: np.ndarray) -> np.ndarray:
    """Compute per-weight learning rates from the update counts before and after a minibatch."""
    return np.minimum(
        _LEARNING_RATE / np.sqrt(counts_after.astype(np.float32) + _PRIOR_EXAMPLES),
        _MAX_STEP_SIZE / (counts_after - counts_before).astype(np.float32),
    )


def _cache_aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a copy aligned to a cache line, so that no row spans more lines than necessary."""
    buffer = np.empty(weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        weights.shape, weights.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = weights
    return aligned
