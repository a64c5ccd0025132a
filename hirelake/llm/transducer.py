"""A minimal acyclic finite-state transducer (FST) from words to token ids, in one flat array.

Each arc consumes a byte and emits token ids. Ids are emitted as soon as all words through an arc
share them, and equivalent states are merged, so words share both prefixes and suffixes (Mihov and
Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001). The array needs
no deserialization, so all workers on a machine share one memory-mapped copy.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from hirelake.llm.arrays import Arrays, lengths_to_offsets, concat_ranges

# End-of-word sentinel. This byte never occurs in valid UTF-8.
_END = 0xFF
# Number of 32-bit masks in the bitmap of a state's 256 possible arcs.
_MASKS = 8


class Transducer(NamedTuple):
    """An FST that starts at its last state. An arc's index is the number of set bits before it."""

    masks: np.ndarray
    arcs_before: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @property
    def states(self) -> int:
        return len(self.masks) // _MASKS

    def to_bytes(self) -> bytes:
        return np.concatenate([list(map(len, self)), *self]).astype("<u4").tobytes()

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> Arrays:
        """Look up all words delimited by ``offsets`` in one vectorized traversal.

        Returns a mask of known words, their concatenated token ids, and their token counts.
        """
        input_bytes = np.insert(data, offsets[1:], _END)
        arcs = np.zeros(len(input_bytes), np.int64)
        path_lengths = np.diff(offsets) + 1
        accepted = np.zeros(len(input_bytes), bool)
        positions = lengths_to_offsets(path_lengths)[:-1]
        states = np.full(len(positions), self.states - 1)
        while len(positions):
            labels = input_bytes[positions]
            mask_indices = states * _MASKS + (labels >> 5)
            bits = np.uint32(1) << (labels & 31)
            masks = self.masks[mask_indices]
            arcs[positions] = self.arcs_before[mask_indices] + np.bitwise_count(
                masks & (bits - 1)
            )
            has_arc = (masks & bits) > 0
            is_last = labels == _END
            accepted[positions[has_arc & is_last]] = True
            positions = positions[has_arc & ~is_last]
            states = self.targets[arcs[positions]].astype(np.int64)
            positions = positions + 1
        is_known = accepted[lengths_to_offsets(path_lengths)[1:] - 1]
        arcs = arcs[np.repeat(is_known, path_lengths)]
        starts = self.output_offsets[arcs].astype(np.int64)
        output_lengths = self.output_offsets[arcs + 1] - starts
        token_counts = np.diff(
            lengths_to_offsets(output_lengths)[
                lengths_to_offsets(path_lengths[is_known])
            ]
        )
        return (
            is_known,
            self.outputs[concat_ranges(starts, output_lengths)].astype(np.int32),
            token_counts,
        )


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> Transducer:
    """Build the minimal transducer from words to token ids. Recurses once per byte of a word."""
    state_ids: dict[tuple, int] = {}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            group = list(group)
            prefix = _common_prefix([ids for _, ids in group])
            target = build_state([] if label == _END else group, depth + 1, len(prefix))
            arcs.append((label, prefix[n_emitted:], target))
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    build_state(
        sorted((word + bytes([_END]), tuple(ids)) for word, ids in entries.items()),
        0,
        0,
    )
    has_arc = np.zeros((len(state_ids), 32 * _MASKS), bool)
    for state, arcs in enumerate(state_ids):
        for label, _, _ in arcs:
            has_arc[state, label] = True
    masks = np.packbits(has_arc, bitorder="little").view("<u4")
    outputs = [output for arcs in state_ids for _, output, _ in arcs]
    return Transducer(
        masks,
        lengths_to_offsets(np.bitwise_count(masks))[:-1],
        np.array([target for arcs in state_ids for _, _, target in arcs], np.int64),
        lengths_to_offsets(np.array(list(map(len, outputs)), np.int64)),
        np.array([token for output in outputs for token in output], np.int64),
    )


def mmap_transducer(path: str) -> Transducer:
    """Memory-map a transducer serialized with ``Transducer.to_bytes``."""
    values = np.asarray(np.memmap(path, "<u4", "r"))
    n_fields = len(Transducer._fields)
    return Transducer(*np.split(values[n_fields:], np.cumsum(values[: n_fields - 1])))


def _common_prefix(sequences: list[tuple]) -> tuple:
    prefix = min(sequences)
    max_sequence = max(sequences)
    while prefix != max_sequence[: len(prefix)]:
        prefix = prefix[:-1]
    return prefix
