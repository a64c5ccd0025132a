"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np
import pyarrow as pa

from hirelake.llm.arrays import (
    Arrays,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

# Each matrix cell is packed as score * _SCORE_SCALE + alignment start position.
_SCORE_SCALE = 2**28


def align(items: pa.ListArray, passages: pa.ListArray) -> Arrays:
    """Return each pair's best local alignment score and its start and end in the passage.

    The scoring matrices are concatenated horizontally and computed one row at a time, so memory
    scales with passage length rather than matrix size. Ties go to the latest, then shortest, span.
    """
    order = np.argsort(-items.value_lengths().to_numpy(), kind="stable")
    items = items.take(order)
    passages = passages.take(order)
    heights = items.value_lengths().to_numpy()
    widths = passages.value_lengths().to_numpy() + 1
    offsets = lengths_to_offsets(widths)
    pair_indices = lengths_to_parent_indices(widths)
    passage_words = np.insert(
        passages.flatten().to_numpy(), lengths_to_offsets(widths - 1)[:-1], 0
    )
    item_words = items.flatten().to_numpy()
    item_starts = lengths_to_offsets(heights)[pair_indices]

    initial_cells = concat_ranges(np.zeros_like(widths), widths)
    # This bias lets a cumulative maximum apply gap penalties without crossing pair boundaries.
    bias = _SCORE_SCALE * (
        -GAP_SCORE * np.arange(len(initial_cells))
        + lengths_to_offsets(MATCH_SCORE * heights + 1)[pair_indices]
    )
    cells = initial_cells.copy()
    best_cells = initial_cells.copy()
    for row in range(heights.max(initial=0)):
        num_active = np.count_nonzero(heights > row)
        cells = cells[: offsets[num_active]]
        active = slice(offsets[num_active])
        is_match = passage_words[active] == item_words[item_starts[active] + row]
        diagonal = np.roll(cells, 1) + np.where(
            is_match, MATCH_SCORE * _SCORE_SCALE, MISMATCH_SCORE * _SCORE_SCALE
        )
        diagonal[offsets[:num_active]] = 0
        cells = np.maximum(
            np.maximum(diagonal, cells + GAP_SCORE * _SCORE_SCALE),
            initial_cells[active],
        )
        cells = np.maximum.accumulate(cells + bias[active]) - bias[active]
        np.maximum(best_cells[active], cells, out=best_cells[active])

    pair_maxima = np.maximum.reduceat(best_cells, offsets[:-1])
    ends = np.minimum.reduceat(
        np.where(best_cells == pair_maxima[pair_indices], initial_cells, _SCORE_SCALE),
        offsets[:-1],
    )
    inverse_order = np.argsort(order)
    return tuple(
        values[inverse_order]
        for values in (*np.divmod(pair_maxima, _SCORE_SCALE), ends)
    )
