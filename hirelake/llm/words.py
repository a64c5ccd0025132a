"""Vectorized word tokenization and hashing for text batches, without per-word Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words stored as byte ranges of ``data``. Text ``i`` starts at word index ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def total(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return lengths_to_parent_indices(self.counts)

    def begins_window(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a full ``length``-word window within their text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(self.total) >= length

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each full word. Different seeds give independent hashes."""
        salts = mix64(self.lengths.astype(np.uint64) + np.uint64(seed << 32))
        hashes = mix64(self.read(self.starts, self.lengths) ^ salts)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        blocks = self.read(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        blocks = mix64(
            blocks
            ^ (salts[word_indices] + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        )
        hashes[long_words] += np.add.reduceat(
            blocks, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each range of ``data`` as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

    def values(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        boundaries = np.column_stack([self.starts, self.starts + self.lengths])
        words_and_separators = binary_array(
            self.data, np.append(boundaries, len(self.data))
        )
        return words_and_separators.take(np.arange(0, 2 * self.total, 2))

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the distinct words in first-seen order and each word's dictionary index."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, lower: bool = False, last_word: bytes = b"") -> Words:
    """Split on ASCII whitespace. ``lower`` lowercases A-Z only; nulls are treated as empty."""
    data, offsets = _concat_texts(texts, b" " + last_word + b" ")
    return _find_runs(data.lower() if lower else data, offsets, _IS_WORD_BYTE)


def split_terms(texts: pa.Array) -> Words:
    """Extract lowercase Unicode alphanumeric terms; nulls are treated as empty."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return _find_runs(*_concat_texts(normalized, b" "), _IS_TERM_BYTE)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` values."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_length += step
    return hashes


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from ``data``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of non-null string or binary values; inverts ``binary_array``."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def join_runs(
    values: pa.Array, offsets: np.ndarray, separator: bytes
) -> pa.StringArray:
    """Join the binary values between each pair of consecutive offsets into one string."""
    runs = pa.LargeListArray.from_arrays(offsets, values)
    return pc.binary_join(runs, pa.scalar(separator, values.type)).cast(pa.string())


def _concat_texts(texts: pa.Array, suffix: bytes) -> tuple[bytes, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    empty, suffix = (pa.scalar(value, texts.type) for value in (b"", suffix))
    data, offsets = bytes_and_offsets(pc.binary_join_element_wise(texts, empty, suffix))
    return data.tobytes() + b" " * 8, offsets


def _find_runs(data: bytes, offsets: np.ndarray, word_byte_table: bytes) -> Words:
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )
