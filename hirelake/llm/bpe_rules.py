"""Vectorized byte-pair encoding (BPE) for tokenizers with an end-of-word suffix."""

import json
import re
from array import array
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from hirelake.llm.arrays import Arrays, concatenate_columns, lengths_to_offsets
from hirelake.llm.words import bytes_and_offsets

_NO_MERGE = np.iinfo(np.int32).max
_NO_ID = -1
# Each vectorized pass scans all unfinished pieces, so fall back to a heap after this many passes.
_JOINT_PASSES = 96
# Larger than any token id and odd, so pair keys are unique and well distributed in a hash table.
_PAIR_FACTOR = 2_654_435_761
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_TO_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
# Latin, Greek (except capital sigma), Cyrillic, punctuation, kana, Han and Hangul characters
# that need no NFC composition and behave the same in all recent Unicode versions.
_PLAIN_WORD = (
    r"^[!-~\x{A1}-\x{24F}\x{391}-\x{3A1}\x{3A4}-\x{3CE}\x{400}-\x{45F}\x{2010}-\x{2027}"
    r"\x{3001}-\x{3003}\x{3041}-\x{3096}\x{30A1}-\x{30FC}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]*$"
)


class Splitter(NamedTuple):
    """Pre-tokenizes words into normalized pieces. Merges never cross a piece boundary."""

    pattern: str
    special_ids: dict[str, int]
    normalizer: Normalizer
    pre_tokenizer: PreTokenizer

    def split(self, words: pa.Array) -> pa.ListArray:
        """Split each word into pieces, keeping each special token as a separate piece."""
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        for special_token in self.special_ids:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        fallback_words = words.filter(pc.invert(is_plain)).to_pylist()
        pieces = pa.concat_arrays(
            [
                pa.array(
                    list(map(self._split_any, fallback_words)), pa.list_(pa.string())
                ),
                self._split_plain(words.filter(is_plain)),
            ]
        )
        return restore_order(pieces, np.argsort(np.asarray(is_plain), kind="stable"))

    def _split_plain(self, words: pa.Array) -> pa.ListArray:
        lines, _ = bytes_and_offsets(pc.binary_join_element_wise(words, "", "\n"))
        matches = regex.findall(f"\n|{self.pattern}", lines.tobytes().decode().lower())
        matches = pa.array(matches, pa.string())
        is_piece = pc.not_equal(matches, "\n")
        separators = np.flatnonzero(~np.asarray(is_piece))
        offsets = np.append(0, separators - np.arange(len(separators)))
        return pa.ListArray.from_arrays(offsets, matches.filter(is_piece))

    def _split_any(self, word: str) -> list[str]:
        """Split a word using the tokenizer's own Unicode tables (a much slower fallback)."""
        specials = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        pieces = []
        for part in re.split(f"({specials})", word) if specials else [word]:
            if part in self.special_ids:
                pieces.append(part)
            else:
                splits = self.pre_tokenizer.pre_tokenize_str(
                    self.normalizer.normalize_str(part)
                )
                pieces += [piece for piece, _ in splits]
        return pieces


class Merges(NamedTuple):
    """BPE merges ordered by rank, plus the token ids of non-final and final bytes of a piece."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: pd.Index
    products: np.ndarray

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> Arrays:
        """Repeatedly merge the lowest-rank pair in each piece until no merge applies.

        ``offsets`` delimits the pieces, which must be non-empty. Returns the piece indices in
        completion order, their token ids, and the token count of each piece.
        """
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        ids = np.where(is_last, self.final_ids[data], self.inner_ids[data])
        ranks = np.zeros(len(ids), np.int32)
        is_new = np.ones(len(ids), bool)
        pieces = np.arange(len(offsets) - 1)
        finished = [(pieces[:0], ids[:0], offsets[:0])]
        while len(pieces) and len(finished) <= _JOINT_PASSES:
            is_new[:-1] |= is_new[1:]
            stale = np.flatnonzero(is_new & ~is_last)
            new_ranks = self.pairs.get_indexer(_pair_keys(ids[stale], ids[stale + 1]))
            ranks[stale] = np.where(new_ranks < 0, _NO_MERGE, new_ranks)
            ranks[is_last] = _NO_MERGE

            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            is_done = min_ranks == _NO_MERGE
            min_ranks = np.repeat(min_ranks, lengths)
            keep = min_ranks != _NO_MERGE
            finished.append((pieces[is_done], ids[~keep], lengths[is_done]))

            lefts = _drop_overlapping_merges(
                np.flatnonzero(keep & (ranks == min_ranks))
            )
            ids[lefts], is_last[lefts] = self.products[ranks[lefts]], is_last[lefts + 1]
            is_new = np.zeros(len(ids), bool)
            is_new[lefts], keep[lefts + 1] = True, False
            keep = np.flatnonzero(keep)
            pieces = pieces[~is_done]
            ids = ids[keep]
            ranks = ranks[keep]
            is_last = is_last[keep]
            is_new = is_new[keep]
        if len(pieces):
            pair_ranks = {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
            rest = np.split(ids, np.flatnonzero(is_last)[:-1] + 1)
            rest = [self._merge_by_queue(piece, pair_ranks) for piece in rest]
            finished.append(
                (pieces, np.concatenate(rest), np.array(list(map(len, rest))))
            )
        return concatenate_columns(finished)

    def _merge_by_queue(
        self, piece: np.ndarray, pair_ranks: dict[int, int]
    ) -> np.ndarray:
        """Merge one piece using a heap and a linked list, so a merge only updates its neighbors."""
        ids = array("i", np.pad(piece, 1, constant_values=_NO_ID).tobytes())
        prev = array("i", range(-1, len(ids) - 1))
        next_ = array("i", range(1, len(ids) + 1))
        rank_heap: list[int] = []
        positions_by_rank: dict[int, array] = {}

        def get_rank(left: int) -> int | None:
            return pair_ranks.get(ids[left] * _PAIR_FACTOR + ids[next_[left]])

        def enqueue_pair(left: int) -> None:
            if (rank := get_rank(left)) in positions_by_rank:
                positions_by_rank[rank].append(left)
            elif rank is not None:
                positions_by_rank[rank] = array("i", [left])
                heappush(rank_heap, rank)

        for left in range(1, len(piece)):
            enqueue_pair(left)
        while rank_heap:
            rank = heappop(rank_heap)
            merged_id = int(self.products[rank])
            for left in sorted(positions_by_rank.pop(rank)):
                if get_rank(left) == rank:
                    right = next_[left]
                    ids[left], ids[right] = merged_id, _NO_ID
                    next_[left], prev[next_[right]] = next_[right], left
                    enqueue_pair(prev[left])
                    enqueue_pair(left)
        merged = np.frombuffer(ids, np.int32)
        return merged[merged != _NO_ID]


class BpeRules(NamedTuple):
    """BPE tokenizer rules. ``tokens`` maps each id to its string in the tokenizer file."""

    splitter: Splitter
    merges: Merges
    tokens: list[str | None]
    word_end: str


def bytes_to_unicode() -> list[str]:
    """Return the printable character that represents each byte in a token string."""
    unprintable = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
    return [
        chr(256 + unprintable.index(b) if b in unprintable else b) for b in range(256)
    ]


def load_rules(path: str) -> BpeRules:
    """Load lowercasing BPE rules with an end-of-word suffix from a ``tokenizers`` file."""
    tokenizer = Tokenizer.from_file(path)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    word_suffix = model.get("end_of_word_suffix")
    if not (
        word_suffix
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[1].items() >= _TO_BYTES.items()
    ):
        raise ValueError(
            f"{path} is no lower-casing byte-pair tokenizer with word ends"
        )

    vocabulary = model["vocab"]
    merges = [
        [vocabulary[token] for token in (*pair, "".join(pair))]
        for pair in model["merges"]
    ]
    left_ids, right_ids, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
    inner_ids, final_ids = (
        np.array([vocabulary[char + suffix] for char in bytes_to_unicode()], np.int32)
        for suffix in ("", word_suffix)
    )
    return BpeRules(
        Splitter(
            steps[0]["pattern"]["Regex"],
            {token["content"]: token["id"] for token in config["added_tokens"]},
            tokenizer.normalizer,
            tokenizer.pre_tokenizer[0],
        ),
        Merges(
            inner_ids, final_ids, pd.Index(_pair_keys(left_ids, right_ids)), merged_ids
        ),
        list(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
        ),
        word_suffix,
    )


def restore_order(values: pa.Array, original_indices: np.ndarray) -> pa.Array:
    """Reorder ``values`` so that each is back at its original index."""
    inverse = np.empty_like(original_indices)
    inverse[original_indices] = np.arange(len(original_indices))
    return values.take(inverse)


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) * _PAIR_FACTOR + right_ids


def _drop_overlapping_merges(lefts: np.ndarray) -> np.ndarray:
    """Keep every other merge position in a run of identical tokens, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(lefts, prepend=-2) > 1, lefts, 0)
    )
    return lefts[((lefts - run_starts) & 1) == 0]
