"""Tests that compare the vectorized batch kernels with pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.batches import split_batch
from hirelake.llm.words import split_terms, split_words, window_hashes
from tests.llm.corpus import split_ascii_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB \t\n\x00\x1c\xa0é𝒜", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_words_and_hashes_match_reference_tokenizer(texts, lower):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:], lower)
    expected = [split_ascii_words(text, lower) for text in texts]
    values = words.values().to_pylist()
    hashes = words.hashes().tolist()
    assert values == sum(expected, []) and list(words.counts) == list(
        map(len, expected)
    )
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(split_words(pa.array(variants)).hashes())) == 100


def test_split_terms_lowercases_and_strips_unicode_punctuation():
    terms = split_terms(pa.array(["“ÉTÉ”—it's 3,Да", None])).values().to_pylist()
    assert [term.decode() for term in terms] == ["été", "it", "s", "3", "да"]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 14))
def test_window_hashes_match_iff_windows_are_equal(letters, length):
    hashes = window_hashes(
        split_words(pa.array([" ".join(letters)])).hashes(), length
    ).tolist()
    windows = [
        tuple(letters[start : start + length])
        for start in range(len(letters) - length + 1)
    ]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300), max_size=30))
def test_split_batch_emits_each_row_exactly_once(sizes):
    batch = pa.record_batch({"size": pa.array(sizes, pa.int64())})
    chunks = [
        chunk["size"].to_pylist()
        for chunk in split_batch(batch, np.array(sizes, int), 100)
    ]
    assert sum(chunks, []) == sizes and all(sum(chunk[1:]) <= 100 for chunk in chunks)
