"""Multiple-instance learning: a document is toxic if any one of its sentences is.

A sentence's probability is a logistic function of its words and their prefixes and suffixes. A
document's is the noisy-or of its sentences: one minus the probability that all are non-toxic. Only
documents are labeled, so sentence scores are learned by maximizing the document likelihood.

Weights are sparse and non-negative. Benign words therefore cannot lower a sentence's score, and
padding an insult with a long clean text does not hide it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import (
    GOLDEN_GAMMA,
    Arrays,
    concatenate_columns,
    distinct_pairs,
    factorize_rows,
    mix64,
    narrowed,
    lengths_to_parent_indices,
    concat_ranges,
)
from hirelake.llm.batches import split_batch
from hirelake.llm.words import Words, binary_array, bytes_and_offsets, split_terms

_MAX_SENTENCE_BYTES = 1024
_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = (4,)
# For each feature kind, fit weights only for the features most associated with toxic documents.
_CANDIDATES_PER_KIND = 2000
_MIN_ASSOCIATION_SCORE = 2.0
# Training reads the sample in batches of this size and keeps only candidate feature occurrences.
_SLICE_BYTES = 1024**2
_ITERATIONS = 400
_LEARNING_RATE = 0.2
_L1_PENALTY = 0.3
# Strongly associated features are trained with sentence dropout. Otherwise an insult that only
# co-occurs with others would never be needed to explain a label, and would get no weight.
_STRONG_ASSOCIATION_SCORE = 5.0
_DROPOUT = 0.25
# Probability of a toxic label that the text does not explain, so the weights do not fit such noise.
_LABEL_NOISE = 0.005
_MIN_BIAS = -12.0
_MAX_BACKGROUND_HAZARD = 0.05


class Sentences(NamedTuple):
    """The sentences of a batch of texts. Those of text ``i`` start at index ``bounds[i]``."""

    texts: pa.Array
    bounds: np.ndarray
    words: Words


class NoisyOr(NamedTuple):
    """A fitted noisy-or model: feature hashes, their nonzero weights, and the bias."""

    features: pd.Index
    weights: np.ndarray
    bias: float

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return -log(1 - p) per sentence (0 if it has no words), which is additive under noisy-or.

        The bias contribution is capped per text, so length alone cannot make a text toxic.
        """
        words = sentences.words
        word_ids, hashes_by_kind = _features(words)
        weights = np.append(self.weights, 0)
        word_weights = sum(
            weights[self.features.get_indexer(hashes)] for hashes in hashes_by_kind
        )
        logits = self.bias + np.bincount(
            words.owners(), word_weights[word_ids], len(words.counts)
        )
        sentence_counts = np.diff(sentences.bounds)
        bias_hazard = np.logaddexp(0, self.bias)
        background = np.minimum(
            bias_hazard,
            _MAX_BACKGROUND_HAZARD / np.repeat(sentence_counts, sentence_counts),
        )
        return (np.logaddexp(0, logits) - bias_hazard + background) * (words.counts > 0)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split after each line break, and after a period, ! or ? followed by a space.

    Overlong sentences are also split at spaces periodically, so small weights cannot accumulate.
    """
    data, offsets = bytes_and_offsets(texts)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_boundary = np.append(False, data == ord("\n"))
    is_boundary[2:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    extra_splits = np.diff(boundaries) // _MAX_SENTENCE_BYTES
    split_offsets = np.repeat(
        boundaries[:-1], extra_splits
    ) + _MAX_SENTENCE_BYTES * concat_ranges(np.ones_like(extra_splits), extra_splits)
    after_spaces = np.append(np.flatnonzero(data == ord(" ")) + 1, len(data))
    is_boundary[after_spaces[np.searchsorted(after_spaces, split_offsets)]] = True
    boundaries = np.flatnonzero(is_boundary)
    sentences = binary_array(data, boundaries).view(pa.large_string())
    return Sentences(
        sentences, np.searchsorted(boundaries, offsets), split_terms(sentences)
    )


def fit_noisy_or(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> NoisyOr:
    """Maximize the weighted likelihood of the labels with an L1 penalty, using projected Adam."""
    sample = pa.record_batch({"text": texts, "number": np.arange(len(texts))})
    batches = [
        *split_batch(sample, pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
    ] or [sample]
    features, is_strong = _select_candidate_features(batches, is_toxic)
    occurrences = (_find_feature_occurrences(batch, features) for batch in batches)
    bias_only_counts, doc_indices, hit_counts, hit_features = concatenate_columns(
        occurrences
    )
    hit_sentences = lengths_to_parent_indices(hit_counts)
    hit_grad_indices = hit_sentences + len(hit_counts) * is_strong[hit_features]
    rng = np.random.default_rng(0)

    def backpropagate(
        hazards: np.ndarray, bias_hazard: float
    ) -> tuple[np.ndarray, float]:
        """Return the loss gradients for the sentence logits and the bias at the given hazards."""
        doc_hazards = (
            np.bincount(doc_indices, hazards, len(texts))
            + bias_only_counts * bias_hazard
            + _LABEL_NOISE
        )
        hazard_grad = sample_weights * np.where(
            is_toxic, -1 / np.expm1(doc_hazards.clip(max=50)), 1
        )
        logit_grad = hazard_grad[doc_indices] * -np.expm1(-hazards)
        return (
            logit_grad,
            logit_grad.sum()
            - np.expm1(-bias_hazard) * (hazard_grad * bias_only_counts).sum(),
        )

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        logits = bias + np.bincount(
            hit_sentences, weights[hit_features], len(hit_counts)
        )
        hazards = np.logaddexp(0, logits)
        bias_hazard = np.logaddexp(0, bias)
        logit_grad, bias_grad = backpropagate(hazards, bias_hazard)
        dropout_grad, _ = backpropagate(
            hazards * (rng.random(len(hazards)) >= _DROPOUT), bias_hazard
        )
        hit_grad = np.append(logit_grad, dropout_grad)[hit_grad_indices]
        return np.append(
            np.bincount(hit_features, hit_grad, len(weights)) + _L1_PENALTY, bias_grad
        )

    lower_bounds = np.append(np.zeros(len(features)), _MIN_BIAS)
    params = np.append(np.zeros(len(features)), _MIN_BIAS / 2)
    first_moment = second_moment = 0
    for step in range(1, _ITERATIONS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        rate = _LEARNING_RATE * min(1, 2 * (1 - step / _ITERATIONS))
        params = np.maximum(
            lower_bounds, params - rate * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
    is_nonzero = params[:-1] > 0
    return NoisyOr(features[is_nonzero], params[:-1][is_nonzero], float(params[-1]))


def _select_candidate_features(
    batches: list[pa.RecordBatch], is_toxic: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return features overrepresented in toxic documents, and a mask of strong associations."""
    base_rate = (is_toxic.sum() + 0.5) / (len(is_toxic) + 1)
    selected = []
    for batch_counts in zip(
        *(list(_count_features(batch, is_toxic)) for batch in batches), strict=True
    ):
        hashes, *counts = concatenate_columns(batch_counts)
        codes, first_indices = factorize_rows(hashes)
        doc_counts, toxic_counts = (np.bincount(codes, column) for column in counts)
        z_scores = (toxic_counts - base_rate * doc_counts - 0.5) / np.sqrt(
            doc_counts * base_rate * (1 - base_rate)
        )
        top = np.argsort(-z_scores, kind="stable")[:_CANDIDATES_PER_KIND]
        top = top[
            (z_scores[top] >= _MIN_ASSOCIATION_SCORE)
            & (hashes[first_indices[top]] != 0)
        ]
        selected.append(
            (hashes[first_indices[top]], z_scores[top] >= _STRONG_ASSOCIATION_SCORE)
        )
    hashes, is_strong = concatenate_columns(selected)
    _, first_indices = factorize_rows(hashes)
    return pd.Index(hashes[first_indices]), is_strong[first_indices]


def _count_features(batch: pa.RecordBatch, is_toxic: np.ndarray) -> Iterator[Arrays]:
    """Yield the feature hashes, document counts and toxic document counts for each feature kind."""
    sentences = split_sentences(batch["text"])
    word_ids, hashes_by_kind = _features(sentences.words)
    doc_indices = np.repeat(batch["number"].to_numpy(), np.diff(sentences.bounds))
    pair_docs, pair_words = distinct_pairs(
        doc_indices[sentences.words.owners()], word_ids
    )
    for hashes in hashes_by_kind:
        codes, first_indices = factorize_rows(hashes)
        feature_docs, feature_codes = distinct_pairs(pair_docs, codes[pair_words])
        counts = np.bincount(feature_codes), np.bincount(
            feature_codes, is_toxic[feature_docs]
        )
        yield hashes[first_indices], *map(narrowed, counts)


def _find_feature_occurrences(batch: pa.RecordBatch, features: pd.Index) -> Arrays:
    """Find the occurrences of ``features``. A sentence with none has the bias as its logit.

    Returns the number of bias-only sentences per document, the document index and occurrence count
    of each sentence with a match, and the matched feature indices in sentence order.
    """
    _, bounds, words = split_sentences(batch["text"])
    (word_ids, hashes_by_kind), doc_indices = _features(
        words
    ), lengths_to_parent_indices(np.diff(bounds))
    feature_ids = np.column_stack(
        [features.get_indexer(hashes) for hashes in hashes_by_kind]
    )[word_ids]
    hit_counts = np.bincount(
        words.owners(), (feature_ids >= 0).sum(axis=1), len(doc_indices)
    ).astype(np.int64)
    bias_only_counts = np.bincount(
        doc_indices, (words.counts > 0) & (hit_counts == 0), len(batch)
    )
    return (
        bias_only_counts,
        batch["number"].to_numpy()[doc_indices[hit_counts > 0]],
        hit_counts[hit_counts > 0],
        feature_ids[feature_ids >= 0],
    )


def _features(words: Words) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each word's vocabulary id and the vocabulary's hashes per feature kind (0 if absent)."""
    hashes = words.hashes()
    word_ids, first_indices = factorize_rows(hashes)
    hashes, starts, lengths = (
        hashes[first_indices],
        words.starts[first_indices],
        words.lengths[first_indices],
    )

    def iter_feature_hashes() -> Iterator[np.ndarray]:
        yield hashes
        for size in _PREFIX_BYTES:
            yield mix64(words.read(starts, size)) * (lengths > size)
        for size in _SUFFIX_BYTES:
            suffixes = words.read(starts + np.maximum(lengths - size, 0), size)
            yield mix64(suffixes + GOLDEN_GAMMA) * (lengths > size)

    return word_ids, iter_feature_hashes()
