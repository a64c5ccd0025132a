import pickle
import tracemalloc
from collections import Counter
from math import isfinite, log10
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import cloudpickle

from hirelake.llm.language_model import score_documents, train_language_model
from hirelake.llm.maxent import Features, SgdTrainer, MaxEnt, Tokens
from hirelake.llm.token_tree import build_token_tree
from hirelake.llm.words import split_words
from tests.llm.corpus import split_ascii_words, create_documents_df, generate_text
from tests.support import assert_rows_equal


def generate_sentence(rng):
    """Generate a three-word sentence whose third word depends only on the first."""
    subject = rng.randrange(8)
    return f"S{subject} v{rng.randrange(40)} o{subject}"


def text(rng):
    return " ".join(generate_sentence(rng) for _ in range(20))


def tokens(text):
    return [*split_ascii_words(text, lower=True), None]


TRAINING_DOCS = [(doc_id, text(Random(doc_id))) for doc_id in range(1500)] + [
    (1, None),
    (1, "É é"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_documents_df(spark, *TRAINING_DOCS))


@pytest.mark.usefixtures("as_if_large")
def test_counts_and_base_scores_match_brute_force(spark, model):
    rows = [
        *TRAINING_DOCS[:40],
        (1, None),
        (1, ""),
        (None, "s1\tS1 É unseen"),
        (2, generate_text(1, 50_000)),
    ]
    counts = Counter(token for _, text in TRAINING_DOCS for token in tokens(text))
    total, expected = counts.total(), []
    for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in rows):
        base_score = sum(
            log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected.append(
            (
                doc_id,
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                base_score,
            )
        )
    scores = score_documents(create_documents_df(spark, *rows), model).collect()
    assert_rows_equal([row[:5] for row in scores], expected)
    assert all(isfinite(row.score) and row.score < 0 for row in scores)


def test_held_out_text_beats_unigram_baseline_unless_shuffled(spark, model):
    words = text(Random(-9999)).split()
    rows = [(1, " ".join(words)), (2, " ".join(Random(0).sample(words, len(words))))]
    ordered, shuffled = (
        score_documents(create_documents_df(spark, *rows), model)
        .sort("doc_id")
        .collect()
    )
    assert (
        ordered.score > 0.75 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_skip_gram_features_capture_non_adjacent_dependencies(spark, model):
    rows = [(1, "s3 unseen o3"), (2, "s3 unseen o4")]
    matched, mismatched = (
        score_documents(create_documents_df(spark, *rows), model)
        .sort("doc_id")
        .collect()
    )
    assert matched.score > mismatched.score + 0.5


def test_next_symbol_probabilities_sum_to_one():
    features = Features(width=4, hash_bits=6)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(features.rows, 4)).astype(np.float32)
    maxent = MaxEnt(features, rng.dirichlet(np.ones(16)), weights)
    sequences = np.array([[3, 9, last] for last in range(16)])
    probabilities = 10 ** maxent.log10_probabilities(sequences.ravel(), np.full(16, 3))
    assert (
        probabilities[2::3].sum() == pytest.approx(1, abs=1e-5)
        and np.ptp(probabilities[::3]) < 1e-7
    )


def generate_rare_phrases(rng):
    """Generate phrases of rare words with equal first bytes and counts, among 130 more frequent words."""
    parts = [f"aa{i} bb{i}" for i in range(6)]
    parts += [f"cc{i} f{rng.randrange(130)} dd{i}" for i in range(6)]
    parts += [f"f{i}" for i in range(130)] * 2
    return " ".join(rng.sample(parts, len(parts)))


@pytest.fixture(scope="module")
def wide_model(spark):
    rows = [(doc_id, generate_rare_phrases(Random(doc_id))) for doc_id in range(600)]
    return train_language_model(
        create_documents_df(spark, *rows, (1, generate_text(1, 3000)))
    )


def test_learns_phrases_of_words_with_shared_symbols(spark, wide_model):
    texts = [
        "aa1 bb1",
        "aa1 bb2",
        "aa2 bb1",
        "cc1 unseen dd1",
        "cc1 unseen dd2",
        "cc2 unseen dd1",
    ]
    rows = (
        score_documents(create_documents_df(spark, *enumerate(texts)), wide_model)
        .sort("doc_id")
        .collect()
    )
    for seen, *swapped in (rows[:3], rows[3:]):
        assert all(row.base_score == pytest.approx(seen.base_score) for row in swapped)
        assert all(seen.score > row.score + 0.5 for row in swapped)


def test_every_token_has_leaf_and_probabilities_sum_to_one(wide_model):
    vocab_rows = wide_model.vocabulary.select(
        "hash", "symbol", "count", "rank"
    ).collect()
    oov_rows = [(symbol, symbol, 0, 0) for symbol in range(128, 256)]
    hashes, symbols, counts, ranks = np.array([*vocab_rows, *oov_rows]).T
    labels = np.array([[3, 9, last] for last in range(len(hashes))]).ravel()
    all_tokens = Tokens(
        labels, hashes.astype(np.uint64), wide_model.tree.paths(symbols, counts, ranks)
    )
    weights = np.random.default_rng(0).normal(0, 0.3, wide_model.maxent.weights.shape)
    maxent = MaxEnt(Features(), np.full(256, 1 / 256), weights.astype(np.float32))
    probabilities = 10 ** maxent.log10_probabilities(
        symbols[labels], np.full(len(hashes), 3), all_tokens
    )
    assert len(vocab_rows) > 3000 and probabilities[2::3].sum() == pytest.approx(
        1, abs=1e-5
    )


def test_token_paths_peak_memory_is_close_to_output_size():
    ranks = np.arange(2**17)
    tree = build_token_tree([(1, 0, 1, 0.1), (1, 1, len(ranks), 1.0)])
    ones = np.ones_like(ranks)
    tracemalloc.start()
    try:
        paths = tree.paths(ones, ones, ranks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * sum(values.nbytes for values in paths)
    bits = paths.turns.reshape(len(ranks), 18)[:, 1:] < 0
    assert np.array_equal(bits @ (1 << np.arange(17)), ranks)


def test_training_and_scoring_each_tokenize_documents_once(spark, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)

    def counting_split_words(texts, **kwargs):
        tokenized_count.add(len(texts))
        return split_words(texts, **kwargs)

    monkeypatch.setattr("hirelake.llm.language_model.split_words", counting_split_words)
    docs_df = create_documents_df(spark, *TRAINING_DOCS[:50])
    small_model = train_language_model(docs_df, Features(width=4, hash_bits=6), steps=1)
    assert tokenized_count.value == 50
    assert (
        len(score_documents(docs_df, small_model).collect()) == 50
        and tokenized_count.value == 100
    )


def build_hash_collision_case():
    """Build a model so small that most weights are shared, and texts that end mid-minibatch."""
    features = Features(width=4, hash_bits=8)
    token_ids = np.arange(16 * 37)
    weights = np.zeros((features.rows, 4), np.float32)
    tree = build_token_tree((symbol, 1, 37, 37.0) for symbol in range(16))
    paths = tree.paths(token_ids % 16, np.ones_like(token_ids), token_ids // 16)
    labels = np.arange(9001) ** 2 // 7 % len(token_ids)
    batch = (
        labels % 16,
        np.array([1, 2, 8998]),
        Tokens(labels, token_ids.astype(np.uint64), paths),
    )
    return MaxEnt(features, np.full(16, 1 / 16), weights), batch


def test_gradient_updates_accumulate_on_shared_weights():
    initial_model, batch = build_hash_collision_case()
    trainer = SgdTrainer(initial_model)
    trainer.learn(*batch)
    trained_model = initial_model._replace(
        weights=trainer.change_from(initial_model.weights).astype(np.float32)
    )
    assert trained_model.log10_probabilities(*batch).sum() == pytest.approx(
        -24342.999, rel=1e-5
    )
    assert not initial_model.weights.any()


def test_deserialized_trainer_applies_updates_without_casting(monkeypatch):
    initial_model, batch = build_hash_collision_case()
    trainer_cls, initial_model, batch = pickle.loads(
        cloudpickle.dumps((SgdTrainer, initial_model, batch))
    )
    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    trainer_cls(initial_model).learn(*batch)
    dtypes = [
        values.dtype for call in add_spy.at.call_args_list for values in call.args
    ]
    assert dtypes and all(dtype is np.dtype(dtype.type) for dtype in dtypes)


def test_handles_empty_input(spark, model):
    assert score_documents(create_documents_df(spark), model).count() == 0
    untrained_model = train_language_model(create_documents_df(spark), steps=1)
    (row,) = score_documents(
        create_documents_df(spark, (1, "a b")), untrained_model
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0) and row.perplexity == pytest.approx(256, rel=1e-4)
