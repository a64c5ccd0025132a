"""Tests for the toxicity classifier. Toxic words are made up and start with "grox"."""

from math import prod
from random import Random

import pytest

from hirelake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import create_documents_df, generate_words
from tests.support import assert_rows_equal, create_df

LABELS_SCHEMA = "doc_id long, toxic int"
NON_TOXIC_WORDS = generate_words(Random(0), 300)


def generate_labelled_text(doc_id):
    """Return a text and its toxic sentence, or None if it has none. Every fifth text has one."""
    rng = Random(doc_id)
    sentences = [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=6)) for _ in range(rng.randint(1, 12))
    ]
    toxic_sentence = None
    if doc_id % 5 == 0:
        index = rng.randrange(len(sentences))
        toxic_sentence = sentences[index] = (
            f"{sentences[index]} Grox{generate_words(rng, 1)[0]}"
        )
    return (
        "".join(sentence + rng.choice([". ", "!\n"]) for sentence in sentences),
        toxic_sentence,
    )


def create_corpus_df(spark, ids):
    return create_documents_df(
        spark, *((doc_id, generate_labelled_text(doc_id)[0]) for doc_id in ids)
    )


def labels(spark, ids, *extra_rows):
    return create_df(
        spark,
        LABELS_SCHEMA,
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in ids),
        *extra_rows,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_df = create_documents_df(
        spark, (None, "no id"), (-1, None), (-2, "no label")
    )
    edge_case_labels = [(None, 1), (-1, 1), (-2, None), (5, 0), (10**6, 1)]
    docs_df = create_corpus_df(spark, [*range(600), 1]).union(edge_case_df)
    return train_toxicity(docs_df, labels(spark, range(600), *edge_case_labels))


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    for row in score_toxicity(
        create_corpus_df(spark, range(1000, 1300)), model
    ).collect():
        text, toxic_sentence = generate_labelled_text(row.doc_id)
        flagged_sentences = [
            text[span.start : span.end].strip(".!\n ") for span in row.offending
        ]
        assert (row.predicted, flagged_sentences) == (
            (1, [toxic_sentence]) if toxic_sentence else (0, [])
        )


def test_combines_sentence_scores_with_noisy_or(spark, model):
    docs_df = create_documents_df(
        spark, (1, f"{NON_TOXIC_WORDS[0]}. groxa! {NON_TOXIC_WORDS[1]}")
    )
    (row,) = score_toxicity(docs_df, model, threshold=0).collect()
    assert row.n_sentences == len(row.offending) == 3
    assert row.score == pytest.approx(
        1 - prod(1 - span.score for span in row.offending)
    )


def test_handles_edge_case_rows_and_toxic_word_at_end_of_long_text(spark, model):
    long_text = " ".join(NON_TOXIC_WORDS * 300)
    rows = [
        (1, None),
        (1, ""),
        (None, "... !"),
        (2, long_text),
        (3, f"{long_text}\nGROXIES"),
    ]
    scores_df = score_toxicity(create_documents_df(spark, *rows), model)
    assert_rows_equal(
        scores_df.select("doc_id", "predicted"),
        [(1, 0), (1, 0), (None, 0), (2, 0), (3, 1)],
    )
    assert scores_df.filter("score = 0 AND n_sentences = 0").count() == 3


def test_long_non_toxic_document_is_not_flagged(spark, model):
    (row,) = score_toxicity(
        create_documents_df(spark, (1, "Fine. " * 500_000)), model
    ).collect()
    assert (row.n_sentences, row.predicted) == (500_000, 0)


def test_model_trained_on_small_sample_predicts_correctly(spark):
    model = train_toxicity(
        create_corpus_df(spark, range(2000)), labels(spark, range(2000)), 100_000
    )
    scores_df = score_toxicity(create_corpus_df(spark, range(3000, 3200)), model)
    assert scores_df.filter("predicted != int(doc_id % 5 = 0)").count() == 0


def test_handles_empty_input(spark, model):
    assert score_toxicity(create_documents_df(spark), model).count() == 0
    untrained_model = train_toxicity(create_documents_df(spark), labels(spark, []))
    assert (
        score_toxicity(create_corpus_df(spark, range(10)), untrained_model)
        .filter("predicted = 1")
        .count()
        == 0
    )
