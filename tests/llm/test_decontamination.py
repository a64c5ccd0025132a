from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align
from hirelake.llm.decontamination import find_benchmark_leaks
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    generate_text,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCE_STRATEGY = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for index, passage_word in enumerate(passage):
            diagonal = prev_row[index] + (
                MATCH_SCORE if item_word == passage_word else MISMATCH_SCORE
            )
            row.append(
                max(0, diagonal, prev_row[index + 1] + GAP_SCORE, row[-1] + GAP_SCORE)
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY), min_size=1, max_size=5)
)
def test_alignment_matches_smith_waterman_reference(pairs):
    arrays = [
        pa.array(sequences, pa.list_(pa.int64()))
        for sequences in zip(*pairs, strict=True)
    ]
    for (item, passage), score, start, end in zip(pairs, *align(*arrays), strict=True):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@pytest.mark.usefixtures("as_if_large")
def test_edited_copy_scores_match_full_document_alignment(spark):
    rng = Random(1)
    items = [generate_words(rng, size) for size in (24, 40, 70)]
    rows = []
    expected = []
    for doc_id in range(90):
        item = items[doc_id % 3]
        edited_item = apply_random_edits(rng, item, rng.randint(0, len(item) // 4))
        words = [
            *generate_words(rng, rng.randrange(400)),
            *edited_item,
            *generate_words(rng, 50),
        ]
        rows += [
            (doc_id, " ".join(words)),
            (-1 - doc_id, generate_text(1000 + doc_id, 200)),
        ]
        score = reference_alignment_score(item, words) / (MATCH_SCORE * len(item))
        expected += [(doc_id, True, score, doc_id % 3), (-1 - doc_id, False, 0, None)]
    benchmark_df = create_documents_df(
        spark, *enumerate(map(" ".join, items)), schema=ITEMS_SCHEMA
    )
    leaks_df = find_benchmark_leaks(create_documents_df(spark, *rows), benchmark_df)
    assert_rows_equal(leaks_df.drop("start_word", "end_word"), expected)


def test_detects_item_with_high_document_frequency(spark):
    stopwords = "of the and of the and"
    item = generate_text(1, 30)
    rows = [
        (n, f"{stopwords} {generate_text(n + 2, 40)} {item if n % 3 == 0 else ''}")
        for n in range(3000)
    ]
    benchmark_df = create_documents_df(
        spark, (1, f"{stopwords} {item}"), schema=ITEMS_SCHEMA
    )
    leaks_df = find_benchmark_leaks(create_documents_df(spark, *rows), benchmark_df)
    assert_rows_equal(
        leaks_df.select("doc_id", "contaminated"),
        [(n, n % 3 == 0) for n in range(3000)],
    )


def test_handles_edge_case_rows(spark):
    item = "Which planet is closest to the Sun, and why?"
    null_id_item = generate_text(2, 10)
    items = [(8, item), (7, item), (9, None), (10, "too short"), (None, null_id_item)]
    rows = [
        (1, None),
        (2, "too short"),
        (None, null_id_item),
        (3, ""),
        (3, item.upper()),
    ]
    rows.append((4, f"{generate_text(1, 100_000)} “{item}”"))
    assert_rows_equal(
        find_benchmark_leaks(
            create_documents_df(spark, *rows),
            create_documents_df(spark, *items, schema=ITEMS_SCHEMA),
        ),
        [
            *((doc_id, False, 0, None, None, None) for doc_id in (1, 2)),
            (None, True, 1, None, 0, 10),
            (3, True, 1, 7, 0, 9),
            (4, True, 1, 7, 100_000, 100_009),
        ],
    )


def test_handles_empty_inputs(spark):
    row = (1, generate_text(1, 20))
    assert (
        find_benchmark_leaks(
            create_documents_df(spark),
            create_documents_df(spark, row, schema=ITEMS_SCHEMA),
        ).count()
        == 0
    )
    leaks_df = find_benchmark_leaks(
        create_documents_df(spark, row), create_documents_df(spark, schema=ITEMS_SCHEMA)
    )
    assert_rows_equal(leaks_df.select("doc_id", "contaminated"), [(1, False)])


def reference_best_match(items, words):
    scores = [
        reference_alignment_score(item, words) / (MATCH_SCORE * len(item))
        for item in items
    ]
    return max(scores) >= 0.5, max(scores), scores.index(max(scores))


@pytest.mark.parametrize("family", [17, 150])
def test_scores_match_brute_force_when_many_items_share_a_passage(spark, family):
    rng = Random(family)
    passage = generate_words(rng, 40)
    items = [passage + generate_words(rng, rng.randint(6, 30)) for _ in range(family)]
    variants = [
        passage,
        apply_random_edits(rng, passage, 4),
        passage[:15],
        items[-1][:42],
        items[9],
    ]
    texts = [
        generate_words(rng, 20) + variant + generate_words(rng, 20)
        for variant in variants
    ]
    leaks_df = find_benchmark_leaks(
        create_documents_df(spark, *enumerate(map(" ".join, texts))),
        create_documents_df(
            spark, *enumerate(map(" ".join, items)), schema=ITEMS_SCHEMA
        ),
    )
    expected = [
        (doc_id, *reference_best_match(items, words))
        for doc_id, words in enumerate(texts)
    ]
    assert_rows_equal(leaks_df.drop("start_word", "end_word"), expected)


def test_detects_shared_passage_of_frequent_words_without_rare_question_words(spark):
    rng = Random(2)
    passage = generate_words(rng, 20)
    items = [passage + generate_words(rng, 8) for _ in range(20)]
    rows = [(1, " ".join(passage)), (2, " ".join(passage[3:17]))]
    leaks_df = find_benchmark_leaks(
        create_documents_df(spark, *rows, (3, " ".join(passage[::-1] * 2000))),
        create_documents_df(
            spark, *enumerate(map(" ".join, items)), schema=ITEMS_SCHEMA
        ),
    )
    expected = [
        (doc_id, *reference_best_match(items, text.split())) for doc_id, text in rows
    ]
    assert_rows_equal(
        leaks_df.drop("start_word", "end_word"), [*expected, (3, False, 0, None)]
    )
