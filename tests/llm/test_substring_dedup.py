from math import inf
from random import Random

import pytest

from hirelake.llm.substring_dedup import longest_repeats, remove_repeated_passages
from tests.llm.corpus import split_ascii_words, create_documents_df, generate_text
from tests.support import assert_rows_equal, get_physical_plan


def reference_substring_dedup(rows, window):
    def iter_ngrams(words):
        return (
            (pos, tuple(words[pos : pos + window]))
            for pos in range(len(words) - window + 1)
        )

    docs = [
        (doc_id, inf if doc_id is None else doc_id, split_ascii_words(text))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, words in docs:
        for _, ngram in iter_ngrams(words):
            min_ranks[ngram] = min(min_ranks.get(ngram, inf), rank)
    for doc_id, rank, words in docs:
        removed = {
            pos + i
            for pos, ngram in iter_ngrams(words)
            if min_ranks[ngram] < rank
            for i in range(window)
        }
        cleaned_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        shifted = {pos + 1 for pos in removed}
        starts = sorted(removed - shifted)
        ends = sorted(shifted - removed)
        yield doc_id, cleaned_text.decode(), len(words), len(removed), list(
            zip(starts, ends, strict=True)
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("window", "shortest", "letters"), [(13, 4, 2), (6, 1, 5), (1, 4, 9000)]
)
def test_deduplication_matches_brute_force(spark, window, shortest, letters):
    rng = Random(window)
    rows = [
        (doc_id, " \n".join(map(str, rng.choices(range(letters), k=rng.randrange(60)))))
        for doc_id in rng.sample(range(-500, 500), 300)
    ]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, *rows), window, shortest
    )
    assert_rows_equal(cleaned_df, reference_substring_dedup(rows, window))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    passage = generate_text(2, 13)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} new"),
        (5, "again " * 40),
    ]
    rows += [(6, passage), (6, passage), (None, passage), (7, passage.upper())]
    rows += [(8, passage.rpartition(" ")[0]), (9, f"{passage}\tand\t{passage}")]
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, *rows)),
        reference_substring_dedup(rows, 13),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 30)), (2, generate_text(2, 30))]]
)
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, *rows)),
        reference_substring_dedup(rows, 13),
    )


def test_final_plan_has_single_exchange(spark):
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, (1, generate_text(1, 20)), (2, generate_text(1, 20)))
    )
    assert get_physical_plan(cleaned_df).count("Exchange") == 1


def test_window_doubles_until_no_candidates_remain(spark):
    passages = [
        generate_text(seed, count) for seed, count in enumerate([7, 8, 63, 64, 700])
    ]
    rows = [
        (2 * i + copy, f"{text} {copy}")
        for i, text in enumerate(passages)
        for copy in (0, 1)
    ]
    lengths = [length for length in (0, 8, 32, 64, 512) for _ in range(2)]
    assert_rows_equal(
        longest_repeats(create_documents_df(spark, *rows, (10, None))),
        enumerate([*lengths, 0]),
    )
