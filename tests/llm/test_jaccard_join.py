from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from hirelake.llm import jaccard_join
from hirelake.llm.jaccard_join import find_near_duplicates, find_near_duplicate_pairs
from hirelake.llm.prefixes import PrefixScheme
from tests.llm.corpus import (
    split_ascii_words,
    create_documents_df,
    apply_random_edits,
    generate_words,
    generate_text,
)
from tests.support import assert_rows_equal


def reference_jaccard_clusters(rows, length, threshold):
    shingle_sets = {}
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for doc_id, text in rows:
        words = split_ascii_words(text, lower=True)
        starts = range(max(len(words) - length + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + length]) for start in starts
        }
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def generate_near_duplicates(rng):
    """Generate chains of edited documents with similarities above and below any threshold."""
    texts = []
    for size in (2, 5, 9, 30, 60, 130):
        variants = [generate_words(rng, size)]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, size // 25 + 1)
                )
            )
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "17/20", "1"])
@pytest.mark.parametrize("limits", [(), (3,), (2, 6), (1, 1, 1)])
def test_similar_sets_share_signature_with_valid_overlap_bound(threshold, limits):
    rng = Random(1)
    scheme = PrefixScheme(Fraction(threshold), limits)
    token_sets = []
    for size in (1, 2, 3, 5, 8, 15, 17, 33, 64, 70, 140):
        tokens = [rng.getrandbits(63) for _ in range(size + 2)]
        for _ in range(14):
            token_sets.append(
                set(rng.sample(tokens, size + 2 - rng.randint(0, size // 4 + 1)))
            )
    counts = Counter(token for tokens in token_sets for token in tokens)
    sets_with_signatures = []
    for tokens in token_sets:
        shared = sorted((counts[token], token) for token in tokens if counts[token] > 1)
        tokens_and_counts = [token for _, token in shared], [
            count for count, _ in shared
        ]
        sets_with_signatures.append(
            (tokens, scheme.signatures(len(tokens), *tokens_and_counts))
        )
    for (left, left_sigs), (right, right_sigs) in combinations(sets_with_signatures, 2):
        if len(left & right) >= scheme.threshold * len(left | right):
            overlap_bounds = [
                min(left_sigs[sig], right_sigs[sig])
                for sig in left_sigs.keys() & right_sigs.keys()
            ]
            assert max(overlap_bounds, default=0) >= len(left & right)


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = [1 << bit for bit in range(60)]
    frequencies = [2] * 4 + [9] * 9 + [99] * 47
    signatures = PrefixScheme(Fraction(4, 5), (5, 50)).signatures(
        60, tokens, frequencies
    )
    assert {sig for sig in signatures if sig.bit_count() == 1} == set(tokens[:4])
    assert {sig.bit_count() for sig in signatures} == {1, 2, 3}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("length", "threshold", "limits"), [(4, 0.85, (9, 32)), (2, 0.8, (3, 9))]
)
def test_clusters_match_brute_force(spark, monkeypatch, length, threshold, limits):
    monkeypatch.setattr(jaccard_join, "_PIVOTS", 3)
    rows = generate_near_duplicates(Random(length))
    clusters_df = find_near_duplicates(
        create_documents_df(spark, *rows), length, threshold, limits
    )
    assert_rows_equal(clusters_df, reference_jaccard_clusters(rows, length, threshold))


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = generate_text(1, 50_000)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A  b"), (5, "a b"), (6, "É"), (7, "é")]
    rows += [
        (8, "1 2 3 4 5 6 7 8"),
        (9, "1 2 3 4 5 6 7 8 9"),
        (11, long_text),
        (10, f"x {long_text}"),
    ]
    null_or_duplicate_id_rows = [
        (None, "p q"),
        (12, "p q"),
        (12, "p q"),
        (None, "alone"),
    ]
    assert_rows_equal(
        find_near_duplicates(
            create_documents_df(spark, *rows, *null_or_duplicate_id_rows)
        ),
        reference_jaccard_clusters(rows, 5, 0.8)
        + [(None, 1, 12, 3, False), (12, 1, 12, 3, True), (12, 1, 12, 3, False)]
        + [(None, 1, None, 1, True)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_pairs_and_counts_match_brute_force(spark):
    rows = generate_near_duplicates(Random(4))
    doc_ids_by_shingles = {}
    for doc_id, text in rows:
        words = split_ascii_words(text, lower=True)
        shingles = (
            tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))
        )
        doc_ids_by_shingles.setdefault(frozenset(filter(None, shingles)), []).append(
            doc_id
        )
    groups = [
        (shingle_set, ids[0], len(ids))
        for shingle_set, ids in doc_ids_by_shingles.items()
        if shingle_set
    ]
    expected = [
        (first_id, first_id, n, n, n * (n - 1) // 2, True)
        for _, first_id, n in groups
        if n > 1
    ]
    for (left, left_id, n), (right, right_id, m) in combinations(groups, 2):
        if 20 * len(left & right) >= 17 * len(left | right):
            expected.append((left_id, right_id, n, m, n * m, False))
    docs_df = create_documents_df(spark, *rows, (-1, None), (-2, ""))
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(find_near_duplicate_pairs(docs_df, 4, 0.85, (9, 32)), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark)).count() == 0


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng = Random(3)
    pair_counts = []
    original_verify = jaccard_join._verify

    def counting_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", counting_verify)
    base_words = generate_words(rng, 150)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, 1)))
        for doc_id in range(3000)
    ]
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, *rows)).select("component_id"),
        [(0,)] * 3000,
    )
    assert sum(pair_counts) < 2 * len(rows)
