"""Tests for license detection. All copyright holders are fictional."""

import re
import textwrap
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from hirelake.llm.license_templates import TEMPLATES
from hirelake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan


def dice_coefficient(left_words, right_words):
    left_bigrams = set(pairwise(left_words))
    right_bigrams = set(pairwise(right_words))
    return Fraction(
        2 * len(left_bigrams & right_bigrams), len(left_bigrams) + len(right_bigrams)
    )


def get_license_text(license_name):
    return max((text for name, text in TEMPLATES if name == license_name), key=len)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_size_filter_has_no_false_negatives(spark, threshold):
    rng = Random(1)
    words_by_license = {
        f"L{size}": generate_words(rng, size) for size in (2, 3, 5, 7, 11, 31, 90)
    }
    rows, expected = [], []
    for name, words in [*words_by_license.items()] * 40:
        variant = apply_random_edits(
            rng, words[: rng.randint(1, len(words))], rng.randrange(2)
        )
        variant += generate_words(rng, rng.randrange(2) * rng.randrange(2 * len(words)))
        score = dice_coefficient(variant, words)
        match = (
            (name, float(score)) if score >= Fraction(str(threshold)) else (None, None)
        )
        expected.append((len(rows), *match))
        rows.append((len(rows), " ".join(variant)))
    templates = [(name, " ".join(words)) for name, words in words_by_license.items()]
    result_df = scan_licenses(create_documents_df(spark, *rows), templates, threshold)
    assert_rows_equal(result_df.select("doc_id", "license", "dice"), expected)


def test_each_template_matches_itself(spark):
    result_df = scan_licenses(
        create_documents_df(spark, *enumerate(text for _, text in TEMPLATES))
    )
    expected = [(doc_id, name, 1) for doc_id, (name, _) in enumerate(TEMPLATES)]
    assert_rows_equal(result_df.select("doc_id", "license", "dice"), expected)


def test_detects_headers_and_notices_among_edge_case_rows(spark):
    header = textwrap.indent(textwrap.fill(get_license_text("MIT"), 50), "# ")
    rows = [
        (
            1,
            f"# Copyright (c) 2024 Example Makers\n{header}\n\n{generate_text(1, 500)}",
        ),
        (2, f"{generate_text(2, 100_000)}\r\nRELEASED under the MIT Licence!"),
        (
            3,
            "Licensed under CC BY-NC 4.0.\nCopyright 2020 Example Ltd. All rights reserved.",
        ),
        (4, "She was licensed under the old rules and released the rights."),
        (5, None),
        (6, ""),
        (None, "SPDX-License-Identifier: ISC"),
        (None, "word"),
    ]
    restrictive_licenses = ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, *rows)).select("doc_id", "licenses"),
        [
            (1, ["MIT"]),
            (2, ["MIT"]),
            (3, restrictive_licenses),
            (4, []),
            (5, []),
            (6, []),
            (None, ["ISC"]),
        ],
    )


def test_detects_multi_paragraph_headers_in_longer_files(spark):
    def format_header(name, prefix):
        paragraphs = re.split(r"\s(?=\d\. |THIS SOFTWARE IS)", get_license_text(name))
        lines = "\n\n".join(
            textwrap.fill(paragraph, 70) for paragraph in paragraphs
        ).split("\n")
        return "\n".join(prefix + line for line in lines)

    bsd2_header = format_header("BSD-2-Clause", "// ")
    bsd3_header = format_header("BSD-3-Clause", " * ")
    rows = [
        (
            1,
            f"/* Copyright (c) 2024 Example Makers\n *\n{bsd3_header}\n */\n\n{generate_text(1, 900)}",
        ),
        (2, f"{generate_text(2, 400)}\n\n{bsd2_header}".replace("\n", "\r\n")),
        (3, "\n\n".join([bsd2_header, generate_text(3, 30), bsd3_header] * 200)),
        (
            4,
            f"{bsd2_header.partition('THIS SOFTWARE IS')[0]}\n\n{generate_text(4, 400)}",
        ),
    ]
    bsd_licenses = ["BSD-2-Clause", "BSD-3-Clause"]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, *rows)).select(
            "doc_id", "licenses", "dice"
        ),
        [
            (1, bsd_licenses[1:], 1),
            (2, bsd_licenses[:1], 1),
            (3, bsd_licenses, 1),
            (4, [], None),
        ],
    )
    single_paragraph_df = scan_licenses(
        create_documents_df(spark, rows[0]), header_paragraphs=1
    )
    assert_rows_equal(single_paragraph_df.select("licenses"), [([],)])


def test_handles_empty_input(spark):
    assert scan_licenses(create_documents_df(spark)).count() == 0
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, (1, "a b")), []),
        [(1, [], None, None, None)],
    )


def test_plan_has_no_python_udfs_or_cross_joins(spark):
    plan = get_physical_plan(scan_licenses(create_documents_df(spark, (1, "text"))))
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]
