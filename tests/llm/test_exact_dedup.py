import hashlib
import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from hirelake.llm import exact_dedup
from hirelake.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    largest_task_share,
    settings,
)


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("ranges", [1, 2**30])
def test_groups_match_brute_force_even_if_all_hashes_collide(
    spark, monkeypatch, ranges
):
    monkeypatch.setattr(exact_dedup, "_RANGES", ranges)
    rng = Random(ranges)
    fragments = ["a", "é", "ab", " ", "\t\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(8)))) for n in range(600)
    ]
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(spark, *rows), block_bytes=2),
        reference_exact_duplicates(rows),
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a\xa0b"),
        (5, "a b"),
        (None, "a\r\nb"),
        (None, "z"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (9, long_text),
        (8, long_text),
        (10, long_text + "."),
    ]
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(spark, *rows), 2**17),
        reference_exact_duplicates(rows),
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark)).count() == 0


def test_heavily_duplicated_text_does_not_cause_skew(spark):
    docs_df = spark.range(60_000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert largest_task_share(exact_dedup._assign_block_ids(docs_df, 1024)) < 0.1
