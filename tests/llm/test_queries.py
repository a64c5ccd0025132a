"""Tests for the predefined queries against the sample tables."""

import pytest
from pyspark.sql.functions import avg

from hirelake.llm import queries
from hirelake.queries.catalog import get_reference_sql
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb

VERBATIM_LEAKS_SQL = """
SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
"""


@pytest.mark.parametrize(
    "query",
    [queries.exact_copy_groups, queries.near_copy_groups, queries.repeated_passages],
)
def test_query_matches_reference_sql(spark, samples, query):
    data_dir = samples / "sf0.01"
    assert_matches_sql(query(spark, str(data_dir)), get_reference_sql(query), data_dir)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, samples):
    held_out_df = queries.language_model_scores(spark, str(samples / "sf0.01")).filter(
        "held_out"
    )
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )


def test_toxicity_model_classifies_held_out_documents(spark, samples):
    data_dir = samples / "sf0.1"
    held_out_df = queries.toxicity_scores(spark, str(data_dir)).filter("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_detects_all_verbatim_benchmark_leaks(spark, samples):
    data_dir = samples / "sf0.01"
    contaminated_df = (
        queries.benchmark_leaks(spark, str(data_dir))
        .filter("contaminated")
        .select("doc_id")
    )
    verbatim_leaks = set(connect_duckdb(data_dir).sql(VERBATIM_LEAKS_SQL).fetchall())
    assert verbatim_leaks and verbatim_leaks <= set(contaminated_df.collect())


@pytest.mark.parametrize("query", [queries.bpe_digests, queries.document_licenses])
def test_query_returns_one_row_per_document(spark, samples, query):
    data_dir = samples / "sf0.01"
    ids = connect_duckdb(data_dir).sql("SELECT doc_id FROM documents").fetchall()
    assert_rows_equal(query(spark, str(data_dir)).select("doc_id"), ids)
