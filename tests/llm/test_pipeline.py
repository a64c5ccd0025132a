"""Tests for the pipeline stages on synthetic documents. "groxa" is a made-up toxic word."""

import pytest

import corpus_pipeline
from hirelake.sources.scratch import materialize
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df

ITEM = generate_text(1, 30)
ORIGINAL = generate_text(2, 300)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(100, 200)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 20)}. groxa!") for doc_id in range(200, 240)
]
RETAINED_DOCS = [
    *CLEAN_DOCS,
    (1, ORIGINAL),
    (2, None),
    (3, generate_text(3, 20_000)),
    (3, "same id"),
    (None, "no id"),
]
DROPPED_DOCS_BY_STAGE = {
    "toxicity": TOXIC_DOCS,
    "exact_dedup": [
        (10, ORIGINAL.replace(" ", "\n")),
        (11, ""),
        CLEAN_DOCS[0],
        (None, ORIGINAL),
    ],
    "jaccard_join": [(12, f"{ORIGINAL} and more")],
    "decontamination": [(3, f"{generate_text(4, 50)} {ITEM}")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    tables = {
        "documents": create_documents_df(
            spark, *sum(DROPPED_DOCS_BY_STAGE.values(), RETAINED_DOCS)
        ),
        "labels": create_df(spark, "doc_id long, toxic int", *labels),
        "benchmark": create_df(spark, "item_id long, text string", (1, ITEM)),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    pending_drops = dict(DROPPED_DOCS_BY_STAGE)
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, folder))
        del pending_drops[name]
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text"), sum(pending_drops.values(), RETAINED_DOCS)
        )
    encoded_df = encode(spark, docs_df, folder).selectExpr("doc_id", "n_tokens > 0")
    assert_rows_equal(
        encoded_df, [(doc_id, bool(text)) for doc_id, text in RETAINED_DOCS]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_documents_df(spark), folder
        ).count()
        == 0
    )


def test_end_to_end_run_retains_most_documents_without_duplicates(spark, samples):
    data_dir = str(samples / "sf0.01")
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    ]
    input_count = spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert input_count / 2 < len(set(ids)) == len(ids) < input_count
