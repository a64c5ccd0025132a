"""Corpus pipeline: filter toxic text, deduplicate, decontaminate and tokenize documents.

Each stage takes the session, the previous stage's output and the input data directory. All stages
except the last preserve the input schema. Null text is treated as empty, and text is never
truncated. Rows with null or duplicate IDs are evaluated individually on their own text, ties are
broken by the smallest ID, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from hirelake.llm import bpe
from hirelake.llm.decontamination import find_benchmark_leaks
from hirelake.llm.exact_dedup import find_exact_duplicates
from hirelake.llm.filtering import apply_decisions, select_keyed_texts
from hirelake.llm.jaccard_join import find_near_duplicates
from hirelake.llm.queries import fit_toxicity_model, load_word_tokenizer
from hirelake.llm.toxicity import score_toxicity
from hirelake.sources.lake import Extract
from hirelake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    scores = score_toxicity(
        select_keyed_texts(docs), fit_toxicity_model(Extract(spark, sf_dir))
    )
    return apply_decisions(docs, scores.withColumn("kept", col("predicted") == 0))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first."""
    return apply_decisions(docs, find_exact_duplicates(select_keyed_texts(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    clusters = find_near_duplicates(
        select_keyed_texts(docs), shingle_words=5, threshold=0.8
    )
    return apply_decisions(docs, clusters)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    leaks = find_benchmark_leaks(
        select_keyed_texts(docs), Extract(spark, sf_dir).read("benchmark")
    )
    return apply_decisions(docs, leaks.withColumn("kept", ~col("contaminated")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the SHA-256 of its decoded text."""
    rules = load_word_tokenizer()
    return bpe.decode(bpe.encode(docs, bpe.build_lexicon(docs, rules)), rules).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Extract(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
