"""Predefined queries over a folder with the tables ``documents``, ``labels`` and ``benchmark``.

Queries that can be expressed in SQL are followed by an equivalent DuckDB reference query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from hirelake.llm import bpe
from hirelake.llm.bpe_rules import BpeRules, load_rules
from hirelake.llm.decontamination import find_benchmark_leaks
from hirelake.llm.exact_dedup import find_exact_duplicates
from hirelake.llm.jaccard_join import find_near_duplicates
from hirelake.llm.language_model import score_documents, train_language_model
from hirelake.llm.licenses import scan_licenses
from hirelake.llm.noisy_or import NoisyOr
from hirelake.llm.substring_dedup import remove_repeated_passages
from hirelake.llm.toxicity import score_toxicity, train_toxicity
from hirelake.sources.lake import Extract

TOKENIZER_FILE = "word_bpe_49k.json"


def is_held_out(modulus: int) -> Column:
    """Flag a deterministic holdout of about 1 in ``modulus`` ids, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % modulus == 0


def load_word_tokenizer(folder: str | None = None) -> BpeRules:
    """Load the word tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return load_rules(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_toxicity_model(tables: Extract) -> NoisyOr:
    """Train the toxicity model on an 80% split of the labels."""
    return train_toxicity(
        tables.read("documents"), tables.read("labels").filter(~is_held_out(5))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on a 90% split."""
    docs = Extract(spark, folder).read("documents")
    scores_df = score_documents(
        docs, train_language_model(docs.filter(~is_held_out(10)))
    )
    return scores_df.select(
        "doc_id", is_held_out(10).alias("held_out"), *scores_df.columns[1:]
    )


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = Extract(spark, folder).read("documents")
    rules = load_word_tokenizer()
    return bpe.decode(bpe.encode(docs, bpe.build_lexicon(docs, rules)), rules).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses whose text or notice appears in each document."""
    return scan_licenses(Extract(spark, folder).read("documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences."""
    tables = Extract(spark, folder)
    scores_df = score_toxicity(tables.read("documents"), fit_toxicity_model(tables))
    return scores_df.select(
        "doc_id", is_held_out(5).alias("held_out"), *scores_df.columns[1:]
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = Extract(spark, folder).read("documents")
    return find_near_duplicates(docs, shingle_words=4, threshold=0.85)


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM words
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, count(*) AS group_size,
       doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are exact duplicates after whitespace normalization."""
    return find_exact_duplicates(Extract(spark, folder).read("documents"))


EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
      FROM documents)
WINDOW same AS (PARTITION BY normalised)
"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item, verbatim or edited."""
    tables = Extract(spark, folder)
    return find_benchmark_leaks(tables.read("documents"), tables.read("benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(
        Extract(spark, folder).read("documents"), window=13
    )
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place, unnest([
        CASE WHEN i + 12 <= len(w) THEN array_to_string(w[i:i + 12], ' ') END
        FOR i IN range(1, len(w) + 1)]) AS run
    FROM texts
), judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM words
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
