"""Train a toxicity model on document labels, score documents and locate toxic sentences."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, octet_length, xxhash64

from hirelake.functions.columns import column
from hirelake.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from hirelake.llm.batches import (
    Columns,
    select_id_and_text,
    map_text_batches,
    clean_text_column,
    schema_with_doc_id,
)
from hirelake.llm.noisy_or import NoisyOr, fit_noisy_or, split_sentences
from hirelake.operators.skew import lookup_join
from hirelake.sources.literals import create_local_df
from hirelake.sources.scratch import materialized

# Each row uses at least this many bytes of the sample budget, which also caps the row count.
_MIN_ROW_BYTES = 256
_SCORE_SCHEMA = (
    "score double, predicted int, n_sentences long,"
    " offending array<struct<start: long, end: long, score: double>>"
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 12 * 1024**2,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> NoisyOr:
    """Fit the sentence model on a stratified sample of labelled documents, using only their text.

    Whole texts are sampled in hash order, up to ``sample_bytes`` in total, split evenly between the
    two classes. Sample weights restore the original class proportions. Null ids and null labels
    are ignored, an id with multiple labels is toxic if any label is, and duplicate rows count once.
    With no toxic examples, the model classifies nothing as toxic.
    """
    doc_labels = labels.select(
        column(id_col).alias("doc_id"), column(label_col).alias("label")
    )
    doc_labels = doc_labels.dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("label").cast("boolean")).alias("is_toxic"))
    texts = docs.select(
        column(id_col).alias("doc_id"), clean_text_column(text_col).alias("text")
    )
    texts = texts.withColumn("key", xxhash64("doc_id", "text"))
    row_bytes = greatest(octet_length("text"), lit(_MIN_ROW_BYTES)).alias("bytes")
    labelled_df = lookup_join(
        texts.select("doc_id", "key", row_bytes).distinct(), doc_labels, "doc_id"
    )
    with materialized(labelled_df.drop("doc_id")) as labelled_df:
        sampled_keys = _sample_by_label(
            labelled_df, True, sample_bytes // 2
        ) + _sample_by_label(labelled_df, False, sample_bytes // 2)
    sampled_keys = create_local_df(
        docs.sparkSession, sampled_keys, "key long, is_toxic boolean, weight double"
    )
    sample = texts.join(broadcast(sampled_keys), "key").drop("doc_id").distinct()
    sample = sample.toArrow().sort_by("key")
    weights = sample["weight"].to_numpy()
    return fit_noisy_or(
        sample["text"].combine_chunks(),
        sample["is_toxic"].to_numpy().astype(bool),
        weights / weights.min(initial=np.inf),
    )


def score_toxicity(
    docs: DataFrame,
    model: NoisyOr,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each sentence and combine the scores per document using noisy-OR.

    Returns one row per input row: ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 if the score
    is at least ``threshold``), ``n_sentences``, and ``offending``: the character ranges and scores
    of sentences that reach the threshold, or of the highest-scoring ones if only the document does.
    Null text and text without words score 0. Ids are passed through and may be null or duplicated.
    Other columns are ignored, and empty input returns no rows. Large inputs are not shuffled.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    score_fn = partial(_score_batch, model=model, threshold=threshold)
    return map_text_batches(texts, score_fn, schema_with_doc_id(texts, _SCORE_SCHEMA))


def _sample_by_label(
    labelled_df: DataFrame, is_toxic: bool, max_bytes: int
) -> list[tuple[int, bool, float]]:
    """Sample one class in key order up to ``max_bytes``, weighted by the inverse sampling rate."""
    class_df = labelled_df.filter(col("is_toxic") == is_toxic)
    eligible_df = class_df.filter(col("bytes") <= max_bytes).orderBy("key")
    candidates = eligible_df.limit(max_bytes // _MIN_ROW_BYTES).toArrow()
    keys = candidates["key"].to_numpy()[
        np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
    ]
    weight = class_df.count() / max(len(keys), 1)
    return [(key, is_toxic, weight) for key in keys.tolist()]


def _score_batch(batch: pa.RecordBatch, model: NoisyOr, threshold: float) -> Columns:
    sentences = split_sentences(batch["text"])
    hazards = model.hazards(sentences)
    doc_indices = lengths_to_parent_indices(np.diff(sentences.bounds))
    sentence_scores = -np.expm1(-hazards)
    doc_scores = 0.0 - np.expm1(-np.bincount(doc_indices, hazards, len(batch)))
    max_scores = np.zeros(len(batch))
    np.maximum.at(max_scores, doc_indices, sentence_scores)
    cutoffs = np.where(
        doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
    )
    flagged = np.flatnonzero(sentence_scores >= cutoffs[doc_indices])
    char_offsets = lengths_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
    doc_starts = char_offsets[sentences.bounds[doc_indices[flagged]]]
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[flagged] - doc_starts,
            char_offsets[flagged + 1] - doc_starts,
            sentence_scores[flagged],
        ],
        ["start", "end", "score"],
    )
    return {
        "doc_id": batch["doc_id"],
        "score": doc_scores,
        "predicted": (doc_scores >= threshold).astype(np.int32),
        "n_sentences": np.diff(
            lengths_to_offsets(sentences.words.counts > 0)[sentences.bounds]
        ),
        "offending": pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.bounds), spans
        ),
    }
