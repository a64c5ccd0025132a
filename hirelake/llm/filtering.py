"""Filter documents by an operator's keep/drop decisions, preserving all columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import materialize

# Broadcast the dropped keys up to this count to avoid shuffling the document text.
MAX_BROADCAST_KEYS = 500_000


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` with a composite ``doc_id`` key built from the id and a hash of the text.

    The key distinguishes texts whose ids are null or duplicated. It sorts by id, nulls last.
    """
    return docs.select(
        _document_key(col("doc_id"), col("text")).alias("doc_id"), "text"
    )


def apply_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, keyed as in ``select_keyed_texts``.

    If only some rows with the same id and text are marked, keep the one that sorts first as JSON.
    """
    dropped_keys = decisions.groupBy(col("doc_id").alias("key")).agg(
        bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays")
    )
    dropped_keys = materialize(dropped_keys.filter("NOT all_stay"))
    num_keys, needs_dedup = dropped_keys.agg(count("*"), bool_or("one_stays")).first()
    if num_keys <= MAX_BROADCAST_KEYS:
        dropped_keys = broadcast(dropped_keys)

    rows = docs.select(struct("*").alias("whole"))
    rows = rows.withColumn("key", _document_key(col("whole.doc_id"), col("whole.text")))
    retained_rows = lookup_join(rows, dropped_keys, "key", "anti")
    if needs_dedup:
        duplicates = lookup_join(rows, dropped_keys.filter("one_stays"), "key", "semi")
        first_row = min_by("whole", to_json("whole")).alias("whole")
        retained_rows = retained_rows.unionByName(
            duplicates.groupBy("key").agg(first_row)
        )
    return retained_rows.select("whole.*")


def _document_key(doc_id: Column, text: Column) -> Column:
    return struct(
        doc_id.isNull().alias("is_null"),
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )
