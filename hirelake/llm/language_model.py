"""Train a hashed maximum-entropy language model on a corpus and score documents with it.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Each
frequent token has its own ``maxent`` symbol. Other tokens are hashed to shared symbols by their
first two bytes. Under a shared symbol, each token has its own ``token_tree`` leaf, and one more
leaf represents unknown tokens. Every vocabulary token is therefore predicted from its context and
also serves as context for the following tokens.

Tokens are identified by 64-bit hashes. Their counts stay in a DataFrame because the vocabulary
grows with the corpus. Only the weights and the tree's frequency bands are broadcast, and
``Features`` bounds their size. Training and scoring each tokenize the texts once and store the
tokens for later passes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from hirelake.functions.columns import hash_bucket
from hirelake.llm.arrays import factorize_rows, mix64, narrowed, lengths_to_offsets
from hirelake.llm.batches import (
    Columns,
    select_id_and_text,
    ensure_min_partitions,
    clean_text_column,
    schema_with_doc_id,
)
from hirelake.llm.chunks import (
    Buckets,
    Chunks,
    Request,
    plan_buckets,
    store_packed_chunks,
)
from hirelake.llm.maxent import Features, SgdTrainer, MaxEnt, Tokens
from hirelake.llm.parcels import (
    Keys,
    group_by_destination,
    unpack_shuffle_blocks,
    pack,
    unpack,
)
from hirelake.llm.token_tree import TokenTree, frequency_band, build_token_tree
from hirelake.llm.words import Words, split_words
from hirelake.sources.files import Location
from hirelake.sources.scratch import (
    materialize,
    new_scratch_path,
    cleanup_shuffle_files,
    temporary_folder,
)

SMOOTHING = 0.1

# This byte never occurs in UTF-8, so the end token cannot collide with a word.
_END_TOKEN = b"\xff"
# Weight deltas are averaged in this many interleaved blocks, first within groups of tasks.
_WEIGHT_BLOCKS = 128
_AGGREGATION_FAN_IN = 1000
# Each task emits a delta for all weights, so it trains on about this much text to amortize that.
_TEXT_BYTES_PER_LEARNER = 64 * 1024**2
_DELTA_SCHEMA = "block long, tokens long, payload binary"
_COUNT_SCHEMA = "hash long, count long, symbol long, band long"
# A chunk's distinct tokens and its sequence are packed separately: counting needs only the former.
_TOKEN_SCHEMA = "tokens binary, sequence binary"
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has each token's ``hash``, ``count`` and in-band ``rank``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent_tokens: pd.Index
    tree: TokenTree
    maxent: MaxEnt
    train_bytes: int


def train_language_model(
    docs: DataFrame,
    features: Features | None = None,
    steps: int = 3,
    text_col: str = "text",
) -> LanguageModel:
    """Build the vocabulary, then train the model with SGD on every token.

    The texts are split into ``steps`` shards. In each step, every task starts from the same weights
    and trains on its partition of one shard; the deltas are then averaged, weighted by token count
    (McDonald, Hall and Mann's iterative parameter mixing). Null text is treated as empty, duplicate
    rows each count, and empty input makes every symbol equally likely.
    """
    features = features or Features()
    texts = docs.select(clean_text_column(text_col).alias("text"))
    if features.width < 2 or features.width % 2:
        raise ValueError("the width must be even and positive")
    spark = docs.sparkSession
    with temporary_folder(spark, "training") as work_dir:
        tokenize = partial(_tokenize, features=features)
        chunks = store_packed_chunks(
            ensure_min_partitions(texts), tokenize, _TOKEN_SCHEMA, work_dir
        )
        buckets = plan_buckets(spark, chunks.size)
        partial_counts = materialize(
            _drop_sequences(chunks).ask(_emit_token_counts, buckets), work_dir
        )
        vocabulary, frequent = _build_vocabulary(
            partial_counts, buckets, features, work_dir
        )
        cleanup_shuffle_files(spark)
        replies = materialize(
            _lookup_vocabulary(chunks, partial_counts, vocabulary, buckets), work_dir
        )

        bands = (
            vocabulary.groupBy("symbol", "band")
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        tree, prior = _build_tree_and_prior(
            bands, range(len(frequent), features.symbols)
        )
        weights = np.zeros((features.rows, features.width), np.float32)
        maxent = MaxEnt(features, prior, weights)
        encode = partial(_encoded_row, frequent=frequent)
        num_tasks = chunks.size // (max(steps, 1) * _TEXT_BYTES_PER_LEARNER)
        num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
        for step in range(steps):
            cleanup_shuffle_files(spark)
            in_shard = hash_bucket([col("chunk")], steps) == step
            shard = replace(chunks, rows=chunks.rows.where(in_shard))
            encoded = shard.visit(encode, _TOKEN_SCHEMA, replies.where(in_shard))
            weights += _mean_weight_delta(encoded.coalesce(num_tasks), maxent, tree)
    cleanup_shuffle_files(spark)
    distinct_tokens, train_tokens = (
        sum(band[index] for band in bands) for index in (2, 3)
    )
    return LanguageModel(
        vocabulary, train_tokens, distinct_tokens, frequent, tree, maxent, chunks.size
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute each document's log10 probability under the model and under a unigram baseline.

    Returns one row per input row with ``score`` (model), ``base_score`` (baseline), ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and the model's
    ``perplexity``. The baseline gives a token with count c the probability
    (c + 0.1) / (N + 0.1 * (V + 1)), for N training tokens of which V are distinct.

    Null or empty text consists of just the end token. IDs are passed through, so they may be null
    or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_col, text_col)
    chunks = store_packed_chunks(
        texts,
        partial(_tokenize_with_ids, features=model.maxent.features),
        StructType.fromDDL(_TOKEN_SCHEMA).add(
            "ids", ArrayType(texts.schema["doc_id"].dataType)
        ),
        Location(spark, new_scratch_path(spark, "scoring")),
    )
    buckets = plan_buckets(spark, max(chunks.size, model.train_bytes))
    requests = _drop_sequences(chunks).ask(_build_vocabulary_request, buckets)
    replies = _lookup_vocabulary(chunks, requests, model.vocabulary, buckets)
    score_chunk = partial(
        _score_chunk,
        maxent=spark.sparkContext.broadcast(model.maxent),
        frequent=model.frequent_tokens,
        tree=spark.sparkContext.broadcast(model.tree),
        train_tokens=model.train_tokens,
        base_mass=model.train_tokens + SMOOTHING * (model.distinct_tokens + 1),
    )
    scores = chunks.visit(
        score_chunk, schema_with_doc_id(texts, _SCORE_SCHEMA), materialize(replies)
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _build_vocabulary(
    offers: DataFrame, buckets: Buckets, features: Features, work_dir: Location
) -> tuple[DataFrame, pd.Index]:
    """Return all tokens with their tree positions, and the hashes of those with their own symbol.

    ``offers`` holds the per-chunk token counts. Frequency bands can be arbitrarily skewed, so
    each band is ranked one hash bucket at a time.
    """
    counts = materialize(
        group_by_destination(offers).applyInArrow(_sum_token_counts, _COUNT_SCHEMA),
        work_dir,
    )
    top_tokens = counts.orderBy(desc("count"), "hash").take(features.symbols // 2)
    frequent = [row["hash"] for row in top_tokens]
    frequent_index = array_position(lit(frequent).cast("array<long>"), col("hash")) - 1
    symbol = when(col("hash").isin(frequent), frequent_index).otherwise(col("symbol"))
    counts = counts.withColumns({"symbol": symbol, "bucket": buckets.of("hash")})

    partition_cols = ["symbol", "band", "bucket"]
    running_count = F.sum("count").over(
        Window.partitionBy("symbol", "band").orderBy("bucket")
    )
    end_offsets = (
        counts.groupBy(partition_cols)
        .count()
        .select(*partition_cols, running_count.alias("end"))
    )
    rank = col("end") - row_number().over(
        Window.partitionBy(partition_cols).orderBy("hash")
    )
    ranked = counts.join(end_offsets.hint("shuffle_hash"), partition_cols).withColumn(
        "rank", rank
    )
    return materialize(ranked.drop("bucket", "end")), pd.Index(frequent, np.int64)


def _emit_token_counts(chunk: pa.RecordBatch, _: Keys) -> Request:
    tokens = _unpack_column(chunk, "tokens")
    indices = np.arange(len(tokens["hash"]), dtype=np.int32)
    return Request(tokens["hash"], {"place": indices, **tokens})


def _sum_token_counts(offers: pa.Table) -> pa.Table:
    keys = unpack_shuffle_blocks(offers)
    labels, first_indices = factorize_rows(keys["hash"])
    counts = np.bincount(labels, keys["count"])
    columns = {
        "hash": keys["hash"][first_indices],
        "count": counts,
        "symbol": keys["symbol"][first_indices],
        "band": frequency_band(counts),
    }
    return pa.table({name: values.astype(np.int64) for name, values in columns.items()})


def _build_tree_and_prior(
    bands: list[tuple], shared_symbols: range
) -> tuple[TokenTree, np.ndarray]:
    """Build the token tree and symbol prior from each band's distinct and total token counts.

    One unknown token is added to each shared symbol.
    """
    bands = [*bands, *((symbol, 0, 1, 0) for symbol in shared_symbols)]
    bands = [
        (symbol, band, size, total + SMOOTHING * size)
        for symbol, band, size, total in bands
    ]
    masses = np.bincount([band[0] for band in bands], [band[3] for band in bands])
    return build_token_tree(bands), masses / masses.sum()


def _mean_weight_delta(
    encoded: DataFrame, maxent: MaxEnt, tree: TokenTree
) -> np.ndarray:
    """Train on each partition and average the weight deltas per block in two aggregation stages."""
    initial_model = encoded.sparkSession.sparkContext.broadcast((maxent, tree))
    deltas = encoded.mapInArrow(
        partial(_train_partition, start=initial_model), _DELTA_SCHEMA
    )
    with_task_group = deltas.withColumn(
        "team", floor(spark_partition_id() / _AGGREGATION_FAN_IN)
    )
    deltas = with_task_group.groupBy("team", "block").applyInArrow(
        _average_deltas, _DELTA_SCHEMA
    )
    mean = np.zeros_like(maxent.weights)
    for block, _, payload in (
        deltas.groupBy("block").applyInArrow(_average_deltas, _DELTA_SCHEMA).collect()
    ):
        mean[block::_WEIGHT_BLOCKS] = unpack(payload)["change"].reshape(
            -1, maxent.features.width
        )
    initial_model.destroy()
    return mean


def _train_partition(
    batches: Iterable[pa.RecordBatch], start: Broadcast
) -> Iterator[pa.RecordBatch]:
    initial_maxent, tree = start.value
    trainer = SgdTrainer(initial_maxent)
    num_tokens = 0
    for batch in batches:
        for chunk in (batch.slice(index, 1) for index in range(len(batch))):
            sequence = _unpack_column(chunk, "sequence")
            trainer.learn(
                *_build_sequences(sequence, _unpack_column(chunk, "tokens"), tree)
            )
            num_tokens += len(sequence["labels"])
    if num_tokens:
        delta = trainer.change_from(initial_maxent.weights)
        for block in range(_WEIGHT_BLOCKS):
            yield _delta_row(block, num_tokens, delta[block::_WEIGHT_BLOCKS])


def _average_deltas(changes: pa.Table) -> pa.Table:
    token_counts = changes["tokens"].to_numpy()
    deltas = unpack_shuffle_blocks(changes)["change"].astype(np.float32)
    mean = (token_counts / token_counts.sum()) @ deltas.reshape(
        len(token_counts), len(deltas) // len(token_counts)
    )
    return pa.table(_delta_row(changes["block"][0].as_py(), token_counts.sum(), mean))


def _delta_row(block: int, num_tokens: int, delta: np.ndarray) -> pa.RecordBatch:
    payload = pack({"change": delta.astype(np.float16)})
    return pa.record_batch(
        {"block": [block], "tokens": [num_tokens], "payload": [payload]}
    )


def _lookup_vocabulary(
    chunks: Chunks, requests: DataFrame, vocabulary: DataFrame, buckets: Buckets
) -> DataFrame:
    """Return replies with the ``count`` and ``rank`` of each chunk's in-vocabulary tokens."""
    bucketed_vocabulary = vocabulary.select(
        "hash", "count", "rank", buckets.of("hash").alias("to")
    )
    return chunks.answer(requests, _build_vocabulary_reply, bucketed_vocabulary)


def _build_vocabulary_request(chunk: pa.RecordBatch, _: Keys) -> Request:
    hashes = _unpack_column(chunk, "tokens")["hash"]
    return Request(
        hashes, {"place": np.arange(len(hashes), dtype=np.int32), "hash": hashes}
    )


def _build_vocabulary_reply(keys: Keys, known: pa.Table) -> tuple[np.ndarray, Keys]:
    indices = pd.Index(known["hash"].to_numpy()).get_indexer(
        keys["hash"].view(np.int64)
    )
    columns = {
        name: narrowed(np.append(known[name].to_numpy(), 0))
        for name in ("count", "rank")
    }
    return indices >= 0, {name: values[indices] for name, values in columns.items()}


def _encode(chunk: pa.RecordBatch, replies: Keys, frequent: pd.Index) -> Keys:
    """Return the chunk's distinct tokens with their model ``symbol``, ``count`` and ``rank``."""
    tokens = _unpack_column(chunk, "tokens")
    counts, ranks = np.zeros((2, len(tokens["hash"])), np.int64)
    counts[replies["place"]], ranks[replies["place"]] = (
        replies["count"],
        replies["rank"],
    )
    frequent_indices = frequent.get_indexer(tokens["hash"].view(np.int64))
    symbols = np.where(frequent_indices < 0, tokens["symbol"], frequent_indices)
    columns = {"symbol": symbols, "count": counts, "rank": ranks}
    return tokens | {name: narrowed(values) for name, values in columns.items()}


def _encoded_row(chunk: pa.RecordBatch, replies: Keys, frequent: pd.Index) -> Columns:
    """Encode a chunk and compress it, since Spark buffers many chunks for each training task."""
    return {
        "tokens": [pack(_encode(chunk, replies, frequent))],
        "sequence": chunk["sequence"],
    }


def _build_sequences(
    sequence: Keys, encoded: Keys, tree: TokenTree
) -> tuple[np.ndarray, np.ndarray, Tokens]:
    paths = tree.paths(
        *(encoded[name].astype(np.int64) for name in ("symbol", "count", "rank"))
    )
    tokens = Tokens(sequence["labels"], encoded["hash"], paths)
    return encoded["symbol"].take(tokens.labels), sequence["lengths"], tokens


def _score_chunk(
    chunk: pa.RecordBatch,
    replies: Keys,
    maxent: Broadcast,
    frequent: pd.Index,
    tree: Broadcast,
    train_tokens: int,
    base_mass: float,
) -> Columns:
    sequence = _unpack_column(chunk, "sequence")
    encoded = _encode(chunk, replies, frequent)
    labels = sequence["labels"]
    lengths = sequence["lengths"]
    counts = encoded["count"]
    log_probs = maxent.value.log10_probabilities(
        *_build_sequences(sequence, encoded, tree.value)
    )
    sum_per_doc = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
    return {
        "doc_id": chunk["ids"].flatten(),
        "n_tokens": lengths,
        "n_known": sum_per_doc((counts > 0).take(labels), dtype=np.int64),
        "train_tokens": np.full(len(lengths), train_tokens),
        "base_score": sum_per_doc(
            (np.log10(counts + SMOOTHING) - np.log10(base_mass)).take(labels)
        ),
        "score": sum_per_doc(log_probs),
    }


def _tokenize(batch: pa.RecordBatch, features: Features) -> Columns:
    """Return the distinct ``tokens`` and a ``sequence`` of ordered labels and text lengths."""
    words = split_words(batch["text"], lower=True, last_word=_END_TOKEN)
    hashes = words.hashes()
    labels, first_indices = factorize_rows(hashes)
    tokens = {
        "hash": hashes[first_indices],
        "count": narrowed(np.bincount(labels)),
        "symbol": narrowed(_shared_symbols(words, first_indices, features)),
    }
    sequence = {"labels": narrowed(labels), "lengths": words.counts}
    return {"tokens": [pack(tokens)], "sequence": [pack(sequence)]}


def _tokenize_with_ids(batch: pa.RecordBatch, features: Features) -> Columns:
    ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
    return {**_tokenize(batch, features), "ids": ids}


def _unpack_column(chunk: pa.RecordBatch, name: str) -> Keys:
    return unpack(chunk[name][0].as_py())


def _drop_sequences(chunks: Chunks) -> Chunks:
    return replace(chunks, rows=chunks.rows.select("row", "chunk", "tokens"))


def _shared_symbols(
    words: Words, indices: np.ndarray, features: Features
) -> np.ndarray:
    """Hash each word's two-byte prefix into the upper half of the symbol range.

    The prefix is a strong indicator of the word's language.
    """
    half = features.symbols // 2
    symbol_by_prefix = half + (
        mix64(np.arange(2**16, dtype=np.uint64)) % half
    ).astype(np.int64)
    prefixes = words.read(words.starts[indices], np.minimum(words.lengths[indices], 2))
    return symbol_by_prefix[prefixes.view(np.int64)]
