"""Near-duplicate detection: an exact Jaccard self-join on word shingles, then connected components.

1. Count shingles across the corpus. A document with too many unique shingles cannot be similar to
   any other, which prunes most of a corpus.
2. Compute prefix-filter signatures (see ``prefixes``) for the remaining documents. Identical sets
   are deduplicated, so only one representative enters the join.
3. Verify each set against its most typical candidate. This connects a large cluster of duplicates
   with one comparison per member.
4. A signature is resolved once all its sets are connected. For each unresolved signature, sample
   pivots from outside the largest group and verify them against every set in another group that
   passes the length and positional filters. Repeat with more pivots until no signature remains.

A pair is therefore skipped only if it cannot be similar or is already connected. When the pairs
themselves are needed, steps 3 and 4 are replaced by verifying every candidate pair.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from hirelake.llm.arrays import (
    Arrays,
    concatenate_columns,
    distinct_pairs,
    factorize_rows,
    mix64,
    narrowed,
    lengths_to_offsets,
)
from hirelake.llm.batches import Columns, select_id_and_text, schema_with_doc_id
from hirelake.llm.chunks import Request, plan_buckets, store_chunks
from hirelake.llm.groups import mark_canonical_rows
from hirelake.llm.parcels import Keys
from hirelake.llm.prefixes import PrefixScheme
from hirelake.llm.words import split_words, window_hashes
from hirelake.operators.components import find_connected_components
from hirelake.operators.skew import lookup_join
from hirelake.sources.files import Location
from hirelake.sources.scratch import (
    materialize,
    cleanup_shuffle_files,
    temporary_folder,
)

# Number of signatures per set that vote on its initial candidate.
_VOTES = 8
# Approximate number of pivots per signature in the first pass, and the growth factor per pass.
_PIVOTS = 64
_SETS = (
    "row long, size long, digest binary, typicality double, tokens array<long>,"
    " signatures array<long>, rooms array<int>"
)


class _SetWithSignatures(NamedTuple):
    """A candidate shingle set. ``typicality`` is the mean log frequency of its tokens."""

    digest: bytes | None = None
    typicality: float | None = None
    tokens: np.ndarray | None = None
    signatures: np.ndarray | None = None
    rooms: np.ndarray | None = None


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = (32, 2048),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents transitively connected by a Jaccard similarity of at least ``threshold``.

    Each document becomes a set of ``shingle_words``-word shingles, hashed to 64 bits. Text is split
    on ASCII whitespace and only A to Z are lowercased. A shorter text is a single shingle; a null
    or blank text has none and matches nothing. ``class_limits`` only affects performance.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its group), ``group_size`` and ``kept``. Exactly one row per group is kept, even with duplicate
    ids or rows; null ids sort last. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    scheme = _build_prefix_scheme(shingle_words, threshold, class_limits)
    with temporary_folder(docs.sparkSession, "near-copies") as work_dir:
        sets = _build_sets_with_signatures(
            select_id_and_text(docs, id_col, text_col), shingle_words, scheme, work_dir
        )
        members = sets.filter("digest IS NOT NULL").selectExpr(
            "row", "row AS doc_id", "digest"
        )
        members = mark_canonical_rows(members, ["digest"]).selectExpr(
            "row", "keep_id AS node"
        )
        members = materialize(members, work_dir)
        roots = _find_connected_components(
            sets, members.filter("row = node").select("row"), scheme.threshold, work_dir
        )
        member_roots = lookup_join(members, roots, "node", "left")
        rows = sets.select("row", "doc_id", "size").join(member_roots, "row", "left")
        rows = materialize(
            rows.withColumn("group", coalesce("root", "node", "row")), work_dir
        )
        return materialize(
            mark_canonical_rows(rows, ["group"]).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "keep_id AS component_id",
                "group_size",
                "kept",
            )
        )


def find_near_duplicate_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = (32, 2048),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all similar pairs underlying ``find_near_duplicates``, using the same shingling.

    Documents with identical sets are represented by their smallest id, nulls last. Returns one row
    per pair of similar sets: ``doc_id``, ``other_id`` (which sorts later), their ``copies`` and
    ``other_copies``, and ``n_links``, the number of document pairs the row represents. A set with
    several copies is also paired with itself and flagged ``same_set``, so ``n_links`` sums to the
    total number of similar document pairs. Cost scales with the output size: n sets can produce
    n * (n - 1) / 2 pairs.
    """
    scheme = _build_prefix_scheme(shingle_words, threshold, class_limits)
    with temporary_folder(docs.sparkSession, "near-copy-links") as work_dir:
        sets = _build_sets_with_signatures(
            select_id_and_text(docs, id_col, text_col), shingle_words, scheme, work_dir
        )
        members = sets.filter("digest IS NOT NULL").select("row", "doc_id", "digest")
        node_info = struct(
            isnull("doc_id").alias("is_null"), "doc_id", "group_size"
        ).alias("side")
        nodes = (
            mark_canonical_rows(members, ["digest"])
            .filter("kept")
            .select("row", node_info)
        )
        nodes = materialize(nodes, work_dir)
        edges = _find_similar_pairs(
            sets, nodes.select("row"), scheme.threshold, work_dir
        )
        edges = edges.union(
            nodes.filter("side.group_size > 1").selectExpr("row", "row AS other")
        )
        joined = lookup_join(
            lookup_join(edges, nodes, "row"), nodes.toDF("other", "other_side"), "other"
        )
        ordered_pairs = joined.selectExpr(
            "least(side, other_side) AS a",
            "greatest(side, other_side) AS b",
            "row = other AS same",
        )
        return materialize(
            ordered_pairs.selectExpr(
                "a.doc_id",
                "b.doc_id AS other_id",
                "a.group_size AS copies",
                "b.group_size AS other_copies",
                "if(same, a.group_size * (a.group_size - 1) DIV 2, a.group_size * b.group_size)"
                " AS n_links",
                "same AS same_set",
            )
        )


def _build_prefix_scheme(
    shingle_words: int, threshold: float, class_limits: Sequence[int]
) -> PrefixScheme:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold lies above 0 and up to 1"
        )
    return PrefixScheme(
        Fraction(threshold).limit_denominator(10**6), sorted(class_limits)
    )


def _build_sets_with_signatures(
    texts: DataFrame, length: int, scheme: PrefixScheme, work_dir: Location
) -> DataFrame:
    """Compute each row's set ``size``, plus shared tokens and signatures for candidate rows."""
    with temporary_folder(texts.sparkSession, "shingles") as shingle_dir:
        chunks = store_chunks(texts, shingle_dir)
        buckets = plan_buckets(texts.sparkSession, chunks.size)
        requests = chunks.ask(partial(_request_shingle_counts, length=length), buckets)
        frequencies = materialize(
            chunks.answer(requests, _sum_frequencies), shingle_dir
        )
        compute_signatures = partial(
            _compute_chunk_signatures, length=length, scheme=scheme
        )
        sets = materialize(
            chunks.visit(
                compute_signatures, schema_with_doc_id(texts, _SETS), frequencies
            ),
            work_dir,
        )
    cleanup_shuffle_files(texts.sparkSession)
    return sets


def _find_connected_components(
    sets: DataFrame, canonical_rows: DataFrame, threshold: Fraction, work_dir: Location
) -> DataFrame:
    """Return the connected component roots of the similarity graph over ``canonical_rows``."""
    voting_signatures = sets.select(
        "row", "typicality", F.slice("signatures", 1, _VOTES).alias("signatures")
    )
    pairs = materialize(
        _most_typical_partners(voting_signatures.join(canonical_rows, "row")), work_dir
    )
    roots = find_connected_components(_verify(pairs, sets, threshold), "row", "other")
    cleanup_shuffle_files(sets.sparkSession)

    grouped_sets = sets.join(_assign_groups(canonical_rows, roots, work_dir), "row")
    exploded_signatures = inline(arrays_zip("signatures", "rooms")).alias(
        "signature", "room"
    )
    postings = grouped_sets.select(
        "row", "size", "group", "weight", exploded_signatures
    )
    num_pivots = _PIVOTS
    while not (
        unresolved := materialize(_unresolved_signatures(postings), work_dir)
    ).isEmpty():
        postings = materialize(
            _prune_postings(postings, unresolved, threshold), work_dir
        )
        postings = materialize(_mark_pivots(postings, num_pivots), work_dir)
        pairs = materialize(_pivot_pairs(postings, threshold), work_dir)
        cleanup_shuffle_files(sets.sparkSession)
        if not (
            edges := materialize(_verify(pairs, sets, threshold), work_dir)
        ).isEmpty():
            roots = find_connected_components(edges.union(roots), "row", "other")
        remaining = postings.filter("NOT is_pivot AND one_in > 1")
        if remaining.isEmpty():
            break
        remaining = remaining.select("row", "size", "signature", "room")
        postings = remaining.join(
            _assign_groups(canonical_rows, roots, work_dir), "row"
        )
        num_pivots = num_pivots * _PIVOTS
    return roots


def _find_similar_pairs(
    sets: DataFrame, canonical_rows: DataFrame, threshold: Fraction, work_dir: Location
) -> DataFrame:
    """Return each similar pair of ``canonical_rows`` once.

    Every set is treated as a pivot in its own singleton group.
    """
    exploded_signatures = inline(arrays_zip("signatures", "rooms")).alias(
        "signature", "room"
    )
    postings = sets.join(canonical_rows, "row").select(
        "row", "size", exploded_signatures
    )
    postings = postings.withColumns(dict.fromkeys(("group", "weight"), col("row")))
    postings = materialize(
        _prune_postings(postings, _unresolved_signatures(postings), threshold), work_dir
    )
    pairs = _pivot_pairs(postings.withColumn("is_pivot", lit(True)), threshold)
    return _verify(materialize(pairs, work_dir), sets, threshold)


def _most_typical_partners(voting_signatures: DataFrame) -> DataFrame:
    """Pair each ``row`` with the ``other`` row that is most often its signatures' most typical."""
    postings = voting_signatures.select(
        "row", "typicality", explode("signatures").alias("signature")
    )
    most_typical = F.max(struct("typicality", "row")).alias("leader")
    return (
        lookup_join(
            postings, postings.groupBy("signature").agg(most_typical), "signature"
        )
        .filter("row != leader.row")
        .groupBy("row", "leader")
        .count()
        .groupBy("row")
        .agg(F.max(struct("count", "leader"))["leader"]["row"].alias("other"))
    )


def _assign_groups(
    canonical_rows: DataFrame, roots: DataFrame, work_dir: Location
) -> DataFrame:
    """Assign each ``row`` its ``group`` and a ``weight`` that orders the groups by size."""
    row_roots = canonical_rows.join(roots.toDF("row", "root"), "row", "left")
    groups = row_roots.select("row", coalesce("root", "row").alias("group"))
    tie_break = pmod(xxhash64("group"), lit(2**24))
    weights = groups.groupBy("group").agg(
        (F.count("*") * 2**24 + tie_break).alias("weight")
    )
    return materialize(lookup_join(groups, weights, "group"), work_dir)


def _unresolved_signatures(postings: DataFrame) -> DataFrame:
    """Return the signatures that span multiple groups.

    ``main`` is the signature's largest group and ``smallest`` is its minimum set size.
    """
    return (
        postings.groupBy("signature")
        .agg(
            (F.min("group") != F.max("group")).alias("is_mixed"),
            max_by("group", "weight").alias("main"),
            F.min("size").alias("smallest"),
        )
        .filter("is_mixed")
        .drop("is_mixed")
    )


def _prune_postings(
    postings: DataFrame, unresolved: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep postings of unresolved signatures whose overlap bound can still meet the threshold."""
    return (
        lookup_join(postings, unresolved, "signature")
        .filter(_meets_threshold(col("room"), "size", "smallest", threshold))
        .selectExpr(
            "signature", "row", "size", "room", "group", "group != main AS is_outsider"
        )
    )


def _mark_pivots(postings: DataFrame, num_pivots: int) -> DataFrame:
    """Sample about ``num_pivots`` pivots per signature from the sets outside its largest group.

    ``one_in`` is the inverse of the sampling rate.
    """
    inverse_rate = ceil(F.count("*") / num_pivots).alias("one_in")
    inverse_rates = (
        postings.filter("is_outsider").groupBy("signature").agg(inverse_rate)
    )
    is_sampled = pmod(xxhash64("row", lit(num_pivots)), lit(2**30)) < 2**30 / col(
        "one_in"
    )
    postings = lookup_join(postings, inverse_rates, "signature")
    return postings.withColumn("is_pivot", col("is_outsider") & is_sampled)


def _pivot_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    pivots = postings.filter("is_pivot").select(
        "signature", struct("row", "size", "room", "group").alias("pivot")
    )
    return (
        lookup_join(postings, pivots, "signature")
        .filter("group != pivot.group AND (NOT is_pivot OR row < pivot.row)")
        .filter(
            _meets_threshold(
                least("room", "pivot.room"), "size", "pivot.size", threshold
            )
        )
        .selectExpr("row", "pivot.row AS other")
        .distinct()
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the (``row``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    tokens = sets.filter("digest IS NOT NULL").select("row", "size", "tokens")
    other_tokens = tokens.toDF("other", "other_size", "other_tokens")
    joined = lookup_join(lookup_join(pairs, other_tokens, "other"), tokens, "row")
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    return joined.filter(
        _meets_threshold(overlap, "size", "other_size", threshold)
    ).select("row", "other")


def _meets_threshold(
    overlap: Column, size: str, other_size: str, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold for the given sizes and ``overlap``, using integer arithmetic."""
    union_size = col(size) + col(other_size) - overlap
    return (
        overlap.cast("long") * threshold.denominator >= union_size * threshold.numerator
    )


def _extract_shingles(chunk: pa.RecordBatch, length: int) -> Arrays:
    """Return the chunk's distinct shingles and its (text, shingle) index pairs, sorted by text."""
    words = split_words(chunk["text"], lower=True)
    hashes = words.hashes()
    starts = np.flatnonzero(words.begins_window(length))
    parts = [(words.owners()[starts], window_hashes(hashes, length)[starts])]
    for count in np.intersect1d(words.counts, np.arange(1, length)):
        short_docs = np.flatnonzero(words.counts == count)
        doc_hashes = window_hashes(
            hashes[words.bounds[short_docs] + np.arange(count)[:, None]], count
        )[0]
        parts.append((short_docs, mix64(doc_hashes + np.uint64(count))))
    doc_indices, shingles = concatenate_columns(parts)
    labels, first_indices = factorize_rows(shingles)
    return shingles[first_indices], *distinct_pairs(doc_indices, labels)


def _request_shingle_counts(chunk: pa.RecordBatch, _: Keys, length: int) -> Request:
    """Request the document frequency of each shingle, counted by fingerprint.

    A fingerprint collision only changes a shingle's rank, and does so consistently in every set.
    """
    shingles, _, labels = _extract_shingles(chunk, length)
    keys = {
        "place": np.arange(len(shingles), dtype=np.int32),
        "fingerprint": shingles.astype(np.uint32),
        "holders": narrowed(np.bincount(labels)),
    }
    return Request(shingles, keys)


def _sum_frequencies(keys: Keys) -> tuple[np.ndarray, Keys]:
    labels, _ = factorize_rows(keys["fingerprint"])
    totals = narrowed(np.bincount(labels, keys["holders"]))[labels]
    return totals > 1, {"frequency": totals}


def _compute_chunk_signatures(
    chunk: pa.RecordBatch, replies: Keys, length: int, scheme: PrefixScheme
) -> Columns:
    shingles, doc_indices, labels = _extract_shingles(chunk, length)
    frequencies, shingles = np.ones(len(shingles), np.int64), shingles.view(np.int64)
    frequencies[replies["place"]] = replies["frequency"]
    sizes = np.bincount(doc_indices, minlength=len(chunk))
    is_shared = frequencies[labels] > 1
    offsets = lengths_to_offsets(
        np.bincount(doc_indices[is_shared], minlength=len(chunk))
    )
    shared_labels = np.split(labels[is_shared], offsets[1:-1])
    sets = [
        _compute_set_signatures(
            row, size, shingles[doc_labels], frequencies[doc_labels], scheme
        )
        for row, size, doc_labels in zip(
            chunk["row"].to_pylist(), sizes.tolist(), shared_labels, strict=True
        )
    ]
    columns = {
        name: [getattr(shingle_set, name) for shingle_set in sets]
        for name in _SetWithSignatures._fields
    }
    return {"doc_id": chunk["doc_id"], "row": chunk["row"], "size": sizes, **columns}


def _compute_set_signatures(
    row: int,
    size: int,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    scheme: PrefixScheme,
) -> _SetWithSignatures:
    if len(tokens) < scheme.threshold * max(size, 1):
        return _SetWithSignatures()
    order = np.lexsort((tokens, frequencies))
    tokens = tokens[order]
    frequencies = frequencies[order]
    # A set with a unique token has no exact duplicate, so its row id serves as the digest.
    digest = (
        blake2b(tokens, digest_size=16).digest()
        if len(tokens) == size
        else row.to_bytes(8)
    )
    bound_by_signature = scheme.signatures(size, tokens.tolist(), frequencies.tolist())
    signatures = np.fromiter(bound_by_signature, np.int64)
    overlap_bounds = np.fromiter(bound_by_signature.values(), np.int32)
    order = np.argsort(signatures)
    typicality = np.log(frequencies).sum() / size
    return _SetWithSignatures(
        digest, typicality, tokens, signatures[order], overlap_bounds[order]
    )
