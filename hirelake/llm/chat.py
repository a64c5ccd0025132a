"""Format conversations for training with turn markers, attachment placeholders and a loss mask."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, floor, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from hirelake.functions.columns import column
from hirelake.llm.batches import BATCH_BYTES, spark_and_arrow_schemas, clean_text_column
from hirelake.llm.chat_parts import (
    Flattener,
    TokenCosts,
    parse_turns,
    to_part,
    unescape,
)

_SEGMENT_SCHEMA = (
    "section long, segment long, n_turns long, formatted string,"
    " loss_spans array<struct<start: long, end: long>>,"
    " attachments array<struct<kind: string, uri: string, start: long, tokens: long>>,"
    " attachment_tokens long"
)
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
# Estimated memory overhead per row, excluding its text.
_ROW_BYTES = 1024


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts | None = None,
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 1024,
    segment_chars: int = 1_000_000,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    content_col: str = "text",
) -> DataFrame:
    """Render each conversation's turns in order using the chat template in ``chat_parts``.

    Content is a string or an array of parts, each with a ``type`` (text, image, audio or document)
    and any of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``. Each output row
    has ``conv_id``, ``n_turns``, the ``formatted`` text, ``loss_spans`` (code point ranges of the
    text from ``loss_roles``), and ``attachments`` in placeholder order.

    A typical conversation produces one row. Very long ones are split instead of being collected
    in one task or truncated: turns are partitioned into ranges of ``section_turns`` turn numbers,
    and a new row starts after ``segment_chars`` characters. Order the rows by ``section`` and
    ``segment`` to reassemble the conversation.

    Null roles, content and parts are treated as empty. Null turn numbers sort last, ties are broken
    by role and content, and duplicate rows are kept. Null ids form a single conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    if isinstance(turns.select(column(content_col)).schema[0].dataType, ArrayType):
        parts = column(content_col)
    else:
        parts = array(struct(clean_text_column(content_col).alias("text")))
    rows = turns.select(
        column(id_col).alias("conv_id"),
        floor(column(turn_col) / section_turns).cast("long").alias("section"),
        column(turn_col).alias("turn"),
        clean_text_column(role_col).alias("role"),
        parts.alias("parts"),
    )
    rows = rows.repartition("conv_id", "section").sortWithinPartitions(*rows.columns)
    flatten = partial(
        _flatten_conversations,
        costs=costs or TokenCosts(),
        learned=set(loss_roles),
        most=segment_chars,
    )
    return _map_rows(rows, flatten, _SEGMENT_SCHEMA)


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums to validate them against the source.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each turn's role and
    content, both newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text
    of all loss spans), and ``formatted_chars``. Hashing is order-dependent, so all segments of a
    conversation are streamed through a single task.
    """
    rows = segments.select("conv_id", "section", "segment", "formatted", "loss_spans")
    sort_cols = ("conv_id", col("section").asc_nulls_last(), "segment")
    return _map_rows(
        rows.repartition("conv_id").sortWithinPartitions(*sort_cols),
        _audit,
        _AUDIT_SCHEMA,
    )


def _flatten_conversations(
    rows: Iterable[dict], costs: TokenCosts, learned: set[str], most: int
) -> Iterator[dict]:
    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        for segment, flattener in enumerate(
            _build_segments(turns, costs, learned, most)
        ):
            yield {
                "conv_id": conv_id,
                "section": section,
                "segment": segment,
                "n_turns": flattener.turns,
                "formatted": "".join(flattener.pieces),
                "loss_spans": flattener.loss_spans,
                "attachments": flattener.attachments,
                "attachment_tokens": sum(
                    item["tokens"] for item in flattener.attachments
                ),
            }


def _build_segments(
    turns: Iterable[dict], costs: TokenCosts, learned: set[str], most: int
) -> Iterator[Flattener]:
    flattener = Flattener(costs)
    for turn in turns:
        if flattener.turns and flattener.length >= most:
            yield flattener
            flattener = Flattener(costs)
        parts = [to_part(raw_part) for raw_part in turn["parts"] or [] if raw_part]
        flattener.add_turn(turn["role"], parts, turn["role"] in learned)
    yield flattener


def _audit(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for segment in segments:
            formatted = segment["formatted"]
            counts["formatted_chars"] += len(formatted)
            for role, content in parse_turns(formatted):
                turns_hash.update(f"{role}\n{content}\n".encode())
                counts["n_turns"] += 1
            for span in segment["loss_spans"]:
                text = unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                counts["loss_chars"] += len(text)
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **counts, **digests}


def _map_rows(
    rows: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields ``conv_id`` and the ``ddl`` columns."""
    id_field = StructField("conv_id", rows.schema["conv_id"].dataType)
    schema, arrow_schema = spark_and_arrow_schemas(
        StructType([id_field, *StructType.fromDDL(ddl)])
    )

    def process_partition(batches):
        buffer, buffer_size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_size += _ROW_BYTES + len(row.get("formatted", ""))
            if buffer_size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_partition, schema)
