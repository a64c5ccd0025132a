"""Read and write WARC archives, and derive metadata and text records from responses."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, substring

from hirelake.functions.columns import column
from hirelake.llm.batches import (
    BATCH_BYTES,
    ensure_min_partitions,
    split_batch,
    spark_and_arrow_schemas,
)
from hirelake.llm.html_text import Page, parse_html
from hirelake.llm.warc_records import (
    BLANK_LINE,
    Message,
    decode_body,
    digest,
    digest_matches,
    parse_record,
    parse_response,
    write_record,
)

_RECORD_START = b"WARC/1."
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: *(\d{1,18})", re.IGNORECASE)
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string,"
    " source_digest string, source_intact boolean, block_digest string, content_length long,"
    " record binary, problem string"
)


class _Content(NamedTuple):
    """The successfully parsed parts of a response, with an error message if parsing failed."""

    response: Message | None = None
    page: Page | None = None
    problem: str | None = None


def build_derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Derive a ``metadata`` record and a plain-text ``conversion`` record from each response.

    Both reference the response in WARC-Refers-To and keep its URI, date and payload digest; the
    metadata also references the conversion. Its JSON contains all source WARC and HTTP headers and
    the page's title, links and meta tags. Record ids are derived deterministically from the source,
    so reruns and duplicate rows produce the same ids.

    Each row contains the full ``record`` and its main headers as columns; ``source_intact`` reports
    whether the source digests match. Non-text or undecodable responses produce only metadata, and
    an empty body produces an empty conversion. Null or malformed input produces one row with a
    ``problem`` and no record. Other record types and columns are ignored, pages are never
    truncated, and empty input returns no rows. Large inputs are not shuffled.
    """
    raw = coalesce(column(record_col).cast("binary"), lit(b"")).alias("record")
    schema, arrow_schema = spark_and_arrow_schemas(_DERIVED_SCHEMA)
    derive = partial(_derive_batches, schema=arrow_schema)
    return ensure_min_partitions(records.select(raw)).mapInArrow(derive, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives as one ``record`` per row, without loading whole files.

    Spark splits large uncompressed files at record boundaries. If a split falls inside a nested
    archive, the fragments are returned as separate records and the outer record is malformed.
    """
    fragments = spark.read.text(path, lineSep=(BLANK_LINE + _RECORD_START).decode())
    return fragments.select(col("value").cast("binary")).mapInArrow(
        _reassemble_records, "record binary"
    )


def write_archives(
    records: DataFrame, path: str, compression: str = "gzip", record_col: str = "record"
) -> None:
    """Write non-null records to a new directory, one archive per task."""
    record = column(record_col)
    content = substring(record, 1, length(record) - len(BLANK_LINE)).cast("string")
    output_df = records.filter(record.isNotNull()).select(content)
    output_df.write.text(path, compression, lineSep=BLANK_LINE.decode())


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore delimiters stripped by the reader and rejoin records split inside their block."""
    record, remaining_bytes = bytearray(), 0
    for batch in batches:
        completed = []
        for fragment in batch.column(0).to_pylist():
            is_file_start = not re.match(rb"\d\r\n", fragment)
            if remaining_bytes > 0 and not fragment.startswith(_RECORD_START):
                record += BLANK_LINE + _RECORD_START + fragment
            else:
                completed += (
                    [_terminate_record(record, remaining_bytes)] if record else []
                )
                record = bytearray(
                    fragment if is_file_start else _RECORD_START + fragment
                )
                header = record.partition(BLANK_LINE)[0]
                length_match = _CONTENT_LENGTH.search(header)
            block_bytes = max(len(record) - len(header) - len(BLANK_LINE), 0)
            remaining_bytes = int(length_match[1]) - block_bytes if length_match else 0
        yield pa.record_batch({"record": pa.array(completed, pa.binary())})
    if record:
        yield pa.record_batch({"record": [_terminate_record(record, remaining_bytes)]})


def _terminate_record(record: bytearray, remaining_bytes: int) -> bytes:
    """Append the terminator, unless the record is truncated or still has it (last in its file)."""
    return bytes(record if remaining_bytes else record + BLANK_LINE)


def _derive_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in split_batch(
            batch, pc.binary_length(batch["record"]).to_numpy(), BATCH_BYTES
        ):
            rows = [
                row
                for raw in sub_batch["record"].to_pylist()
                for row in _derive_records(raw)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _derive_records(raw: bytes) -> list[dict]:
    try:
        source = parse_record(raw)
    except ValueError as error:
        return [{"problem": str(error)}]
    if source.header("WARC-Type", "").lower() != "response":
        return []
    response, page, error_message = _read_content(source.body)
    payload = response.body if response else source.body
    declared_digest = source.header("WARC-Payload-Digest")
    digest_checks = {
        digest_matches(declared_digest, payload),
        digest_matches(source.header("WARC-Block-Digest"), source.body),
    } - {None}
    provenance = {
        "refers_to": source.header("WARC-Record-ID"),
        "target_uri": source.header("WARC-Target-URI"),
        "warc_date": source.header("WARC-Date"),
        "source_digest": declared_digest or digest(payload),
        "source_intact": all(digest_checks) if digest_checks else None,
        "problem": error_message,
    }
    metadata = {
        "warc_headers": source.headers,
        "http_status": response and response.first_line,
        "http_headers": response and response.headers,
        "payload_length": len(payload),
        "payload_digest": provenance["source_digest"],
        "html": page
        and {"title": page.title, "metas": page.metas, "links": page.links},
    }
    text_record = page and _build_derived_record(
        provenance, "conversion", "text/plain; charset=utf-8", page.text
    )
    metadata = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    metadata_record = _build_derived_record(
        provenance,
        "metadata",
        "application/json",
        metadata,
        text_record and text_record["record_id"],
    )
    return [metadata_record, text_record] if text_record else [metadata_record]


def _read_content(block: bytes) -> _Content:
    response = None
    try:
        response = parse_response(block)
        media_type = (
            response.header("Content-Type", "").partition(";")[0].strip().lower()
        )
        if media_type in _HTML_TYPES:
            return _Content(response, parse_html(decode_body(response)))
        if media_type == "text/plain":
            return _Content(response, Page(decode_body(response), None, [], []))
    except ValueError as error:
        return _Content(response, problem=str(error))
    return _Content(response)


def _build_derived_record(
    provenance: dict,
    warc_type: str,
    content_type: str,
    content: str,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode("utf-8", "replace")
    source_key = [
        provenance[name]
        for name in ("refers_to", "target_uri", "warc_date", "source_digest")
    ]
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([warc_type, *source_key])).urn}>"
    )
    block_digest = digest(block)
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", provenance["warc_date"]),
        ("WARC-Target-URI", provenance["target_uri"]),
        ("WARC-Refers-To", provenance["refers_to"]),
        ("WARC-Concurrent-To", concurrent_to),
        ("WARC-Source-Payload-Digest", provenance["source_digest"]),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", content_type),
    ]
    return provenance | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "content_length": len(block),
        "record": write_record(headers, block),
    }
