"""Read and write WARC 1.1 archives in which each record is a separate gzip member.

These files are splittable without an index. Each task scans its byte range for the gzip magic number and
accepts a candidate if it decompresses to a well-formed record. A task owns the records that start inside
its range, and reads past the end of the range to finish the last one.
"""

import base64
import hashlib
import io
import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airledger.files import Directory, creating, resolve_file_system
from airledger.llm.corpus import PORTION_SIZE, text_bytes
from airledger.scratch import (
    checkpoint_with_metrics,
    checkpoint_lookup_table,
    materialize,
)

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Deflate writes incompressible data verbatim, in stored blocks of up to this many bytes.
MAX_VERBATIM_BYTES = 65_535
READ_BYTES = 8_192

_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d{1,20})\b", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_SPAN_TYPE = pa.struct(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "end": pa.int64(),
        "header": pa.string(),
        "payload": pa.binary(),
    }
)


class Span(NamedTuple):
    """A record and its byte range in the file. Corrupt ranges have no header."""

    offset: int
    end: int
    header: str | None = None
    payload: bytes | None = None


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Atomically write one record per page to the new directory `path`, with one archive per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id,
    including any duplicates of its row, is written as a response and the others as revisits of it. A null
    id is omitted from the header, a null URL becomes `about:blank`, and unsafe characters are percent-encoded.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(
        output_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with creating(
            f"{output_dir}/part-{TaskContext.get().partitionId():06}.warc.gz"
        ) as file:
            for batch in batches:
                file.writelines(
                    _serialize_record(**row, date=date) for row in batch.to_pylist()
                )
                yield batch.select(["page_id"])

    captures = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = captures.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    payload_stats = groups.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("n_pages")
    )
    records = captures.join(
        checkpoint_lookup_table(payload_stats.where("n_pages > 1")), "content", "left"
    )
    records = records.selectExpr(
        "bigint(page_id) as page_id",
        "binary(url) as url",
        "payload",
        "coalesce(response_id, page_id) as response_id",
    )
    parent, name = posixpath.split(path.rstrip("/"))
    with Directory(pages.sparkSession, parent or ".").drafting(name) as staging_dir:
        Directory(pages.sparkSession, staging_dir).create()
        records.mapInArrow(
            partial(write_partition, staging_dir), "page_id long"
        ).count()


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the archives at `path` in splits of `split_bytes`, returning one row per record.

    Each row has the `file`, the record's `offset` and `end`, its `header` and main fields, and its
    `payload` without HTTP headers. Corrupt byte ranges are returned with `record_type` "damaged", so the
    rows cover every byte of a file exactly once. Executors open the files through PyArrow file systems.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select("path", "length")
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits, metrics = checkpoint_with_metrics(
        files.select("path", starts), n_ranges=F.count("*")
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            fs, fs_path = resolve_file_system(file_path)
            with io.BufferedReader(fs.open_input_file(fs_path), 1 << 20) as file:
                yield from _to_record_batches(
                    file_path, read_spans_in_range(file, start, start + split_bytes)
                )

    partitioned_splits = splits.repartitionByRange(
        metrics["n_ranges"] or 1, "path", "start"
    )
    return partitioned_splits.mapInArrow(
        read_splits, from_arrow_type(_SPAN_TYPE)
    ).withColumns(
        {
            "record_type": F.when(F.isnull("header"), "damaged").otherwise(
                header_field("WARC-Type")
            ),
            "record_id": header_field("WARC-Record-ID"),
            "refers_to_record": header_field("WARC-Refers-To"),
            "url": header_field("WARC-Target-URI"),
            "page_id": header_field("Page-ID").try_cast("long"),
        }
    )


def header_field(name: str) -> Column:
    """Extract a field's value from the `header` column, or null if the field is missing."""
    return F.get(
        F.regexp_extract_all(
            "header", F.lit(rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)")
        ),
        0,
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return each record's payload size and base32 SHA-1, resolving revisits to their responses.

    For a revisit, `refers_to` is the response's page id. All three are null if the response is missing.
    """
    metadata = materialize(
        records.select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_record",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = metadata.where(~is_revisit)
    responses = non_revisits.selectExpr(
        "record_id as refers_to_record", "payload_bytes", "sha1", "page_id as refers_to"
    ).dropDuplicates(["refers_to_record"])
    revisits = metadata.where(is_revisit).drop("payload_bytes", "sha1")
    resolved = revisits.join(materialize(responses), "refers_to_record", "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _hex_to_base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def read_spans_in_range(file: BinaryIO, start: int, end: int) -> Iterator[Span]:
    """Yield the records that start in a byte range, and any corrupt span that follows each.

    A payload may itself be an archive, whose gzip members are then stored verbatim inside a top-level one.
    A run of nested members cannot exceed one stored block, so a longer run proves a candidate is top-level.
    In the rare case that this check fails, fall back to scanning from the start of the file.
    """
    size = file.seek(0, io.SEEK_END)
    record = _find_next_record(file, start, end if start else size)
    if not start and (first_offset := record.offset if record else size):
        yield Span(0, first_offset)
    if start and record and not _starts_long_record_chain(file, record, size):
        record = _find_next_record(file, 0, size)
    while record and record.offset < end:
        next_record = _find_next_record(file, record.end, size)
        if record.offset >= start:
            yield record
            if record.end < (
                next_offset := next_record.offset if next_record else size
            ):
                yield Span(record.end, next_offset)
        record = next_record


def _starts_long_record_chain(file: BinaryIO, record: Span | None, size: int) -> bool:
    target_offset = min(record.offset + MAX_VERBATIM_BYTES + 1, size)
    while record and record.end < target_offset:
        record = _read_record_at(file, record.end)
    return record is not None


def _find_next_record(file: BinaryIO, start: int, end: int) -> Span | None:
    """Return the first valid record that starts in `[start, end)`, or None."""
    for window_start in range(start, end, READ_BYTES):
        file.seek(window_start)
        window = file.read(min(READ_BYTES, end - window_start) + len(GZIP_MAGIC) - 1)
        pos = -1
        while (pos := window.find(GZIP_MAGIC, pos + 1)) >= 0:
            if record := _read_record_at(file, window_start + pos):
                return record
    return None


def _read_record_at(file: BinaryIO, offset: int) -> Span | None:
    """Read the gzip member at `offset`. Return None unless it has a valid checksum and exactly one record.

    The header is decompressed first, then little more than its declared length. Any other kind of member,
    such as an entire archive gzipped as one stream, is therefore rejected without being loaded into memory.
    """
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    content = bytearray()

    def decompress_until(should_stop: Callable[[], bool]) -> None:
        while not (decompressor.eof or should_stop()) and (
            chunk := file.read(READ_BYTES)
        ):
            content.extend(decompressor.decompress(chunk))

    try:
        decompress_until(
            lambda: not b"WARC/".startswith(content[:5]) or BLANK_LINE in content
        )
        header = content.partition(BLANK_LINE)[0]
        if not (
            header.startswith(b"WARC/")
            and (length_match := _CONTENT_LENGTH.search(header))
        ):
            return None
        start = len(header) + len(BLANK_LINE)
        end = start + int(length_match[1])
        decompress_until(lambda: bool(content[end:].strip()))
    except zlib.error:
        return None
    if not decompressor.eof or len(content) < end or content[end:].strip():
        return None
    block = bytes(content[start:end])
    payload = (
        block.partition(BLANK_LINE)[2] if _HTTP_CONTENT_TYPE.search(header) else block
    )
    return Span(
        offset,
        file.tell() - len(decompressor.unused_data),
        header.decode(errors="replace"),
        payload,
    )


def _to_record_batches(
    file_path: str, spans: Iterator[Span]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for span in spans:
        rows.append((file_path, *span))
        n_bytes += len(span.header or "") + len(span.payload or "")
        if n_bytes >= PORTION_SIZE:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _SPAN_TYPE))
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _SPAN_TYPE))


def _serialize_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    response_id: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a gzipped record: a response if its id is `response_id`, otherwise a revisit."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    is_revisit = page_id != response_id
    block = http_header.encode() + BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(response_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_FORMAT
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _hex_to_base32(hex_column: str) -> Column:
    """Convert 40 hex digits to base32 in groups of 10, each of which fits a long and yields 8 characters."""
    groups = (
        F.lpad(F.conv(F.substring(hex_column, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*groups),
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )
