"""Read and write WARC archives, storing duplicate payloads as revisit records.

Each task attempt writes uniquely named files, and the manifest committed by Spark lists only those
from successful attempts. A lost executor can leave an orphaned file but cannot corrupt the output.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.llm.arrays import split_batches
from riskframe.llm.frames import broadcast_if_small, text_or_empty
from riskframe.llm.warc_records import (
    Record,
    compress_record,
    payload_digest,
    read_records,
)
from riskframe.sources import files
from riskframe.sources.scratch import Scratch

RESPONSE, REVISIT = "response", "revisit"
MANIFEST = "manifest.parquet"
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Profile URI defined by the WARC standard for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 256

_CAPTURE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _format_identity_headers(capture: dict, crawl: str) -> tuple[str, str, str]:
    """Format a capture's record ID, target URI and date as WARC header values."""
    record_id = f"<urn:crawl:{quote(crawl, safe='')}:{'' if capture['id'] is None else capture['id']}>"
    date = capture["timestamp"].astimezone(UTC).isoformat().replace("+00:00", "Z")
    return (
        record_id,
        _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), capture["url"] or UNKNOWN_URL
        ),
        date,
    )


def _parse_page_id(record_id: str) -> int | None:
    page_id = record_id.rstrip(">").rpartition(":")[2]
    return int(page_id) if page_id else None


def _to_record(page: dict, crawl: str) -> Record:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    fields |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
        _format_identity_headers(page["capture"], crawl),
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(payload)),
    }
    if original in (None, page["capture"]):
        return Record(fields, http_headers, payload)
    fields |= {"WARC-Type": REVISIT, "WARC-Profile": _REVISIT_PROFILE}
    fields |= zip(
        ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"),
        _format_identity_headers(original, crawl),
    )
    return Record(fields, http_headers, b"")


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    crawl: str,
    archive_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    members = (compress_record(_to_record(page, crawl), level) for page in pages)
    for first_member in members:
        filesystem, path = _resolve_filesystem(folder)
        filesystem.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        bytes_written = 0
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=1 << 20
        ) as archive:
            for member in chain([first_member], members):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + archive.write(member),
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{filename}"],
                "records": [record_count],
                "bytes": [bytes_written],
            }
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    timestamp: Column | None = None,
    crawl: str = "pages",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row to a new ``folder`` on shared storage and return the manifest saved there.

    The manifest has one row per ``archive`` file, with its ``records`` and ``bytes``. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer ID is written
    as the response and the others as revisits. ``crawl`` makes record IDs unique across crawls.

    Null HTML becomes an empty payload, and long payloads are not truncated. A null or empty URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. A null or omitted
    ``timestamp`` defaults to the Unix epoch. Null IDs sort lowest, and duplicate rows produce duplicate
    records. Other columns are ignored. Empty input produces no archives.
    """
    spark = pages.sparkSession
    capture_time = F.coalesce(F.lit(timestamp), F.lit(UNKNOWN_TIME)).alias("timestamp")
    captures = pages.select(
        F.struct(
            F.col(id_column).cast("bigint").alias("id"),
            text_or_empty(url).alias("url"),
            capture_time,
        ).alias("capture"),
        text_or_empty(html).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_content = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    uri = files.to_absolute_uri(spark, folder)
    write_partition = partial(
        _write_files, folder=uri, crawl=crawl, archive_bytes=archive_bytes, level=level
    )
    with Scratch(spark) as scratch:
        revisit_targets = broadcast_if_small(
            scratch.store(originals.where("copies > 1").drop("copies"))
        )
        captures_with_originals = captures.join(
            revisit_targets, "content", "left"
        ).drop("content")
        manifest = captures_with_originals.mapInArrow(
            write_partition, "archive string, records bigint, bytes bigint"
        )
        manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}")


def _to_capture(record: Record) -> dict:
    fields = record.fields
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == RESPONSE and digest != payload_digest(record.payload):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "timestamp": datetime.fromisoformat(fields["WARC-Date"]),
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To", "")),
        "payload_bytes": int(record.http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": record.payload if fields["WARC-Type"] == RESPONSE else None,
    }


def _read_file(archive: str, records: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for offset, length, record in read_records(stream):
            records -= 1
            yield _to_capture(record) | {
                "archive": archive,
                "offset": offset,
                "length": length,
            }
    if records:
        raise ValueError(
            f"{archive} does not hold as many records as its manifest says"
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for captures in batched(_read_file(**manifest_entry), _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(captures, schema)


def read_archives(
    manifest: DataFrame, with_payload: bool = False, task_bytes: int = 8 << 20
) -> DataFrame:
    """Read the archives in a manifest into one row per record, streaming each file in a single task.

    The columns are ``id``, ``url``, ``timestamp``, ``record_type``, ``refers_to``, the full payload's
    ``payload_bytes`` and ``payload_digest``, and the record's ``archive``, ``offset`` and ``length``.
    The optional ``payload`` is null for revisits. Every response is validated against its digest, and
    a corrupt or truncated archive raises an error.
    """
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _CAPTURE_SCHEMA
    )
    num_archives, total_bytes = manifest.select(F.count("*"), F.sum("bytes")).first()
    num_partitions = max(min(num_archives, -(-(total_bytes or 0) // task_bytes)), 1)
    manifest_entries = manifest.select("archive", "records").repartition(num_partitions)
    return manifest_entries.mapInArrow(
        partial(_read_files, schema=schema), from_arrow_schema(schema)
    )
