"""Write web pages to WARC archives with payload deduplication, and read the archives back.

Each task streams its archives to a shared folder under names unique to the task attempt. A Spark write then commits
the *manifest*, which lists the archives of successful attempts, so files left by failed or duplicate attempts are
never read. Pages are written by the task that scans them; only pages with a duplicate payload are shuffled.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.sparse_joins import left_join_findings
from quotelake.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    build_http_header,
    read_records,
)
from quotelake.sources.folder import Folder
from quotelake.sources.scratch import materialize
from quotelake.sources.store import resolve_filesystem

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_PYTHON_BATCH_ROWS = 256
_BATCH_BYTES = 2**23

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a ``response`` and the others become ``revisit`` records that
    refer to it. Duplicate rows are each written, with the same record type. Rows with a null id are dropped. A null
    URL is written as an empty string and a null timestamp as ``UNKNOWN_TIME``. Spaces, control characters and
    non-ASCII characters in URLs are percent-encoded. Fails if the folder already has a manifest.
    """
    root = Folder(pages.sparkSession, folder).uri
    timestamp = coalesce(lit(captured_at).cast("timestamp"), lit(UNKNOWN_TIME))
    captures = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long").alias("doc_id"),
        coalesce(col("url").cast("string"), lit("")).cast("binary").alias("url"),
        unix_micros(timestamp).alias("micros"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    with_originals = left_join_findings(
        captures, _find_revisit_targets(captures, min_revisit_bytes), "original"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            encode_record(*_page_to_record(row), compression_level)
            for row in _rows(batches)
        )
        for first_record in records:
            archive = f"{root}/archives/{uuid.uuid4().hex}.warc.gz"
            filesystem, path = resolve_filesystem(archive)
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                n_records, n_bytes = 1, stream.write(first_record)
                while n_bytes < archive_bytes and (record := next(records, None)):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
            yield pa.record_batch(
                {"archive": [archive], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    with_originals.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{root}/manifest"
    )
    return read_manifest(pages.sparkSession, root)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``archive`` URI, ``n_records`` and ``n_bytes`` of each archive committed by :func:`write_archives`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return one row per response or revisit record in the files listed in ``archive``. One task reads each file.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload, even for a revisit, and
    ``refers_to`` is the id of the page that stores it. ``offset`` and ``length`` locate the compressed record.
    ``with_payload`` adds the ``payload`` of responses. A corrupt archive or a payload digest mismatch fails the job.
    """
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _CAPTURE_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row["archive"] for row in _rows(batches)):
            filesystem, path = resolve_filesystem(archive)
            rows, buffered_bytes = [], 0
            with filesystem.open_input_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                for record in read_records(stream):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        rows.append(_record_to_capture(record, archive))
                        buffered_bytes += len(record.block) + record.length
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    uris = manifest.select("archive")
    return uris.repartitionByRange(max(uris.count(), 1), "archive").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def fetch_record(archive: str, offset: int) -> WarcRecord:
    """Read the single record at the archive and byte offset given by an index entry."""
    filesystem, path = resolve_filesystem(archive)
    with filesystem.open_input_file(path) as stream:
        stream.seek(offset)
        return next(read_records(stream, offset))


def _find_revisit_targets(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to the page with the smallest id that has the same payload."""
    candidates = captures.where(length("payload") >= min_bytes)
    digests = materialize(
        candidates.withColumn("digest", unhex(sha2("payload", 256))).drop("payload")
    )
    payloads = digests.groupBy("digest").agg(
        F.min(struct("doc_id", "url", "micros")).alias("original"),
        F.max("doc_id").alias("last"),
    )
    # Materializing the aggregate leaves a plain join, so Spark can split a partition skewed by a very common payload.
    duplicate_payloads = materialize(payloads.where("original.doc_id < last"))
    revisits = (
        digests.select("doc_id", "digest")
        .join(duplicate_payloads, "digest")
        .where("doc_id > original.doc_id")
    )
    return revisits.select("doc_id", "original").dropDuplicates(["doc_id"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _PYTHON_BATCH_ROWS):
            yield from batch.slice(start, _PYTHON_BATCH_ROWS).to_pylist()


def _build_record_identity(page: dict) -> tuple[str, str, str]:
    """Return a page's record id, target URI and date. The id is deterministic, so a revisit can cite its response."""
    uri = quote(page["url"], _URI_CHARACTERS)
    date = (
        (UNKNOWN_TIME + timedelta(microseconds=page["micros"]))
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {date} {page['doc_id']}")
    return f"<{record_uuid.urn}>", uri, date


def _page_to_record(page: dict) -> tuple[dict, bytes]:
    record_id, uri, date = _build_record_identity(page)
    original = page["original"]
    header = build_http_header(len(page["payload"]))
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(page['payload']).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["doc_id"],
    }
    if not original:
        return fields, header + page["payload"]
    field_names = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
    refers_to = dict(zip(field_names, _build_record_identity(original), strict=True))
    return {
        **fields,
        "WARC-Profile": _REVISIT_PROFILE,
        **refers_to,
        "Refers-To-Page-ID": original["doc_id"],
    }, header


def _record_to_capture(record: WarcRecord, archive: str) -> dict:
    fields, (http_fields, payload) = record.fields, record.http_message
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = digest if algorithm == "sha256" and len(digest) == 64 else None
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_fields.get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise CorruptArchiveError(
                f"the payload at byte {record.offset} of {archive} does not match its digest"
            )
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri", ""),
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
