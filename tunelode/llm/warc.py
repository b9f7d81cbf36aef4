"""Write web pages to WARC archives with payload deduplication, and read the archives back.

Each task streams to its own files. File names are unique per task attempt, and the manifest lists
only files from successful attempts, so partial output from a lost executor is never read.

A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null
``page_id`` sorts last. Among duplicate rows, one is written as the response and the rest as
revisits. Empty input produces an archive with no WARC files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.llm.batches import limit_batch_bytes
from tunelode.llm.corpus import IdFilter, first_per_key, skew_aware_join, text_or_empty
from tunelode.llm.warc_records import (
    CorruptArchiveError,
    Record,
    base32,
    encode_record,
    read_records,
    sha1_base32,
)
from tunelode.session import materialize
from tunelode.sources.filesystem import make_folder, qualify_path, require_paths_absent
from tunelode.sources.tables import read_parquet

TARGET_FILE_BYTES = 256 * 2**20
BUFFER_BYTES = 2**20
MANIFEST = "manifest.parquet"
MANIFEST_SCHEMA = "file string, records long, bytes long"

UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

CAPTURE_FIELDS = {
    "page_id": "long",
    "url": "string",
    "captured_at": "string",
    "record_type": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "refers_to": "long",
    "file": "string",
    "offset": "long",
    "stored_bytes": "long",
    "payload": "binary",
}
ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id``
    becomes the response and the rest become revisits. ``captured_at`` is the capture timestamp
    expression; if omitted or null, it defaults to the Unix epoch. Other columns are ignored.
    """
    spark = pages.sparkSession
    limit_batch_bytes(spark)
    require_paths_absent(spark, folder)
    make_folder(spark, folder)
    folder_uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        gzip_members = (
            _encode_page(row, folder_uri, min_revisit_bytes) for row in rows
        )
        for entry in _write_files(gzip_members, folder_uri, file_bytes):
            yield pa.RecordBatch.from_pylist([entry])

    records = _deduplicate_payloads(
        _build_captures(pages, captured_at), min_revisit_bytes
    )
    # Don't shuffle before the manifest write: an attempt's files must be committed with its task.
    records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST}"
    )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read the files listed in a ``write_archives`` manifest using ``read_warc_files``."""
    manifest = read_parquet(spark, [f"{folder}/{MANIFEST}"], MANIFEST_SCHEMA)
    return read_warc_files(manifest, folder, with_payloads)


def read_warc_files(
    files: DataFrame, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Return a ``CAPTURE_FIELDS`` row per response or revisit in the archives listed in ``file``.

    A response's digest and size are computed from its payload; a SHA-1 mismatch with the header
    raises ``CorruptArchiveError``. ``payload`` is null for revisits, and for every row unless
    ``with_payloads`` is set.
    """
    folder_uri = qualify_path(files.sparkSession, folder)
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in CAPTURE_FIELDS.items()}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(folder_uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            rows, buffered_bytes = [], 0
            with fs.open_input_file(f"{root}/{name}") as stream:
                for record in read_records(stream):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        rows.append(_record_to_row(record, name, with_payloads))
                        buffered_bytes += len(record.block)
                    if buffered_bytes > 8 * BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    max_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = files.select("file").repartition(
        max(min(files.count(), max_partitions), 1)
    )
    return partitioned.mapInArrow(
        read_partition, ", ".join(map(" ".join, CAPTURE_FIELDS.items()))
    )


def _build_captures(pages: DataFrame, captured_at: Column | None) -> DataFrame:
    date = F.lit(UNKNOWN_DATE)
    if captured_at is not None:
        utc_timestamp = F.convert_timezone(
            None, F.lit("UTC"), captured_at.cast("timestamp_ntz")
        )
        date = F.coalesce(
            F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"), date
        )
    payload = text_or_empty("html").cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit(UNKNOWN_URL)).alias("url"),
        date.alias("date"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )


def _deduplicate_payloads(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Convert duplicates to revisits, replacing their payload with an ``original`` reference.

    Only payloads that may be duplicated are shuffled.
    """
    sort_columns = [F.isnull("page_id").alias("anonymous"), "page_id", "url", "date"]
    sort_key = F.struct(*sort_columns, F.monotonically_increasing_id().alias("serial"))
    is_eligible = F.col("size") >= min_revisit_bytes
    keyed = materialize(
        captures.filter(is_eligible).drop("payload").withColumn("claim", sort_key)
    )
    groups = keyed.groupBy("digest").agg(
        F.min("claim").alias("original"), F.count("*").alias("n")
    )
    duplicates = materialize(
        skew_aware_join(keyed, groups.filter(F.col("n") > 1), "digest")
    )
    revisits = duplicates.filter(
        F.col("claim.serial") != F.col("original.serial")
    ).drop("claim", "n")
    if duplicates.isEmpty():
        return captures.unionByName(revisits.limit(0), allowMissingColumns=True)
    candidates, unique = IdFilter(duplicates, "page_id").split(captures)
    originals = first_per_key(
        candidates.filter(is_eligible), F.col("digest"), sort_columns
    )
    responses = unique.union(originals).union(candidates.filter(~is_eligible))
    return responses.unionByName(revisits, allowMissingColumns=True)


def _encode_page(row: dict, folder_uri: str, min_revisit_bytes: int) -> bytes:
    digest = base32(row["digest"])
    original = row["original"]
    # Derive a revisitable response's id from its payload digest so revisits can compute it too.
    response_id = _format_record_id(
        uuid.uuid5(uuid.NAMESPACE_URL, f"{folder_uri}#{digest}")
    )
    is_revisitable = original is None and row["size"] >= min_revisit_bytes
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": (
            response_id if is_revisitable else _format_record_id(uuid.uuid4())
        ),
        "WARC-Date": row["date"],
        "WARC-Target-URI": quote(row["url"], URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": response_id,
            "WARC-Refers-To-Target-URI": quote(original["url"], URL_SAFE_CHARS),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
            "Payload-Length": row["size"],
        }
    return encode_record(
        fields, HTTP_HEADER.format(row["size"]).encode() + (row["payload"] or b"")
    )


def _write_files(
    gzip_members: Iterable[bytes], folder_uri: str, file_bytes: int
) -> list[dict]:
    """Stream records to files that each start with a ``warcinfo``; return their manifest rows."""
    fs, root = _resolve_filesystem(folder_uri)
    entries = []
    with ExitStack() as stack:
        for member in gzip_members:
            if not entries or entries[-1]["bytes"] >= file_bytes:
                stack.close()
                name = f"{uuid.uuid4().hex}.warc.gz"
                stream = fs.open_output_stream(f"{root}/{name}", None, BUFFER_BYTES)
                stack.enter_context(stream)
                entries.append(
                    {"file": name, "records": 0, "bytes": stream.write(_warcinfo(name))}
                )
            entries[-1]["records"] += 1
            entries[-1]["bytes"] += stream.write(member)
    return entries


def _warcinfo(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_record_id(uuid.uuid4()),
        "WARC-Date": UNKNOWN_DATE,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields, b"software: tunelode\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_to_row(record: Record, file: str, with_payload: bool) -> dict:
    fields = record.fields

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    size = get_int_field("payload-length")
    payload = None
    if fields["warc-type"] == "response":
        payload, expected_digest = record.payload, digest
        size, digest = len(payload), sha1_base32(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise CorruptArchiveError(
                f"{file}: wrong payload digest at byte {record.offset}"
            )
    return {
        "page_id": get_int_field("page-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": get_int_field("refers-to-page-id"),
        "file": file,
        "offset": record.offset,
        "stored_bytes": record.stored_bytes,
        "payload": payload if with_payload else None,
    }


def _format_record_id(identifier: uuid.UUID) -> str:
    return f"<{identifier.urn}>"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), "/:@"))
