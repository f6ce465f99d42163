"""Write web pages to WARC archives, and read archives of any size in parallel."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.files import create_file, create_output_dir, open_file
from roomtide.llm.staging import ScratchTables, broadcast_if_small, stored
from roomtide.llm.tasks import CHUNK_BYTES, Columns, iter_chunks, map_batches
from roomtide.llm.warc_format import (
    WarcReader,
    WarcRecord,
    build_header_block,
    pack_record,
    split_headers,
)
from roomtide.sources.folder import Folder

SPLIT_BYTES = 16 * 1024 * 1024

# Use one task per split until _TASKS_PER_CORE is reached, then up to _SPLITS_PER_TASK per task.
_TASKS_PER_CORE = 16
_SPLITS_PER_TASK = 8

_MANIFEST = "manifest.parquet"
_RECORD_COLUMNS = {
    "path": "string",
    "offset": "long",
    "record_type": "string",
    "url": "string",
    "headers": "map<string, string>",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    level: int = 6,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes the response record and the others become revisit records that refer to it.
    Rows that tie for the largest id or have a null id are responses. Null html is written as an
    empty payload and a null url as ``about:blank``. Ids are stored in the Page-ID and
    Refers-To-Page-ID headers. Pages are never truncated, empty input writes no archive, and other
    columns are not read.

    A manifest is written last and lists only the archives from committed task attempts.
    """
    spark = pages.sparkSession
    output_dir = create_output_dir(spark, path)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        task_context = TaskContext.get()
        filename = f"pages-{task_context.partitionId():06d}-{task_context.taskAttemptId()}.warc.gz"
        with create_file(f"{output_dir}/{filename}") as file:
            for chunk in iter_chunks(chain([first_batch], batches), ["payload"]):
                file.write(
                    b"".join(
                        _build_page_record(page, date, level)
                        for page in chunk.to_pylist()
                    )
                )
            file_size = file.tell()
        yield {"name": [filename], "length": [file_size]}

    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.when(F.length(payload) >= min_revisit_bytes, F.sha2(payload, 256))
    payloads_df = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    originals_df = (
        payloads_df.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"),
            F.count("page_id").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "content", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    with ScratchTables(spark, "warc") as scratch:
        joined_df = payloads_df.join(
            broadcast_if_small(scratch.table(originals_df)), "content", "left"
        )
        manifest_df = map_batches(
            joined_df.drop("content"), write_partition, "name string, length long"
        )
        stored(manifest_df, f"{output_dir}/{_MANIFEST}")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` in splits of ``split_bytes``, one row per record.

    ``payload`` is the body for HTTP messages and the record block otherwise. ``payload_bytes`` and
    ``payload_digest`` are its size and hex SHA-1; for revisit records they describe the referenced
    payload. ``headers`` contains the WARC header fields, with lowercase names.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["path"]) as file:
                records = WarcReader(file).records(
                    split["start"], split["start"] + split_bytes
                )
                try:
                    yield from _batch_records(split["path"], records)
                except ValueError as error:
                    raise ValueError(f"{split['path']}: {error}") from error

    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    archives_df = _list_archives(spark, path).filter("length > 0")
    splits_df = archives_df.select("path", F.explode(split_offsets).alias("start"))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_COLUMNS.items())
    n_splits = splits_df.count()
    target_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    n_partitions = (
        max(min(n_splits, target_partitions), n_splits // _SPLITS_PER_TASK) + 1
    )
    return map_batches(
        splits_df.repartitionByRange(n_partitions, "path", "start"), read_splits, schema
    )


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each archive, using the manifest if one exists."""
    folder = Folder(spark, path)
    if folder.exists(_MANIFEST):
        manifest_df = spark.read.parquet(folder.path(_MANIFEST))
        return manifest_df.select(
            F.concat(F.lit(folder.path("")), "name").alias("path"), "length"
        )
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files_df.select("path", "length")


def _build_page_record(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    page_id = page["page_id"]
    original_id = page["original_id"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = _escape_uri(page["url"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, uri, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if page_id is not None and original_id not in (None, page_id):
        original_uri = _escape_uri(page["original_url"])
        payload = b""
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original_id, original_uri, date, digest),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original_id,
        }
    return pack_record(
        headers, build_header_block("HTTP/1.1 200 OK", http_headers) + payload, level
    )


def _escape_uri(url: str | None) -> str:
    """Percent-encode the URL to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _batch_records(path: str, records: Iterable[WarcRecord]) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append((path, *_record_to_row(record)))
        batch_bytes += len(record.block) + record.end - record.offset
        if batch_bytes >= CHUNK_BYTES:
            yield dict(zip(_RECORD_COLUMNS, zip(*rows)))
            rows, batch_bytes = [], 0
    if rows:
        yield dict(zip(_RECORD_COLUMNS, zip(*rows)))


def _record_to_row(record: WarcRecord) -> tuple:
    """Return the record's values in ``_RECORD_COLUMNS`` order, excluding ``path``."""
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_headers(payload)
    record_type = headers.get("warc-type")
    url = headers.get("warc-target-uri")
    if record_type == "revisit":
        content_length = http_headers.get("content-length", "")
        length = int(content_length) if content_length.isdecimal() else None
        digest = _digest_to_hex(headers.get("warc-payload-digest", ""))
    else:
        length = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return record.offset, record_type, url, headers, length, digest, payload


def _digest_to_hex(digest_header: str) -> str | None:
    """Convert a base32 or base16 SHA-1 digest header to hex. Return None for other algorithms."""
    algorithm, _, digest = digest_header.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex()
        if len(digest) == 32
        else digest.lower()
    )
