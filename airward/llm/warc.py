"""Write web pages as indexed WARC archives, and read selected records back by byte range.

Readers never scan an archive. They filter the index, which stores each record's file, offset, length,
URL and digest, and fetch those ranges, coalescing nearby ones into a single read. Each task attempt uses
unique file names and readers only open indexed files, so orphaned files from a lost executor are never read.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airward.llm import warc_records
from airward.llm.frames import sanitize_utf8
from airward.llm.tasks import create_file, open_file, prepare_workers
from airward.llm.warc_records import RESPONSE, REVISIT, Capture, encode_base32
from airward.session import partition_count, materialize_as_parquet
from airward.sources import files

ARCHIVE_BYTES = 1 << 30
# Reading through a gap of this size is cheaper than making another object store request.
GAP_BYTES = 256 << 10
READ_BYTES = 4 << 20

INDEX_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("original_id", pa.string()),
        ("payload_digest", pa.string()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [*list(INDEX_SCHEMA)[:6], ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
_INDEX_FOLDER = "index"
_INDEX_BATCH_ROWS = 10_000


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _encode_record(date: str, level: int, row: dict) -> tuple[dict, bytes]:
    page = Capture(row["page_id"], row["url"], encode_base32(row["digest"]))
    original = row["original"] and page._replace(**row["original"])
    entry = {
        "page_id": page.page_id,
        "url": page.target,
        "record_type": REVISIT if original else RESPONSE,
        "record_id": page.record_id,
        "original_id": original and original.record_id,
        "payload_digest": page.digest,
    }
    return entry, warc_records.encode(page, row["payload"], original, date, level)


def _write_records(
    folder: str, archive_bytes: int, records: Iterator[tuple[dict, bytes]]
) -> Iterator[dict]:
    """Write the records and yield their index entries, rolling over to a new archive after `archive_bytes`."""
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with create_file(files.join_path(folder, file_name)) as archive:
            for entry, member in chain([first_record], records):
                archive.write(member)
                yield entry | {
                    "file": file_name,
                    "offset": offset,
                    "length": len(member),
                }
                offset += len(member)
                if offset >= archive_bytes:
                    break


def _with_original_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, its payload digest and, for revisits, the `original` page."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    digest = unhex(sha1(payload)).alias("digest")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        sanitize_utf8("url"),
        payload.alias("payload"),
        digest,
    )
    digest_groups = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_stats = digest_groups.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    originals = materialize_as_parquet(
        digest_stats.where(col("pages") > 1).drop("pages")
    )
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    return hashed_pages.join(originals, "digest", "left").withColumn(
        "original", when(~is_original, col("original"))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new directory and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id is stored as a
    response and the rest as revisits that reference it. A null html becomes an empty payload, a null url becomes
    about:blank, and a null page_id sorts lowest. Duplicate rows produce duplicate records, and an empty input
    produces an empty index. Other columns are ignored. Records are dated `captured_at`, which defaults to now.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    files.make_folder(spark, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_records(
            folder,
            archive_bytes,
            map(partial(_encode_record, date, compression_level), _rows(batches)),
        )
        while entry_batch := list(islice(entries, _INDEX_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(entry_batch, INDEX_SCHEMA)

    index = _with_original_captures(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(files.join_path(folder, _INDEX_FOLDER))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index in `folder`, which has one row per record and the columns of INDEX_SCHEMA."""
    return spark.read.parquet(files.literal(files.join_path(folder, _INDEX_FOLDER)))


def coalesce_ranges(
    entries: Iterable[dict], gap_bytes: int, read_bytes: int
) -> Iterator[list[dict]]:
    """Group index entries that can be fetched in a single range read. They must be sorted by file and offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > gap_bytes
            or entry["offset"] + entry["length"] - group[0]["offset"] > read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _decode_record(member: bytes) -> dict:
    headers, payload = warc_records.decode(member)
    record = {
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "original_id": headers.get("warc-refers-to"),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
    }
    if record["record_type"] == REVISIT:
        return record
    if encode_base32(hashlib.sha1(payload).digest()) != record["payload_digest"]:
        raise ValueError(
            f"The payload of record {record['record_id']} does not match its digest"
        )
    return record | {"payload_bytes": len(payload), "payload": payload}


def read_records(
    folder: str,
    index_entries: DataFrame,
    with_payload: bool = True,
    gap_bytes: int = GAP_BYTES,
) -> DataFrame:
    """Read the records for the given index entries as stored, so revisits have no payload.

    Every payload is read and verified against its digest, even if `with_payload` is false.
    """
    prepare_workers(index_entries.sparkSession)
    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in coalesce_ranges(_rows(batches), gap_bytes, READ_BYTES):
            start = group[0]["offset"]
            with open_file(files.join_path(folder, group[0]["file"])) as archive:
                data = memoryview(
                    archive.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
            members = (
                bytes(data[entry["offset"] - start :][: entry["length"]])
                for entry in group
            )
            yield pa.RecordBatch.from_pylist(list(map(_decode_record, members)), schema)

    # Set the partition count explicitly: Spark would size tasks by the index rows, which are far smaller than the records.
    n_partitions = partition_count(index_entries.sparkSession)
    offset_bucket = floor(col("offset") / READ_BYTES)
    ranges = index_entries.select("file", "offset", "length").repartition(
        n_partitions, "file", offset_bucket
    )
    return ranges.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def read_pages(
    folder: str, index_entries: DataFrame, with_payload: bool = True
) -> DataFrame:
    """Read the pages for the given index entries, resolving each revisit to its original response.

    The columns are page_id, url, record_type, refers_to (the response's page_id, for a revisit),
    payload_digest, payload_bytes and, if `with_payload` is true, payload. A response is fetched
    once for all its revisits, whether or not it is in `index_entries`.
    """
    payload_columns = ["payload_digest", "payload_bytes", *["payload"] * with_payload]
    is_revisit = col("record_type") == REVISIT
    original_ids = (
        index_entries.where(is_revisit)
        .select(col("original_id").alias("record_id"))
        .distinct()
    )
    original_entries = (
        read_index(index_entries.sparkSession, folder)
        .join(original_ids, "record_id")
        .dropDuplicates(["record_id"])
    )
    originals = read_records(folder, original_entries, with_payload).select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = read_records(folder, index_entries.where(is_revisit), False).drop(
        *payload_columns
    )
    responses = read_records(folder, index_entries.where(~is_revisit), with_payload)
    pages = responses.unionByName(
        revisits.join(originals, "original_id", "left"), allowMissingColumns=True
    )
    return pages.select("page_id", "url", "record_type", "refers_to", *payload_columns)
