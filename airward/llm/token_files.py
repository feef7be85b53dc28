"""Write a corpus as flat files of token ids that a trainer can memory-map, and read them back.

The output directory contains shards in ascending doc_id order, each consisting of two little-endian files:

    <shard>.bin   token ids, as uint16 if the vocabulary fits and uint32 otherwise
    <shard>.idx   two 64-bit integers per document: its doc_id and its end offset in tokens

The Parquet table `manifest` lists each shard with its `base`, the total token count of the preceding shards.
Each task attempt uses unique file names and readers only open files listed in the manifest, so orphaned
files from a lost executor are never read.
"""

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from airward.llm.frames import doc_id, sanitize_utf8
from airward.llm.tasks import (
    create_file,
    release_stage_memory,
    open_file,
    prepare_workers,
    returning_memory,
    iter_text_slices,
)
from airward.llm.tokenizing import encoder_for
from airward.llm.words import to_list_array
from airward.session import partition_count
from airward.sources import files

INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<u8")])
MISSING_ID = np.iinfo(np.int64).min

_MANIFEST_FOLDER = "manifest"
_MANIFEST_SCHEMA = (
    "shard int, name string, id_bytes int, n_documents long, n_tokens long"
)
_ENCODE_BATCH_BYTES = 4 << 20
_READ_BATCH_TOKENS = 1 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return files.join_path(folder or os.environ["TOKENIZER_DIR"], name)


def _write_shard(
    folder: str,
    definition: str,
    end_id: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    release_stage_memory()
    shard_id = TaskContext.get().partitionId()
    shard_name = f"shard-{shard_id:06}-{uuid.uuid4().hex[:12]}"
    encoder = encoder_for(definition)
    n_documents = 0
    n_tokens = 0
    path_prefix = files.join_path(folder, shard_name)
    with returning_memory(), create_file(
        f"{path_prefix}.bin"
    ) as token_file, create_file(f"{path_prefix}.idx") as index_file:
        for batch in chain([first_batch], batches):
            for row_slice in iter_text_slices(batch["text"], _ENCODE_BATCH_BYTES):
                encoded = encoder.encode(batch["text"][row_slice])
                end_offsets = encoded.offsets.to_numpy()[1:]
                token_ids = np.insert(
                    encoded.flatten().to_numpy(), end_offsets, end_id
                ).astype(f"<u{id_bytes}")
                index = np.empty(len(end_offsets), INDEX_ENTRY_DTYPE)
                index["doc_id"] = (
                    batch["doc_id"][row_slice].fill_null(MISSING_ID).to_numpy()
                )
                index["end"] = (
                    np.arange(1, len(end_offsets) + 1) + n_tokens + end_offsets
                )
                token_file.write(token_ids.tobytes())
                index_file.write(index.tobytes())
                n_documents, n_tokens = n_documents + len(end_offsets), n_tokens + len(
                    token_ids
                )
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [shard_name],
            "id_bytes": pa.array([id_bytes], pa.int32()),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each text in full, append the EOS token `end_id`, write to a new directory and return the manifest.

    The tokenizer is a JSON file from the tokenizers library. If `shards` is omitted, Spark picks the shard count.
    A null or empty text produces only the EOS token. Duplicate rows are kept and written consecutively;
    different texts with the same doc_id are ordered by hash. Null doc_ids sort first. An empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    with open_file(tokenizer_path) as file:
        definition = file.read().decode()
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    prepare_workers(spark)
    files.make_folder(spark, folder)

    sort_keys = ["doc_id", xxhash64("text")]
    sanitized = docs.select(doc_id(), sanitize_utf8())
    partitioned = (
        sanitized.repartitionByRange(shards, *sort_keys)
        if shards
        else sanitized.repartitionByRange(*sort_keys)
    )
    write_shard = partial(
        _write_shard, folder, definition, end_id, 2 if max_token_id < 1 << 16 else 4
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, _MANIFEST_SCHEMA
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest.withColumn("base", base_offset).write.parquet(
        files.join_path(folder, _MANIFEST_FOLDER)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, with one row per shard: shard, name, id_bytes, n_documents, n_tokens and base."""
    return spark.read.parquet(files.literal(files.join_path(folder, _MANIFEST_FOLDER)))


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    path_prefix = files.join_path(folder, shard["name"])
    id_bytes = shard["id_bytes"]
    with open_file(f"{path_prefix}.bin") as token_file, open_file(
        f"{path_prefix}.idx"
    ) as index_file:
        index = np.frombuffer(index_file.read_buffer(), INDEX_ENTRY_DTYPE)
        if (
            len(index) != shard["n_documents"]
            or token_file.size() != shard["n_tokens"] * id_bytes
        ):
            raise OSError(
                f"The files of {path_prefix} are not the size that the manifest gives"
            )
        offsets, start = np.concatenate([[0], index["end"].astype(np.int64)]), 0
        while start < len(index):
            end = min(
                len(index),
                int(np.searchsorted(offsets, offsets[start] + _READ_BATCH_TOKENS)),
            )
            batch_offsets, doc_ids = (
                offsets[start : end + 1],
                index["doc_id"][start:end],
            )
            token_ids = np.frombuffer(
                token_file.read_buffer(
                    (batch_offsets[-1] - batch_offsets[0]) * id_bytes
                ),
                f"<u{id_bytes}",
            ).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == MISSING_ID),
                    "start": shard["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids_crc32": [
                        zlib.crc32(doc_tokens)
                        for doc_tokens in np.split(
                            token_ids, batch_offsets[1:-1] - batch_offsets[0]
                        )
                    ],
                    "ids": to_list_array(batch_offsets - batch_offsets[0], token_ids),
                }
            )
            start = end


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read the token files in `folder` and return one row per document.

    The columns are doc_id, start (global token offset), n_tokens (including the EOS token), ids_crc32
    (checksum of the token ids as little-endian uint32) and, if `with_ids` is true, ids.
    """
    prepare_workers(spark)
    column_types = {
        "doc_id": "long",
        "start": "long",
        "n_tokens": "long",
        "ids_crc32": "long",
    }
    column_types |= {"ids": "array<int>"} if with_ids else {}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_stage_memory()
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from (
                doc_batch.select(list(column_types))
                for doc_batch in _read_shard(folder, shard)
            )

    manifest = read_manifest(spark, folder).repartitionByRange(
        partition_count(spark), "shard"
    )
    return manifest.mapInArrow(
        read_partition, ", ".join(map(" ".join, column_types.items()))
    )
