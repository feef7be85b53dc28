"""Utilities for Python code in Spark tasks: package distribution, batching, memory cleanup and shared file access."""

import ctypes
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import airward
from airward.llm.words import counts_to_offsets
from airward.session import new_scratch_path
from airward.sources import files

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 1 << 20
# Spark's default 64 MB batches are held as multiple copies, in off-heap buffers and in the Python worker.
_BATCH_SETTING, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 3 << 20

_initialized_contexts: WeakSet = WeakSet()
_stage_caches: list = []
_current_stage: int | None = None


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the Python workers and lower the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later."""
    package_dir = Path(airward.__file__).parent
    # If the package is not a directory, it was loaded from an archive that Spark already distributes.
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_path = new_scratch_path(spark, "airward")
    files.write_bytes(spark, f"{scratch_path}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_path}.zip")
    _initialized_contexts.add(spark.sparkContext)


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    # Without malloc_trim, glibc retains freed blocks located below a live allocation.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release memory freed in this context to the OS. Arrow's default allocator would retain it in the idle worker."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        _release_unused_memory()


def cached_for_stage(build: Callable) -> Callable:
    """Cache the latest result of `build` across tasks until the worker starts another stage."""
    cached = lru_cache(maxsize=1)(build)
    _stage_caches.append(cached)
    return cached


def release_stage_memory() -> None:
    """Free memory left by earlier stages, since workers live as long as the executor. Call from within a task."""
    global _current_stage
    stage_id = TaskContext.get().stageId()
    if stage_id != _current_stage:
        _current_stage = stage_id
        for cache in _stage_caches:
            cache.cache_clear()
        _release_unused_memory()


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to `max_bytes` of text. An oversized text gets its own slice, unsplit."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of its input columns. The first column must be text."""
    prepare_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        release_stage_memory()
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_text_slices(columns[0])
            ]
        )

    return arrow_udf(apply_in_slices, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    remote_match = re.match(r"(?!file:)(\w+)://([^/]*)(.*)", uri)
    if not remote_match:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    scheme, authority, path = remote_match.groups()
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


def create_file(uri: str) -> pa.NativeFile:
    """Open an output stream to a new file. The parent directory must exist."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping for local paths and range reads otherwise."""
    file_system, path = resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )
