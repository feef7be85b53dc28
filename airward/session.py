"""Spark session setup and helpers for scratch storage, materialization and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airward.sources.files import join_path, literal, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split partitions skewed by a hot town or patient key, even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings that can only be applied at session startup.
STARTUP_CONF = {
    # A long-running stream would otherwise accumulate checkpoint files from every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column takes longer than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share more plan fragments than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Once a table is written, its upstream shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_session(app_name: str = "airward", web_ui: bool = False) -> SparkSession:
    """Get or create a session, applying any `DEFAULT_CONF` settings the cluster has left unset.

    The master, resources and object store credentials come from the cluster configuration. The
    Spark UI is disabled by default because query plans can expose patient identifiers.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_CONF)
        .config("spark.ui.enabled", web_ui)
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    for key, value in _get_unset_settings(spark, DEFAULT_CONF).items():
        spark.conf.set(key, value)
    return spark


def _get_unset_settings(
    spark: SparkSession, settings: dict[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings that are not already set on the session, and unset them on exit."""
    missing = _get_unset_settings(spark, settings)
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where Spark will not adjust it at runtime.

    Uses `spark.sql.shuffle.partitions` if set, otherwise one partition per core. On a cluster, which
    may still be scaling up, the fallback is never lower than Spark's default.
    """
    if configured_count := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return int(configured_count)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local_mode(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in spark.checkpoint.dir.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="airward-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet so Spark plans downstream joins with accurate size statistics."""
    return _write_and_read_parquet(df, new_scratch_path(df.sparkSession, "work"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize_as_parquet` whose tables are deleted when the context exits."""
    with temporary_folder(spark, get_shared_folder(spark)) as temp_dir, defaults(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda df: _write_and_read_parquet(
            df, join_path(temp_dir, uuid.uuid4().hex)
        )


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order, or raise the first error."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
