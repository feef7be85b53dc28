"""Backfill a streaming job by replaying an archived table in arrival order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from airward.operators.recency import from_micros
from airward.session import run_concurrently
from airward.sources import files
from airward.sources.staging import read_parquet_stream


def split_by_arrival_time(
    archive_df: DataFrame, arrival_column: str, num_splits: int
) -> list[DataFrame]:
    """Split the table into consecutive, equal-length arrival time ranges. The arrival column must be non-null."""
    min_micros, max_micros = archive_df.agg(
        unix_micros(F.min(arrival_column)), unix_micros(F.max(arrival_column))
    ).first()
    if min_micros is None:
        return []
    bounds = [
        from_micros(min_micros + (max_micros + 1 - min_micros) * i // num_splits)
        for i in range(num_splits + 1)
    ]
    arrival_time = col(arrival_column)
    return [
        archive_df.where((arrival_time >= start) & (arrival_time < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def replay(
    archive_df: DataFrame,
    arrival_column: str,
    staging_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay the archive to a job through an empty staging directory, one arrival time range per batch.

    Archive files are unordered, so they cannot be streamed directly. The batches are written
    concurrently to underscore-prefixed directories, which Spark ignores. Each is renamed to make it
    visible once the job has processed the previous one.
    """
    spark = archive_df.sparkSession
    batches = dict(
        enumerate(split_by_arrival_time(archive_df, arrival_column, num_batches))
    )
    hidden_dirs = {
        index: files.join_path(staging_dir, f"_span_{index}") for index in batches
    }
    run_concurrently(
        spark,
        *[
            partial(batch_df.write.parquet, hidden_dirs[index])
            for index, batch_df in batches.items()
        ],
    )
    for index, hidden_dir in hidden_dirs.items():
        files.move(spark, hidden_dir, files.join_path(staging_dir, f"span_{index}"))
        start_query(
            read_parquet_stream(spark, staging_dir, archive_df.schema)
        ).awaitTermination()
