"""Incremental loading of staged Parquet files into an append-only table."""

from pyspark.sql import DataFrame

from airward.session import defaults
from airward.sources.staging import read_parquet_stream, widen_integer_types
from airward.sources.stored import AppendTable
from airward.streaming import runner

# Limit the files per commit so that a failure while loading a backlog loses little work.
FILES_PER_COMMIT = 10_000

# Each task writes only a few date partitions. Keeping a writer open for each avoids buffering and sorting by date.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def load_new_files(staging_dir: str, table: AppendTable) -> list[int]:
    """Append the staged files that have not been loaded yet, and return the new commit IDs.

    Columns are matched by name, ignoring case and order. Missing columns are loaded as null.
    """

    def append_batch(batch_df: DataFrame, commit_id: int) -> None:
        # The batch uses the stream's own session, so this config change cannot affect another job's write.
        with defaults(batch_df.sparkSession, _UNSORTED_WRITE):
            table.append(batch_df, commit_id)

    previous_commit_id = table.last()
    staged_df = read_parquet_stream(
        table.spark, staging_dir, widen_integer_types(table.schema), FILES_PER_COMMIT
    )
    runner.start_table_stream(
        staged_df, table, append_batch, continuous=False
    ).awaitTermination()
    return table.finished(after=previous_commit_id)
