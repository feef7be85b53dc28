"""Start streaming queries and write their batches to stored tables exactly once."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airward.session import SHUFFLE_PARTITIONS_KEY, defaults, partition_count
from airward.sources import files
from airward.sources.stored import Commits

# Late data is never dropped, so state grows without bound. RocksDB keeps it off the heap, and
# changelog checkpointing uploads only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    continuous: bool,
    conf: dict[str, str],
) -> StreamingQuery:
    """Start a query that runs until stopped if `continuous`, or otherwise until the available data is processed.

    The entries in `conf` are defaults and apply only to keys that the session has not set.
    """
    if not continuous:
        writer = writer.trigger(availableNow=True)
    with _START_LOCK, defaults(
        spark, conf | {SHUFFLE_PARTITIONS_KEY: str(partition_count(spark))}
    ):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def get_checkpoint_location(table: Commits) -> str:
    """Return the checkpoint location of the stream that writes to the table.

    The checkpoint is stored inside the table directory to keep batch IDs and commit IDs in sync.
    """
    return files.join_path(table.path, "_progress")


def start_table_stream(
    stream_df: DataFrame,
    table: Commits,
    write_batch: Callable[[DataFrame, int], object],
    continuous: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` to write each batch as one table commit.

    Batch n becomes commit n + 1, reserving commit 0 for the table's initial rows.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id + 1):
            # The query stopped after the table commit but before checkpointing it. The batch must
            # still be evaluated to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_batch(batch_df, batch_id + 1)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(
        stream_df.sparkSession,
        writer,
        get_checkpoint_location(table),
        continuous,
        STATE_DEFAULTS,
    )
