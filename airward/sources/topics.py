"""The weather topic, backed by either Kafka or a Parquet folder that emulates it.

Both implementations return streams matching `schemas.MESSAGES` and publish DataFrames with
message_key, message_value and polled_at columns.
"""

import json
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    pmod,
    when,
    xxhash64,
)

from airward.functions.wording import lookup
from airward.operators.ranking import with_global_row_number
from airward.schemas import MESSAGES
from airward.sources import files, staging, stored

# Starting position for a new stream: earliest, latest, or an explicit offset per partition.
Position = Literal["earliest", "latest"] | dict[int, int]


def filter_from_offsets(messages: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Keep messages at or after each partition's starting offset. Unlisted partitions are not filtered."""
    if not offsets:
        return messages
    start_offset = lookup(col("kafka_partition"), offsets)
    return messages.where(start_offset.isNull() | (col("kafka_offset") >= start_offset))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match the `MESSAGES` schema."""
    source_columns = ("offset", "partition", "timestamp", "key", "value")
    return records.select(
        [
            col(name).cast(f.dataType).alias(f.name)
            for name, f in zip(source_columns, MESSAGES)
        ]
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink.

    Kafka only preserves ordering per producer, so all messages for a key are sent by the same task.
    """
    ordered = messages.repartition("message_key").sortWithinPartitions(
        "message_key", "polled_at"
    )
    return ordered.select(
        col("message_key").alias("key"), col("message_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the spark-sql-kafka connector on the cluster."""

    servers: str
    name: str
    messages_per_batch: int = 1_000_000

    def source_options(self, start: Position) -> dict[str, str]:
        """Return the Kafka source options for reading the topic from `start`."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                start if isinstance(start, str) else json.dumps({self.name: start})
            ),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def stream(
        self, spark: SparkSession, start: Position, checkpoint_dir: str
    ) -> DataFrame:
        """Stream messages from `start`. An existing checkpoint in `checkpoint_dir` takes precedence."""
        reader = spark.readStream.format("kafka").options(**self.source_options(start))
        # minPartitions splits the offsets into even ranges, so a partition skewed by one town is read in parallel.
        return from_kafka_records(
            reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages).write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for archived messages or deployments without a broker.

    Published messages are timestamped with the current time, or with their poll time if `timed_by_poll` is set.
    """

    path: str
    files_per_batch: int | None = None
    partitions: int = 3
    timed_by_poll: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        if not files.exists(spark, self.path):
            return stored.empty(spark, MESSAGES)
        return staging.read_staged_files(spark, self.path, MESSAGES)

    def offsets_at(
        self, spark: SparkSession, timestamp: datetime | None = None
    ) -> dict[int, int]:
        """Return each partition's first offset at or after `timestamp`, falling back to its last offset plus one."""
        matching_offset = when(
            col("kafka_timestamp") >= lit(timestamp), col("kafka_offset")
        )
        offset = coalesce(F.min(matching_offset), F.max("kafka_offset") + 1)
        return dict(self.read(spark).groupBy("kafka_partition").agg(offset).collect())

    def _first_offsets(
        self, spark: SparkSession, start: Position, checkpoint_dir: str
    ) -> dict[int, int]:
        """Return the stream's starting offsets, which are saved on the first run and reused across restarts."""
        offsets_path = files.join_path(checkpoint_dir, "starting_offsets.json")
        if not files.exists(spark, offsets_path):
            if start == "latest":
                start = self.offsets_at(spark)
            files.write_line(
                spark,
                offsets_path,
                json.dumps({} if start == "earliest" else dict(start)),
            )
        return {
            int(key): offset
            for key, offset in json.loads(files.first_line(spark, offsets_path)).items()
        }

    def stream(
        self, spark: SparkSession, start: Position, checkpoint_dir: str
    ) -> DataFrame:
        """Stream messages from `start`. An existing checkpoint in `checkpoint_dir` takes precedence."""
        messages = staging.read_parquet_stream(
            spark, self.path, MESSAGES, self.files_per_batch
        )
        return filter_from_offsets(
            messages, self._first_offsets(spark, start, checkpoint_dir)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the messages, hash-partitioned by location with each location's offsets in poll order."""
        end_offset = max(self.offsets_at(messages.sparkSession).values(), default=0)
        partition = pmod(xxhash64("message_key"), lit(self.partitions)).alias(
            "kafka_partition"
        )
        partitioned = messages.select(
            partition, "message_key", "polled_at", "message_value"
        )
        timestamp = col("polled_at") if self.timed_by_poll else current_timestamp()
        (
            with_global_row_number(
                partitioned, ["kafka_partition", "message_key", "polled_at"], "place"
            )
            .withColumns(
                {
                    "kafka_offset": col("place") - 1 + end_offset,
                    "kafka_timestamp": timestamp,
                }
            )
            .select(MESSAGES.names)
            .write.mode("append")
            .parquet(self.path)
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for 'kafka://host:port[,host:port]/name', or a `FolderTopic` for any other path."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        if not (servers and name):
            raise ValueError(f"Expected kafka://host:port/topic, not {address}")
        return KafkaTopic(servers, name)
    return FolderTopic(address)
