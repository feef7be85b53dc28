"""Streaming job that reads weather messages and writes one scored row per event and cohort patient."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from airward import schemas
from airward.operators.fanout import MAX_BROADCAST_BYTES, SKEW_JOIN_CONF, ScoringCohort
from airward.sources import stored
from airward.sources.topics import Position, Topic
from airward.streaming import runner

log = logging.getLogger(__name__)

# Lineage columns that identify the source message and cohort build of each scored row.
_PROVENANCE = schemas.struct(
    kafka_partition=schemas.LONG, kafka_offset=schemas.LONG, cohort_date=schemas.DATE
)
OUTPUT = StructType([*schemas.SCORES, *_PROVENANCE])

# Spark rebroadcasts on every batch, so a broadcast join is only worthwhile for a small cohort.
CONTINUOUS_BROADCAST_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class ScoringStream:
    """Scores a topic against the stored cohort and appends the rows to a Parquet directory.

    The cohort is loaded once at startup, so a rebuild takes effect on restart. The checkpoint in
    `restart_dir` takes precedence over `start`. Spark's file sink logs the files of committed batches,
    so readers of the directory see every row exactly once, regardless of when the stream was stopped.
    """

    topic: Topic
    cohort_dir: str
    output_dir: str
    restart_dir: str
    start: Position = "latest"

    @contextmanager
    def running(
        self, spark: SparkSession, continuous: bool = True
    ) -> Iterator[StreamingQuery]:
        """Start the query, and stop it when the context exits.

        A continuous run has many small batches and caches the cohort between them. A backlog run
        has a few large batches, in which the events of skewed locations are split across tasks.
        """
        patients = stored.read_complete(spark, self.cohort_dir, schemas.FEATURES)
        cohort = ScoringCohort(
            patients, CONTINUOUS_BROADCAST_BYTES if continuous else MAX_BROADCAST_BYTES
        )
        log.info(
            "Scoring against %d cohort patients, built for %s",
            cohort.size,
            cohort.built_for,
        )
        with cohort.kept_in_memory() if continuous else nullcontext():
            messages = self.topic.stream(spark, self.start, self.restart_dir)
            scored_df = cohort.score(messages).to(OUTPUT)
            writer = scored_df.writeStream.format("parquet").option(
                "path", self.output_dir
            )
            query = runner.start(
                spark, writer, self.restart_dir, continuous, SKEW_JOIN_CONF
            )
            try:
                yield query
            finally:
                query.stop()

    def run(self, spark: SparkSession, continuous: bool = False) -> None:
        """Score the available messages and stop, or run until interrupted if `continuous` is set."""
        with self.running(spark, continuous) as query:
            query.awaitTermination()

    def scored(self, spark: SparkSession) -> DataFrame:
        """Return the scored rows from all committed batches."""
        return stored.read(spark, self.output_dir, OUTPUT)
