"""Stored tables maintained by streaming queries.

None of them uses a watermark, so late data updates the table no matter how late it arrives. Each
input task does a partial aggregation before the shuffle, so hot keys do not cause skew.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from airward import schemas
from airward.functions.scoring import has_risk_level
from airward.functions.times import utc_hour
from airward.operators import alerts, readings
from airward.operators.events import ID_AND_MEASURES, KAFKA_POSITION_COLUMNS, decode
from airward.operators.ranking import first_per_key
from airward.operators.recency import from_micros
from airward.operators.scores import RISK_STATE_COLUMNS
from airward.session import materialize, materialize_as_parquet
from airward.sources.ledger import CommitLedger
from airward.sources.stored import AppendTable, KeyedTable
from airward.streaming.runner import start_table_stream

# Time-keyed tables only grow, and each batch updates a small fraction of their rows, so compact them rarely.
GROWING_TABLE_COMPACTION_INTERVAL = 500


class LiveTable(Protocol):
    """Common interface for the tables in this module."""

    def follow(
        self, stream_df: DataFrame, /, continuous: bool = False
    ) -> StreamingQuery:
        """Start or resume the stream. Unless `continuous` is set, stop after processing the available data."""

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""


class CurrentScores:
    """Latest score, row count and peak score for each patient."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, schemas.RUNNING_SCORES, ["patient_id"])

    def follow(self, scores: DataFrame, continuous: bool = False) -> StreamingQuery:
        """Start updating the table from a stream of scored rows."""
        aggregated_df = scores.groupBy("patient_id").agg(
            F.max(struct(*RISK_STATE_COLUMNS)).alias("newest"),
            count("*").alias("rows_seen"),
            F.max("final_risk_score").alias("peak_score"),
        )
        updates_df = aggregated_df.select(
            "patient_id", "newest.*", "rows_seen", "peak_score"
        )
        return start_table_stream(
            updates_df, self.table.changes, self.table.upsert, continuous, "update"
        )

    def read(self) -> DataFrame:
        """Return one row per patient."""
        return self.table.read()


class HourlyPollutants:
    """Air quality per location and hour, aggregated directly from the topic with equal weight per event."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_columns = ["location_id", "hour_start"]
        self.table = KeyedTable(
            spark,
            path,
            schemas.HOURLY_POLLUTANTS,
            key_columns,
            GROWING_TABLE_COMPACTION_INTERVAL,
        )

    def follow(self, messages: DataFrame, continuous: bool = False) -> StreamingQuery:
        """Start updating the table from a stream of topic messages."""
        pollutants = ("pm25", "ozone", "aqi")
        hourly_df = (
            decode(messages, pollutants)
            .where(col("event_time").isNotNull())
            .groupBy("location_id", utc_hour("event_time").alias("hour_start"))
            .agg(
                count("*").alias("events"),
                *[avg(measure).alias(f"avg_{measure}") for measure in pollutants],
                F.max("aqi").alias("max_aqi"),
            )
        )
        return start_table_stream(
            hourly_df, self.table.changes, self.table.upsert, continuous, "update"
        )

    def read(self) -> DataFrame:
        """Return one row for each location and UTC hour that has events."""
        return self.table.read()


class ProviderReadings:
    """One reading per poll, built by pairing responses that may arrive arbitrarily far apart and be revised."""

    def __init__(self, spark: SparkSession, path: str, geocodes: DataFrame) -> None:
        self.table = KeyedTable(
            spark,
            path,
            schemas.POLLS,
            readings.POLL_KEY,
            GROWING_TABLE_COMPACTION_INTERVAL,
        )
        self.geocodes = materialize_as_parquet(geocodes)

    def follow(self, payloads: DataFrame, continuous: bool = False) -> StreamingQuery:
        """Start updating the table from a stream of provider responses.

        Failed polls are also stored, so that a revision can retract a reading as well as add one.
        """
        polls = readings.resolve_polls(
            readings.get_latest_responses(payloads), self.geocodes
        )
        return start_table_stream(
            polls, self.table.changes, self.table.upsert, continuous, "update"
        )

    def read(self) -> DataFrame:
        """Return the polls that currently have a reading."""
        return readings.filter_successful_polls(self.table.read())


class DistinctEvents:
    """Topic events, deduplicated to remove producer retries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, schemas.DISTINCT_EVENTS)

    def follow(self, messages: DataFrame, continuous: bool = False) -> StreamingQuery:
        """Start appending the first message for each event ID, plus all events with a null ID.

        The state store holds only IDs and is used to detect new ones. `dropDuplicates` would keep an
        arbitrary duplicate within a batch, so the batch writer selects the earliest one explicitly.
        """
        events = decode(messages, ID_AND_MEASURES)
        has_id = isnotnull("event_id")
        new_ids = events.where(has_id).select("event_id").dropDuplicates()

        def write_batch(batch_df: DataFrame, commit_id: int) -> None:
            batch_df = materialize(batch_df)
            is_event = isnotnull("location_id")
            deduplicated_df = first_per_key(
                batch_df.where(is_event & has_id),
                ["event_id"],
                ["kafka_timestamp", *KAFKA_POSITION_COLUMNS],
            )
            new_events = deduplicated_df.join(
                batch_df.where(~is_event), "event_id", "left_semi"
            )
            self.table.append(
                new_events.unionByName(batch_df.where(~has_id)), commit_id
            )

        return start_table_stream(
            events.unionByName(new_ids, allowMissingColumns=True),
            self.table,
            write_batch,
            continuous,
        )

    def read(self) -> DataFrame:
        """Return the deduplicated events."""
        return self.table.read()


class ArrivalAlerts:
    """Alerts raised as soon as a high score arrives, at most one per patient per cooldown period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(
            spark, path, schemas.SCORE_ALERTS, dated_by="alert_time"
        )

    def follow(self, scores: DataFrame, continuous: bool = False) -> StreamingQuery:
        """Start generating alerts from a stream of scored rows in arrival order.

        The alert log also serves as state: each batch reads only the days that can still hold an active cooldown.
        """
        ledger = CommitLedger(self.table, "alert_time")

        def write_batch(high_risk_df: DataFrame, commit_id: int) -> None:
            min_arrival_micros = high_risk_df.agg(
                unix_micros(F.min("kafka_timestamp"))
            ).first()[0]
            if min_arrival_micros is not None:
                ledger.totals()
                recent_alerts = ledger.since(
                    from_micros(min_arrival_micros) - alerts.ALERT_COOLDOWN
                )
                self.table.append(
                    alerts.generate_alerts_on_arrival(high_risk_df, recent_alerts),
                    commit_id,
                )

        return start_table_stream(
            scores.where(has_risk_level("high")), self.table, write_batch, continuous
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.table.read().to(schemas.SCORE_ALERTS)
