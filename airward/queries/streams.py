"""Queries that run a streaming job over a stored table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from airward.functions.times import DAY
from airward.operators import audits, scores
from airward.operators.recency import get_latest_time
from airward.queries.records import load_cohort
from airward.queries.weather import load_geocodes
from airward.schemas import SCORES
from airward.session import new_scratch_path
from airward.sources import files, stored
from airward.sources.tables import Tables
from airward.sources.topics import FolderTopic, Position, Topic, filter_from_offsets
from airward.streaming import live_tables
from airward.streaming.replay import replay
from airward.streaming.scoring import ScoringStream


def create_scoring_stream(
    topic: Topic, cohort: DataFrame, start: Position = "earliest"
) -> ScoringStream:
    """Write the cohort and create a scoring stream for it with a new output directory."""
    root = new_scratch_path(cohort.sparkSession, "scoring")
    cohort_dir, output_dir, checkpoint_dir = (
        files.join_path(root, name) for name in ("cohort", "scored", "progress")
    )
    stored.replace(cohort, cohort_dir)
    return ScoringStream(topic, cohort_dir, output_dir, checkpoint_dir, start)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cohort patient against each incoming weather event for their town."""
    tables = Tables(spark, data_dir)
    stream = create_scoring_stream(
        FolderTopic(tables.path("weather_messages")), load_cohort(tables)
    )
    stream.run(spark)
    return stream.scored(spark).to(SCORES)


def stream_replay_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay scoring for the topic's last day from per-partition offsets and count the results per partition."""
    tables = Tables(spark, data_dir)
    topic = FolderTopic(tables.path("weather_messages"))
    messages = tables.weather_messages
    offsets = topic.offsets_at(spark, get_latest_time(messages) - DAY)
    stream = create_scoring_stream(topic, load_cohort(tables), offsets)
    stream.run(spark)
    return audits.count_replayed_messages(
        messages, filter_from_offsets(messages, offsets), stream.scored(spark)
    )


def _replay_archive(
    job: live_tables.LiveTable, archive: DataFrame, arrival_col: str = "kafka_timestamp"
) -> DataFrame:
    replay(
        archive,
        arrival_col,
        new_scratch_path(archive.sparkSession, "inbox"),
        job.follow,
    )
    return job.read()


def _load_risk_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).score_history.select(
        "patient_id", *scores.RISK_STATE_COLUMNS
    )


def stream_provider_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine incoming weather and air-quality responses into one reading per poll."""
    tables = Tables(spark, data_dir)
    job = live_tables.ProviderReadings(
        spark, new_scratch_path(spark, "readings"), load_geocodes(tables)
    )
    return _replay_archive(job, tables.provider_payloads, "received_at")


def stream_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each patient's latest score and running totals as scored rows arrive."""
    job = live_tables.CurrentScores(spark, new_scratch_path(spark, "current-scores"))
    return _replay_archive(job, _load_risk_states(spark, data_dir))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as a high score arrives, with a 24-hour cooldown per patient."""
    job = live_tables.ArrivalAlerts(spark, new_scratch_path(spark, "alerts"))
    return _replay_archive(job, _load_risk_states(spark, data_dir))


def stream_hourly_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly air-quality aggregates per location directly from the topic."""
    job = live_tables.HourlyPollutants(
        spark, new_scratch_path(spark, "hourly-pollutants")
    )
    return _replay_archive(job, Tables(spark, data_dir).weather_messages)


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events resent by the producer, keeping the first message for each."""
    job = live_tables.DistinctEvents(spark, new_scratch_path(spark, "distinct-events"))
    return _replay_archive(job, Tables(spark, data_dir).weather_messages)
