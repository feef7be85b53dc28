"""Streaming tests for late data, restarts and crashes. All messages, including malformed ones, are synthetic."""

import json
from dataclasses import replace
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airward import schemas
from airward.sources import stored
from airward.sources.staging import read_parquet_stream
from airward.sources.stored import AppendTable, Commits
from airward.sources.topics import FolderTopic
from airward.streaming import live_tables
from airward.streaming.loading import load_new_files
from airward.streaming.replay import split_by_arrival_time
from airward.streaming.scoring import ScoringStream
from tests.helpers import (
    NOW,
    ago,
    make_arrow_table,
    cohort_patient,
    make_message,
    score,
    table,
    values,
)


class Inbox:
    """A streaming source directory that tests write rows to, one Parquet file at a time."""

    def __init__(self, spark, source_dir, schema):
        self.spark = spark
        self.folder = source_dir
        self.schema = schema
        self.numbers = count()
        source_dir.mkdir()

    def deliver(self, *rows):
        temp_file = self.folder / "draft"
        pq.write_table(make_arrow_table(self.schema, list(rows)), temp_file)
        temp_file.rename(self.folder / f"{next(self.numbers)}.parquet")

    def feed(self, job, *rows):
        """Write any given rows, then start a new run of the job and wait for it to process all available input."""
        if rows:
            self.deliver(*rows)
        job.follow(
            read_parquet_stream(self.spark, str(self.folder), self.schema)
        ).awaitTermination()


def make_event_message(offset, partition=0, arrived=NOW, **fields):
    return make_message(
        offset,
        {"event_id": f"e{offset}", "location_id": "alder_ma"} | fields,
        arrived,
        partition,
    )


def crash_at_commit(patch, after_marker):
    """Make the next commit fail once its files are written, either before or just after writing the commit marker."""
    original_finish = Commits.finish

    def failing_finish(self, commit):
        if after_marker:
            original_finish(self, commit)
        raise OSError("machine lost")

    patch.setattr(Commits, "finish", failing_finish)


@pytest.fixture
def topic(spark, tmp_path):
    return Inbox(spark, tmp_path / "topic", schemas.MESSAGES)


@pytest.fixture
def scored_rows(spark, tmp_path):
    return Inbox(spark, tmp_path / "scores", schemas.SCORES)


@pytest.fixture
def scoring(spark, tmp_path, topic):
    """Return a factory for scoring streams that share the topic, a single-patient cohort and the same directories."""
    dirs = [f"{tmp_path}/{name}" for name in ("cohort", "scored", "progress")]
    stored.create(
        table(
            spark,
            schemas.FEATURES,
            [cohort_patient("p", last_updated=date(2025, 1, 1))],
        ),
        dirs[0],
    )
    return lambda starting_offsets: ScoringStream(
        FolderTopic(str(topic.folder), files_per_batch=1), *dirs, starting_offsets
    )


def test_restart_scores_only_new_messages_and_tolerates_malformed_input(
    spark, topic, scoring
):
    stream = scoring("earliest")
    topic.deliver(
        make_event_message(0),
        make_message(1, "{cut"),
        make_event_message(2, location_id="nobody_ma"),
    )
    stream.run(spark)
    topic.deliver(
        make_event_message(3, event_id="e0"), make_event_message(4, event_time="noon")
    )
    stream.run(spark)
    stream.run(spark)
    assert values(stream.scored(spark), "event_id") == ["e0", "e0", "e4"]


def test_checkpoint_overrides_starting_offsets(spark, topic, scoring):
    topic.deliver(
        make_event_message(0),
        make_event_message(1),
        make_event_message(2, partition=1),
        make_event_message(3, partition=1),
    )
    scoring({0: 1, 1: 4}).run(spark)
    topic.deliver(
        make_event_message(4, partition=1), make_event_message(5, partition=2)
    )
    restarted_stream = scoring("latest")
    restarted_stream.run(spark)
    assert values(restarted_stream.scored(spark), "kafka_offset") == [1, 4, 5]


def test_running_stream_from_latest_scores_only_new_messages(spark, topic, scoring):
    topic.deliver(make_event_message(0))
    stream = scoring("latest")
    with stream.running(spark) as query:
        for offset in (1, 2):
            topic.deliver(make_event_message(offset))
            query.processAllAvailable()
    assert not query.isActive
    stream.run(spark)
    assert values(stream.scored(spark), "kafka_offset") == [1, 2]


def test_rebuilt_cohort_takes_effect_after_restart(spark, topic, scoring):
    stream = scoring("earliest")
    with stream.running(spark) as query:
        rebuilt_cohort = [
            cohort_patient("p", ehr_risk_score=9, last_updated=date(2025, 2, 2))
        ]
        stored.replace(
            table(spark, schemas.FEATURES, rebuilt_cohort), stream.cohort_dir
        )
        topic.deliver(make_event_message(0))
        query.processAllAvailable()
    topic.deliver(make_event_message(1))
    stream.run(spark)
    assert values(
        stream.scored(spark), "kafka_offset", "final_risk_score", "cohort_date"
    ) == [
        (0, 0, date(2025, 1, 1)),
        (1, 9, date(2025, 2, 2)),
    ]


def test_partially_written_cohort_fails_startup_before_consuming_messages(
    spark, tmp_path, topic, scoring
):
    topic.deliver(make_event_message(0))
    (tmp_path / "rebuilding/_temporary").mkdir(parents=True)
    stream = scoring("earliest")
    with pytest.raises(FileNotFoundError, match="half written"):
        replace(stream, cohort_dir=f"{tmp_path}/rebuilding").run(spark)
    stream.run(spark)
    assert values(stream.scored(spark), "kafka_offset") == [0]


def test_uncommitted_batch_files_are_ignored_by_readers_and_loader(
    spark, tmp_path, topic, scoring
):
    stream = scoring("earliest")
    topic.deliver(make_event_message(0))
    stream.run(spark)
    pq.write_table(
        make_arrow_table(schemas.SCORES, [score("stray", 1, NOW)]),
        f"{stream.output_dir}/part-stray.parquet",
    )
    facts = AppendTable(spark, f"{tmp_path}/facts", schemas.SCORES)
    load_new_files(stream.output_dir, facts)
    assert (
        values(stream.scored(spark), "patient_id")
        == values(facts.read(), "patient_id")
        == ["p"]
    )


@pytest.mark.parametrize("after_marker", [False, True])
def test_current_scores_apply_failed_batch_exactly_once(
    spark, tmp_path, scored_rows, monkeypatch, after_marker
):
    job = live_tables.CurrentScores(spark, f"{tmp_path}/current")
    scored_rows.feed(job, score("p", 5, NOW), score("quiet", 1, None))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        crash_at_commit(patch, after_marker)
        scored_rows.feed(job, score("p", 30, ago(days=400)))
    scored_rows.feed(job, score("p", 2, ago(days=1)))
    assert values(
        job.read(), "patient_id", "final_risk_score", "rows_seen", "peak_score"
    ) == [
        ("p", 5, 3, 30),
        ("quiet", 1, 1, 1),
    ]


@pytest.mark.parametrize("after_marker", [False, True])
def test_alert_cooldown_survives_crash(
    spark, tmp_path, scored_rows, monkeypatch, after_marker
):
    job = live_tables.ArrivalAlerts(spark, f"{tmp_path}/alerts")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        crash_at_commit(patch, after_marker)
        scored_rows.feed(
            job,
            score("p", 20, ago(hours=24)),
            score("p", 25, ago(hours=24)),
            score("q", 17, NOW),
        )
    after_cooldown = ago(microseconds=-1)
    scored_rows.feed(
        job,
        score("p", 40, NOW),
        score("p", 19, after_cooldown),
        score("p", 50, ago(hours=-1)),
    )
    assert values(job.read(), "alert_time", "final_risk_score") == [
        (ago(hours=24), 25),
        (after_cooldown, 19),
    ]


def test_late_event_updates_hourly_aggregate(spark, tmp_path, topic):
    job = live_tables.HourlyPollutants(spark, f"{tmp_path}/hourly")
    topic.feed(
        job,
        make_event_message(0, event_time="2024-11-02T12:10Z", aqi=10),
        make_event_message(1, event_time="2025-11-02T12:00Z"),
    )
    topic.feed(
        job,
        make_event_message(2, event_time="2024-11-02T12:59Z", aqi=15),
        make_event_message(3, aqi=99),
    )
    topic.feed(job)
    assert values(job.read(), "hour_start", "events", "avg_aqi") == [
        (ago(days=365), 2, 12.5),
        (NOW, 1, None),
    ]


def test_event_deduplication_keeps_first_occurrence(spark, tmp_path, topic):
    job = live_tables.DistinctEvents(spark, f"{tmp_path}/distinct")
    topic.feed(
        job,
        make_event_message(0, event_id="a"),
        make_event_message(1, arrived=ago(hours=1), event_id="a"),
        make_event_message(2, event_id=None),
    )
    topic.feed(
        job,
        make_event_message(3, arrived=ago(days=-400), event_id="a"),
        make_event_message(4, event_id=None),
        make_event_message(5, event_id="A"),
    )
    assert values(job.read(), "kafka_offset") == [1, 2, 4, 5]


def test_responses_join_across_restarts_and_revision_can_retract_reading(
    spark, tmp_path
):
    def make_response(feed, delay_minutes, **current):
        poll = {
            "location_id": "a",
            "polled_at": NOW,
            "feed": feed,
            "received_at": ago(minutes=-delay_minutes),
        }
        return poll | {"response_body": json.dumps({"current": current})}

    geocodes_df = spark.sql(
        "SELECT 'a' AS location_id, 1D AS lat, 2D AS lon, 'UTC' AS timezone"
    )
    job = live_tables.ProviderReadings(spark, f"{tmp_path}/readings", geocodes_df)
    responses = Inbox(spark, tmp_path / "answers", schemas.PROVIDER_PAYLOADS)
    responses.feed(job, make_response("air", 5, us_aqi=50))
    assert job.read().count() == 0
    responses.feed(
        job,
        make_response("weather", 9000, temperature_2m=3),
        make_response("air", 1, us_aqi=10),
    )
    assert values(job.read(), "event_time", "temperature_c", "aqi") == [(NOW, 3, 50)]
    responses.feed(job, make_response("weather", 9001, time="unreadable"))
    assert job.read().count() == 0


def test_time_slices_contain_every_row_once_in_order(odd):
    slices = [
        values(slice_df, "kafka_timestamp")
        for slice_df in split_by_arrival_time(odd.score_history, "kafka_timestamp", 4)
    ]
    assert sum(map(bool, slices)) > 1
    assert [timestamp for timestamps in slices for timestamp in timestamps] == values(
        odd.score_history, "kafka_timestamp"
    )
