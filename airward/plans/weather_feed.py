"""Jobs that ingest weather provider data into the topic."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from airward.operators import audits, events, geocoding, locations, readings
from airward.operators.shaping import join_lookup
from airward.session import materialize, run_concurrently, materialize_as_parquet
from airward.sources import stored
from airward.sources.geocache import add_to_cache, read_cache_files
from airward.sources.manifest import read_locations_to_poll
from airward.sources.topics import Topic

log = logging.getLogger(__name__)


class CacheRefreshResult(NamedTuple):
    """The merged geocode cache and all locations that could not be resolved."""

    geocodes: DataFrame
    unresolved: DataFrame


class PublishResult(NamedTuple):
    """A run's messages and its skipped poll counts by location and reason."""

    messages: DataFrame
    skipped: DataFrame


def refresh_cache(
    responses: DataFrame, cache_dir: str, seed_cache: DataFrame | None = None
) -> CacheRefreshResult:
    """Add newly resolved locations to the geocode cache, creating it if needed.

    Entries are written to new files, so a failed run cannot corrupt the cache. If `seed_cache` (cache
    files from other pollers) is provided, it is merged instead and the full result is saved to `cache_dir`.
    All locations that remain unresolved are written to the table `<cache_dir>_unresolved`.
    """
    spark = responses.sparkSession
    in_place = seed_cache is None
    cache_files = read_cache_files(spark, cache_dir) if in_place else seed_cache
    geocodes = materialize_as_parquet(geocoding.merge_geocodes(cache_files, responses))
    unresolved = geocoding.unresolved(responses, geocodes)
    report = stored.ReplacedTable(
        spark, f"{cache_dir.rstrip('/')}_unresolved", unresolved.schema
    )
    saved_count, stored_unresolved = run_concurrently(
        spark,
        lambda: add_to_cache(
            geocodes.where(col("origin") == "added") if in_place else geocodes,
            cache_dir,
        ),
        lambda: report.replace(unresolved),
    )
    log.info(
        "Saved %d locations; %d are unresolved, see %s",
        saved_count,
        report.count(),
        report.versions.path,
    )
    return CacheRefreshResult(geocodes, stored_unresolved)


def publish_events(
    payloads: DataFrame,
    geocodes: DataFrame,
    manifest_dir: str,
    topic: Topic,
    min_patients: int = 1,
    dry_run: bool = False,
) -> PublishResult:
    """Publish one event per successful poll of a manifest location. With `dry_run`, only build the events.

    Unless `dry_run` is set, skipped poll counts are appended to the table `<manifest_dir>_skipped_polls`.
    """
    location_dim = locations.build_location_dimension(
        read_locations_to_poll(payloads.sparkSession, manifest_dir, min_patients)
    )
    resolved = readings.resolve_polls(readings.get_latest_responses(payloads), geocodes)
    polls = materialize(
        join_lookup(
            resolved, location_dim.drop("lat", "lon"), "location_id", how="inner"
        )
    )
    log.info("Polls by outcome: %s", dict(polls.groupBy("outcome").count().collect()))
    messages = events.encode(readings.filter_successful_polls(polls))
    skipped = readings.count_failed_polls(polls)
    if not dry_run:
        report = stored.AppendTable(
            polls.sparkSession,
            f"{manifest_dir.rstrip('/')}_skipped_polls",
            skipped.schema,
        )
        run_concurrently(
            polls.sparkSession,
            lambda: topic.publish(messages),
            lambda: report.append(skipped),
        )
    return PublishResult(messages, skipped)


def audit_messages(messages: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine messages rejected by scoring in a new table, and count all messages by partition and verdict."""
    is_rejected = ~col("verdict").isin(*events.ACCEPTED_VERDICTS)
    # Parse once for both outputs, keeping the raw payload only for rejected messages.
    classified = events.with_verdict(messages)
    classified = materialize(
        classified.withColumn("message_value", when(is_rejected, col("message_value")))
    )
    stored.create(classified.where(is_rejected), quarantine_dir)
    return audits.count_messages_by_verdict(classified)
