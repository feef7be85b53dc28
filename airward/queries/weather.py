"""Queries on locations, provider responses and the weather topic."""

from pyspark.sql import DataFrame, SparkSession

from airward.models import aqi
from airward.operators import audits, events, geocoding, locations, nearest, readings
from airward.operators.recency import get_latest_time
from airward.plans import patient_tables, weather_feed
from airward.queries.records import load_cohort, load_residents
from airward.session import new_scratch_path
from airward.sources.manifest import read_locations_to_poll, write_manifest
from airward.sources.tables import Tables
from airward.sources.topics import FolderTopic


def load_geocodes(tables: Tables) -> DataFrame:
    """Merge cached geocodes with new geocoding responses, without writing the result."""
    return geocoding.merge_geocodes(tables.geocode_cache, tables.geocode_responses)


def _load_polls(tables: Tables) -> DataFrame:
    return readings.resolve_polls(
        readings.get_latest_responses(tables.provider_payloads), load_geocodes(tables)
    )


def _prepare_manifest_dir(tables: Tables) -> str:
    manifest_dir = new_scratch_path(tables.spark, "manifest")
    write_manifest(locations.manifest(load_residents(tables)), manifest_dir)
    return manifest_dir


def build_location_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patients by town into the CSV manifest for the weather poller."""
    patients = load_residents(Tables(spark, data_dir))
    return patient_tables.build_manifest(
        spark, patients, new_scratch_path(spark, "manifest")
    )


def poll_targets(
    spark: SparkSession, data_dir: str, min_patients: int = 1
) -> DataFrame:
    """Return the manifest locations to poll, each with its geocoding query."""
    manifest_dir = _prepare_manifest_dir(Tables(spark, data_dir))
    return locations.get_poll_targets(
        read_locations_to_poll(spark, manifest_dir, min_patients)
    )


def geocode_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pollers' geocode cache files into one row per location."""
    return geocoding.parse_cache_entries(Tables(spark, data_dir).geocode_cache)


def geocode_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the geocoding result matching each location's ZIP code, falling back to the first result."""
    return geocoding.select_best_results(Tables(spark, data_dir).geocode_responses)


def refresh_geocode_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new geocoding responses with the pollers' cache files and write a consolidated cache."""
    tables = Tables(spark, data_dir)
    cache_dir = new_scratch_path(spark, "geocode-cache")
    return weather_feed.refresh_cache(
        tables.geocode_responses, cache_dir, tables.geocode_cache
    ).geocodes


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that cannot be polled because geocoding found no coordinates."""
    tables = Tables(spark, data_dir)
    return geocoding.unresolved(tables.geocode_responses, load_geocodes(tables))


def provider_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each poll's weather and air-quality responses into one reading with a UTC timestamp."""
    return readings.filter_successful_polls(_load_polls(Tables(spark, data_dir)))


def failed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls that produced no reading, by location and failure reason."""
    return readings.count_failed_polls(_load_polls(Tables(spark, data_dir)))


def publish_weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings for manifest locations as JSON messages keyed by location."""
    tables = Tables(spark, data_dir)
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    return weather_feed.publish_events(
        tables.provider_payloads,
        load_geocodes(tables),
        _prepare_manifest_dir(tables),
        topic,
    ).messages


def weather_events_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed weather events, dropping those without a location."""
    return events.decode(Tables(spark, data_dir).weather_messages)


def weather_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all topic messages and quarantine those dropped by scoring."""
    messages = Tables(spark, data_dir).weather_messages
    return weather_feed.audit_messages(messages, new_scratch_path(spark, "quarantine"))


def weather_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's particulate, ozone, humidity and temperature scores."""
    decoded = events.decode(
        Tables(spark, data_dir).weather_messages, events.ID_AND_MEASURES
    )
    return events.with_weather_scores(decoded).select(
        *events.KAFKA_POSITION_COLUMNS,
        *["event_id", "location_id", "aqi_score", "pm25_score", "particulate_score"],
        *["ozone_score", "humidity_score", "temp_score", "weather_risk_score"],
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify weather data as fresh, stale or missing for each town with cohort patients."""
    tables = Tables(spark, data_dir)
    messages = tables.weather_messages
    return audits.audit_weather_coverage(
        events.decode(messages, details=()),
        load_cohort(tables),
        get_latest_time(messages),
    )


def score_from_nearest_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cohort patients whose town lacks fresh weather data, using the nearest town with fresh data."""
    tables = Tables(spark, data_dir)
    messages = tables.weather_messages
    decoded = events.decode(messages, events.ID_AND_MEASURES)
    return nearest.score_from_nearest(
        decoded, load_cohort(tables), load_geocodes(tables), get_latest_time(messages)
    )


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each location's events arrive on one partition, in order, on time and without duplicates."""
    return audits.audit_topic_order(
        events.decode(Tables(spark, data_dir).weather_messages, ["event_id"])
    )


def learn_missing_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the other measures and predict AQI for every event with a PM2.5 value."""
    messages = Tables(spark, data_dir).weather_messages
    predictions = aqi.train_and_predict(messages, new_scratch_path(spark, "aqi-model"))
    return predictions.select(
        *events.KAFKA_POSITION_COLUMNS, "row_use", "aqi", "predicted_aqi"
    )
