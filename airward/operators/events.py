"""Weather event serialization, deserialization and scoring."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, to_json, when
from pyspark.sql.types import StructType

from airward.functions import scoring
from airward.functions.places import blank_to_null
from airward.functions.times import format_iso_timestamp, parse_instant
from airward.operators.documents import with_json_object
from airward.operators.shaping import with_pushdown_barrier
from airward.schemas import MEASURES, WEATHER_EVENT

# Source tag for events built from provider readings.
PROVIDER_SOURCE = "open-meteo"

KAFKA_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
ACCEPTED_VERDICTS = ("ok", "no_time")

ALL_EVENT_FIELDS = tuple(WEATHER_EVENT.names)
ID_AND_MEASURES = ("event_id", *MEASURES)


def encode(readings: DataFrame) -> DataFrame:
    """Serialize readings as JSON messages keyed by location. Requires the city, state and zip columns."""
    overrides = {name: blank_to_null(col(name)) for name in ("city", "state", "zip")}
    overrides |= {
        "event_time": format_iso_timestamp("event_time"),
        "source": lit(PROVIDER_SOURCE),
    }
    event = struct(
        *[
            overrides[name].alias(name) if name in overrides else name
            for name in WEATHER_EVENT.names
        ]
    )
    return readings.select(
        col("location_id").alias("message_key"),
        "polled_at",
        "event_id",
        "event_time",
        "city",
        to_json(event, {"ignoreNullFields": "false"}).alias("message_value"),
    )


def _event_schema(details: Collection[str]) -> StructType:
    return StructType(
        [
            field
            for field in WEATHER_EVENT
            if field.name in ("event_time", "location_id", *details)
        ]
    )


def _with_parsed_event(messages: DataFrame, details: Collection[str]) -> DataFrame:
    return with_json_object(
        messages, "event", col("message_value"), _event_schema(details)
    )


def decode(
    messages: DataFrame, details: Collection[str] = ALL_EVENT_FIELDS
) -> DataFrame:
    """Parse messages into typed events, dropping any that are not a JSON object with a location. Never raises.

    The Kafka partition, offset and timestamp, the event time and the location are always included.
    Other fields are parsed only if listed in `details`.
    """
    fields = [f"event.{name}" for name in _event_schema(details).names]
    events = _with_parsed_event(messages, details).select(
        *KAFKA_POSITION_COLUMNS, "kafka_timestamp", *fields
    )
    valid_events = events.where(isnotnull("location_id"))
    return with_pushdown_barrier(
        valid_events, "event_time", parse_instant(col("event_time"))
    )


def with_verdict(messages: DataFrame) -> DataFrame:
    """Add a `verdict` column with each message's `decode` outcome, keeping all rows."""
    verdict = (
        when(blank_to_null(col("message_value")).isNull(), "empty")
        .when(col("event").isNull(), "malformed")
        .when(col("event.location_id").isNull(), "no_location")
        .when(parse_instant(col("event.event_time")).isNull(), "no_time")
        .otherwise("ok")
    )
    return (
        _with_parsed_event(messages, details=())
        .withColumn("verdict", verdict)
        .drop("event")
    )


def with_weather_scores(events: DataFrame) -> DataFrame:
    """Add the score for each weather band and their total, weather_risk_score."""
    return (
        events.withColumns(scoring.band_scores())
        .withColumn("particulate_score", scoring.particulate_score())
        .withColumn("weather_risk_score", scoring.weather_score())
    )
