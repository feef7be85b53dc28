"""Parsing of raw weather provider responses into one reading per poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    struct,
    unix_millis,
    when,
)

from airward import schemas
from airward.functions.places import blank_to_null
from airward.functions.times import parse_local_time
from airward.operators.documents import with_json_object
from airward.operators.shaping import with_pushdown_barrier, join_lookup

POLL_KEY = ("location_id", "polled_at")

# For each feed, maps measure names to the provider's field names.
FEED_FIELD_MAPPINGS = {
    "weather": {
        "temperature_c": "temperature_2m",
        "humidity": "relative_humidity_2m",
        "wind_speed": "wind_speed_10m",
    },
    "air": {
        "pm25": "pm2_5",
        "pm10": "pm10",
        "ozone": "ozone",
        "nitrogen_dioxide": "nitrogen_dioxide",
        "aqi": "us_aqi",
    },
}

_PROVIDER_TYPES = {
    field: schemas.POLLS[measure].dataType
    for fields in FEED_FIELD_MAPPINGS.values()
    for measure, field in fields.items()
}
_RESPONSE_SCHEMA = schemas.struct(
    current=schemas.struct(time=schemas.STRING, **_PROVIDER_TYPES)
)


def get_latest_responses(payloads: DataFrame) -> DataFrame:
    """Return each feed's latest valid response per poll, or null. Supports batch and streaming input."""
    response = struct("received_at", "response_body", "body.current")
    is_valid = col("body").isNotNull()
    return (
        with_json_object(payloads, "body", col("response_body"), _RESPONSE_SCHEMA)
        .groupBy(*POLL_KEY)
        .agg(
            *[
                F.max(when(is_valid & (col("feed") == feed), response)).alias(feed)
                for feed in FEED_FIELD_MAPPINGS
            ]
        )
    )


def resolve_polls(responses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Derive the measures, UTC event time and outcome of each poll from `get_latest_responses`.

    The outcome is 'ok' or the reason the poll produced no reading: 'missing_feed', 'no_coordinates'
    or 'bad_time'.
    """
    local_time = coalesce(
        *[blank_to_null(col(f"{feed}.current.time")) for feed in FEED_FIELD_MAPPINGS]
    )
    observed_at = parse_local_time(col("local_time"), col("timezone"))
    measures = {
        measure: col(f"{feed}.current.{field}")
        for feed, fields in FEED_FIELD_MAPPINGS.items()
        for measure, field in fields.items()
    }
    outcome = (
        when(col("weather").isNull() | col("air").isNull(), "missing_feed")
        .when(col("lat").isNull(), "no_coordinates")
        .when(col("event_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    geocoded = join_lookup(
        responses,
        geocodes.select("location_id", "lat", "lon", "timezone"),
        "location_id",
    )
    polls = geocoded.withColumns({"local_time": local_time, **measures})
    return (
        with_pushdown_barrier(
            polls,
            "event_time",
            when(isnull("local_time"), col("polled_at")).otherwise(observed_at),
        )
        .withColumn("event_id", concat_ws("-", "location_id", unix_millis("polled_at")))
        .withColumn("outcome", outcome)
        .to(schemas.POLLS)
    )


def filter_successful_polls(polls: DataFrame) -> DataFrame:
    """Return the resolved polls that produced a reading."""
    return polls.where(col("outcome") == "ok").drop("outcome")


def count_failed_polls(polls: DataFrame) -> DataFrame:
    """Count failed polls per location and failure reason."""
    return (
        polls.where(col("outcome") != "ok")
        .groupBy("location_id", col("outcome").alias("reason"))
        .agg(count("*").alias("polls"), F.max("polled_at").alias("last_failed"))
    )
