"""Location coordinates and time zones, parsed from cache files and geocoding API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    from_json,
    greatest,
    lit,
    map_keys,
    map_values,
    posexplode,
    transform,
    trim,
    try_element_at,
)
from pyspark.sql.types import ArrayType, MapType

from airward import schemas
from airward.functions.places import blank_to_null
from airward.operators.documents import (
    STRICT_JSON_OPTIONS,
    nullify_string_items,
    with_json_object,
)
from airward.operators.ranking import first_per_key
from airward.operators.shaping import with_pushdown_barrier

GEOCODE_COLUMNS = ("location_id", "lat", "lon", "timezone", "resolved_name")


def _geocode_columns(entry: Column, name_field: str) -> list[Column]:
    return [
        entry["latitude"].alias("lat"),
        entry["longitude"].alias("lon"),
        coalesce(blank_to_null(entry["timezone"]), lit("UTC")).alias("timezone"),
        entry[name_field].alias("resolved_name"),
    ]


def _has_coordinates() -> Column:
    return col("lat").isNotNull() & col("lon").isNotNull()


def parse_cache_entries(cache_files: DataFrame) -> DataFrame:
    """Parse complete cache files into one row per location with coordinates, preferring the path that sorts last.

    Entries are parsed individually, so a malformed entry does not invalidate the rest of its file.
    """
    cache_schema = MapType(schemas.STRING, schemas.STRING)
    body = col("file_body")
    raw_entries = nullify_string_items(
        body,
        lambda text: map_values(from_json(text, cache_schema)),
        map_values("entries"),
    )
    keyed_entries = arrays_zip(
        map_keys("entries").alias("location_id"), raw_entries.alias("entry")
    )
    exploded_entries = (
        with_json_object(cache_files, "entries", body, cache_schema)
        .select("file_path", posexplode(keyed_entries).alias("position", "pair"))
        .select("file_path", "position", "pair.*")
    )
    parsed_entry = from_json("entry", schemas.GEOCODE_ENTRY, STRICT_JSON_OPTIONS)
    valid_entries = (
        first_per_key(
            exploded_entries, ["location_id", "file_path"], [desc("position")]
        )
        .select(
            "location_id", *_geocode_columns(parsed_entry, "resolved_name"), "file_path"
        )
        .where(_has_coordinates())
    )
    return first_per_key(valid_entries, ["location_id"], [desc("file_path")])


def select_best_results(responses: DataFrame) -> DataFrame:
    """Select the first search result matching each location's zip, falling back to the first result.

    Uses the earliest response whose selected result has coordinates.
    """
    body_schema = schemas.struct(results=ArrayType(schemas.STRING))
    raw_results = nullify_string_items(
        col("response_body"),
        lambda text: from_json(text, body_schema).results,
        col("body.results"),
    )
    parsed_results = transform(
        raw_results,
        lambda text: from_json(text, schemas.GEOCODE_RESULT, STRICT_JSON_OPTIONS),
    )
    zip_code = blank_to_null(trim("zip"))
    zip_matches = transform(
        "results", lambda result: array_contains(result["postcodes"], zip_code)
    )
    parsed_responses = with_json_object(
        responses, "body", col("response_body"), body_schema
    )
    selected_results = (
        with_pushdown_barrier(parsed_responses, "results", parsed_results)
        .withColumn("zip_position", array_position(zip_matches, True).cast("int"))
        .withColumn("result_number", greatest("zip_position", lit(1)))
        .select(
            "*", *_geocode_columns(try_element_at("results", "result_number"), "name")
        )
        .where(_has_coordinates())
    )
    return first_per_key(
        selected_results, ["location_id"], ["fetched_at", "response_body", "zip"]
    ).select(
        *GEOCODE_COLUMNS, "result_number", (col("zip_position") > 0).alias("by_zip")
    )


def merge_geocodes(cache_files: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge cached geocodes with search results, preferring the cached entry for each location."""
    cached = parse_cache_entries(cache_files).select(
        *GEOCODE_COLUMNS, lit("cached").alias("origin")
    )
    fetched = select_best_results(responses).select(
        *GEOCODE_COLUMNS, lit("added").alias("origin")
    )
    return first_per_key(
        cached.unionByName(fetched), ["location_id"], [col("origin") != "cached"]
    )


def unresolved(responses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return the locations that were looked up but still have no coordinates."""
    return (
        responses.groupBy("location_id")
        .agg(count("*").alias("lookups"), F.max("fetched_at").alias("last_lookup"))
        .join(geocodes, "location_id", "left_anti")
    )
