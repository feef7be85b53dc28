"""Tests for the weather feed: geocoding, publishing and decoding. Payloads are synthetic, and some are intentionally malformed."""

import json
from datetime import datetime

import pytest

from airward import schemas
from airward.operators import events, geocoding, locations, readings
from airward.plans import weather_feed
from airward.queries import weather
from airward.queries.records import load_residents
from airward.sources.geocache import add_to_cache, read_cache_files
from airward.sources.manifest import write_manifest
from airward.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    open_topic,
)
from tests.helpers import (
    NOW,
    ago,
    assert_tables_equal,
    collect_as_dicts,
    get_file_mtimes,
    make_message,
    table,
    values,
)

GEOCODE = geocoding.GEOCODE_COLUMNS


def make_geocode_response(location_id, *results, zip_code=None):
    body = json.dumps({"results": results})
    return {
        "location_id": location_id,
        "zip": zip_code,
        "fetched_at": NOW,
        "response_body": body,
    }


def make_poll_payloads(location_id, polled_at, feeds=("weather", "air")):
    base_payload = {
        "location_id": location_id,
        "polled_at": polled_at,
        "received_at": NOW,
    }
    return [
        base_payload | {"feed": feed, "response_body": '{"current": {"us_aqi": 42}}'}
        for feed in feeds
    ]


def test_classifies_all_messages_and_quarantines_invalid_ones_unchanged(
    spark, tmp_path
):
    expected_verdicts = {
        ' {"location_id": "a", "event_time": "2025-11-02T05:30:00Z"}\n': "ok",
        '{"location_id": "a", "event_time": "noon"}': "no_time",
        '{"Location_Id": "a"}': "no_location",
        '{"location_id": null}': "no_location",
        '{"location_id": "a", "aqi": 4': "malformed",
        '{"location_id": "a"} and more': "malformed",
        '{"location_id": "a"}{"location_id": "b"}': "malformed",
        '{"location_id": "a"},{"location_id": "b"}': "malformed",
        '{"location_id": "a"}]}': "malformed",
        '{"location_id": "a"},null]': "malformed",
        '{"location_id": "a"},null] junk}': "malformed",
        '{"location_id": "a"},{"_end": "guess"}] junk}': "malformed",
        '[{"location_id": "a"}]': "malformed",
        "{'location_id': 'a'}": "malformed",
        "null": "malformed",
        " ": "malformed",
        "": "empty",
        None: "empty",
    }
    messages = table(
        spark,
        schemas.MESSAGES,
        [make_message(offset, text) for offset, text in enumerate(expected_verdicts)],
    )
    assert (
        dict(values(events.with_verdict(messages), "message_value", "verdict"))
        == expected_verdicts
    )
    assert values(events.decode(messages), "kafka_offset") == [0, 1]

    counts = weather_feed.audit_messages(messages, f"{tmp_path}/quarantine")
    assert sum(values(counts, "message_count")) == len(expected_verdicts)
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("verdict"),
        messages.where("kafka_offset > 1"),
    )


def test_decode_nulls_only_fields_with_invalid_types(spark):
    invalid_fields = [
        {"aqi": 42.0},
        {"aqi": "42"},
        {"aqi": 2**31},
        {"pm25": "1.5"},
        {"pm25": [1]},
        {"pm25": {"ozone": 1}},
    ]
    invalid_fields += [
        {"pm25": "NaN"},
        {"pm25": "Infinity"},
        {"pm25": True},
        {"pm25": ""},
    ]
    messages = [
        make_message(0, fields | {"location_id": "a", "zip": 1001, "ozone": 7})
        for fields in invalid_fields
    ]
    decoded = events.decode(table(spark, schemas.MESSAGES, messages))
    assert values(decoded, "aqi", "pm25", "zip", "ozone") == [
        (None, None, "1001", 7.0)
    ] * len(invalid_fields)


def test_cache_uses_last_entry_from_last_valid_file_in_path_order(spark):
    def make_entry(latitude):
        return json.dumps({"latitude": latitude, "longitude": 0})

    bodies = {
        "1.json": f'{{"a": {make_entry(1)}, "b": {make_entry(1)}, "c": {make_entry(1)}}}',
        "2.json": f'{{"a": {make_entry(2)}, "x": 5, "a": {make_entry(3)}, "b": {make_entry(2)}, "b": {{}}, "c": {make_entry("2")}}}',
        "4.json": json.dumps(
            {
                "a": make_entry(5),
                "d": {"latitude": 6, "longitude": 0, "resolved_name": 'é"'},
            }
        ),
        "3.json": f'{{"a": {make_entry(4)}, "b": ',
    }
    cache = table(
        spark,
        schemas.GEOCODE_CACHE,
        [{"file_path": path, "file_body": bodies[path]} for path in bodies],
    )
    assert values(
        geocoding.parse_cache_entries(cache),
        "location_id",
        "lat",
        "timezone",
        "file_path",
    ) == [
        ("a", 3, "UTC", "2.json"),
        ("b", 1, "UTC", "1.json"),
        ("c", 1, "UTC", "1.json"),
        ("d", 6, "UTC", "4.json"),
    ]


def test_geocoding_prefers_zip_match_without_fallback_if_selected_result_is_invalid(
    spark,
):
    first = {"latitude": 1, "longitude": 0}
    matching = {"latitude": 2, "longitude": 0, "postcodes": ["01001"]}
    responses = [
        make_geocode_response("by_zip", first, matching, zip_code=" 01001 "),
        make_geocode_response("other_zip", first, matching, zip_code="09999"),
        make_geocode_response(
            "pick_is_unusable", first, {"postcodes": ["01001"]}, zip_code="01001"
        ),
        make_geocode_response("no_results"),
        make_geocode_response("pick_is_text", json.dumps(first)),
    ]
    selected = geocoding.select_best_results(
        table(spark, schemas.GEOCODE_RESPONSES, responses)
    )
    assert values(selected, "location_id", "result_number", "by_zip") == [
        ("by_zip", 2, True),
        ("other_zip", 1, False),
    ]


def test_cache_refresh_adds_new_locations_and_preserves_existing_entries(
    spark, tmp_path
):
    cache_dir = f"{tmp_path}/cache"

    def refresh(latitude, *location_ids):
        responses = [
            make_geocode_response("lost"),
            *(
                make_geocode_response(
                    location_id, {"latitude": latitude, "longitude": 0}
                )
                for location_id in location_ids
            ),
        ]
        return weather_feed.refresh_cache(
            table(spark, schemas.GEOCODE_RESPONSES, responses), cache_dir
        )

    refresh(1, "a")
    second_refresh = refresh(2, "a", "b")
    assert values(second_refresh.geocodes, "location_id", "lat", "origin") == [
        ("a", 1, "cached"),
        ("b", 2, "added"),
    ]
    assert values(second_refresh.unresolved, "location_id") == ["lost"]

    mtimes_before = get_file_mtimes(cache_dir)
    assert_tables_equal(
        refresh(3, "a", "b").geocodes.select(*GEOCODE),
        second_refresh.geocodes.select(*GEOCODE),
    )
    assert get_file_mtimes(cache_dir) == mtimes_before


def test_all_unresolved_locations_are_stored(spark, tmp_path):
    responses = [make_geocode_response(f"lost{number}") for number in range(100)]
    weather_feed.refresh_cache(
        table(spark, schemas.GEOCODE_RESPONSES, responses), f"{tmp_path}/cache"
    )
    assert spark.read.parquet(f"{tmp_path}/cache_unresolved").count() == 100


def test_cache_round_trips_across_multiple_files(spark, sample, tmp_path):
    geocodes = weather.load_geocodes(sample).select(*GEOCODE)
    add_to_cache(geocodes, str(tmp_path), entries_per_file=20)
    cache_files = read_cache_files(spark, str(tmp_path))
    assert cache_files.count() > 3
    assert_tables_equal(
        geocoding.parse_cache_entries(cache_files).select(*GEOCODE), geocodes
    )


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_published_messages_decode_to_their_readings(spark, request, folder):
    tables = request.getfixturevalue(folder)
    published = collect_as_dicts(weather.publish_weather_events(spark, tables.folder))
    assert published
    for row in published:
        event = json.loads(row["message_value"])
        assert list(event) == schemas.WEATHER_EVENT.names
        assert (event["location_id"], event["state"], event["source"]) == (
            row["message_key"],
            "MA",
            "open-meteo",
        )
        assert datetime.fromisoformat(event["event_time"]) == row["event_time"]
        assert event["zip"] != ""

    location_cities = locations.build_location_dimension(load_residents(tables)).select(
        "location_id", "city"
    )
    expected = (
        weather.provider_readings(spark, tables.folder)
        .join(location_cities, "location_id")
        .drop("polled_at")
    )
    decoded = events.decode(
        table(
            spark,
            schemas.MESSAGES,
            [make_message(0, row["message_value"]) for row in published],
        )
    )
    assert_tables_equal(decoded.select(expected.columns), expected)


@pytest.fixture
def publish(spark, tmp_path):
    """Return a function that publishes provider payloads to a topic in tmp_path.

    The manifest lists locations a and b, one with too few patients and one without coordinates.
    """
    patient_counts = {"a": 9, "b": 9, "tiny": 1, "unplaced": 9}
    manifest = [
        {"location_id": location_id, "city": location_id, "patient_count": count}
        for location_id, count in patient_counts.items()
    ]
    write_manifest(table(spark, schemas.MANIFEST, manifest), f"{tmp_path}/manifest")
    responses = [
        make_geocode_response(location_id, {"latitude": 1, "longitude": 2})
        for location_id in ("a", "b", "tiny")
    ]
    geocodes = geocoding.select_best_results(
        table(spark, schemas.GEOCODE_RESPONSES, responses)
    )

    def publish_payloads(payload_rows, **options):
        payloads = table(spark, schemas.PROVIDER_PAYLOADS, payload_rows)
        topic = FolderTopic(f"{tmp_path}/topic")
        return weather_feed.publish_events(
            payloads, geocodes, f"{tmp_path}/manifest", topic, 2, **options
        )

    return publish_payloads


def test_dry_run_reports_failed_polls_without_publishing(publish, tmp_path):
    result = publish(
        make_poll_payloads("a", NOW)
        + make_poll_payloads("b", NOW, ["air"])
        + make_poll_payloads("tiny", NOW)
        + make_poll_payloads("unplaced", NOW),
        dry_run=True,
    )
    assert values(result.messages, "message_key") == ["a"]
    assert values(result.skipped, "location_id", "reason") == [
        ("b", "missing_feed"),
        ("unplaced", "no_coordinates"),
    ]
    assert not (tmp_path / "topic").exists()


def test_skipped_polls_are_stored(spark, publish, tmp_path):
    publish(make_poll_payloads("b", NOW, ["air"]))
    assert values(
        spark.read.parquet(f"{tmp_path}/manifest_skipped_polls"), "reason"
    ) == ["missing_feed"]


def test_location_stays_on_one_partition_and_in_poll_order_across_runs(
    spark, publish, tmp_path
):
    for hours in ([7, 9, 8], [1, 3, 2]):
        publish(
            [
                payload
                for hour in hours
                for location_id in "ab"
                for payload in make_poll_payloads(location_id, ago(hours=hour))
            ]
        )
    decoded = events.decode(FolderTopic(f"{tmp_path}/topic").read(spark))
    published = values(
        decoded, "kafka_partition", "kafka_offset", "location_id", "event_time"
    )
    assert len({(partition, offset) for partition, offset, _, _ in published}) == 12
    assert len({(partition, location) for partition, _, location, _ in published}) == 2
    for location_id in "ab":
        times = [time for _, _, location, time in published if location == location_id]
        assert times == [ago(hours=hour) for hour in (9, 8, 7, 3, 2, 1)]


def test_malformed_revision_does_not_replace_valid_response(spark):
    weather_payload, air_payload = make_poll_payloads("a", NOW)
    revisions = [
        air_payload
        | {
            "received_at": ago(minutes=-1),
            "response_body": '{"current": {"us_aqi": 77}}',
        },
        air_payload
        | {
            "received_at": ago(minutes=-2),
            "response_body": '{"current": {"us_aqi": 99',
        },
    ]
    latest_responses = readings.get_latest_responses(
        table(
            spark, schemas.PROVIDER_PAYLOADS, [weather_payload, air_payload, *revisions]
        )
    )
    assert values(latest_responses, "air.current.us_aqi") == [77]


def test_open_topic_parses_kafka_and_folder_uris():
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    topic = open_topic("kafka://one:9092,two:9092/weather")
    assert topic == KafkaTopic("one:9092,two:9092", "weather")
    assert topic.source_options("latest")["startingOffsets"] == "latest"
    assert json.loads(topic.source_options({0: 5, 1: 7})["startingOffsets"]) == {
        "weather": {"0": 5, "1": 7}
    }
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://one:9092")


def test_from_kafka_records_renames_columns_and_decodes_text(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records = spark.createDataFrame(
        [(None, "{é}".encode(), "weather", 2, 5, NOW)], schema
    )
    assert_tables_equal(
        from_kafka_records(records),
        table(spark, schemas.MESSAGES, [make_message(5, "{é}", partition=2)]),
    )


def test_to_kafka_records_orders_by_poll_time_within_each_key(spark):
    rows = [(key, ago(hours=hour), str(hour)) for hour in (2, 3, 1) for key in "abc"]
    messages = spark.createDataFrame(
        rows, "message_key string, polled_at timestamp, message_value string"
    )
    records = to_kafka_records(messages).collect()
    assert [
        [record.value for record in records if record.key == key] for key in "abc"
    ] == [["3", "2", "1"]] * 3
