"""Tests for location, datetime and decimal column expressions. All addresses are synthetic."""

import math
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from airward.functions import decimals, places, times


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input, or tuple of inputs, to its expected result."""

    def assert_cases(column_func, input_types, cases):
        column_names = [f"input_{i}" for i in range(len(input_types))]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in zip(column_names, input_types)
        )
        df = spark.createDataFrame(
            [case if isinstance(case, tuple) else (case,) for case in cases], schema
        )
        results = (
            df.select(column_func(*map(col, column_names)))
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_location_id_collapses_non_alphanumeric_runs_to_underscores(check):
    cases = {
        ("New Birch", "MA"): "new_birch_ma",
        (" O'Hare - East", "MA"): "_o_hare_east_ma",
        ("Érable", None): "_rable_unknown",
        ("", ""): "_",
    }
    check(places.location_id, ["string", "string"], cases)


def test_parse_address_strict_excludes_street(check):
    cases = {
        "12 Kiln Isle New Birch MA 02740 US": ["New Birch", "MA", "02740"],
        "12 Kiln Isle Alder NH 02740 US": ["Alder", "NH", "02740"],
        "12 Water Fall Alder MA 02740 US": ["Fall Alder", "MA", "02740"],
        "12 Kiln Isle Mount Alder MA 02740 US": ["Alder", "MA", "02740"],
        "New Birch MA 02740 US": ["Birch", "MA", "02740"],
    }
    invalid = [
        "Alder MA 02740 US",
        "1 Way alder MA 02740 US",
        "1 Way Alder MA 2740 US",
        "1 Way Alder MA 02740 US\n",
    ]
    cases |= dict.fromkeys([*invalid, "", None], [None] * 3)
    check(
        lambda address: array(*places.parse_address_strict(address)), ["string"], cases
    )


def test_parse_address_lenient_matches_longest_run_of_name_characters(check):
    long_name = "Long " * 20_000 + "Alder"
    cases = {
        "12 Kiln Isle New Birch MA 02740 US": "Kiln Isle New Birch",
        "12 Apt 3b St. O'Hare-East MA 02740 US": "St. O'Hare-East",
        f"12 {long_name} MA 02740 US": long_name,
        f"12 {long_name} 7 MA 02740 US": None,
        "Alder MA 02740 US": None,
    }
    check(lambda address: places.parse_address_lenient(address).city, ["string"], cases)


def test_geocode_query_falls_back_from_zip_to_city_to_location_id(spark):
    rows = [
        (" 01001 ", "Alder", "MA"),
        (" ", " Alder ", "MA"),
        (None, "Alder", ""),
        (None, " ", "MA"),
    ]
    manifest_df = spark.createDataFrame(rows, "zip string, city string, state string")
    queries = (
        manifest_df.withColumn("location_id", lit("alder_ma"))
        .select(places.build_geocode_query())
        .collect()
    )
    assert [query for (query,) in queries] == [
        "01001",
        "Alder, MA",
        "Alder",
        "alder_ma",
    ]


def test_age_counts_calendar_years(check):
    cases = {
        (date(2000, 6, 30), date(2025, 6, 30)): 25,
        (date(2000, 7, 1), date(2025, 6, 30)): 24,
        (date(2000, 2, 29), date(2025, 3, 1)): 25,
        (date(2000, 2, 29), date(2024, 2, 28)): 23,
        (date(2025, 7, 1), date(2025, 6, 30)): -1,
        (None, date(2025, 6, 30)): None,
    }
    check(times.age_in_years, ["date", "date"], cases)


def test_parse_date_accepts_only_valid_full_dates(check):
    invalid = [
        "2025-02-29",
        "2025-2-1",
        "2025",
        "2025-02-01 10:00",
        " 2025-02-01",
        "",
        None,
    ]
    check(
        times.parse_date,
        ["string"],
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_instant_applies_offset_or_defaults_to_utc(check):
    cases = {
        "2025-11-02T05:30:00Z": utc(2025, 11, 2, 5, 30),
        "2025-11-02T05:30:00.123456": utc(2025, 11, 2, 5, 30, 0, 123456),
        "2025-11-02T05:30-04:00": utc(2025, 11, 2, 9, 30),
        "2025-11-02 05:30:00+0530": utc(2025, 11, 2),
    }
    invalid = [
        "2025-11-31T00:00:00Z",
        "2025-11-02T25:00:00Z",
        "2025",
        "1761870680",
        "now",
        "",
        None,
    ]
    check(times.parse_instant, ["string"], cases | dict.fromkeys(invalid))


def test_parse_local_time_uses_earlier_offset_at_dst_transition(check):
    cases = {
        ("2025-11-02T01:30", "America/New_York"): utc(2025, 11, 2, 5, 30),
        ("2025-11-02T02:00", "America/New_York"): utc(2025, 11, 2, 7),
        ("2025-03-09T02:30", "America/New_York"): utc(2025, 3, 9, 7, 30),
        ("2025-11-02T01:30:15", "UTC"): utc(2025, 11, 2, 1, 30, 15),
        ("2025-11-02T01:30", "Mars/Olympus"): None,
        ("soon", "UTC"): None,
    }
    check(times.parse_local_time, ["string", "string"], cases)


def test_formats_timestamps_in_display_timezone_with_dst(check):
    cases = {
        utc(2025, 11, 2, 6, 59, 59, 999999): "2025-11-02 01:59:59",
        utc(2025, 11, 2, 7): "2025-11-02 01:00:00",
        None: None,
    }
    check(times.second_text, ["timestamp"], cases)


def test_truncates_timestamps_to_utc_hour_and_date(check):
    after_midnight = utc(2025, 11, 2, 0, 10)
    before_epoch = utc(1969, 12, 31, 23, 30)
    check(
        times.utc_hour,
        ["timestamp"],
        {after_midnight: utc(2025, 11, 2), before_epoch: utc(1969, 12, 31, 23)},
    )
    check(
        times.utc_date,
        ["timestamp"],
        {after_midnight: date(2025, 11, 2), before_epoch: date(1969, 12, 31)},
    )


def test_rounded_mean_matches_decimal_arithmetic(spark):
    rng = Random(1)
    groups = [
        [Decimal(rng.randint(-999, 9999)) / 100 for _ in range(rng.choice([2, 4, 20]))]
        for _ in range(500)
    ]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    means_df = (
        spark.createDataFrame(rows, "key int, x double")
        .groupBy("key")
        .agg(decimals.rounded_mean("x", 2))
    )
    expected = [
        (sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for group in groups
    ]
    assert dict(means_df.collect()) == dict(enumerate(map(float, expected)))


def test_exact_mean_handles_nulls_and_extreme_values(spark):
    groups = {
        "none": [None],
        "some": [None, 0.1, 0.2],
        "huge": [1e300, 3e300],
        "endless": [1.0, math.inf],
    }
    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key]], "key string, x double"
    )
    means_df = df.groupBy("key").agg(decimals.exact_mean("x"))
    assert dict(means_df.collect()) == {
        "none": None,
        "some": 0.15,
        "huge": 2e300,
        "endless": math.inf,
    }


def test_means_preserve_input_precision(spark):
    df = spark.sql("SELECT 15.0000000004D AS pm25, 0.04999999996D AS ozone")
    assert tuple(
        df.agg(decimals.exact_mean("pm25"), decimals.rounded_mean("ozone", 1)).first()
    ) == (15.0000000004, 0)


def test_format_decimal_rounds_half_away_from_zero(check):
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        18.0: "18.00",
        12345678.9: "12345678.90",
        None: None,
    }
    check(lambda number: decimals.format_decimal(number, 2), ["double"], cases)
