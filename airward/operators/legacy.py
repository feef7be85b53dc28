"""Parsing and auditing of the legacy patient layout: unquoted CSV with city, state and zip in one address field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from airward.functions.places import (
    HOME_STATE,
    Address,
    blank_to_null,
    location_id,
    parse_address_lenient,
    parse_address_strict,
)
from airward.functions.times import parse_date
from airward.operators.sketches import distinct_sketch

# Format of a valid line: the field count, the 1-based positions of the fields in use, and a leading UUID.
FIELD_COUNT = 17
FIELD_NUMBERS = {
    "id": 1,
    "birthdate": 2,
    "race": 13,
    "ethnicity": 14,
    "gender": 15,
    "address": 17,
}
LEADING_ID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12},"
_SPARE_FIELD = 3


def normalize_field_order(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Reorder each line's fields from `header` order to the positions in FIELD_NUMBERS.

    Unused fields are packed into one spare field, so distinct lines stay distinct. A line with too few or
    too many fields still has too few or too many after reordering.
    """
    fields = col("_fields")
    source_indexes = {
        position: header.index(name) for name, position in FIELD_NUMBERS.items()
    }
    unused_fields = array_join(
        F.filter(fields, lambda _, index: ~index.isin(*source_indexes.values())), "\n"
    )
    fields_by_position = {
        position: get(fields, index) for position, index in source_indexes.items()
    } | {_SPARE_FIELD: unused_fields}
    reordered_line = concat_ws(
        ",",
        *(
            fields_by_position.get(position, lit(""))
            for position in range(1, FIELD_COUNT + 1)
        )
    )
    line = (
        when(size(fields) == len(header), reordered_line)
        .when(size(fields) > len(header), concat(reordered_line, lit(",")))
        .otherwise(substring_index(reordered_line, ",", _SPARE_FIELD))
    )
    return (
        lines.withColumn("_fields", split("line_text", ","))
        .withColumn("line_text", line)
        .drop("_fields")
    )


def _classify_line() -> Column:
    line = col("line_text")
    field_count = octet_length(line) - octet_length(replace(line, lit(","))) + 1
    return (
        when(~line.rlike(LEADING_ID_PATTERN), "no_id")
        .when(field_count < FIELD_COUNT, "too_few")
        .when(field_count > FIELD_COUNT, "too_many")
        .otherwise("accepted")
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that start with an id and have the expected number of fields."""
    return lines.where(_classify_line() == "accepted")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line_text").distinct()


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = {
        name: get("_fields", position - 1) for name, position in FIELD_NUMBERS.items()
    }
    return (
        lines.withColumn("_fields", split("line_text", ","))
        .withColumns(fields)
        .drop("_fields")
    )


def _parse_loose_address() -> Address:
    return Address(
        *(coalesce(part, lit("")) for part in parse_address_lenient(col("address")))
    )


def _to_modern_layout(parsed_lines: DataFrame, address: Address) -> DataFrame:
    return parsed_lines.select(
        "id",
        parse_date(col("birthdate")).alias("birthdate"),
        "gender",
        "race",
        "ethnicity",
        address.city.alias("city"),
        address.state.alias("state"),
        lit(None).cast("string").alias("county"),
        address.zip.alias("zip"),
        lit(None).cast("double").alias("lat"),
        lit(None).cast("double").alias("lon"),
    )


def parse_patients_strict(lines: DataFrame) -> DataFrame:
    """Convert distinct lines to the modern patient layout using strict address parsing.

    Lines are not validated here: headers and malformed lines get no city and later fail town validation.
    """
    parsed_lines = _with_fields(_deduplicate_lines(lines))
    cleaned_lines = parsed_lines.withColumns(
        {name: blank_to_null(col(name)) for name in FIELD_NUMBERS}
    )
    return _to_modern_layout(cleaned_lines, parse_address_strict(col("address")))


def loose_patients(lines: DataFrame) -> DataFrame:
    """Convert distinct valid lines to the modern patient layout using lenient address parsing.

    Empty fields stay empty, and an unparseable address yields an empty city, state and zip.
    """
    return _to_modern_layout(
        _with_fields(_deduplicate_lines(filter_valid_lines(lines))),
        _parse_loose_address(),
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count total and distinct lines per file and validation result (accepted or the rejection reason)."""
    return (
        lines.groupBy("file_path", "line_text")
        .count()
        .groupBy("file_path", _classify_line().alias("verdict"))
        .agg(F.sum("count").alias("line_count"), count("*").alias("distinct_lines"))
    )


def compare_address_rules(lines: DataFrame, towns: DataFrame) -> DataFrame:
    """Compare line and city counts for lenient parsing, strict parsing, and strict parsing validated against `towns`."""
    address = col("address")
    parsed_addresses = [
        struct(
            lit(rule).alias("rule"),
            parsed.city.alias("city"),
            parsed.state.alias("state"),
        )
        for rule, parsed in (
            ("loose", parse_address_lenient(address)),
            ("strict", parse_address_strict(address)),
        )
    ]
    city_counts = (
        _with_fields(_deduplicate_lines(filter_valid_lines(lines)))
        .select(inline(array(*parsed_addresses)))
        .where(col("state") == HOME_STATE)
        .groupBy("rule", "city")
        .count()
        .join(towns, col("city") == col("town"), "left")
    )
    is_strict = col("rule") == "strict"
    rule_filters = {
        "loose": ~is_strict,
        "strict": is_strict,
        "validated": is_strict & col("town").isNotNull(),
    }
    totals = [
        struct(
            lit(rule).alias("rule_name"),
            coalesce(F.sum(when(matches_rule, col("count"))), lit(0)).alias(
                "line_count"
            ),
            count_if(matches_rule).alias("city_count"),
            count_if(matches_rule & (col("count") == 1)).alias("single_line_cities"),
        )
        for rule, matches_rule in rule_filters.items()
    ]
    return city_counts.agg(array(*totals).alias("totals")).select(inline("totals"))


def estimate_location_cardinality(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct location ids per file and across all files."""
    address = _parse_loose_address()
    per_file = (
        _with_fields(filter_valid_lines(lines))
        .select(
            "file_path", location_id(address.city, address.state).alias("location_id")
        )
        .groupBy("file_path")
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("location_id").alias("sketch"),
        )
    )
    total = per_file.agg(
        lit("").alias("file_path"),
        coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        per_file.withColumn("is_total", lit(False))
        .unionByName(total.withColumn("is_total", lit(True)))
        .withColumn("location_count", hll_sketch_estimate("sketch"))
        .select("is_total", "file_path", "line_count", "location_count")
    )
