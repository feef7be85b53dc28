"""Location ids, address parsing and geocoding queries."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    substring,
    trim,
    when,
)

HOME_STATE = "MA"

# Words that can start a two-word town name.
TOWN_PREFIXES = ("New", "North", "South", "East", "West", "Fall", "Great")

# Every legacy address has a 12-character suffix like ' MA 02101 US'.
_ADDRESS_SUFFIX_PATTERN = r" [A-Z]{2} [0-9]{5} US\z"
_ADDRESS_SUFFIX_LENGTH = 12


class Address(NamedTuple):
    """Parsed fields of a legacy address. All are null if the address is malformed."""

    city: Column
    state: Column
    zip: Column


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def location_id(city: Column, state: Column) -> Column:
    """Build the join key between patients and weather data, e.g. 'new_bedford_ma'."""
    parts = [lower(coalesce(part, lit("unknown"))) for part in (city, state)]
    return concat_ws("_", *[regexp_replace(part, "[^a-z0-9]+", "_") for part in parts])


def _strip_address_suffix(address: Column) -> Column:
    has_valid_suffix = right(address, lit(_ADDRESS_SUFFIX_LENGTH)).rlike(
        _ADDRESS_SUFFIX_PATTERN
    )
    return when(
        has_valid_suffix, left(address, length(address) - _ADDRESS_SUFFIX_LENGTH)
    )


def _build_address(address: Column, city: Column) -> Address:
    has_city = city != ""
    return Address(
        city=blank_to_null(city),
        state=when(has_city, substring(address, -11, 2)),
        zip=when(has_city, substring(address, -8, 5)),
    )


def parse_address_strict(address: Column) -> Address:
    """Parse an address, matching the city as one capitalised word with an optional town prefix."""
    city_pattern = rf"(?s)(?<=.) ((?:(?:{'|'.join(TOWN_PREFIXES)}) )?[A-Z][a-z]+)\z"
    return _build_address(
        address, regexp_extract(_strip_address_suffix(address), city_pattern, 1)
    )


def parse_address_lenient(address: Column) -> Address:
    """Parse an address, matching the city greedily on name characters, so it may include street words.

    The regex runs on the reversed string to keep matching linear-time on very long addresses.
    """
    reversed_city = regexp_extract(
        reverse(_strip_address_suffix(address)), r"^([A-Za-z .'-]+) ", 1
    )
    return _build_address(address, reverse(reversed_city))


def build_geocode_query() -> Column:
    """Build the geocoding query from the first available of: zip, 'city, state', city, location id."""
    zip_code, city, state = (
        blank_to_null(trim(name)) for name in ("zip", "city", "state")
    )
    return coalesce(zip_code, concat(city, lit(", "), state), city, col("location_id"))
