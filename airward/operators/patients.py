"""Patient validation against the town lookup table, which has one row per `town`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    initcap,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from airward.functions.places import HOME_STATE, location_id
from airward.functions.times import age_in_years
from airward.operators import legacy
from airward.operators.ranking import deduplicate_by_key
from airward.operators.shaping import join_lookup
from airward.schemas import PATIENT_LINES, PATIENTS


def is_legacy(patients: DataFrame) -> bool:
    """Return whether a patient extract contains raw legacy lines, possibly alongside modern records."""
    return "line_text" in patients.columns


def transform_by_layout(
    patients: DataFrame,
    modern_fn: Callable[[DataFrame], DataFrame],
    legacy_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform an extract's modern records and legacy lines separately, then union the results."""
    if not is_legacy(patients):
        return modern_fn(patients)
    if "id" not in patients.columns:
        return legacy_fn(patients)
    modern_df = patients.where(isnull("line_text"))
    legacy_df = patients.where(isnotnull("line_text"))
    return modern_fn(modern_df.select(PATIENTS.names)).unionByName(
        legacy_fn(legacy_df.select(PATIENT_LINES.names))
    )


def _with_town(
    patients: DataFrame, towns: DataFrame, lenient: bool, how: str
) -> DataFrame:
    """Join on city name to add the matching town and its location id."""
    if lenient:
        join_key = lower(trim("city"))
        town_lookup = towns.groupBy(lower(trim("town")).alias("spelling")).agg(
            F.min("town").alias("town")
        )
    else:
        join_key = initcap("city")
        town_lookup = towns.select(col("town").alias("spelling"), "town")
    town_lookup = town_lookup.withColumn(
        "location_id", location_id(col("town"), lit(HOME_STATE))
    )
    return join_lookup(
        patients.withColumn("spelling", join_key), town_lookup, "spelling", how=how
    )


def filter_residents(
    patients: DataFrame, towns: DataFrame, lenient: bool = False
) -> DataFrame:
    """Return patients of either layout who live in a known town, each with a location id.

    A city matches when its title case equals a town exactly. With `lenient`, matching ignores case
    and leading or trailing spaces, and the city is normalized to the lookup table's spelling.
    """

    def filter_to_known_towns(df: DataFrame) -> DataFrame:
        return _with_town(df.where(col("state") == HOME_STATE), towns, lenient, "inner")

    # Deduplicate last so that downstream joins on patient id reuse the shuffle.
    residents = transform_by_layout(
        patients,
        lambda modern_df: deduplicate_by_key(filter_to_known_towns(modern_df), "id"),
        lambda legacy_df: filter_to_known_towns(
            legacy.parse_patients_strict(legacy_df)
        ),
    )
    return residents.select(
        col("id").alias("patient_id"),
        "birthdate",
        "gender",
        "race",
        "ethnicity",
        col("town").alias("city"),
        "state",
        "zip",
        "lat",
        "lon",
        "location_id",
    )


def with_age(patients: DataFrame, reference_date: Column) -> DataFrame:
    """Replace the birth date with the age as of `reference_date`."""
    age_df = patients.withColumn(
        "birthdate", age_in_years(col("birthdate"), reference_date)
    )
    return age_df.withColumnRenamed("birthdate", "age")


def get_rejected_patients(patients: DataFrame, towns: DataFrame) -> DataFrame:
    """Return modern-layout patients dropped by `filter_residents`, with the reason and the likely town."""
    reason = (
        when(~col("state").eqNullSafe(HOME_STATE), "state")
        .when(isnull("city"), "no_city")
        .when(isnull("town"), "unknown_city")
    )
    rejected = (
        _with_town(patients, towns, lenient=False, how="left")
        .select(col("id").alias("patient_id"), "city", "state", reason.alias("reason"))
        .where(isnotnull("reason"))
        .distinct()
    )
    lenient_matches = _with_town(rejected, towns, lenient=True, how="left")
    return lenient_matches.select(*rejected.columns, col("town").alias("near_town"))
