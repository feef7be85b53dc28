"""Location-level tables derived from patient addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airward.functions.places import build_geocode_query

# Towns with at least this many patients are polled continuously.
CONTINUOUS_POLL_MIN_PATIENTS = 1000


def _min_aggregates(*columns: str) -> list:
    """Use each column's minimum as the group's representative value, so that rebuilds are deterministic."""
    return [F.min(column).alias(column) for column in columns]


def manifest(patients: DataFrame) -> DataFrame:
    """Count patients per town, with a representative zip and coordinates for the poller."""
    return (
        patients.where(col("location_id").isNotNull())
        .groupBy("location_id", "city", "state")
        .agg(*_min_aggregates("zip", "lat", "lon"), count("*").alias("patient_count"))
    )


def build_location_dimension(locations: DataFrame) -> DataFrame:
    """Aggregate patient or manifest rows to one row per location id."""
    return (
        locations.where(col("city").isNotNull())
        .groupBy("location_id")
        .agg(*_min_aggregates("city", "state", "zip", "lat", "lon"))
    )


def get_poll_targets(manifest_rows: DataFrame) -> DataFrame:
    """Return each manifest location with its geocoding query and continuous polling flag."""
    return manifest_rows.select(
        "location_id",
        "city",
        "patient_count",
        build_geocode_query().alias("search_text"),
        (col("patient_count") >= CONTINUOUS_POLL_MIN_PATIENTS).alias(
            "polled_continuously"
        ),
    )
