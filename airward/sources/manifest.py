"""The location manifest: a CSV file listing the locations that the weather poller queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from airward.schemas import MANIFEST
from airward.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Overwrite the folder with a single CSV file, sorted by descending patient count.

    Only the aggregated rows, one per town, pass through the single write task.
    """
    ordered = manifest.repartition(1).sortWithinPartitions(
        desc("patient_count"), "location_id"
    )
    ordered.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, dropping rows without a location id and filling null patient counts with 0."""
    # Use a nullValue that never occurs, so unquoted empty fields read as null and quoted ones stay ''.
    reader = spark.read.schema(MANIFEST).options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0", enforceSchema=False
    )
    return (
        reader.csv(files.literal(folder))
        .where(col("location_id") != "")
        .fillna(0, ["patient_count"])
    )


def read_locations_to_poll(
    spark: SparkSession, folder: str, min_patients: int = 1
) -> DataFrame:
    """Read the manifest locations with at least `min_patients` patients. Raise ValueError if there are none."""
    locations = read_manifest(spark, folder).where(col("patient_count") >= min_patients)
    if locations.isEmpty():
        raise ValueError(
            f"No location in {folder} has at least {min_patients} patient(s)"
        )
    return locations
