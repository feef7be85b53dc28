"""The geocode cache: a folder of files that each hold one JSON object keyed by location id."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from airward.schemas import GEOCODE_CACHE
from airward.sources import files, stored

ENTRIES_PER_FILE = 10_000


def read_cache_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each cache file's path and contents. Return an empty DataFrame if `path` is missing."""
    if not files.exists(spark, path):
        return stored.empty(spark, GEOCODE_CACHE)
    cache_files = spark.read.text(
        files.literal(path), wholetext=True, recursiveFileLookup=True
    )
    return cache_files.select("_metadata.file_path", col("value").alias("file_body"))


def add_to_cache(
    geocodes: DataFrame, folder: str, entries_per_file: int = ENTRIES_PER_FILE
) -> int:
    """Append geocodes as new files of about `entries_per_file` entries each, and return the entry count."""
    entry_count = geocodes.count()
    if entry_count:
        entry = struct(
            col("lat").alias("latitude"),
            col("lon").alias("longitude"),
            "timezone",
            "resolved_name",
        )
        by_location = map_from_entries(
            sort_array(collect_list(struct("location_id", entry)))
        )
        bucket = pmod(
            xxhash64("location_id"), lit(math.ceil(entry_count / entries_per_file))
        )
        documents = geocodes.groupBy(bucket).agg(
            to_json(by_location, {"pretty": "true"}).alias("body")
        )
        documents.select("body").write.mode("append").option(
            "maxRecordsPerFile", 1
        ).text(folder)
    return entry_count
