"""Read health record extracts from CSV shards whose headers vary between exports.

Shards with the same header are read together using an explicit all-string schema, which avoids
schema inference and preserves leading zeros in ZIP codes.
"""

import csv
import logging
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim
from pyspark.sql.types import StructField, StructType

from airward import schemas
from airward.operators import legacy
from airward.operators.features import Extracts
from airward.session import run_concurrently
from airward.sources import files, stored
from airward.sources.csv_records import ExtractError, read_records

log = logging.getLogger(__name__)

Header = tuple[str, ...]

# Alternative header names for each column, in order of preference. Matching is case-insensitive.
COLUMN_ALIASES = {
    "start_date": ("start", "date"),
    "encounter_date": ("date", "start"),
    "stop_date": ("stop",),
}
OPTIONAL_COLUMNS = {"stop_date", "county"}
# A patient header without a city column is treated as the legacy layout if it has these columns.
LEGACY_COLUMNS = {
    "id",
    "birthdate",
    "race",
    "ethnicity",
    "gender",
    "birthplace",
    "address",
}

HEADER_READER_THREADS = 16


def _resolve_column_name(header: Header, column: str) -> str | None:
    return next(
        (name for name in (column, *COLUMN_ALIASES.get(column, ())) if name in header),
        None,
    )


def _cast_column(header: Header, field: StructField) -> Column:
    source_name = _resolve_column_name(header, field.name)
    return (
        (col(source_name) if source_name else lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
    )


def _build_string_schema(header: Header) -> StructType:
    """Build an all-string schema from the header, naming blank and duplicate columns by position."""
    names = [
        name if name and name not in header[:index] else f"_{index}"
        for index, name in enumerate(header)
    ]
    return schemas.struct(**dict.fromkeys(names, schemas.STRING))


class CsvExport:
    """A folder with patients.csv, conditions.csv, encounters.csv and medications.csv at any depth.

    Each shard is read by the names in its own header, so shards may differ in layout and column order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _shards(self, table_name: str) -> dict[Header, list[str]]:
        paths = files.find_files(self.spark, self.folder, f"{table_name}.csv")
        log.info("Found %d file(s) of %s in %s", len(paths), table_name, self.folder)
        shards = defaultdict(list)
        with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
            for path, line in zip(
                paths, pool.map(partial(files.first_line, self.spark), paths)
            ):
                shards[
                    tuple(column.strip().lower() for column in next(csv.reader([line])))
                ].append(path)
        # Shards without a header are empty. They only cause an error if there are no other shards.
        return {header: paths for header, paths in shards.items() if header} or shards

    def _scan(self, header: Header, paths: list[str], schema: StructType) -> DataFrame:
        required = [name for name in schema.names if name not in OPTIONAL_COLUMNS]
        if missing := [
            name for name in required if not _resolve_column_name(header, name)
        ]:
            expected_names = (
                "/".join(COLUMN_ALIASES.get(name, [name])).upper() for name in missing
            )
            raise ExtractError(
                f"{paths[0]} lacks required columns: {', '.join(expected_names)}"
            )
        return read_records(self.spark, paths, _build_string_schema(header)).select(
            [_cast_column(header, field) for field in schema]
        )

    def _legacy_lines(self, header: Header, paths: list[str]) -> DataFrame:
        if missing := ", ".join(sorted(LEGACY_COLUMNS.difference(header))).upper():
            raise ExtractError(
                f"{paths[0]} has an unrecognised patient layout: "
                f"it lacks CITY for the modern one and {missing} for the legacy one"
            )
        lines = self.spark.read.text([files.literal(path) for path in paths])
        return legacy.normalize_field_order(
            lines.select("_metadata.file_path", col("value").alias("line_text")), header
        )

    def _table(self, shards: dict[Header, list[str]], schema: StructType) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (self._scan(*shard, schema) for shard in shards.items()),
        )

    @cached_property
    def patients(self) -> DataFrame:
        """Typed patient records from modern-layout shards, unioned with text lines from legacy-layout shards."""
        dfs = [
            (
                self._scan(header, paths, schemas.PATIENTS)
                if "city" in header
                else self._legacy_lines(header, paths)
            )
            for header, paths in self._shards("patients").items()
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    @cached_property
    def conditions(self) -> DataFrame:
        """Condition records from all shards."""
        return self._table(self._shards("conditions"), schemas.CONDITIONS)

    @cached_property
    def encounters(self) -> DataFrame:
        """Encounter records from all shards."""
        return self._table(self._shards("encounters"), schemas.ENCOUNTERS)

    @cached_property
    def medications(self) -> DataFrame:
        """Medication records from all shards, treated as ongoing if their shard has no stop column."""
        return self._table(self._shards("medications"), schemas.MEDICATIONS)

    def extracts(self) -> Extracts:
        """Load all four extracts concurrently."""
        return Extracts(
            *run_concurrently(
                self.spark, *(partial(getattr, self, name) for name in Extracts._fields)
            )
        )


def read_towns(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct towns from a .parquet table with a town column, or a text file with one name per line."""
    if path.rstrip("/").endswith(".parquet"):
        return stored.read(spark, path, schemas.TOWNS).distinct()
    towns = spark.read.text(files.literal(path)).select(trim("value").alias("town"))
    return towns.where(col("town") != "").distinct()
