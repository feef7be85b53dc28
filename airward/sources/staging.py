"""Read Parquet files staged by upstream jobs, searching recursively and ignoring marker files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from airward import schemas
from airward.sources import files

_PARQUET_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}


def widen_integer_types(schema: StructType) -> StructType:
    """Widen int fields to long so that files with either 32-bit or 64-bit integers can be read."""
    field_types = {
        field.name: schemas.LONG if field.dataType == schemas.INT else field.dataType
        for field in schema
    }
    return schemas.struct(**field_types)


def read_staged_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all staged files, matching columns by name regardless of case and order."""
    return (
        spark.read.schema(widen_integer_types(schema))
        .options(**_PARQUET_READ_OPTIONS)
        .parquet(path)
        .to(schema)
    )


def compute_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a hash that changes when a file is added, replaced or removed, or None if there are no files."""
    if not files.exists(spark, path):
        return None
    listing = (
        spark.read.format("binaryFile").options(**_PARQUET_READ_OPTIONS).load(path)
    )
    return listing.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the staged files, processing each file once. Create the folder if it does not exist."""
    if not files.exists(spark, path):
        files.make_folder(spark, path)
    # By default Spark skips files modified more than a week before the newest file it has seen.
    options = _PARQUET_READ_OPTIONS | {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.schema(schema).options(**options).parquet(path)
