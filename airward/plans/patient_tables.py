"""Jobs that build the patient tables and the location manifest from health-record extracts."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from airward.operators import features, locations
from airward.operators.features import Extracts
from airward.operators.patients import get_rejected_patients
from airward.operators.ranking import top_n
from airward.operators.records import LOOKBACK_DAYS, AsOf, get_latest_encounter_date
from airward.session import run_concurrently, materialize_as_parquet
from airward.sources import stored
from airward.sources.extracts import CsvExport
from airward.sources.manifest import read_manifest, write_manifest

log = logging.getLogger(__name__)


class FeatureBuildResult(NamedTuple):
    """The stored feature and cohort tables, with a summary row for each risk level and for 'all'."""

    features: DataFrame
    cohort: DataFrame
    summary: dict[str, Row]


def cohort_folder(features_dir: str) -> str:
    """Return the cohort directory, a sibling of the feature table directory."""
    return features_dir.rstrip("/") + "_cohort"


def build_features(
    spark: SparkSession,
    source: str | Extracts,
    output_dir: str,
    towns: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    reference_date: date | None = None,
    lenient: bool = False,
) -> FeatureBuildResult:
    """Overwrite the feature and cohort tables, and log their distribution by risk level.

    `source` is a directory of CSV shards with any mix of patient schemas, or already loaded extracts.
    `reference_date` defaults to the latest encounter date; passing it saves one scan of the encounters.
    """
    extracts = (
        CsvExport(spark, source).extracts() if isinstance(source, str) else source
    )
    if isinstance(source, str) and reference_date is None:
        # Encounters are read for both the reference date and the build; materialize to parse the CSV only once.
        extracts = extracts._replace(
            encounters=materialize_as_parquet(extracts.encounters)
        )
    as_of = AsOf(
        reference_date or get_latest_encounter_date(extracts.encounters), lookback_days
    )
    feature_table = stored.replace(
        features.build_feature_rows(extracts, towns, as_of, lenient), output_dir
    )
    cohort, summary_rows = run_concurrently(
        spark,
        lambda: stored.replace(
            features.cohort(feature_table), cohort_folder(output_dir)
        ),
        features.summarize_levels(feature_table).collect,
    )
    for row in summary_rows:
        log.info(
            "%s: %d patients (%.1f%% of all), of whom %d in the cohort (%.1f%%)",
            *(value or 0 for value in row),
        )
    return FeatureBuildResult(
        feature_table, cohort, {row.ehr_risk_level: row for row in summary_rows}
    )


def build_baseline(
    spark: SparkSession,
    source: str | Extracts,
    output_dir: str,
    run_date: date | None = None,
) -> DataFrame:
    """Overwrite and return the baseline table, with ages as of `run_date` (today by default).

    `source` is a directory of CSV shards with any mix of patient schemas, or already loaded extracts.
    """
    export = CsvExport(spark, source) if isinstance(source, str) else source
    baseline = features.build_baseline_rows(
        export.patients, export.conditions, run_date or date.today()
    )
    table = stored.replace(baseline, output_dir)
    log.info("Wrote %d baseline rows to %s", table.count(), output_dir)
    return table


def inspect_table(spark: SparkSession, table_dir: str, limit: int = 10) -> DataFrame:
    """Log a patient table's schema, and return its first `limit` rows by patient ID with the total row count."""
    table = spark.read.parquet(table_dir)
    row_count = table.count()
    log.info(
        "%s has %d rows of: %s",
        table_dir,
        row_count,
        ", ".join(map(" ".join, table.dtypes)),
    )
    return top_n(table, ["patient_id"], limit).withColumn(
        "total_rows", lit(row_count).cast("long")
    )


def quarantine_patients(
    patients: DataFrame, towns: DataFrame, output_dir: str
) -> DataFrame:
    """Write the patient records that fail town validation to a new table, and return it."""
    return stored.create(get_rejected_patients(patients, towns), output_dir)


def build_manifest(
    spark: SparkSession, source: str | DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the location manifest and return the stored copy.

    `source` is a feature or baseline table, given as a Parquet directory or a DataFrame.
    """
    patients = spark.read.parquet(source) if isinstance(source, str) else source
    write_manifest(locations.manifest(patients), output_dir)
    manifest = read_manifest(spark, output_dir)
    log.info("Wrote %d locations to %s", manifest.count(), output_dir)
    return manifest
