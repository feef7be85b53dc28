"""Queries on the health-record extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airward.functions.scoring import in_cohort
from airward.models import emergency
from airward.operators import features, legacy, outcomes, records
from airward.operators.patients import filter_residents, with_age
from airward.operators.records import AsOf, Snapshots, get_latest_encounter_date
from airward.plans import patient_tables
from airward.schemas import CONDITION_FLAGS, MEDICATION_FLAGS
from airward.session import new_scratch_path
from airward.sources.tables import Tables

BASELINE_RUN_DATE = date(2025, 11, 1)


def _get_latest_as_of(tables: Tables) -> AsOf:
    return AsOf(get_latest_encounter_date(tables.encounters))


def load_residents(tables: Tables) -> DataFrame:
    """Load the modern-format patients whose town is in the town dictionary."""
    return filter_residents(tables.patients, tables.towns)


def load_features(tables: Tables) -> DataFrame:
    """Compute the feature table as of the latest encounter date, without writing it."""
    return features.build_feature_rows(
        tables.extracts(), tables.towns, _get_latest_as_of(tables)
    )


def load_cohort(tables: Tables) -> DataFrame:
    """Compute the respiratory cohort as of the latest encounter date, without writing it."""
    return features.cohort(load_features(tables))


def load_past_features(tables: Tables, *days_back: int) -> DataFrame:
    """Compute a feature snapshot for each `days_back` offset from the latest encounter date."""
    snapshots = Snapshots(
        get_latest_encounter_date(tables.encounters), days_back=days_back
    )
    return features.build_feature_rows(tables.extracts(), tables.towns, snapshots)


def build_patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scored patient feature table and the respiratory cohort."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "features")
    return patient_tables.build_features(
        spark, tables.extracts(), output_dir, tables.towns
    ).features


def build_patient_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and the cohort from the legacy patient lines."""
    tables = Tables(spark, data_dir)
    extracts = tables.extracts(legacy=True)
    return patient_tables.build_features(
        spark, extracts, new_scratch_path(spark, "features"), tables.towns
    ).features


def build_patient_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coarse baseline for all patients, with ages as of 2025-11-01."""
    extracts = Tables(spark, data_dir).extracts()
    return patient_tables.build_baseline(
        spark, extracts, new_scratch_path(spark, "baseline"), BASELINE_RUN_DATE
    )


def build_patient_baseline_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coarse baseline from the well-formed legacy patient lines."""
    extracts = Tables(spark, data_dir).extracts(legacy=True)
    return patient_tables.build_baseline(
        spark, extracts, new_scratch_path(spark, "baseline"), BASELINE_RUN_DATE
    )


def inspect_patient_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline, then return its first ten patients and its row count."""
    baseline_dir = new_scratch_path(spark, "baseline")
    patient_tables.build_baseline(
        spark, Tables(spark, data_dir).extracts(), baseline_dir, BASELINE_RUN_DATE
    )
    return patient_tables.inspect_table(spark, baseline_dir)


def validated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return modern-format patients whose town is in the town dictionary, with age and location ID."""
    tables = Tables(spark, data_dir)
    return with_age(load_residents(tables), _get_latest_as_of(tables).day())


def validated_legacy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy-format patients whose address matches the town dictionary, with age and location ID."""
    tables = Tables(spark, data_dir)
    return with_age(
        filter_residents(tables.patient_lines, tables.towns),
        _get_latest_as_of(tables).day(),
    )


def leniently_validated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return modern-format patients whose town is in the town dictionary, ignoring padding and case."""
    tables = Tables(spark, data_dir)
    return with_age(
        filter_residents(tables.patients, tables.towns, lenient=True),
        _get_latest_as_of(tables).day(),
    )


def patient_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine patients that fail town validation, with the rejection reason and a suggested town."""
    tables = Tables(spark, data_dir)
    return patient_tables.quarantine_patients(
        tables.patients, tables.towns, new_scratch_path(spark, "quarantine")
    )


def legacy_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines the baseline accepts and rejects per legacy file, with rejection reasons."""
    return legacy.audit_lines(Tables(spark, data_dir).patient_lines)


def address_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare city counts from loose, strict and dictionary-validated address parsing."""
    tables = Tables(spark, data_dir)
    return legacy.compare_address_rules(tables.patient_lines, tables.towns)


def approx_location_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations per legacy file and overall."""
    return legacy.estimate_location_cardinality(Tables(spark, data_dir).patient_lines)


def condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each patient's chronic and recent respiratory diagnoses."""
    tables = Tables(spark, data_dir)
    return records.compute_condition_flags(tables.conditions, _get_latest_as_of(tables))


def encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's recent emergency, hospital, follow-up and respiratory encounters."""
    tables = Tables(spark, data_dir)
    return records.compute_encounter_counts(
        tables.encounters, _get_latest_as_of(tables)
    )


def medication_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each patient's active oxygen, steroid, inhaler and other respiratory medications."""
    tables = Tables(spark, data_dir)
    return records.compute_medication_flags(
        tables.medications, _get_latest_as_of(tables)
    )


def respiratory_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with any respiratory diagnosis or active respiratory medication."""
    return load_cohort(Tables(spark, data_dir)).select(
        "patient_id",
        "location_id",
        *CONDITION_FLAGS,
        *MEDICATION_FLAGS,
        "ehr_risk_score",
        "ehr_risk_level"
    )


def ehr_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patient distribution and cohort share by EHR risk level."""
    return features.summarize_levels(load_features(Tables(spark, data_dir)))


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's point-in-time EHR risk score on four snapshot dates 90 days apart."""
    return load_past_features(Tables(spark, data_dir), 0, 90, 180, 270).select(
        "patient_id",
        col("last_updated").alias("snapshot_date"),
        "age",
        "ehr_risk_score",
        "ehr_risk_level",
        in_cohort().alias("in_cohort"),
    )


def ehr_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest EHR risk scores from 90 days ago against subsequent emergencies."""
    tables = Tables(spark, data_dir)
    snapshot = Snapshots(
        get_latest_encounter_date(tables.encounters), days_back=(outcomes.HORIZON_DAYS,)
    )
    return outcomes.backtest(
        outcomes.build_labelled_snapshots(tables.extracts(), tables.towns, snapshot)
    )


def learn_emergency_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of 90-day emergency probability and score a holdout snapshot."""
    tables = Tables(spark, data_dir)
    holdout = emergency.learn(
        tables.extracts(), tables.towns, new_scratch_path(spark, "emergency-model")
    )
    return holdout.select(
        "patient_id", "ehr_risk_score", "had_emergency", "probability"
    )
