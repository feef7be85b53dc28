"""The scored patient feature table, the respiratory cohort and the coarse baseline."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
)

from airward import schemas
from airward.functions import clinical, scoring
from airward.functions.decimals import percent
from airward.functions.places import location_id
from airward.functions.times import age_in_years
from airward.operators import legacy, records
from airward.operators.patients import (
    transform_by_layout,
    is_legacy,
    filter_residents,
    with_age,
)
from airward.operators.ranking import first_per_key, deduplicate_by_key
from airward.operators.records import AsOf
from airward.operators.shaping import join_lookup


class Extracts(NamedTuple):
    """The four EHR extracts. Patients may be in the modern layout, the legacy layout or both."""

    patients: DataFrame
    conditions: DataFrame
    encounters: DataFrame
    medications: DataFrame


def _with_findings(
    patients: DataFrame,
    findings: DataFrame,
    join_keys: tuple[str, ...],
    shared_ids: bool,
) -> DataFrame:
    """Left-join clinical flags and counts to patients, filling missing values with 0.

    Modern-layout patients are unique by id, so their join reuses the partitioning of both sides. Any
    number of legacy lines may share an id.
    """
    joined = (
        join_lookup(patients, findings, *join_keys)
        if shared_ids
        else patients.join(findings, list(join_keys), "left")
    )
    return joined.fillna(
        0, [name for name in findings.columns if name not in join_keys]
    )


def build_feature_rows(
    extracts: Extracts, towns: DataFrame, as_of: AsOf, lenient: bool = False
) -> DataFrame:
    """Build one scored row per resident of `towns` and as-of date, with the date stored in last_updated."""
    residents = with_age(
        as_of.view(filter_residents(extracts.patients, towns, lenient)), as_of.day()
    )
    findings = records.compute_all_findings(
        extracts.conditions, extracts.encounters, extracts.medications, as_of
    )
    return (
        _with_findings(
            residents, findings, as_of.keys, shared_ids=is_legacy(extracts.patients)
        )
        .withColumns(scoring.record_sub_scores())
        .withColumns(
            {"ehr_risk_score": scoring.record_score(), "last_updated": as_of.day()}
        )
        .withColumn(
            "ehr_risk_level", scoring.RECORD_RISK_THRESHOLDS.of(col("ehr_risk_score"))
        )
        .to(schemas.FEATURES)
    )


def flag_chronic_conditions(
    patients: DataFrame, conditions: DataFrame, towns: DataFrame
) -> DataFrame:
    """Return residents with the feature table's chronic condition flags, which need no as-of date or other extracts."""
    flags = records.compute_lifetime_flags(conditions, clinical.CHRONIC_CONDITIONS)
    return _with_findings(
        filter_residents(patients, towns),
        flags,
        AsOf.keys,
        shared_ids=is_legacy(patients),
    )


def cohort(features: DataFrame) -> DataFrame:
    """Filter to patients eligible for weather risk scoring. Age and visits alone never qualify a patient."""
    return features.where(scoring.in_cohort())


def deduplicate_patients(features: DataFrame) -> DataFrame:
    """Keep the latest row per non-null patient id, breaking ties between legacy lines by highest risk score."""
    sort_order = [desc("last_updated"), desc("ehr_risk_score"), "location_id", "age"]
    return first_per_key(
        features.where(isnotnull("patient_id")), ["patient_id"], sort_order
    )


def summarize_levels(features: DataFrame) -> DataFrame:
    """Count patients and cohort members per EHR risk level and overall ('all') in a single pass."""
    level_filters = {
        level: col("ehr_risk_level") == level for level in scoring.RISK_LEVELS
    } | {"all": lit(True)}
    in_cohort = scoring.in_cohort()
    level_counts = [
        struct(lit(level), count_if(in_level), count_if(in_level & in_cohort))
        for level, in_level in level_filters.items()
    ]
    patient_count = col("patient_count")
    cohort_count = col("cohort_count")
    return (
        features.agg(array(*level_counts).alias("lines"), count("*").alias("everybody"))
        .select(
            inline("lines").alias("ehr_risk_level", "patient_count", "cohort_count"),
            "everybody",
        )
        .select(
            "ehr_risk_level",
            patient_count,
            percent(patient_count, col("everybody")).alias("percent_of_all"),
            cohort_count,
            percent(cohort_count, patient_count).alias("cohort_percent"),
        )
    )


def count_level_transitions(
    old_features: DataFrame, new_features: DataFrame
) -> DataFrame:
    """Count patients by EHR risk level transition between two feature table builds."""

    def select_with_prefix(features: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {
            "ehr_risk_level": f"{prefix}_level",
            "ehr_risk_score": f"{prefix}_score",
        }
        return features.select("patient_id", *column_mapping).withColumnsRenamed(
            column_mapping
        )

    return (
        select_with_prefix(old_features, "old")
        .join(select_with_prefix(new_features, "new"), "patient_id")
        .groupBy("old_level", "new_level")
        .agg(
            count("*").alias("patient_count"),
            count_if(col("old_score") != col("new_score")).alias("changed_scores"),
        )
    )


def build_baseline_rows(
    patients: DataFrame, conditions: DataFrame, run_date: date
) -> DataFrame:
    """Build demographics, four chronic condition flags and a coarse risk for all patients, regardless of location."""
    normalized_patients = transform_by_layout(
        patients,
        lambda modern_df: deduplicate_by_key(modern_df, "id"),
        legacy.loose_patients,
    )
    demographics = normalized_patients.select(
        col("id").alias("patient_id"),
        col("birthdate").alias("birth_date"),
        *[
            "gender",
            "race",
            "ethnicity",
            "city",
            "state",
            "county",
            "zip",
            "lat",
            "lon",
        ],
        age_in_years(col("birthdate"), lit(run_date)).alias("age"),
        location_id(col("city"), col("state")).alias("location_id"),
    )
    flags = records.compute_lifetime_flags(conditions, clinical.BASELINE_CONDITIONS)
    flagged_patients = _with_findings(
        demographics, flags, AsOf.keys, shared_ids=is_legacy(patients)
    )
    return flagged_patients.withColumn("baseline_risk", scoring.baseline_risk())
