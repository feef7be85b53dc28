"""Per-patient flags and counts from conditions, encounters and medications.

Each record is first mapped to findings: one boolean column per entry of a clinical vocabulary.
Findings are then partially aggregated before the shuffle, so patients with many records do not
cause skew.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    upper,
)

from airward.functions import clinical
from airward.operators.shaping import with_pushdown_barrier
from airward.schemas import CONDITION_FLAGS, ENCOUNTER_COUNTS, MEDICATION_FLAGS

LOOKBACK_DAYS = 90


@dataclass(frozen=True)
class AsOf:
    """The reference date for evaluating records and the lookback window that defines which are recent."""

    reference_date: date | None
    lookback_days: int = LOOKBACK_DAYS

    keys = ("patient_id",)

    def days_before(self, days: Column | int) -> Column:
        """Return the reference date minus `days`."""
        return date_sub(lit(self.reference_date).cast("date"), days)

    def day(self) -> Column:
        """Return the as-of date for rows produced by `view`."""
        return self.days_before(0)

    def is_recent(self, date_col: str) -> Column:
        """Return whether a date is on or after the start of the lookback window."""
        return col(date_col) >= date_sub(self.day(), self.lookback_days)

    def view(self, df: DataFrame, date_col: str | None = None) -> DataFrame:
        """Return the rows visible in this view. With a single reference date, all rows are visible."""
        return df

    def recent_view(self, df: DataFrame, date_col: str) -> DataFrame:
        """Return the rows of `view` that satisfy `is_recent`."""
        return self.view(df, date_col).where(self.is_recent(date_col))


@dataclass(frozen=True)
class Snapshots(AsOf):
    """Point-in-time snapshots computed in one scan, each limited to the records that existed by its date."""

    days_back: tuple[int, ...] = (0, 90, 180, 270)

    keys = ("patient_id", "days_back")

    def day(self) -> Column:
        return self.days_before(col("days_back"))

    def view(self, df: DataFrame, date_col: str | None = None) -> DataFrame:
        """Explode each row into one per snapshot, excluding rows dated after the snapshot date."""
        exploded = df.withColumn("days_back", explode(lit(list(self.days_back))))
        if date_col is None:
            return exploded
        return exploded.where(col(date_col).isNull() | (col(date_col) <= self.day()))

    def recent_view(self, df: DataFrame, date_col: str) -> DataFrame:
        """Return each snapshot's recent rows, skipping rows too old for every snapshot at scan time."""
        min_date = self.days_before(max(self.days_back) + self.lookback_days)
        return super().recent_view(df.where(col(date_col) >= min_date), date_col)


def get_latest_encounter_date(encounters: DataFrame) -> date | None:
    """Return the latest encounter date, which is a build's default reference date."""
    return encounters.agg(F.max("encounter_date")).first()[0]


def with_findings(records: DataFrame, **vocabularies: clinical.Vocabulary) -> DataFrame:
    """Drop records with a null patient and add findings by matching each given column to its vocabulary."""
    df = records.where(isnotnull("patient")).withColumnRenamed("patient", "patient_id")
    for column, vocabulary in vocabularies.items():
        df = with_pushdown_barrier(df, column, upper(column)).withColumns(
            clinical.match_vocabulary(column, vocabulary)
        )
    return df


def _extract_condition_findings(conditions: DataFrame, as_of: AsOf) -> DataFrame:
    findings = with_findings(
        conditions, description=clinical.CHRONIC_CONDITIONS | clinical.ACUTE_CONDITIONS
    )
    is_recent = as_of.is_recent("start_date")
    acute_flags = {name: col(name) & is_recent for name in clinical.ACUTE_CONDITIONS}
    return (
        as_of.view(findings, "start_date")
        .withColumns(acute_flags)
        .select(*as_of.keys, *CONDITION_FLAGS)
    )


def _extract_encounter_findings(encounters: DataFrame, as_of: AsOf) -> DataFrame:
    findings = with_findings(
        encounters,
        description=clinical.VISIT_TYPES,
        reasondescription=clinical.VISIT_REASONS,
    )
    return as_of.recent_view(findings, "encounter_date").select(
        *as_of.keys, *ENCOUNTER_COUNTS
    )


def _extract_medication_findings(medications: DataFrame, as_of: AsOf) -> DataFrame:
    findings = with_findings(medications, description=clinical.DRUG_CLASSES)
    has_started = col("start_date") <= as_of.day()
    is_active_or_recent = isnull("stop_date") | as_of.is_recent("stop_date")
    return (
        as_of.view(findings)
        .where(has_started & is_active_or_recent)
        .select(*as_of.keys, *MEDICATION_FLAGS)
    )


def _filter_positive_findings(findings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return findings.where(
        " OR ".join(name for name in findings.columns if name not in keys)
    )


def _aggregate_findings(findings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Aggregate per key to a count for each encounter type and a 0/1 flag for every other finding."""
    agg_exprs = [
        expr(
            f"{'sum' if name in ENCOUNTER_COUNTS else 'max'}(if({name}, 1, 0)) AS {name}"
        )
        for name in findings.columns
        if name not in keys
    ]
    return findings.groupBy(*keys).agg(*agg_exprs)


def compute_condition_flags(conditions: DataFrame, as_of: AsOf) -> DataFrame:
    """Return 0/1 flags for each patient's chronic and recent respiratory diagnoses."""
    return _aggregate_findings(
        _extract_condition_findings(conditions, as_of), as_of.keys
    )


def compute_encounter_counts(encounters: DataFrame, as_of: AsOf) -> DataFrame:
    """Count each patient's recent emergency, hospital, follow-up and respiratory encounters."""
    return _aggregate_findings(
        _extract_encounter_findings(encounters, as_of), as_of.keys
    )


def compute_medication_flags(medications: DataFrame, as_of: AsOf) -> DataFrame:
    """Return 0/1 flags for each patient's active or recently stopped respiratory medication classes."""
    return _aggregate_findings(
        _extract_medication_findings(medications, as_of), as_of.keys
    )


def compute_all_findings(
    conditions: DataFrame, encounters: DataFrame, medications: DataFrame, as_of: AsOf
) -> DataFrame:
    """Return all flags and counts in one row per key, for patients with at least one nonzero value.

    Most records have no findings and are filtered out in the scan stage. The rest share one shuffle.
    """
    finding_dfs = (
        _extract_condition_findings(conditions, as_of),
        _extract_encounter_findings(encounters, as_of),
        _extract_medication_findings(medications, as_of),
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return _aggregate_findings(
        reduce(
            union, (_filter_positive_findings(df, as_of.keys) for df in finding_dfs)
        ),
        as_of.keys,
    )


def compute_lifetime_flags(
    conditions: DataFrame, vocabulary: clinical.Vocabulary
) -> DataFrame:
    """Flag the vocabulary's diagnoses regardless of date, for patients with at least one of them."""
    findings = with_findings(conditions, description=vocabulary).select(
        *AsOf.keys, *vocabulary
    )
    return _aggregate_findings(
        _filter_positive_findings(findings, AsOf.keys), AsOf.keys
    )
