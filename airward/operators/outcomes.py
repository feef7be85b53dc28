"""Outcome labels for patient snapshots and backtesting of the EHR risk score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit, try_divide

from airward.functions.clinical import EMERGENCY_VISIT_TERMS
from airward.operators.features import Extracts, build_feature_rows
from airward.operators.records import Snapshots, with_findings

HORIZON_DAYS = 90


def build_labelled_snapshots(
    extracts: Extracts, towns: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Build historical feature rows, with had_emergency set to 1 if an emergency visit followed within HORIZON_DAYS."""
    later_encounters = extracts.encounters.where(
        col("encounter_date") > snapshots.days_before(max(snapshots.days_back))
    )
    emergency_visits = with_findings(
        later_encounters, description={"is_emergency": EMERGENCY_VISIT_TERMS}
    ).where("is_emergency")
    positive_labels = (
        snapshots.view(emergency_visits)
        .where(datediff("encounter_date", snapshots.day()).between(1, HORIZON_DAYS))
        .select(
            "patient_id",
            snapshots.day().alias("last_updated"),
            lit(1).alias("had_emergency"),
        )
        .distinct()
    )
    features = build_feature_rows(extracts, towns, snapshots)
    return features.join(
        positive_labels, ["patient_id", "last_updated"], "left"
    ).fillna(0, ["had_emergency"])


def backtest(labelled_snapshots: DataFrame) -> DataFrame:
    """Compute the emergency rate for each EHR risk score, and the recall when flagging that score and above."""
    counts_by_score = labelled_snapshots.groupBy(
        "ehr_risk_score", "ehr_risk_level"
    ).agg(
        count("*").alias("patient_count"),
        F.sum("had_emergency").alias("emergency_patients"),
    )
    # Unpartitioned windows are safe here: there is one row per possible score, 26 at most.
    cumulative_window = Window.orderBy(desc("ehr_risk_score"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    emergency_count = F.sum("emergency_patients")
    return counts_by_score.withColumns(
        {
            "emergency_rate": col("emergency_patients") / col("patient_count"),
            "caught_share": try_divide(
                emergency_count.over(cumulative_window),
                emergency_count.over(total_window),
            ),
        }
    )
