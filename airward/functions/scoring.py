"""Scoring rules for the health record (EHR) risk score, the weather score and the combined final score.

Rules are defined as tables of thresholds and points. The functions turn them into expressions over
the standard column names, so batch jobs, streams and backfills share the same scoring logic.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least, lit, when

from airward.schemas import CONDITION_FLAGS, MEDICATION_FLAGS, SUB_SCORES

RISK_LEVELS = ("high", "medium", "low")


def _count_true_conditions(conditions: list[str]) -> Column:
    return expr(" + ".join(f"if({condition}, 1, 0)" for condition in conditions))


class ScoreBand(NamedTuple):
    """Thresholds that each add one point when a value is strictly above or below them. Null scores 0."""

    above: tuple[int, ...]
    below: tuple[int, ...] = ()

    def points(self, measure: str) -> Column:
        """Return the points for the value in the `measure` column."""
        above_conditions = [f"{measure} > {threshold}" for threshold in self.above]
        below_conditions = [f"{measure} < {threshold}" for threshold in self.below]
        return _count_true_conditions(above_conditions + below_conditions)


class RiskThresholds(NamedTuple):
    """Inclusive lower bounds for the medium and high risk levels."""

    medium: float
    high: float

    def of(self, value: Column) -> Column:
        """Classify a value as 'high', 'medium' or 'low'."""
        return (
            when(value >= self.high, "high")
            .when(value >= self.medium, "medium")
            .otherwise("low")
        )


# EHR risk score: points for age, diagnoses, visits (points per visit, cap) and medication.
AGE_THRESHOLDS = (50, 65, 75)
COPD_SPECTRUM = ("has_copd", "has_emphysema", "has_chronic_bronchitis")
COPD_POINTS = 4
ASTHMA_POINTS = 3
INFECTION_POINTS = {"recent_pneumonia": 3, "recent_respiratory_infection": 1}
INFECTION_CAP = 3
VISIT_POINTS = {
    "asthma_emergency_admission_count": (5, 8),
    "emergency_encounter_count": (2, 4),
    "hospital_admission_count": (2, 4),
    "asthma_followup_count": (1, 2),
}
MEDICATION_POINTS = {"uses_oxygen": 4, "uses_steroid": 2, "uses_inhaler": 1}
RECORD_SCORE_CAP = 25
RECORD_RISK_THRESHOLDS = RiskThresholds(medium=6, high=12)

# Weather score: maps each score column to its input measure and band.
WEATHER_BANDS = {
    "aqi_score": ("aqi", ScoreBand(above=(50, 75, 100, 150, 200, 300))),
    "pm25_score": ("pm25", ScoreBand(above=(15, 25, 35, 55, 150, 250))),
    "ozone_score": ("ozone", ScoreBand(above=(70, 85, 105, 125, 200))),
    "humidity_score": ("humidity", ScoreBand(above=(70, 85), below=(25,))),
    "temp_score": ("temperature_c", ScoreBand(above=(32, 38), below=(0, -10))),
}

# Final score: the interaction term and the risk level thresholds.
INTERACTION_DIVISOR = 20.0
INTERACTION_CAP = 12.0
FINAL_RISK_THRESHOLDS = RiskThresholds(medium=8, high=18)

# Coarse baseline: the minimum risk, plus increments for age and each diagnosis.
BASELINE_FLOOR = 0.05
BASELINE_SENIOR_AGE = 65
BASELINE_SENIOR_RISK = 0.12
BASELINE_RISKS = {
    "has_asthma": 0.18,
    "has_copd": 0.25,
    "has_heart_failure": 0.22,
    "has_hypertension": 0.10,
}


def _weighted_sum(weights: dict[str, float]) -> Column:
    return expr(" + ".join(f"{weight} * {flag}" for flag, weight in weights.items()))


def copd_spectrum_flag() -> Column:
    """1 with COPD, emphysema or chronic bronchitis, which count as one disease."""
    return greatest(*COPD_SPECTRUM)


def in_cohort() -> Column:
    """Return whether a patient has any respiratory diagnosis or active respiratory medication."""
    return expr(
        " OR ".join(f"{flag} = 1" for flag in CONDITION_FLAGS + MEDICATION_FLAGS)
    )


def record_sub_scores() -> dict[str, Column]:
    """Compute the four EHR sub-scores from a patient's age, flags and visit counts."""
    chronic_score = (
        copd_spectrum_flag() * COPD_POINTS + col("has_asthma") * ASTHMA_POINTS
    )
    visit_score_sql = " + ".join(
        f"least({points} * {column}, {cap})"
        for column, (points, cap) in VISIT_POINTS.items()
    )
    return {
        "age_score": _count_true_conditions(
            [f"age >= {threshold}" for threshold in AGE_THRESHOLDS]
        ),
        "condition_score": chronic_score
        + least(_weighted_sum(INFECTION_POINTS), lit(INFECTION_CAP)),
        "encounter_score": expr(visit_score_sql).cast("int"),
        "medication_score": _weighted_sum(MEDICATION_POINTS),
    }


def record_score() -> Column:
    """Compute a patient's EHR risk score (0 to 25) as the capped sum of the four sub-score columns."""
    return least(expr(" + ".join(SUB_SCORES)), lit(RECORD_SCORE_CAP))


def baseline_risk() -> Column:
    """Compute a patient's coarse baseline risk from age and four diagnosis flags."""
    age_risk = when(col("age") >= BASELINE_SENIOR_AGE, BASELINE_SENIOR_RISK).otherwise(
        0.0
    )
    return F.round(BASELINE_FLOOR + age_risk + _weighted_sum(BASELINE_RISKS), 3)


def band_scores() -> dict[str, Column]:
    """Compute the score for each weather band from an event's measures."""
    return {
        name: band.points(measure) for name, (measure, band) in WEATHER_BANDS.items()
    }


def particulate_score() -> Column:
    """Return the higher of the AQI and PM2.5 scores, to avoid double-counting the same particulates."""
    return greatest("aqi_score", "pm25_score")


def weather_score() -> Column:
    """Compute the weather risk score (0 to 15)."""
    return expr("particulate_score + ozone_score + humidity_score + temp_score")


def interaction_score() -> Column:
    """Compute the capped interaction term, which models the added risk of poor air for vulnerable patients."""
    product = col("ehr_risk_score") * col("weather_risk_score")
    return least(product / INTERACTION_DIVISOR, lit(INTERACTION_CAP))


def sensitivity_bonus() -> Column:
    """Compute bonus points: the ozone score for asthma plus the particulate score for the COPD spectrum."""
    return expr("has_asthma * ozone_score + copd_spectrum * particulate_score")


def final_score() -> Column:
    """Compute a patient's final risk score (0 to 63) for one weather event."""
    return expr("ehr_risk_score + weather_risk_score + interaction + bonus")


def has_risk_level(level: str) -> Column:
    """Return whether a scored row has the given final risk level."""
    return col("final_risk_level") == level


def level_counts() -> list[Column]:
    """Return the high_count, medium_count and low_count aggregates for scored rows."""
    return [
        count_if(has_risk_level(level)).alias(f"{level}_count") for level in RISK_LEVELS
    ]
