"""Boundary tests for the risk scoring rules. All health records are synthetic."""

from datetime import date, timedelta

import pytest

from airward import schemas
from airward.operators import features
from airward.operators.events import with_weather_scores
from airward.operators.fanout import ScoringCohort
from airward.operators.features import Extracts
from airward.operators.records import AsOf, Snapshots
from tests.helpers import cohort_patient, collect_as_dicts, make_message, table, values

TODAY = date(2025, 6, 30)
ASTHMA_ADMISSION = "Emergency hospital admission for asthma"


def days_ago(days):
    return TODAY - timedelta(days)


def extracts(spark, birthdates, conditions=(), visits=(), drugs=()):
    """Build extracts for Alder patients from birth dates keyed by patient ID and record tuples in schema order."""

    def to_df(schema, rows):
        return table(spark, schema, [dict(zip(schema.names, row)) for row in rows])

    patients = [
        {"id": patient_id, "birthdate": birthdate, "city": "Alder", "state": "MA"}
        for patient_id, birthdate in birthdates.items()
    ]
    return Extracts(
        table(spark, schemas.PATIENTS, patients),
        to_df(schemas.CONDITIONS, conditions),
        to_df(schemas.ENCOUNTERS, visits),
        to_df(schemas.MEDICATIONS, drugs),
    )


def build_features(records, as_of=AsOf(TODAY)):
    towns_df = table(records.patients.sparkSession, schemas.TOWNS, [{"town": "Alder"}])
    return features.build_feature_rows(records, towns_df, as_of)


@pytest.mark.parametrize(
    ("measure", "band", "points"),
    [
        (
            "aqi",
            "aqi_score",
            {
                50: 0,
                51: 1,
                75: 1,
                76: 2,
                100: 2,
                101: 3,
                150: 3,
                151: 4,
                200: 4,
                300: 5,
                301: 6,
            },
        ),
        (
            "pm25",
            "pm25_score",
            {15: 0, 15.1: 1, 25: 1, 35: 2, 35.1: 3, 55: 3, 150: 4, 250: 5, 250.1: 6},
        ),
        (
            "ozone",
            "ozone_score",
            {70: 0, 70.1: 1, 85: 1, 105: 2, 125: 3, 200: 4, 200.1: 5},
        ),
        (
            "humidity",
            "humidity_score",
            {24.9: 1, 25: 0, 70: 0, 70.1: 1, 85: 1, 85.1: 2},
        ),
        (
            "temperature_c",
            "temp_score",
            {-10.1: 2, -10: 1, -0.1: 1, 0: 0, 32: 0, 32.1: 1, 38: 1, 38.1: 2},
        ),
    ],
)
def test_band_score_counts_thresholds_strictly_crossed(spark, measure, band, points):
    points = points | {None: 0}
    events_df = table(
        spark, schemas.WEATHER_EVENT, [{measure: reading} for reading in points]
    )
    assert dict(values(with_weather_scores(events_df), measure, band)) == points


def test_final_score_adds_interaction_and_sensitivity(spark):
    weather = {
        "clean": {},
        "smoke": {"aqi": 320, "pm25": 260, "temperature_c": 39},
        "smog": {"ozone": 110, "aqi": 120},
        "worst": {"aqi": 500, "ozone": 300, "humidity": 90, "temperature_c": -20},
    }
    messages = [
        make_message(0, {"event_id": event_id, "location_id": "alder_ma"} | readings)
        for event_id, readings in weather.items()
    ]
    patients = [
        cohort_patient("healthy"),
        cohort_patient("bronchitis", ehr_risk_score=12, has_chronic_bronchitis=1),
        cohort_patient("asthma", ehr_risk_score=5, has_asthma=1),
        cohort_patient("frail", ehr_risk_score=18),
        cohort_patient(
            "both", ehr_risk_score=25, has_asthma=1, has_copd=1, has_emphysema=1
        ),
    ]
    cohort = ScoringCohort(table(spark, schemas.FEATURES, patients))
    scored_df = cohort.score(table(spark, schemas.MESSAGES, messages))
    assert set(
        values(
            scored_df, "patient_id", "event_id", "final_risk_score", "final_risk_level"
        )
    ) >= {
        ("healthy", "clean", 0, "low"),
        ("healthy", "smoke", 8, "medium"),
        ("bronchitis", "clean", 12, "medium"),
        ("bronchitis", "smoke", 30.8, "high"),
        ("asthma", "smog", 15.5, "medium"),
        ("frail", "clean", 18, "high"),
        ("both", "worst", 63, "high"),
    }


def test_age_score_increases_on_birthday(spark):
    birthdates = {f"{age}": date(2025 - age, 6, 30) for age in (50, 65, 75)}
    birthdates |= {f"nearly {age}": date(2025 - age, 7, 1) for age in (50, 65, 75)} | {
        "unknown": None
    }
    assert dict(
        values(build_features(extracts(spark, birthdates)), "patient_id", "age_score")
    ) == {
        "nearly 50": 0,
        "50": 1,
        "nearly 65": 1,
        "65": 2,
        "nearly 75": 2,
        "75": 3,
        "unknown": 0,
    }


def test_scores_are_capped_but_counts_are_not(spark):
    diagnoses = [
        "Asthma",
        "COPD",
        "Emphysema",
        "Chronic bronchitis",
        "Pneumonia",
        "Sinusitis",
    ]
    records = extracts(
        spark,
        {"ill": date(1940, 1, 1)},
        conditions=[("ill", TODAY, description) for description in diagnoses],
        visits=[
            ("ill", TODAY, description)
            for description in [ASTHMA_ADMISSION, "Asthma follow-up"] * 5
        ],
        drugs=[
            ("ill", TODAY, None, description)
            for description in ["Oxygen", "Prednisone", "Inhaler", "Montelukast"]
        ],
    )
    [row] = collect_as_dicts(build_features(records))
    assert [row[column] for column in schemas.SUB_SCORES] == [3, 10, 18, 7]
    assert [row[column] for column in schemas.ENCOUNTER_COUNTS] == [5, 5, 5, 5, 0]
    assert (row["ehr_risk_score"], row["ehr_risk_level"], row["last_updated"]) == (
        25,
        "high",
        TODAY,
    )


@pytest.mark.parametrize("lookback", [30, 90])
def test_lookback_window_has_inclusive_start_and_no_upper_bound(spark, lookback):
    record_dates = {
        "edge": days_ago(lookback),
        "old": days_ago(lookback + 1),
        "future": days_ago(-1),
        "undated": None,
    }
    records = extracts(
        spark,
        dict.fromkeys(record_dates),
        conditions=[
            (patient_id, day, "Pneumonia") for patient_id, day in record_dates.items()
        ],
        visits=[
            (patient_id, day, "Emergency") for patient_id, day in record_dates.items()
        ],
        drugs=[
            (patient_id, days_ago(400), day, "Oxygen")
            for patient_id, day in record_dates.items()
        ],
    )
    features_df = build_features(records, AsOf(TODAY, lookback))
    assert values(
        features_df,
        "patient_id",
        "recent_pneumonia",
        "emergency_encounter_count",
        "uses_oxygen",
    ) == [
        ("edge", 1, 1, 1),
        ("future", 1, 1, 1),
        ("old", 0, 0, 0),
        ("undated", 0, 0, 1),
    ]


def test_copd_match_requires_word_boundaries_in_features_but_not_baseline(spark):
    descriptions = ["copd", "(COPD)", "éCOPD", "preCOPD", "COPD_2", "COPD2"]
    records = extracts(
        spark,
        dict.fromkeys(descriptions),
        conditions=[(description, None, description) for description in descriptions],
    )
    assert values(build_features(records).where("has_copd = 1"), "patient_id") == [
        "(COPD)",
        "copd",
        "éCOPD",
    ]
    baseline_df = features.build_baseline_rows(
        records.patients, records.conditions, TODAY
    )
    assert values(baseline_df, "has_copd", "baseline_risk") == [(1, 0.3)] * len(
        descriptions
    )


def test_cohort_membership_requires_diagnosis_or_medication(spark):
    records = extracts(
        spark,
        {"admitted": date(1930, 1, 1), "on tablets": None},
        visits=[("admitted", TODAY, ASTHMA_ADMISSION)],
        drugs=[("on tablets", TODAY, None, "Theophylline")],
    )
    assert values(
        features.cohort(build_features(records)), "patient_id", "ehr_risk_score"
    ) == [("on tablets", 0)]


def test_snapshot_excludes_later_records(spark):
    records = extracts(
        spark,
        {"p": None},
        conditions=[("p", days_ago(89), "Asthma"), ("p", None, "Emphysema")],
        visits=[("p", days_ago(89), "Emergency"), ("p", days_ago(180), "Inpatient")],
    )
    features_df = build_features(records, Snapshots(TODAY, days_back=(0, 90)))
    feature_columns = [
        "has_asthma",
        "has_emphysema",
        "emergency_encounter_count",
        "hospital_admission_count",
    ]
    assert values(features_df, "last_updated", *feature_columns) == [
        (days_ago(90), 0, 1, 0, 1),
        (TODAY, 1, 1, 1, 0),
    ]
