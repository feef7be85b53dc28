"""Schemas of the stored tables and of the JSON documents that the jobs read."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MEASURE_TYPES = {
    "temperature_c": DOUBLE,
    "pm25": DOUBLE,
    "pm10": DOUBLE,
    "ozone": DOUBLE,
    "nitrogen_dioxide": DOUBLE,
    "aqi": INT,
    "humidity": DOUBLE,
    "wind_speed": DOUBLE,
}
MEASURES = tuple(_MEASURE_TYPES)

CONDITION_FLAGS = (
    "has_asthma",
    "has_copd",
    "has_emphysema",
    "has_chronic_bronchitis",
    "recent_pneumonia",
    "recent_respiratory_infection",
)
ENCOUNTER_COUNTS = (
    "asthma_emergency_admission_count",
    "emergency_encounter_count",
    "hospital_admission_count",
    "asthma_followup_count",
    "respiratory_reason_count",
)
MEDICATION_FLAGS = (
    "uses_oxygen",
    "uses_steroid",
    "uses_inhaler",
    "uses_respiratory_med",
)
SUB_SCORES = ("age_score", "condition_score", "encounter_score", "medication_score")

# Health records

TOWNS = struct(town=STRING)
PATIENTS = struct(
    id=STRING,
    birthdate=DATE,
    gender=STRING,
    race=STRING,
    ethnicity=STRING,
    city=STRING,
    state=STRING,
    county=STRING,
    zip=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
)
PATIENT_LINES = struct(file_path=STRING, line_text=STRING)
CONDITIONS = struct(patient=STRING, start_date=DATE, description=STRING)
ENCOUNTERS = struct(
    patient=STRING, encounter_date=DATE, description=STRING, reasondescription=STRING
)
MEDICATIONS = struct(
    patient=STRING, start_date=DATE, stop_date=DATE, description=STRING
)
FEATURES = struct(
    patient_id=STRING,
    age=INT,
    gender=STRING,
    race=STRING,
    ethnicity=STRING,
    city=STRING,
    state=STRING,
    zip=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    location_id=STRING,
    **dict.fromkeys(CONDITION_FLAGS, INT),
    **dict.fromkeys(ENCOUNTER_COUNTS, LONG),
    **dict.fromkeys(MEDICATION_FLAGS, INT),
    **dict.fromkeys(SUB_SCORES, INT),
    ehr_risk_score=INT,
    ehr_risk_level=STRING,
    last_updated=DATE,
)

# Locations

LOCATIONS = struct(
    location_id=STRING, city=STRING, state=STRING, zip=STRING, lat=DOUBLE, lon=DOUBLE
)
MANIFEST = StructType([*LOCATIONS, StructField("patient_count", LONG)])
GEOCODE_CACHE = struct(file_path=STRING, file_body=STRING)
GEOCODE_ENTRY = struct(
    latitude=DOUBLE, longitude=DOUBLE, timezone=STRING, resolved_name=STRING
)
GEOCODE_RESPONSES = struct(
    location_id=STRING, zip=STRING, fetched_at=TIMESTAMP, response_body=STRING
)
GEOCODE_RESULT = struct(
    name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timezone=STRING,
    postcodes=ArrayType(STRING),
)

# Weather

PROVIDER_PAYLOADS = struct(
    location_id=STRING,
    polled_at=TIMESTAMP,
    feed=STRING,
    received_at=TIMESTAMP,
    response_body=STRING,
)
POLLS = struct(
    location_id=STRING,
    polled_at=TIMESTAMP,
    event_id=STRING,
    event_time=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    **_MEASURE_TYPES,
    outcome=STRING,
)
MESSAGES = struct(
    kafka_offset=LONG,
    kafka_partition=LONG,
    kafka_timestamp=TIMESTAMP,
    message_key=STRING,
    message_value=STRING,
)
WEATHER_EVENT = struct(
    event_id=STRING,
    event_time=STRING,
    location_id=STRING,
    city=STRING,
    state=STRING,
    zip=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    **_MEASURE_TYPES,
    source=STRING,
)

# Warehouse

SCORES = struct(
    event_id=STRING,
    event_time=TIMESTAMP,
    kafka_timestamp=TIMESTAMP,
    location_id=STRING,
    **_MEASURE_TYPES,
    patient_id=STRING,
    weather_risk_score=INT,
    final_risk_score=DOUBLE,
    final_risk_level=STRING,
)
ALERTS = struct(
    patient_id=STRING,
    alert_time=TIMESTAMP,
    event_time=TIMESTAMP,
    location_id=STRING,
    final_risk_score=DOUBLE,
    ehr_risk_score=INT,
    weather_risk_score=INT,
    aqi=INT,
    pm25=DOUBLE,
    ozone=DOUBLE,
    age=INT,
    has_asthma=INT,
    has_copd=INT,
    uses_oxygen=INT,
)
DRILL_DOWN_ANSWERS = struct(
    request_name=STRING,
    list_rank=INT,
    patient_id=STRING,
    location_id=STRING,
    event_time=TIMESTAMP,
    aqi=DOUBLE,
    pm25=DOUBLE,
    ozone=DOUBLE,
    weather_risk_score=INT,
    final_risk_score=DOUBLE,
    final_risk_level=STRING,
    city=STRING,
    ehr_risk_score=INT,
)

# Tables maintained by streaming jobs

RUNNING_SCORES = struct(
    patient_id=STRING,
    event_id=STRING,
    event_time=TIMESTAMP,
    location_id=STRING,
    final_risk_score=DOUBLE,
    final_risk_level=STRING,
    rows_seen=LONG,
    peak_score=DOUBLE,
)
HOURLY_POLLUTANTS = struct(
    location_id=STRING,
    hour_start=TIMESTAMP,
    events=LONG,
    avg_pm25=DOUBLE,
    avg_ozone=DOUBLE,
    avg_aqi=DOUBLE,
    max_aqi=INT,
)
DISTINCT_EVENTS = struct(
    kafka_partition=LONG,
    kafka_offset=LONG,
    kafka_timestamp=TIMESTAMP,
    event_id=STRING,
    event_time=TIMESTAMP,
    location_id=STRING,
    **_MEASURE_TYPES,
)
SCORE_ALERTS = struct(
    patient_id=STRING,
    alert_time=TIMESTAMP,
    event_id=STRING,
    event_time=TIMESTAMP,
    location_id=STRING,
    final_risk_score=DOUBLE,
)
