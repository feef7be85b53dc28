"""Patient explorer queries: lists, search, score history, risk drivers and recommendations."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    inline,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    trim,
    upper,
    when,
)

from airward.functions import wording
from airward.functions.decimals import format_decimal
from airward.functions.scoring import RISK_LEVELS, RiskThresholds
from airward.operators.air_quality import POLLUTANTS
from airward.operators.population import CONDITION_NAMES
from airward.operators.ranking import top_n, top_n_per_key
from airward.operators.scores import newest_first

PATIENT_LIST_LIMIT = 1000
SEARCH_LIMIT = 50
HISTORY_LIMIT = 200
TREND_WINDOW = timedelta(days=7)


def _descending_risk_order() -> list[Column]:
    return [desc("final_risk_score"), asc("patient_id")]


def listing(current_scores: DataFrame, features: DataFrame) -> DataFrame:
    """Return the list view columns for each patient with both a current score and features."""
    return current_scores.join(features.drop("location_id"), "patient_id").select(
        *[
            "patient_id",
            "location_id",
            "final_risk_level",
            "final_risk_score",
            "weather_risk_score",
            "aqi",
        ],
        *["age", "gender", "city", "state", "has_asthma", "has_copd", "uses_oxygen"],
        *["ehr_risk_score", "ehr_risk_level"],
    )


def _filter_by_levels(current_scores: DataFrame, levels: Sequence[str]) -> DataFrame:
    return current_scores.where(col("final_risk_level").isin(list(levels) or ["high"]))


def patient_list(
    current_scores: DataFrame,
    features: DataFrame,
    levels: Sequence[str] = (),
    city: str | None = None,
    limit: int = PATIENT_LIST_LIMIT,
) -> DataFrame:
    """Return the highest-risk patients at the given levels ('high' if empty), optionally filtered by city."""
    return get_top_patients_from_listing(
        listing(current_scores, features), levels, city, limit
    )


def get_top_patients_from_listing(
    listing_df: DataFrame,
    levels: Sequence[str],
    city: str | None,
    limit: int = PATIENT_LIST_LIMIT,
) -> DataFrame:
    """Return the same result as `patient_list` from a precomputed `listing`."""
    if city is not None:
        listing_df = listing_df.where(col("city") == city)
    top_patients = top_n(
        _filter_by_levels(listing_df, levels), _descending_risk_order(), limit
    )
    return top_patients.withColumn(
        "label_text", concat_ws(" | ", "patient_id", "city", "final_risk_level")
    )


def get_top_patients_by_city(
    current_scores: DataFrame,
    features: DataFrame,
    levels: Sequence[str] = ("high", "medium"),
    limit: int = PATIENT_LIST_LIMIT,
) -> DataFrame:
    """Return the highest-risk patients at the given levels for each home city."""
    listing_df = listing(_filter_by_levels(current_scores, levels), features)
    return top_n_per_key(listing_df, ["city"], _descending_risk_order(), limit).select(
        "list_rank", *listing_df.columns
    )


def search(
    current_scores: DataFrame,
    features: DataFrame,
    query: str,
    limit: int = SEARCH_LIMIT,
) -> DataFrame:
    """Return the highest-risk patients whose id contains `query` (case-insensitive, no wildcards)."""
    return search_listing(listing(current_scores, features), query, limit)


def search_listing(
    listing_df: DataFrame, query: str, limit: int = SEARCH_LIMIT
) -> DataFrame:
    """Return the same result as `search` from a precomputed `listing`."""
    is_match = lower("patient_id").contains(lower(trim(lit(query))))
    return top_n(listing_df.where(is_match), _descending_risk_order(), limit)


def get_city_options(
    current_scores: DataFrame, patients: DataFrame, limit: int = PATIENT_LIST_LIMIT
) -> DataFrame:
    """Return the distinct home cities of the highest-risk patients, sorted alphabetically."""
    scores_with_city = _filter_by_levels(current_scores, RISK_LEVELS).join(
        patients.select("patient_id", "city"), "patient_id"
    )
    cities = (
        scores_with_city.orderBy(*_descending_risk_order())
        .limit(limit)
        .select("city")
        .distinct()
    )
    return top_n(cities, ["city"], limit)


def history(scores: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Return each patient's latest score rows. A downstream filter on patient_id is pushed down to the scan."""
    return top_n_per_key(scores, ["patient_id"], newest_first(), limit).select(
        *["patient_id", "list_rank", "event_time", "kafka_timestamp"],
        *["aqi", "pm25", "ozone", "temperature_c", "humidity"],
        *["weather_risk_score", "final_risk_score", "final_risk_level"],
    )


def get_weekly_trend(
    scores: DataFrame, now: datetime, limit: int = HISTORY_LIMIT
) -> DataFrame:
    """Return the last week of each patient's `history`, numbered oldest first, or all of it if that week is empty."""
    in_week = coalesce(col("event_time") >= now - TREND_WINDOW, lit(False))
    patient_window = Window.partitionBy("patient_id")
    # History is ranked newest first, so the last week's rows are exactly ranks 1 to week_rows.
    point_count = when(col("week_rows") > 0, col("week_rows")).otherwise(
        col("all_rows")
    )
    return (
        history(scores, limit)
        .withColumns(
            {
                "week_rows": count_if(in_week).over(patient_window),
                "all_rows": count("*").over(patient_window),
            }
        )
        .where(col("list_rank") <= point_count)
        .select(
            "patient_id",
            (point_count - col("list_rank") + 1).cast("int").alias("point_number"),
            *["event_time", "final_risk_score", "weather_risk_score"],
            (col("week_rows") == 0).alias("is_fallback"),
        )
    )


def _rank_pollutants_by_severity() -> Column:
    """Sort a row's measured pollutants by normalized reading (0 = elevated, 1 = bad), highest first."""
    entries = []
    for index, pollutant in enumerate(POLLUTANTS):
        reading = col(pollutant.measure).cast("double")
        entry = struct(
            (
                (reading - pollutant.elevated) / (pollutant.bad - pollutant.elevated)
            ).alias("excess"),
            lit(-index).alias("precedence"),
            lit(pollutant.label).alias("driver"),
            reading.alias("reading"),
            RiskThresholds(pollutant.elevated, pollutant.bad)
            .of(reading)
            .alias("severity"),
            lit(pollutant.unit).alias("unit"),
        )
        entries.append(when(reading.isNotNull(), entry))
    return sort_array(array(*entries), asc=False)


def get_risk_drivers(current_scores: DataFrame, limit: int = 2) -> DataFrame:
    """Return the most severe pollutants in each patient's current readings."""
    top_pollutants = posexplode(
        F.slice(_rank_pollutants_by_severity(), 1, limit)
    ).alias("place", "pollutant")
    return (
        current_scores.select("patient_id", top_pollutants)
        .where(col("pollutant").isNotNull())
        .select("patient_id", (col("place") + 1).alias("driver_rank"), "pollutant.*")
        .select("patient_id", "driver_rank", "driver", "reading", "excess", "severity")
    )


def build_recommendations(current_scores: DataFrame) -> DataFrame:
    """Build a plain-language risk summary and three recommended actions for each patient."""
    top_pollutants = current_scores.select(
        "patient_id",
        "final_risk_level",
        _rank_pollutants_by_severity()[0].alias("pollutant"),
    )
    driver_sentence = format_string(
        "%s %s (%s %s).",
        "pollutant.driver",
        wording.lookup(col("pollutant.severity"), wording.SEVERITY_PHRASES),
        format_decimal(col("pollutant.reading"), 1),
        "pollutant.unit",
    )
    risk_sentence = format_string("Today your risk is %s.", upper("final_risk_level"))
    driver_name = coalesce("pollutant.driver", lit("air quality"))
    return top_pollutants.select(
        "patient_id",
        "final_risk_level",
        driver_name.alias("top_driver"),
        concat_ws(
            " ", risk_sentence, when(col("pollutant").isNotNull(), driver_sentence)
        ).alias("verdict"),
        wording.build_advice(col("final_risk_level"), driver_name).alias("advice"),
    )


def build_page_fields(current_scores: DataFrame, features: DataFrame) -> DataFrame:
    """Unpivot each patient's profile and current snapshot into field/value rows, sorted by patient id."""
    sections = {
        "profile": {
            "Patient ID": col("patient_id"),
            "Age": col("age"),
            "Gender": col("gender"),
            "City": col("city"),
            "State": col("state"),
            "EHR Level": col("ehr_risk_level"),
            "Oxygen": when(col("uses_oxygen") == 1, "Yes").otherwise("No"),
            "Diagnoses": wording.join_flag_names(CONDITION_NAMES, ", ", "None"),
        },
        "snapshot": {
            "EHR Score": col("ehr_risk_score"),
            "Location": col("location_id"),
            "AQI": col("aqi"),
            "Weather Score": col("weather_risk_score"),
            "Final Score": format_decimal(col("final_risk_score"), 2),
            "Risk Level": col("final_risk_level"),
        },
    }
    fields = [
        struct(
            lit(section).alias("page_section"),
            lit(name).alias("field_name"),
            value.cast("string").alias("field_value"),
        )
        for section, section_fields in sections.items()
        for name, value in section_fields.items()
    ]
    # Sort before exploding to shuffle one row per patient instead of one per field.
    return (
        listing(current_scores, features)
        .orderBy("patient_id")
        .select("patient_id", inline(array(*fields)))
    )
