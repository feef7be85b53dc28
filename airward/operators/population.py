"""Population-level risk aggregations by level, time, condition and location.

`current` has one row per patient, from `scores.current` or `scores.get_risk_states`.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    initcap,
    lit,
    struct,
)

from airward.functions.decimals import exact_mean, percent, round_half_up, rounded_mean
from airward.functions.scoring import (
    FINAL_RISK_THRESHOLDS,
    RISK_LEVELS,
    has_risk_level,
    level_counts,
)
from airward.functions.times import DAY, second_text, utc_hour
from airward.functions.wording import join_flag_names, lookup
from airward.operators.ranking import first_per_key, with_global_row_number, top_n
from airward.operators.recency import since
from airward.operators.scores import newest_first, get_risk_states

RISE_WINDOW = timedelta(hours=6)
RECENT_EVENTS_LIMIT = 200

CONDITION_NAMES = {"has_asthma": "Asthma", "has_copd": "COPD"}


def compute_risk_changes(
    scores: DataFrame, now: datetime, rise_window: timedelta = RISE_WINDOW
) -> DataFrame:
    """Return each patient's current risk state, level a day ago and score before the rise window."""
    return (
        get_risk_states(scores, day_before=now - DAY, before_rise=now - rise_window)
        .withColumn("from_level", coalesce("day_before.final_risk_level", lit("new")))
        .withColumn("prev_score", col("before_rise.final_risk_score"))
        .drop("day_before", "before_rise")
    )


def is_newly_high() -> Column:
    """Return whether a `compute_risk_changes` row is high risk now but was not a day ago."""
    return has_risk_level("high") & (col("from_level") != "high")


def compute_level_distribution(current: DataFrame) -> DataFrame:
    """Return the count and percentage of patients at each current risk level."""
    level_order = {level: rank for rank, level in enumerate(RISK_LEVELS, start=1)}
    per_level = current.groupBy("final_risk_level").agg(
        count("*").alias("patient_count")
    )
    # The unpartitioned window is safe because there is only one row per level.
    total_patients = F.sum("patient_count").over(Window.partitionBy())
    return per_level.select(
        "final_risk_level",
        lookup(col("final_risk_level"), level_order).alias("level_order"),
        "patient_count",
        percent(col("patient_count"), total_patients).alias("percent_of_all"),
    )


def count_transitions(risk_changes: DataFrame) -> DataFrame:
    """Count patients in `compute_risk_changes` output by their level a day ago and their current level."""
    to_level = col("final_risk_level").alias("to_level")
    return risk_changes.groupBy("from_level", to_level).agg(
        count("*").alias("patient_count")
    )


def compute_headline_counts(risk_changes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row counting patients per level, transitions into and out of high risk, and alerts."""
    was_high = col("from_level") == "high"
    alert_counts = struct(
        count("*").alias("alerts_on_record"),
        count_if(col("has_asthma") == 1).alias("alerts_with_asthma"),
        count_if(col("uses_oxygen") == 1).alias("alerts_on_oxygen"),
    )
    patient_counts = risk_changes.agg(
        count("*").alias("current_patients"),
        *level_counts(),
        count_if(is_newly_high()).alias("newly_high"),
        count_if(was_high & ~has_risk_level("high")).alias("improved"),
        count_if(was_high & has_risk_level("high")).alias("stable_high"),
    )
    combined = patient_counts.withColumn("alerts", alerts.agg(alert_counts).scalar())
    return combined.select(*patient_counts.columns, "alerts.*")


def get_fastest_rising_patients(risk_changes: DataFrame, limit: int = 15) -> DataFrame:
    """Return the patients in `compute_risk_changes` output whose score rose most within the rise window."""
    current_score = col("final_risk_score")
    prev_score = col("prev_score")
    deltas = risk_changes.where(prev_score.isNotNull()).withColumn(
        "delta_score", round_half_up(current_score - prev_score, 2)
    )
    return top_n(deltas, [desc("delta_score"), "patient_id"], limit).select(
        "list_rank",
        "patient_id",
        "location_id",
        col("final_risk_level").alias("now_level"),
        round_half_up(current_score, 2).alias("now_score"),
        round_half_up(prev_score, 2).alias("prev_score"),
        "delta_score",
    )


def count_hourly_levels(scores: DataFrame, now: datetime) -> DataFrame:
    """Count patients per level and hour over the last day, using each patient's latest row per hour."""
    recent_scores = since(scores, now - DAY).withColumn(
        "hour_start", utc_hour("event_time")
    )
    return (
        first_per_key(recent_scores, ["patient_id", "hour_start"], newest_first())
        .groupBy("hour_start", "final_risk_level")
        .agg(count("*").alias("patients"))
    )


def recent_events(scores: DataFrame, limit: int = RECENT_EVENTS_LIMIT) -> DataFrame:
    """Return the latest scored rows, with timestamps formatted in the display time zone."""
    return top_n(scores, [*newest_first(), desc("patient_id")], limit).select(
        "list_rank",
        "event_time",
        second_text("event_time").alias("event_time_local"),
        second_text("kafka_timestamp").alias("kafka_time_local"),
        *["location_id", "aqi", "pm25", "ozone", "temperature_c"],
        *["weather_risk_score", "final_risk_score", "final_risk_level"],
    )


def _with_condition(current: DataFrame, features: DataFrame) -> DataFrame:
    label = join_flag_names(CONDITION_NAMES, " + ", "Neither").alias("condition_label")
    return current.join(features.select("patient_id", label), "patient_id")


def summarize_by_condition(current: DataFrame, features: DataFrame) -> DataFrame:
    """Return the patient count and mean score per chronic condition and current risk level."""
    return (
        _with_condition(current, features)
        .groupBy("condition_label", "final_risk_level")
        .agg(
            count("*").alias("patient_count"),
            rounded_mean("final_risk_score", 2).alias("avg_score"),
        )
    )


def pivot_levels_by_condition(current: DataFrame, features: DataFrame) -> DataFrame:
    """Count patients per chronic condition, with one column per risk level."""
    return (
        _with_condition(current, features)
        .groupBy("condition_label")
        .agg(*level_counts())
    )


def risk_map(current: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each known location's mean current score, that mean's risk level and patient counts per level."""
    per_location = current.groupBy("location_id").agg(
        rounded_mean("final_risk_score", 2).alias("avg_risk_score"),
        FINAL_RISK_THRESHOLDS.of(exact_mean("final_risk_score")).alias("dominant_risk"),
        count("*").alias("patient_count"),
        *level_counts(),
    )
    return locations.select("location_id", "city", "state").join(
        per_location, "location_id"
    )


def summarize_statewide(risk_map: DataFrame) -> DataFrame:
    """Aggregate the risk map to one row. The mean score weights all towns equally, regardless of size."""
    return risk_map.agg(
        count("*").alias("location_count"),
        coalesce(F.sum("patient_count"), lit(0)).alias("patient_count"),
        rounded_mean("avg_risk_score", 2).alias("avg_risk_score"),
    )


def build_town_layer(risk_map: DataFrame, towns: DataFrame) -> DataFrame:
    """Return risk map metrics for every town in the lookup table, labelling unmatched towns 'No data'."""
    return towns.join(risk_map, col("town") == col("city"), "left").select(
        "town",
        coalesce(initcap("dominant_risk"), lit("No data")).alias("risk_label"),
        *["avg_risk_score", "patient_count", "high_count", "medium_count", "low_count"],
    )


def monitored_locations(current: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the known locations that appear in `current`, labelled and ranked by city name."""
    monitored = locations.join(
        current.select("location_id").distinct(), "location_id", "left_semi"
    ).select(
        "location_id",
        "city",
        concat_ws(" — ", "city", "location_id").alias("label_text"),
    )
    ranked = with_global_row_number(monitored, ["city", "location_id"], "list_rank")
    return ranked.withColumn("list_rank", col("list_rank").cast("int"))
