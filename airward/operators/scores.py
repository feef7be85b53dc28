"""Operators for computing risk scores, selecting each patient's latest score and rescoring history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    struct,
    when,
    xxhash64,
)

from airward.functions import scoring
from airward.operators.events import with_weather_scores
from airward.operators.ranking import first_per_key
from airward.operators.recency import with_partition_date
from airward.operators.shaping import join_lookup
from airward.schemas import SCORES
from airward.session import materialize

# Sort key for recency: greater values are newer, and nulls sort lowest.
# Event time comes first, so late-arriving data never replaces a newer observation.
RECENCY_COLUMNS = ("event_time", "event_id", "kafka_timestamp", "final_risk_score")
# A patient's risk state, with fields ordered so that the maximum struct is the latest.
RISK_STATE_COLUMNS = (*RECENCY_COLUMNS, "location_id", "final_risk_level")

# Maximum number of observations to broadcast, each as a 64-bit hash.
MAX_BROADCAST_OBSERVATIONS = 3_000_000


def patient_factor_columns() -> list[Column | str]:
    """Return the projection of a patient's 33 feature columns that scoring requires."""
    return [
        "patient_id",
        "ehr_risk_score",
        "has_asthma",
        scoring.copd_spectrum_flag().alias("copd_spectrum"),
    ]


def with_final_score(df: DataFrame) -> DataFrame:
    """Add the final score, its components and its level to rows with weather scores and patient factors."""
    return (
        df.withColumns(
            {
                "interaction": scoring.interaction_score(),
                "bonus": scoring.sensitivity_bonus(),
            }
        )
        .withColumn("final_risk_score", scoring.final_score())
        .withColumn(
            "final_risk_level",
            scoring.FINAL_RISK_THRESHOLDS.of(col("final_risk_score")),
        )
    )


def newest_first() -> list[Column]:
    """Return the sort order that puts a patient's latest row first."""
    return [desc_nulls_last(column) for column in RECENCY_COLUMNS]


def current(scores: DataFrame) -> DataFrame:
    """Return the latest scored row for each patient."""
    return first_per_key(scores.to(SCORES), ["patient_id"], newest_first())


def filter_latest_candidates(
    scores: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_OBSERVATIONS
) -> DataFrame:
    """Prefilter to observations that are the latest for some patient and location, a superset of `current`.

    `current` sorts each task's entire input, which can be gigabytes because scored rows compress so well.
    Finding the latest observations needs three columns and no sort. Hash collisions only retain extra rows.
    """
    location_hash = xxhash64("location_id")
    latest_times = scores.groupBy("patient_id", location_hash.alias("town")).agg(
        F.max("event_time").alias("event_time")
    )
    candidate_keys = materialize(
        latest_times.select(
            xxhash64("town", "event_time").alias("observation")
        ).distinct()
    )
    if candidate_keys.count() <= max_broadcast_rows:
        candidate_keys = broadcast(candidate_keys)
    return scores.join(
        candidate_keys,
        xxhash64(location_hash, "event_time") == col("observation"),
        "left_semi",
    )


def get_risk_states(scores: DataFrame, **cutoffs: datetime) -> DataFrame:
    """Return each patient's current location, score and level, plus their risk state before each cutoff.

    Each keyword names a struct column holding the latest row observed strictly before that cutoff, or
    null if there is none. All cutoffs share one scan and one shuffle.
    """
    state = struct(*RISK_STATE_COLUMNS)
    prior_states = [
        F.max(when(col("event_time") < cutoff, state)).alias(name)
        for name, cutoff in cutoffs.items()
    ]
    per_patient = scores.groupBy("patient_id").agg(
        F.max(state).alias("newest"), *prior_states
    )
    return per_patient.select("patient_id", "newest.*", *cutoffs)


def get_score_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert as current scores, with merge_action 'inserted' or 'updated'.

    `existing` has one row per patient, which is kept on an exact tie. `incoming` is read twice.
    """
    existing_versions = existing.select(
        "patient_id", struct(*RECENCY_COLUMNS).alias("held")
    )
    is_new = col("held").isNull()
    return (
        current(filter_latest_candidates(incoming.to(SCORES)))
        .join(existing_versions, "patient_id", "left")
        .where(is_new | (struct(*RECENCY_COLUMNS) > col("held")))
        .select(
            *SCORES.names,
            when(is_new, "inserted").otherwise("updated").alias("merge_action"),
        )
    )


def aggregate_daily_components(scored: DataFrame) -> DataFrame:
    """Aggregate the final score and its components per patient and UTC event date."""
    return (
        with_partition_date(scored.where(col("event_time").isNotNull()))
        .groupBy("patient_id", "event_date")
        .agg(
            count("*").alias("scored_rows"),
            count_if(scoring.has_risk_level("high")).alias("high_rows"),
            F.max("final_risk_score").alias("peak_score"),
            avg("final_risk_score").alias("avg_score"),
            F.max("ehr_risk_score").alias("ehr_risk_score"),
            avg("weather_risk_score").alias("avg_weather"),
            avg("interaction").alias("avg_interaction"),
            avg("bonus").alias("avg_bonus"),
        )
    )


def rescored(scores: DataFrame, factors: DataFrame) -> DataFrame:
    """Rescore stored rows from their own measures, keeping the previous values as old_score and old_level.

    `factors` holds the cohort's `patient_factor_columns`. Other patients get the level 'dropped' and no score.
    """
    old_scores = scores.withColumnsRenamed(
        {"final_risk_score": "old_score", "final_risk_level": "old_level"}
    )
    scoring_inputs = with_weather_scores(join_lookup(old_scores, factors, "patient_id"))
    level = when(col("ehr_risk_score").isNull(), "dropped").otherwise(
        col("final_risk_level")
    )
    return (
        with_final_score(scoring_inputs)
        .withColumn("final_risk_level", level)
        .select(*SCORES.names, "old_score", "old_level")
    )


def count_level_changes(rescored_df: DataFrame) -> DataFrame:
    """Summarize the output of `rescored` by old and new risk level."""
    return rescored_df.groupBy(
        "old_level", col("final_risk_level").alias("new_level")
    ).agg(
        count("*").alias("scored_rows"),
        count_distinct("patient_id").alias("patients"),
        avg("old_score").alias("avg_old_score"),
        avg("final_risk_score").alias("avg_new_score"),
    )


def totals(scores: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute control totals of scored rows per key, for reconciling two runs."""
    return scores.groupBy(*keys).agg(
        count("*").alias("scored_rows"),
        count_distinct("event_id").alias("events"),
        count_distinct("patient_id").alias("patients"),
        count_if(scoring.has_risk_level("high")).alias("high_rows"),
        F.sum("final_risk_score").alias("score_sum"),
    )
