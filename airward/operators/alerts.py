"""Alert generation for scheduled runs, incoming scores and historical replays."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lead,
    lit,
    struct,
    unix_micros,
)

from airward.functions.scoring import has_risk_level
from airward.functions.times import EPOCH, floor_div, to_microseconds, period_start
from airward.operators.cooldown import compute_firing_times
from airward.operators.population import is_newly_high, compute_risk_changes
from airward.operators.ranking import first_per_key
from airward.operators.recency import since
from airward.operators.scores import RISK_STATE_COLUMNS
from airward.operators.shaping import join_lookup
from airward.schemas import ALERTS, SCORE_ALERTS

ALERT_COOLDOWN = timedelta(hours=24)
RUN_INTERVAL = timedelta(minutes=10)
# A replay processes about a year of ten-minute runs per patient in one pass.
RUNS_PER_PASS = 50_000
# Rows with only an arrival time are smaller, so a pass fits about two years at one per minute.
ARRIVALS_PER_PASS = 1_000_000

_PATIENT_COLUMNS = (
    "patient_id",
    "ehr_risk_score",
    "age",
    "has_asthma",
    "has_copd",
    "uses_oxygen",
)
_TRIGGER_COLUMNS = ("event_id", "event_time", "location_id", "final_risk_score")


def get_due_alerts(
    current_risk: DataFrame, features: DataFrame, alert_log: DataFrame, now: datetime
) -> DataFrame:
    """Return an alert for each high-risk patient in `features` who was not alerted within the cooldown period."""
    recently_alerted = (
        since(alert_log, now - ALERT_COOLDOWN, "alert_time")
        .select("patient_id")
        .distinct()
    )
    return (
        current_risk.where(has_risk_level("high"))
        .join(recently_alerted, "patient_id", "left_anti")
        .join(features.select(*_PATIENT_COLUMNS), "patient_id")
        .withColumn("alert_time", lit(now))
        .to(ALERTS)
    )


def _get_last_alert_times(alert_log: DataFrame) -> DataFrame:
    return alert_log.groupBy("patient_id").agg(
        F.max("alert_time").alias("last_alert_time")
    )


def generate_alerts_on_arrival(scores: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Generate alerts for high-risk scores arriving more than the cooldown period after the patient's last alert.

    Rows with the same patient and arrival time are deduplicated, keeping the highest score. The cooldown
    is applied to distinct arrival times only, and those that fire are joined back to their score rows.
    """
    min_gap_micros = to_microseconds(ALERT_COOLDOWN) + 1
    high_risk = scores.where(has_risk_level("high")).withColumn(
        "fires_at", unix_micros("kafka_timestamp")
    )
    arrival_time = col("fires_at")
    arrival_spans = (
        join_lookup(
            high_risk.select("patient_id", arrival_time).distinct(),
            _get_last_alert_times(alert_log),
            "patient_id",
        )
        .where(
            isnull("last_alert_time")
            | (arrival_time >= unix_micros("last_alert_time") + min_gap_micros)
        )
        .select("patient_id", arrival_time.alias("opens"), arrival_time.alias("closes"))
    )
    alert_keys = ["patient_id", "fires_at"]
    triggers = high_risk.join(
        compute_firing_times(
            arrival_spans,
            "patient_id",
            min_gap_micros,
            spans_per_pass=ARRIVALS_PER_PASS,
        ),
        alert_keys,
    )
    deduplicated = first_per_key(
        triggers, alert_keys, [desc("final_risk_score"), desc("event_id")]
    )
    return deduplicated.withColumnRenamed("kafka_timestamp", "alert_time").to(
        SCORE_ALERTS
    )


def replay_schedule(
    scores: DataFrame, until: datetime, interval: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Replay alerts for runs at every multiple of `interval`, through the first run at or after `until`.

    Runs are never enumerated. Scores are reduced to one row per patient and first run to see them, so
    the number of runs bounds the rows per patient. Each row covers all runs until the patient's next row.
    """
    last_run = -((EPOCH - until) // interval)
    first_visible_run = -floor_div(
        -unix_micros("kafka_timestamp"), to_microseconds(interval)
    )
    patient_window = Window.partitionBy("patient_id").orderBy("opens")
    cumulative_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    high_risk_spans = (
        scores.withColumn("opens", first_visible_run)
        .where(col("opens") <= last_run)
        .groupBy("patient_id", "opens")
        .agg(F.max(struct(*RISK_STATE_COLUMNS)).alias("newest"))
        .select(
            "patient_id",
            "opens",
            coalesce(lead("opens").over(patient_window) - 1, lit(last_run)).alias(
                "closes"
            ),
            F.max("newest").over(cumulative_window).alias("standing"),
        )
        .select("patient_id", "opens", "closes", "standing.*")
        .where(has_risk_level("high"))
        .select("patient_id", "opens", "closes", *_TRIGGER_COLUMNS)
    )
    alerts = compute_firing_times(
        high_risk_spans,
        "patient_id",
        ALERT_COOLDOWN // interval + 1,
        spans_per_pass=RUNS_PER_PASS,
    )
    return alerts.withColumn("alert_time", period_start(col("fires_at"), interval)).to(
        SCORE_ALERTS
    )


def get_outreach_status(
    scores: DataFrame, alert_log: DataFrame, now: datetime
) -> DataFrame:
    """Return patients who became high risk in the last day, flagging those alerted within the cooldown period."""
    was_alerted = coalesce(col("last_alert_time") >= now - ALERT_COOLDOWN, lit(False))
    return (
        compute_risk_changes(scores, now)
        .where(is_newly_high())
        .select("patient_id", "location_id", "final_risk_score", "from_level")
        .join(_get_last_alert_times(alert_log), "patient_id", "left")
        .withColumn("alerted_24h", was_alerted)
    )
