"""Reconciliation of logged alerts against the scores that triggered them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, struct, when

from airward.functions.times import HOUR, MINUTE, elapsed, period_number
from airward.operators.scores import RISK_STATE_COLUMNS
from airward.operators.sequences import with_earlier_max
from airward.operators.shaping import join_lookup
from airward.session import materialize_as_parquet

_ALERT_KEY = ["patient_id", "alert_time"]


def _join_scores_as_of_alerts(alert_log: DataFrame, scores: DataFrame) -> DataFrame:
    """As-of join each distinct alert to the patient's latest score received by then, in the `known` column.

    Scores and alerts are unioned into one timeline to avoid joining each alert to all of a patient's scores.
    """
    relevant_scores = join_lookup(
        scores, alert_log.select("patient_id").distinct(), "patient_id", how="left_semi"
    )
    score_events = relevant_scores.select(
        "patient_id",
        col("kafka_timestamp").alias("time"),
        struct(*RISK_STATE_COLUMNS).alias("row"),
    )
    alert_events = alert_log.select(
        "patient_id", col("alert_time").alias("time")
    ).distinct()
    timeline = materialize_as_parquet(
        score_events.unionByName(alert_events, allowMissingColumns=True)
    )
    sequenced = timeline.withColumn("turn", struct("time", isnull("row")))
    as_of_states = with_earlier_max(
        sequenced,
        "known",
        col("row"),
        ["patient_id"],
        "turn",
        period_number("time", HOUR),
    )
    return as_of_states.where(isnull("row")).select(
        "patient_id", col("time").alias("alert_time"), "known"
    )


def reconcile(alert_log: DataFrame, scores: DataFrame) -> DataFrame:
    """Validate alerts against the score current at the time, returning one row per patient and alert time.

    The verdict is 'no_score', 'not_high', 'confirmed' if a log row matches that score, or else 'differs'.
    """
    alert_log = alert_log.where(isnotnull("patient_id"))
    compare_cols = ("event_time", "location_id", "final_risk_score")
    is_match = struct(*compare_cols) == struct(
        *(f"known.{name}" for name in compare_cols)
    )
    verdict = (
        when(isnull("known"), "no_score")
        .when(col("known.final_risk_level") != "high", "not_high")
        .when(col("agrees"), "confirmed")
        .otherwise("differs")
    )
    agg_exprs = [
        count("*").alias("log_rows"),
        F.max("final_risk_score").alias("logged_score"),
    ]
    return (
        alert_log.join(_join_scores_as_of_alerts(alert_log, scores), _ALERT_KEY)
        .groupBy(*_ALERT_KEY, "known")
        .agg(*agg_exprs, bool_or(is_match).alias("agrees"))
        .select(
            *[*_ALERT_KEY, "log_rows", "logged_score"],
            col("known.event_id").alias("known_event_id"),
            col("known.final_risk_score").alias("known_score"),
            col("known.final_risk_level").alias("known_level"),
            elapsed("known.kafka_timestamp", "alert_time", MINUTE).alias(
                "delay_minutes"
            ),
            verdict.alias("verdict"),
        )
    )
