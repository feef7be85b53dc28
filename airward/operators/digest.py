"""Alert log summaries and digest messages for responders."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from airward.functions.decimals import rounded_mean
from airward.functions.times import second_text
from airward.functions.wording import join_flag_names, format_template
from airward.operators.ranking import top_n
from airward.operators.recency import since

# Lookback window for attributing alerts to a run.
NEW_ALERT_WINDOW = timedelta(minutes=15)

CASE_FLAG_LABELS = {"has_asthma": "asthma", "has_copd": "COPD", "uses_oxygen": "O2"}


def _filter_new_alerts(alert_log: DataFrame, run_time: datetime) -> DataFrame:
    return since(alert_log, run_time - NEW_ALERT_WINDOW, "alert_time")


def recent_alerts(alert_log: DataFrame, limit: int = 500) -> DataFrame:
    """Return the most recent alerts, with the alert time formatted in the display time zone."""
    display_cols = [
        "patient_id",
        "location_id",
        "age",
        "has_asthma",
        "has_copd",
        "uses_oxygen",
    ]
    display_cols += [
        "ehr_risk_score",
        "weather_risk_score",
        "final_risk_score",
        "aqi",
        "pm25",
        "ozone",
    ]
    latest_alerts = top_n(
        alert_log, [desc("alert_time"), *map(asc_nulls_last, display_cols)], limit
    )
    local_time = second_text("alert_time").alias("alert_time_local")
    return latest_alerts.select("list_rank", "alert_time", local_time, *display_cols)


def top_locations(
    alert_log: DataFrame, run_time: datetime, limit: int = 5
) -> DataFrame:
    """Return the locations with the most new alerts."""
    location_stats = (
        _filter_new_alerts(alert_log, run_time)
        .groupBy("location_id")
        .agg(
            count("*").alias("patients"),
            rounded_mean("final_risk_score", 1).alias("avg_score"),
            rounded_mean("aqi", 0).cast("int").alias("avg_aqi"),
        )
    )
    return top_n(location_stats, [desc("patients"), "location_id"], limit)


def get_highest_risk_alerts(
    alert_log: DataFrame, run_time: datetime, limit: int = 5
) -> DataFrame:
    """Return the new alerts with the highest risk scores, including each patient's conditions."""
    new_alerts = _filter_new_alerts(alert_log, run_time).select(
        *[
            "patient_id",
            "location_id",
            "final_risk_score",
            "ehr_risk_score",
            "weather_risk_score",
        ],
        *[
            "aqi",
            "age",
            join_flag_names(CASE_FLAG_LABELS, "+", "none").alias("flag_text"),
        ],
    )
    return top_n(
        new_alerts,
        [desc("final_risk_score"), *map(asc_nulls_last, new_alerts.columns)],
        limit,
    )


def _aggregate_section(ranked: DataFrame, key: str, line: Column) -> Column:
    """Return a scalar subquery that collects a small ranked DataFrame's keys and text lines in rank order."""
    entry = struct("list_rank", col(key).alias("key"), line.alias("line"))
    return ranked.agg(sort_array(collect_list(entry))).scalar()


def build_digest_message(
    alert_log: DataFrame, run_time: datetime, dashboard_url: str | None = None
) -> DataFrame:
    """Build a single-row digest of a run's new alerts. The result is empty if there are no new alerts."""
    location_line = format_template(
        "  %s: %s alerted, mean score %s, mean AQI %s",
        "location_id",
        "patients",
        "avg_score",
        "avg_aqi",
    )
    patient_line = format_template(
        "  %s in %s, age %s, conditions %s: score %s (records %s, weather %s), AQI %s",
        *["patient_id", "location_id", "age", "flag_text"],
        *["final_risk_score", "ehr_risk_score", "weather_risk_score", "aqi"],
    )
    run_time_text = f"{run_time.astimezone(timezone.utc):%Y-%m-%d %H:%M} UTC"
    body = format_template(
        f"New high-risk alerts at {run_time_text}: %s\n\nMost affected locations\n%s\n\nHighest scores\n%s",
        "new_alerts",
        array_join("places.line", "\n"),
        array_join("cases.line", "\n"),
    )
    if dashboard_url:
        body = concat(body, lit(f"\n\nMore at {dashboard_url}"))
    return (
        _filter_new_alerts(alert_log, run_time)
        .agg(count("*").alias("new_alerts"))
        .where(col("new_alerts") > 0)
        .withColumn(
            "places",
            _aggregate_section(
                top_locations(alert_log, run_time), "location_id", location_line
            ),
        )
        .withColumn(
            "cases",
            _aggregate_section(
                get_highest_risk_alerts(alert_log, run_time), "patient_id", patient_line
            ),
        )
        .select(
            lit(run_time).alias("run_time"),
            "new_alerts",
            format_template(
                f"[RESPIRATORY ALERT] %s new HIGH-risk patients — {run_time_text}",
                "new_alerts",
            ).alias("subject"),
            array_join("places.key", ",").alias("top_locations"),
            array_join("cases.key", ",").alias("worst_patients"),
            body.alias("body"),
        )
    )
