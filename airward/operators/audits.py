"""Data quality checks for the extracts, the Kafka topic, the fact table and the alert log."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    input_file_name,
    isnull,
    length,
    lit,
    nullif,
    struct,
    unix_micros,
    when,
)

from airward.functions.scoring import has_risk_level
from airward.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_div,
    to_microseconds,
    format_local_minute,
    period_number,
)
from airward.operators.alerts import ALERT_COOLDOWN
from airward.operators.events import (
    ACCEPTED_VERDICTS,
    KAFKA_POSITION_COLUMNS,
    with_verdict,
)
from airward.operators.features import Extracts
from airward.operators.sequences import with_earlier_max, with_previous
from airward.session import materialize

STALE_AFTER = timedelta(minutes=60)
OFFSETS_PER_BUCKET = 100_000

# Ages in minutes below which the latest event's status is green, and an event's or alert's is amber.
GREEN_MINUTES = 10
AMBER_MINUTES = 60

# The (patient ID, date, free text) columns to profile in each extract.
_PROFILED_COLUMNS = {
    "patients": ("id", "birthdate", "city"),
    "conditions": ("patient", "start_date", "description"),
    "encounters": ("patient", "encounter_date", "description"),
    "medications": ("patient", "start_date", "description"),
}


def profile_extracts(extracts: Extracts) -> DataFrame:
    """Compute control totals for each modern-format extract, to verify that a delivery was read completely."""
    profiles = [
        getattr(extracts, name).agg(
            lit(name).alias("extract_name"),
            count("*").alias("total_rows"),
            count_distinct(nullif(patient_col, lit(""))).alias("patients"),
            count_if(isnull(date_col)).alias("undated_rows"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            coalesce(F.sum(length(text_col)), lit(0)).alias("text_chars"),
        )
        for name, (patient_col, date_col, text_col) in _PROFILED_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def count_table_rows(tables: dict[str, DataFrame], *extra_aggs: Column) -> DataFrame:
    """Return one row per table with its name, any extra aggregates and its row count."""
    counts = [
        df.agg(
            lit(name).alias("table_name"), *extra_aggs, count("*").alias("total_rows")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def audit_daily_partitions(
    before: DataFrame, after: DataFrame, today: date
) -> DataFrame:
    """Return current control totals and before/after file counts for each daily partition of the fact table."""
    day = coalesce(col("event_date").cast("string"), lit("untimed"))
    before, after = (
        df.withColumns({"event_day": day, "file": input_file_name()})
        for df in (before, after)
    )
    totals = after.groupBy("event_day").agg(
        coalesce(F.max("event_date") < today, lit(False)).alias("is_closed"),
        count_distinct(period_number("kafka_timestamp", HOUR)).alias("deliveries"),
        count("*").alias("total_rows"),
        count_distinct("patient_id").alias("patients"),
        F.sum("final_risk_score").alias("score_sum"),
    )
    for name, df in (("files_before", before), ("files_after", after)):
        totals = totals.join(
            df.groupBy("event_day").agg(count_distinct("file").alias(name)),
            "event_day",
            "left",
        )
    return totals


def _with_previous_time(df: DataFrame, key: str, time_col: str) -> DataFrame:
    return with_previous(df, "previous", key, time_col, period_number(time_col, HOUR))


def count_messages_by_verdict(classified_messages: DataFrame) -> DataFrame:
    """Return the message count and offset range per Kafka partition and verdict."""
    return classified_messages.groupBy("kafka_partition", "verdict").agg(
        count("*").alias("message_count"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def count_replayed_messages(
    messages: DataFrame, replayed: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the replay's start offset and its input and output counts for every partition of a topic."""
    input_stats = (
        with_verdict(replayed)
        .groupBy("kafka_partition")
        .agg(
            F.min("kafka_offset").alias("start_offset"),
            count("*").alias("messages_read"),
            count_if(col("verdict").isin(*ACCEPTED_VERDICTS)).alias("events_decoded"),
        )
    )
    output_stats = scores.groupBy("kafka_partition").agg(
        count("*").alias("scored_rows"),
        count_if(has_risk_level("high")).alias("high_rows"),
    )
    return (
        messages.select("kafka_partition")
        .distinct()
        .join(input_stats, "kafka_partition", "left")
        .join(output_stats, "kafka_partition", "left")
        .fillna(0, ["messages_read", "events_decoded", "scored_rows", "high_rows"])
    )


def audit_topic_order(events: DataFrame) -> DataFrame:
    """Report each location's Kafka partition count, duplicate and out-of-order events, and maximum delay."""
    events = materialize(
        events.select(
            *KAFKA_POSITION_COLUMNS,
            "kafka_timestamp",
            "location_id",
            "event_id",
            "event_time",
        )
    )
    partition_keys = ["location_id", "kafka_partition"]
    offset_bucket = floor_div(col("kafka_offset"), OFFSETS_PER_BUCKET)
    delivery_stats = (
        with_earlier_max(
            events,
            "newest_before",
            col("event_time"),
            partition_keys,
            "kafka_offset",
            offset_bucket,
        )
        .groupBy("location_id")
        .agg(
            count("*").alias("message_count"),
            count_distinct("kafka_partition").alias("partition_count"),
            count_if(col("event_time") < col("newest_before")).alias("out_of_order"),
            F.max(elapsed("event_time", "kafka_timestamp", SECOND)).alias(
                "max_delay_seconds"
            ),
        )
    )
    duplicate_count = (count("event_id") - count_distinct("event_id")).alias(
        "resent_count"
    )
    return delivery_stats.join(
        events.groupBy("location_id").agg(duplicate_count), "location_id"
    ).select(
        "location_id",
        "message_count",
        "partition_count",
        "resent_count",
        "out_of_order",
        "max_delay_seconds",
    )


def audit_weather_coverage(
    events: DataFrame, cohort: DataFrame, now: datetime
) -> DataFrame:
    """Classify weather coverage as 'fresh', 'stale' or 'never' (no data) for each town with cohort patients."""
    event_times = events.select("location_id", "event_time").dropna().distinct()
    observation_stats = (
        _with_previous_time(event_times, "location_id", "event_time")
        .groupBy("location_id")
        .agg(
            count("*").alias("observations"),
            F.max("event_time").alias("last_observed"),
            F.max(elapsed("previous", "event_time", MINUTE)).alias(
                "longest_gap_minutes"
            ),
        )
    )
    last_observed = col("last_observed")
    coverage = (
        when(last_observed.isNull(), "never")
        .when(last_observed > now - STALE_AFTER, "fresh")
        .otherwise("stale")
    )
    return (
        cohort.groupBy("location_id")
        .agg(count("*").alias("cohort_patients"))
        .join(observation_stats, "location_id", "left")
        .fillna(0, ["observations"])
        .withColumn("coverage", coverage)
    )


def audit_alert_cooldown(alert_log: DataFrame) -> DataFrame:
    """Count each patient's alerts and cooldown violations."""
    alert_times = (
        alert_log.where(col("patient_id").isNotNull())
        .groupBy("patient_id", "alert_time")
        .agg(count("*").alias("copies"), F.max("final_risk_score").alias("peak_score"))
    )
    within_cooldown = unix_micros("alert_time") - unix_micros(
        "previous"
    ) <= to_microseconds(ALERT_COOLDOWN)
    gap_minutes = when(col("copies") > 1, 0).otherwise(
        elapsed("previous", "alert_time", MINUTE)
    )
    return (
        _with_previous_time(alert_times, "patient_id", "alert_time")
        .groupBy("patient_id")
        .agg(
            F.sum("copies").alias("alert_count"),
            F.min("alert_time").alias("first_alert"),
            F.max("alert_time").alias("last_alert"),
            F.max("peak_score").alias("peak_score"),
            (F.sum(col("copies") - 1) + count_if(within_cooldown)).alias("too_soon"),
            F.min(gap_minutes).alias("shortest_gap_minutes"),
        )
    )


def find_orphan_scores(scores: DataFrame, patients: DataFrame) -> DataFrame:
    """Find fact table locations that are missing from `patients` or have rows for unknown patient IDs."""

    def build_key_lookup(key: str, flag_col: str) -> DataFrame:
        return patients.select(key).distinct().withColumn(flag_col, lit(True))

    is_unknown_patient = col("patient_known").isNull()
    location_stats = (
        scores.groupBy("location_id", "patient_id")
        .count()
        .join(build_key_lookup("patient_id", "patient_known"), "patient_id", "left")
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(is_unknown_patient, col("count")).otherwise(0)).alias(
                "unknown_patient_rows"
            ),
            count_if(is_unknown_patient).alias("unknown_patients"),
        )
    )
    return (
        build_key_lookup("location_id", "location_known")
        .join(location_stats, "location_id", "right")
        .fillna(False, ["location_known"])
        .where(~col("location_known") | (col("unknown_patients") > 0))
    )


def _format_display_time(time_col: str) -> Column:
    return coalesce(concat(format_local_minute(time_col), lit(" CT")), lit("n/a"))


def get_warehouse_status(
    scores: DataFrame, patients: DataFrame, alert_log: DataFrame, now: datetime
) -> DataFrame:
    """Return a single-row summary of the warehouse's row counts and data freshness."""
    alert_stats = struct(
        count("*").alias("total_alerts"), F.max("alert_time").alias("latest_alert")
    )
    table_stats = (
        scores.agg(
            count("*").alias("total_events"), F.max("event_time").alias("latest_event")
        )
        .withColumn("total_patients", patients.agg(count("*")).scalar())
        .withColumn("alerts", alert_log.agg(alert_stats).scalar())
        .select("total_events", "latest_event", "total_patients", "alerts.*")
    )
    age_minutes = elapsed("latest_event", lit(now), MINUTE)
    freshness = (
        when(age_minutes.isNull(), "no events")
        .when(age_minutes < 60, format_string("%dm ago", age_minutes))
        .otherwise(format_string("%dh ago", floor_div(age_minutes, 60)))
    )
    event_color = (
        when(age_minutes.isNull(), "gray")
        .when(age_minutes < GREEN_MINUTES, "green")
        .when(age_minutes < AMBER_MINUTES, "amber")
        .otherwise("red")
    )
    alert_is_recent = elapsed("latest_alert", lit(now), MINUTE) < AMBER_MINUTES
    return table_stats.withColumns(
        {
            "latest_event_text": _format_display_time("latest_event"),
            "latest_alert_text": _format_display_time("latest_alert"),
            "event_age_minutes": age_minutes,
            "freshness": freshness,
            "event_color": event_color,
            "alert_color": when(alert_is_recent, "amber").otherwise("gray"),
        }
    )
