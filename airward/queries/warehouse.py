"""Queries on the fact table and the alert log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airward.functions.times import HOUR
from airward.operators import alerts, audits, digest, scores, sketches
from airward.operators.fanout import ScoringCohort
from airward.operators.recency import get_latest_time
from airward.operators.reconciliation import reconcile
from airward.plans import backfills, patient_tables, weather_feed
from airward.plans.bootstrap import Deployment
from airward.plans.live_loop import LiveLoop
from airward.plans.warehouse import Warehouse, create_current_view
from airward.queries.records import load_cohort, load_features, load_residents
from airward.schemas import ALERTS
from airward.session import new_scratch_path, run_concurrently
from airward.sources import stored
from airward.sources.tables import Tables
from airward.sources.topics import FolderTopic


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def bootstrap_and_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the full system from the stored scores and alerts, and return its row counts."""
    tables = Tables(spark, data_dir)
    deployment = Deployment(
        spark,
        new_scratch_path(spark, "system"),
        FolderTopic(tables.path("weather_messages")),
    )
    return deployment.start(
        tables.extracts(),
        tables.towns,
        earlier_scores=tables.score_history,
        earlier_alerts=tables.alert_log,
    )


def poll_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live loop six hours before the last poll and at the last poll, returning alerts from both rounds."""
    tables = Tables(spark, data_dir)
    loop = LiveLoop(spark, new_scratch_path(spark, "live-loop"))
    payloads = tables.provider_payloads
    responses = tables.geocode_responses
    build, *_ = run_concurrently(
        spark,
        lambda: patient_tables.build_features(
            spark, tables.extracts(), loop.features_dir, tables.towns
        ),
        lambda: loop.warehouse.take_over(tables.score_history, tables.alert_log),
        lambda: weather_feed.refresh_cache(
            responses, loop.cache_dir, tables.geocode_cache
        ),
    )
    round_alerts = [stored.empty(spark, ALERTS)]
    if build.summary["all"].patient_count and not payloads.isEmpty():
        patient_tables.build_manifest(spark, build.features, loop.manifest_dir)
        last_poll = get_latest_time(payloads, "polled_at")
        round_alerts = [
            loop.turn(payloads, responses, now)
            for now in (last_poll - 6 * HOUR, last_poll)
        ]
    numbered_alerts = (
        df.select(lit(number).alias("round_number"), "*")
        for number, df in enumerate(round_alerts, 1)
    )
    return reduce(DataFrame.union, numbered_alerts)


def warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle that loads the score files and features into a warehouse seeded with the alert log."""
    tables = Tables(spark, data_dir)
    warehouse = create_warehouse(spark)
    features_dir = new_scratch_path(spark, "features")
    run_concurrently(
        spark,
        lambda: stored.replace(load_features(tables), features_dir),
        lambda: warehouse.take_over(alert_log=tables.alert_log),
    )
    return warehouse.run_cycle(tables.path("score_history"), features_dir)


def batch_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's retained messages in one batch, producing the same rows as the scoring stream."""
    tables = Tables(spark, data_dir)
    return ScoringCohort(load_cohort(tables)).score_in_batch(tables.weather_messages)


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest scored row and register the result as the `current_scores` view."""
    return create_current_view(Tables(spark, data_dir).score_history)


def merge_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest scores from the history, then upsert new scores computed from the topic."""
    warehouse = create_warehouse(spark)
    _, new_scores = run_concurrently(
        spark,
        lambda: warehouse.latest.upsert(
            scores.current(Tables(spark, data_dir).score_history)
        ),
        lambda: batch_risk_scores(spark, data_dir),
    )
    return warehouse.merge_latest(new_scores).select(
        *["patient_id", "event_id", "event_time", "kafka_timestamp", "location_id"],
        *["final_risk_score", "final_risk_level", "merge_action"],
    )


def refresh_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the location dimension from the validated patients."""
    return create_warehouse(spark).refresh_locations(
        load_residents(Tables(spark, data_dir))
    )


def orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored rows that reference an unknown location or patient, per location."""
    tables = Tables(spark, data_dir)
    return audits.find_orphan_scores(tables.score_history, load_residents(tables))


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the warehouse's size and freshness."""
    tables = Tables(spark, data_dir)
    facts = tables.score_history
    return audits.get_warehouse_status(
        facts, load_residents(tables), tables.alert_log, get_latest_time(facts)
    )


def backfill_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the topic's retained messages and store each component's contribution per patient and day."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "score-components")
    return backfills.backfill_components(
        tables.weather_messages, load_cohort(tables), output_dir
    )


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored history with the rebuilt cohort and count risk level changes."""
    tables = Tables(spark, data_dir)
    return backfills.rescore(
        tables.score_history, load_cohort(tables), new_scratch_path(spark, "rescored")
    ).changes


def approx_patients_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per risk level by day and trailing week, from stored daily sketches."""
    facts = Tables(spark, data_dir).score_history
    return sketches.estimate_weekly_reach(
        backfills.summarize_reach(facts, new_scratch_path(spark, "daily-reach"))
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's median and upper score percentiles over all history."""
    return sketches.estimate_score_percentiles(Tables(spark, data_dir).score_history)


def generate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an alert for each high-risk patient with no alert in the last 24 hours."""
    tables = Tables(spark, data_dir)
    facts = tables.score_history
    warehouse = create_warehouse(spark)
    _, features, now = run_concurrently(
        spark,
        lambda: warehouse.take_over(alert_log=tables.alert_log),
        lambda: load_features(tables),
        lambda: get_latest_time(facts),
    )
    return warehouse.raise_alerts(scores.current(facts), features, now)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest of the last run's alerts and write it to an outbox."""
    alert_log = Tables(spark, data_dir).alert_log
    return create_warehouse(spark).post_digest(
        alert_log, get_latest_time(alert_log, "alert_time")
    )


def alert_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five locations with the most alerts in the last run."""
    alert_log = Tables(spark, data_dir).alert_log
    return digest.top_locations(alert_log, get_latest_time(alert_log, "alert_time"))


def alert_worst_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five alerts with the highest risk scores in the last run."""
    alert_log = Tables(spark, data_dir).alert_log
    return digest.get_highest_risk_alerts(
        alert_log, get_latest_time(alert_log, "alert_time")
    )


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent alerts, with timestamps in the display time zone."""
    return digest.recent_alerts(Tables(spark, data_dir).alert_log)


def newly_high_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients who became high risk in the last 24 hours, and whether each was alerted."""
    tables = Tables(spark, data_dir)
    return alerts.get_outreach_status(
        tables.score_history, tables.alert_log, get_latest_time(tables.score_history)
    )


def alert_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert counts and 24-hour cooldown violations per patient."""
    return audits.audit_alert_cooldown(Tables(spark, data_dir).alert_log)


def alert_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the alerts that a run every ten minutes would have raised over the full history."""
    facts = Tables(spark, data_dir).score_history
    return alerts.replay_schedule(facts, get_latest_time(facts))


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each logged alert against the score that was current at alert time."""
    tables = Tables(spark, data_dir)
    return reconcile(tables.alert_log, tables.score_history)
