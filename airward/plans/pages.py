"""Jobs that precompute the tables for the dashboard's three pages.

A refresh writes all of a page's DataFrames to a new commit directory, using one file listing per input
and one value of `now`, so `read_latest_frames` always returns a consistent snapshot.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airward.functions.times import DAY
from airward.operators import air_quality, digest, explorer, population, scores
from airward.operators.recency import since
from airward.plans.warehouse import Warehouse
from airward.session import materialize, run_concurrently
from airward.sources import files, stored
from airward.sources.stored import Commits

OVERVIEW_LIST_LIMIT = 10


def stage_frame(
    spark: SparkSession, page_dir: str, name: str, df: DataFrame
) -> DataFrame:
    """Stage a DataFrame for the next `publish` commit and return the stored copy for downstream use."""
    commits = Commits(spark, page_dir)
    return stored.replace(df, files.join_path(commits.folder(commits.upcoming()), name))


def publish(
    spark: SparkSession, page_dir: str, **frames: DataFrame
) -> dict[str, DataFrame]:
    """Write the DataFrames as one atomic commit and return the stored copies."""
    commits = Commits(spark, page_dir)
    commit = commits.upcoming()
    output_dirs = {
        name: files.join_path(commits.folder(commit), name) for name in frames
    }
    written = run_concurrently(
        spark,
        *[partial(stored.replace, frames[name], output_dirs[name]) for name in frames],
    )
    commits.finish(commit)
    return dict(zip(frames, written))


def read_latest_frames(
    spark: SparkSession, page_dir: str, *names: str
) -> list[DataFrame]:
    """Read the named DataFrames from a page's last completed refresh."""
    commits = Commits(spark, page_dir)
    if (last_commit := commits.last()) is None:
        raise FileNotFoundError(f"{page_dir} has not been refreshed yet")
    return [
        spark.read.parquet(
            files.literal(files.join_path(commits.folder(last_commit), name))
        )
        for name in names
    ]


def refresh_overview(
    facts: DataFrame,
    features: DataFrame,
    locations: DataFrame,
    alert_log: DataFrame,
    now: datetime,
    page_dir: str,
    recent_facts: DataFrame | None = None,
) -> DataFrame:
    """Write the overview page and return its headline counts.

    The history is reduced to one row per patient once and reused for six outputs. Recent events
    are selected from `recent_facts` if provided.
    """
    risk_changes = materialize(population.compute_risk_changes(facts, now))
    recent_alerts = digest.recent_alerts(alert_log)
    return publish(
        facts.sparkSession,
        page_dir,
        headline=population.compute_headline_counts(risk_changes, recent_alerts),
        risk_distribution=population.compute_level_distribution(risk_changes),
        risk_trend_24h=population.count_hourly_levels(facts, now),
        risk_map=population.risk_map(risk_changes, locations),
        risk_by_condition_pivot=population.pivot_levels_by_condition(
            risk_changes, features
        ),
        risk_weighted_exposure=air_quality.get_top_exposure_locations(
            air_quality.compute_daily_means(facts, now),
            risk_changes,
            OVERVIEW_LIST_LIMIT,
        ),
        fastest_rising_patients=population.get_fastest_rising_patients(
            risk_changes, OVERVIEW_LIST_LIMIT
        ),
        recent_alerts=recent_alerts,
        recent_events=population.recent_events(
            facts if recent_facts is None else recent_facts
        ),
    )["headline"]


def refresh_weather(
    facts: DataFrame,
    current_scores: DataFrame,
    locations: DataFrame,
    now: datetime,
    page_dir: str,
) -> DataFrame:
    """Write the weather page and return the number of locations that exceed each guideline."""
    daily_means = materialize(air_quality.compute_daily_means(facts, now))
    return publish(
        facts.sparkSession,
        page_dir,
        guideline_breaches=air_quality.count_guideline_breaches(daily_means),
        weather_by_location=air_quality.round_daily_means(daily_means),
        worst_air_locations=air_quality.get_worst_locations(daily_means),
        pollutant_trend_24h=air_quality.compute_hourly_trend(facts, now),
        monitored_locations=population.monitored_locations(current_scores, locations),
    )["guideline_breaches"]


def refresh_patients(
    current_scores: DataFrame, features: DataFrame, page_dir: str
) -> DataFrame:
    """Write every patient's page and return the field/value rows. `current_scores` is read three times."""
    return publish(
        current_scores.sparkSession,
        page_dir,
        patient_fields=explorer.build_page_fields(current_scores, features),
        patient_risk_drivers=explorer.get_risk_drivers(current_scores),
        patient_advice=explorer.build_recommendations(current_scores),
    )["patient_fields"]


def _filter_recent_facts(facts: DataFrame, now: datetime) -> DataFrame:
    """Filter to the shortest lookback (1, 7 or 30 days) that fills the recent events list, or return all facts."""
    for lookback_days in (1, 7, 30):
        recent_facts = since(facts, now - lookback_days * DAY)
        if (
            recent_facts.limit(population.RECENT_EVENTS_LIMIT).count()
            == population.RECENT_EVENTS_LIMIT
        ):
            return recent_facts
    return facts


def refresh_all(warehouse: Warehouse, pages_dir: str, now: datetime) -> None:
    """Refresh the overview, weather and patient pages from two days of scores and one older row per patient.

    Fails without publishing anything if the warehouse's features or locations have not been built yet.
    """
    features = warehouse.feature_builds.read_required()
    locations = warehouse.location_builds.read_required()
    facts = warehouse.condensed.since((now - DAY).astimezone(timezone.utc).date())
    current_scores = materialize(scores.current(facts))
    recent_facts = _filter_recent_facts(warehouse.facts.read(), now)
    refresh_overview(
        facts,
        features,
        locations,
        warehouse.alerts.read(),
        now,
        files.join_path(pages_dir, "overview"),
        recent_facts,
    )
    refresh_weather(
        facts, current_scores, locations, now, files.join_path(pages_dir, "weather")
    )
    refresh_patients(current_scores, features, files.join_path(pages_dir, "patients"))


def read_patient_page(spark: SparkSession, page_dir: str, patient_id: str) -> DataFrame:
    """Read a patient's page fields. Rows are sorted by ID, so Parquet statistics enable data skipping."""
    [fields] = read_latest_frames(spark, page_dir, "patient_fields")
    return fields.where(col("patient_id") == patient_id)
