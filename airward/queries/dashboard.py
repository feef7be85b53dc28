"""Queries for the dashboard's overview, weather and patient pages."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from airward.operators import air_quality, explorer, locations, population
from airward.operators.features import flag_chronic_conditions
from airward.operators.ranking import top_n
from airward.operators.recency import get_latest_time
from airward.operators.scores import current
from airward.plans import pages
from airward.plans.drill_downs import refresh_drill_downs
from airward.queries.records import load_features, load_residents
from airward.queries.warehouse import create_warehouse
from airward.schemas import DRILL_DOWN_ANSWERS
from airward.session import materialize, new_scratch_path, run_concurrently
from airward.sources import stored
from airward.sources.tables import Tables


def _load_facts_and_latest_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, datetime]:
    facts = Tables(spark, data_dir).score_history
    return facts, get_latest_time(facts)


def _load_current_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return current(tables.score_history), load_features(tables)


def _load_current_and_conditions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return current(tables.score_history), flag_chronic_conditions(
        tables.patients, tables.conditions, tables.towns
    )


def _load_locations(tables: Tables) -> DataFrame:
    return locations.build_location_dimension(load_residents(tables))


def refresh_overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview page's tables and return its headline counts."""
    tables = Tables(spark, data_dir)
    facts = tables.score_history
    conditions = flag_chronic_conditions(
        tables.patients, tables.conditions, tables.towns
    )
    page_dir = new_scratch_path(spark, "overview-page")
    return pages.refresh_overview(
        facts,
        conditions,
        _load_locations(tables),
        tables.alert_log,
        get_latest_time(facts),
        page_dir,
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by current risk level."""
    return population.compute_level_distribution(
        current(Tables(spark, data_dir).score_history)
    )


def risk_transitions_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transitions between risk levels over the last 24 hours."""
    return population.count_transitions(
        population.compute_risk_changes(*_load_facts_and_latest_time(spark, data_dir))
    )


def risk_trend_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by risk level for each of the last 24 hours."""
    return population.count_hourly_levels(*_load_facts_and_latest_time(spark, data_dir))


def fastest_rising_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 patients with the largest score increase over six hours."""
    return population.get_fastest_rising_patients(
        population.compute_risk_changes(*_load_facts_and_latest_time(spark, data_dir))
    )


def risk_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient count and mean score by chronic condition and current risk level."""
    return population.summarize_by_condition(
        *_load_current_and_conditions(spark, data_dir)
    )


def risk_by_condition_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by chronic condition, pivoted on risk level."""
    return population.pivot_levels_by_condition(
        *_load_current_and_conditions(spark, data_dir)
    )


def risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known location's mean current score, the corresponding risk level and patient counts by level."""
    tables = Tables(spark, data_dir)
    return population.risk_map(current(tables.score_history), _load_locations(tables))


def statewide_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the risk map to a statewide score and patient count."""
    return population.summarize_statewide(risk_map(spark, data_dir))


def town_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk map metrics for every town in the lookup table, flagging towns without data."""
    return population.build_town_layer(
        risk_map(spark, data_dir), Tables(spark, data_dir).towns
    )


def risk_weighted_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 locations with the highest patient exposure to air pollution."""
    facts, now = _load_facts_and_latest_time(spark, data_dir)
    return air_quality.get_top_exposure_locations(
        air_quality.compute_daily_means(facts, now), current(facts)
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent scored rows, with timestamps in the display time zone."""
    return population.recent_events(Tables(spark, data_dir).score_history)


def refresh_weather_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather page's tables and count the locations that exceed each air-quality guideline."""
    tables = Tables(spark, data_dir)
    facts = tables.score_history
    page_dir = new_scratch_path(spark, "weather-page")
    breaches = pages.refresh_weather(
        facts, current(facts), _load_locations(tables), get_latest_time(facts), page_dir
    )
    return breaches.drop("share_text")


def pollutant_trend_24h(
    spark: SparkSession, data_dir: str, location_id: str | None = None
) -> DataFrame:
    """Return hourly mean PM2.5, ozone and AQI over the last 24 hours, optionally filtered by location."""
    return air_quality.compute_hourly_trend(
        *_load_facts_and_latest_time(spark, data_dir), location_id
    )


def pollutant_trend_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly pollutant trend per location, with the axis maximum for each chart."""
    return air_quality.compute_hourly_trend_by_location(
        *_load_facts_and_latest_time(spark, data_dir)
    )


def monitored_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known locations that have current scores, for the region picker."""
    tables = Tables(spark, data_dir)
    return population.monitored_locations(
        current(tables.score_history), _load_locations(tables)
    )


def weather_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each location's weather and air quality over the last 24 hours."""
    return air_quality.round_daily_means(
        air_quality.compute_daily_means(*_load_facts_and_latest_time(spark, data_dir))
    )


def worst_air_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 locations with the worst mean AQI in the last 24 hours."""
    return air_quality.get_worst_locations(
        air_quality.compute_daily_means(*_load_facts_and_latest_time(spark, data_dir))
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's continuous periods of PM2.5 above 35 and the patients exposed."""
    return air_quality.find_pollution_episodes(Tables(spark, data_dir).score_history)


def refresh_patient_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every patient's profile and current snapshot as field/value rows."""
    tables = Tables(spark, data_dir)
    current_scores, features = run_concurrently(
        spark,
        lambda: materialize(current(tables.score_history)),
        lambda: materialize(load_features(tables)),
    )
    return pages.refresh_patients(
        current_scores, features, new_scratch_path(spark, "patient-page")
    )


def patient_list(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = (),
    city: str | None = None,
) -> DataFrame:
    """Return up to 1,000 patients at the given levels ('high' by default), highest risk first."""
    return explorer.patient_list(
        *_load_current_and_features(spark, data_dir), levels, city
    )


def patient_list_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1,000 high- and medium-risk patients per city, highest risk first."""
    return explorer.get_top_patients_by_city(
        *_load_current_and_features(spark, data_dir)
    )


def patient_search(spark: SparkSession, data_dir: str, text: str = " A7 ") -> DataFrame:
    """Return up to 50 patients whose ID contains `text`, regardless of risk level or city."""
    return explorer.search(*_load_current_and_features(spark, data_dir), text)


def patient_city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities of the 1,000 highest-scoring patients, for the city filter."""
    tables = Tables(spark, data_dir)
    return explorer.get_city_options(
        current(tables.score_history), load_residents(tables)
    )


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 scored events for each patient."""
    return explorer.history(Tables(spark, data_dir).score_history)


def patient_trend_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's seven-day score trend, falling back to older history if that week has no scores."""
    return explorer.get_weekly_trend(*_load_facts_and_latest_time(spark, data_dir))


def patient_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two pollutants that contribute most to each patient's current risk."""
    return explorer.get_risk_drivers(current(Tables(spark, data_dir).score_history))


def patient_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plain-language assessment and three recommended actions for each patient."""
    return explorer.build_recommendations(
        current(Tables(spark, data_dir).score_history)
    )


def _to_drill_down_response(request_name: str, df: DataFrame) -> DataFrame:
    return df.withColumn("request_name", lit(request_name)).to(DRILL_DOWN_ANSWERS)


def serve_drill_downs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve five drill-down requests from the stored warehouse for its largest city and highest-risk patient."""
    tables = Tables(spark, data_dir)
    warehouse = create_warehouse(spark)
    features, _, now = run_concurrently(
        spark,
        lambda: warehouse.feature_builds.replace(load_features(tables)),
        lambda: warehouse.take_over(tables.score_history),
        lambda: get_latest_time(tables.score_history),
    )
    store = refresh_drill_downs(warehouse, now)
    if (
        top_patient := store.listing.orderBy(
            desc("final_risk_score"), "patient_id"
        ).first()
    ) is None:
        return stored.empty(spark, DRILL_DOWN_ANSWERS)
    city = features.groupBy("city").count().orderBy(desc("count"), "city").first().city
    hourly_trend = store.location_trend(top_patient.location_id)
    column_mapping = {
        "hour_start": "event_time",
        "avg_aqi": "aqi",
        "avg_pm25": "pm25",
        "avg_ozone": "ozone",
    }
    responses = {
        "list": store.patient_list(["medium", "low"], city),
        "search": store.search(top_patient.patient_id[:2]),
        "history": store.history(top_patient.patient_id),
        "trend": store.trend(top_patient.patient_id).withColumnRenamed(
            "point_number", "list_rank"
        ),
        "location": top_n(
            hourly_trend, ["hour_start"], hourly_trend.count()
        ).withColumnsRenamed(column_mapping),
    }
    return reduce(
        DataFrame.union,
        (_to_drill_down_response(*response) for response in responses.items()),
    )
