"""CLI commands. Each command is a function whose keyword-only parameters become its options."""

import inspect
import json
from collections.abc import Callable
from datetime import date, datetime, timezone
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from airward import schemas
from airward.models import aqi, emergency
from airward.operators import audits, events, geocoding, locations
from airward.operators.records import LOOKBACK_DAYS
from airward.plans import backfills, pages, patient_tables, weather_feed
from airward.plans.bootstrap import Deployment
from airward.plans.drill_downs import DrillDownStore, refresh_drill_downs
from airward.plans.live_loop import LiveLoop
from airward.plans.warehouse import Warehouse
from airward.queries import catalog
from airward.sources import files, stored
from airward.sources.extracts import CsvExport, read_towns
from airward.sources.geocache import read_cache_files
from airward.sources.manifest import read_locations_to_poll
from airward.sources.staging import read_parquet_stream
from airward.sources.topics import open_topic
from airward.streaming import live_tables
from airward.streaming.scoring import ScoringStream

COMMANDS: list[Callable[..., DataFrame | None]] = []


def command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    """Register a function as a CLI command. If it returns a DataFrame, the CLI shows the first rows."""
    COMMANDS.append(function)
    return function


@command
def build_features(
    spark: SparkSession,
    *,
    input_dir: str,
    output_dir: str,
    towns: str,
    lookback_days: int = LOOKBACK_DAYS,
    reference_date: date | None = None,
    lenient: bool = False,
) -> None:
    """Build the scored feature table and the cohort table from CSV extracts."""
    valid_towns = read_towns(spark, towns)
    patient_tables.build_features(
        spark,
        input_dir,
        output_dir,
        valid_towns,
        lookback_days,
        reference_date,
        lenient,
    )


@command
def build_baseline(
    spark: SparkSession,
    *,
    input_dir: str,
    output_dir: str,
    run_date: date | None = None,
) -> None:
    """Build the coarse baseline table from the patient and condition extracts."""
    patient_tables.build_baseline(spark, input_dir, output_dir, run_date)


@command
def inspect_table(spark: SparkSession, *, table_dir: str) -> DataFrame:
    """Show a patient table's size, columns and first ten patients."""
    return patient_tables.inspect_table(spark, table_dir)


@command
def build_manifest(spark: SparkSession, *, input_dir: str, output_dir: str) -> None:
    """Aggregate a feature or baseline table into the CSV location manifest."""
    patient_tables.build_manifest(spark, input_dir, output_dir)


@command
def poll_targets(
    spark: SparkSession, *, manifest_dir: str, output_dir: str, min_patients: int = 1
) -> DataFrame:
    """Write the locations to poll, each with its geocoding query."""
    return stored.create(
        locations.get_poll_targets(
            read_locations_to_poll(spark, manifest_dir, min_patients)
        ),
        output_dir,
    )


@command
def refresh_geocodes(
    spark: SparkSession, *, responses: str, cache_dir: str
) -> DataFrame:
    """Add geocoding responses to the geocode cache, and write unresolved locations alongside it."""
    return weather_feed.refresh_cache(
        stored.read(spark, responses, schemas.GEOCODE_RESPONSES), cache_dir
    ).unresolved


@command
def publish(
    spark: SparkSession,
    *,
    payloads: str,
    cache_dir: str,
    manifest_dir: str,
    topic: str,
    min_patients: int = 1,
    dry_run: bool = False,
) -> DataFrame:
    """Publish provider payloads as weather events, or preview them with --dry-run."""
    payloads_df = stored.read(spark, payloads, schemas.PROVIDER_PAYLOADS)
    geocodes_df = geocoding.parse_cache_entries(read_cache_files(spark, cache_dir))
    result = weather_feed.publish_events(
        payloads_df, geocodes_df, manifest_dir, open_topic(topic), min_patients, dry_run
    )
    return result.messages if dry_run else result.skipped


@command
def score(
    spark: SparkSession,
    *,
    topic: str,
    cohort_dir: str,
    output_dir: str,
    restart_dir: str,
    start: str = "latest",
    drain: bool = False,
) -> None:
    """Score every cohort patient against each incoming weather event for their town."""
    if start not in ("earliest", "latest"):
        start = {
            int(partition): offset for partition, offset in json.loads(start).items()
        }
    ScoringStream(open_topic(topic), cohort_dir, output_dir, restart_dir, start).run(
        spark, continuous=not drain
    )


@command
def follow_topic(
    spark: SparkSession,
    *,
    table: Literal["hourly", "distinct"],
    topic: str,
    output_dir: str,
    drain: bool = False,
) -> None:
    """Stream the topic into the hourly pollutant aggregates or the deduplicated events table."""
    job = {
        "hourly": live_tables.HourlyPollutants,
        "distinct": live_tables.DistinctEvents,
    }[table](spark, output_dir)
    messages_df = open_topic(topic).stream(
        spark, "earliest", files.join_path(output_dir, "_start")
    )
    job.follow(messages_df, continuous=not drain).awaitTermination()


@command
def follow_scores(
    spark: SparkSession,
    *,
    table: Literal["current", "alerts"],
    scored_dir: str,
    output_dir: str,
    drain: bool = False,
) -> None:
    """Stream the scoring output into the current scores table or the on-arrival alerts table."""
    job = {"current": live_tables.CurrentScores, "alerts": live_tables.ArrivalAlerts}[
        table
    ](spark, output_dir)
    job.follow(
        read_parquet_stream(spark, scored_dir, schemas.SCORES), continuous=not drain
    ).awaitTermination()


@command
def follow_provider(
    spark: SparkSession,
    *,
    payloads: str,
    cache_dir: str,
    output_dir: str,
    drain: bool = False,
) -> None:
    """Stream a directory of provider payloads into a table with one reading per poll."""
    geocodes_df = geocoding.parse_cache_entries(read_cache_files(spark, cache_dir))
    payloads_df = read_parquet_stream(spark, payloads, schemas.PROVIDER_PAYLOADS)
    live_tables.ProviderReadings(spark, output_dir, geocodes_df).follow(
        payloads_df, continuous=not drain
    ).awaitTermination()


@command
def cycle(
    spark: SparkSession,
    *,
    warehouse: str,
    staged_scores: str,
    staged_features: str,
    now: datetime | None = None,
    dashboard_url: str | None = None,
) -> DataFrame:
    """Load staged data, raise alerts and post the digest. Intended to run every ten minutes."""
    return Warehouse(spark, warehouse, dashboard_url).run_cycle(
        staged_scores, staged_features, now or _utc_now()
    )


@command
def reload_features(
    spark: SparkSession, *, warehouse: str, staged_features: str
) -> DataFrame:
    """Fully reload the warehouse's feature table and show patient risk level transitions."""
    return Warehouse(spark, warehouse).reload_features(staged_features)


@command
def refresh_pages(
    spark: SparkSession, *, warehouse: str, pages_dir: str, now: datetime | None = None
) -> None:
    """Write the datasets for the overview, weather and patient dashboard pages."""
    pages.refresh_all(Warehouse(spark, warehouse), pages_dir, now or _utc_now())


@command
def prepare_drill_downs(
    spark: SparkSession, *, warehouse: str, now: datetime | None = None
) -> None:
    """Materialise the warehouse tables that serve find-patients, show-patient and show-location."""
    refresh_drill_downs(Warehouse(spark, warehouse), now or _utc_now())


@command
def find_patients(
    spark: SparkSession,
    *,
    warehouse: str,
    levels: str = "high",
    city: str | None = None,
    search: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List the highest-risk patients, filtered by level and city, or only by id substring with --search."""
    store = DrillDownStore(Warehouse(spark, warehouse))
    return _save_if_requested(
        store.search(search) if search else store.patient_list(levels.split(","), city),
        output_dir,
    )


@command
def show_patient(
    spark: SparkSession,
    *,
    warehouse: str,
    patient: str,
    trend: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Show a patient's latest scores, or their trend over the last week with --trend."""
    store = DrillDownStore(Warehouse(spark, warehouse))
    return _save_if_requested(
        store.trend(patient) if trend else store.history(patient), output_dir
    )


@command
def show_location(
    spark: SparkSession, *, warehouse: str, location: str, output_dir: str | None = None
) -> DataFrame:
    """Show a location's hourly pollutant means over the last day."""
    return _save_if_requested(
        DrillDownStore(Warehouse(spark, warehouse))
        .location_trend(location)
        .orderBy("hour_start"),
        output_dir,
    )


@command
def compact(
    spark: SparkSession, *, warehouse: str, now: datetime | None = None
) -> None:
    """Compact the fact table's small files for completed days. Intended to run daily."""
    Warehouse(spark, warehouse).compact(now or _utc_now())


@command
def status(
    spark: SparkSession, *, warehouse: str, now: datetime | None = None
) -> DataFrame:
    """Show the warehouse's size and freshness."""
    store = Warehouse(spark, warehouse)
    return audits.get_warehouse_status(
        store.facts.read(), store.features(), store.alerts.read(), now or _utc_now()
    )


@command
def start(
    spark: SparkSession,
    *,
    root: str,
    input_dir: str,
    towns: str,
    topic: str,
    now: datetime | None = None,
) -> DataFrame:
    """Build any missing datasets under the root, score unread messages and run one cycle."""
    return Deployment(spark, root, open_topic(topic)).start(
        input_dir, read_towns(spark, towns), now or _utc_now()
    )


@command
def poll_to_alerts(
    spark: SparkSession,
    *,
    root: str,
    payloads: str,
    responses: str,
    now: datetime | None = None,
) -> DataFrame:
    """Publish new polls to <root>/topic, score and load them, and show the alerts. Run `start` on that topic first."""
    payloads_df = stored.read(spark, payloads, schemas.PROVIDER_PAYLOADS)
    responses_df = stored.read(spark, responses, schemas.GEOCODE_RESPONSES)
    return LiveLoop(spark, root).turn(payloads_df, responses_df, now or _utc_now())


@command
def backfill(
    spark: SparkSession, *, messages: str, cohort_dir: str, output_dir: str
) -> None:
    """Score archived messages in batch, and write each score component's contribution per patient and day."""
    cohort_df = stored.read_complete(spark, cohort_dir, schemas.FEATURES)
    backfills.backfill_components(
        stored.read(spark, messages, schemas.MESSAGES), cohort_df, output_dir
    )


@command
def rescore(
    spark: SparkSession, *, warehouse: str, cohort_dir: str, output_dir: str
) -> DataFrame:
    """Rescore historical data with a rebuilt cohort and write it to a new fact table."""
    cohort_df = stored.read_complete(spark, cohort_dir, schemas.FEATURES)
    return backfills.rescore(
        Warehouse(spark, warehouse).facts.read(), cohort_df, output_dir
    ).changes


@command
def train_aqi(spark: SparkSession, *, messages: str, model_dir: str) -> None:
    """Train a model to predict AQI from the other measures in archived messages, and report the held-out error."""
    aqi.train_and_predict(stored.read(spark, messages, schemas.MESSAGES), model_dir)


@command
def fill_aqi(
    spark: SparkSession, *, messages: str, model_dir: str, output_dir: str
) -> None:
    """Decode archived messages and write the events with AQI predictions from a saved model."""
    events_df = events.decode(stored.read(spark, messages, schemas.MESSAGES))
    stored.create(aqi.with_predicted_aqi(events_df, aqi.load(model_dir)), output_dir)


@command
def train_emergency(
    spark: SparkSession, *, input_dir: str, towns: str, model_dir: str
) -> None:
    """Train an emergency probability model on CSV extracts, and compare it with the EHR risk score."""
    emergency.learn(
        CsvExport(spark, input_dir).extracts(), read_towns(spark, towns), model_dir
    )


@command
def predict_emergency(
    spark: SparkSession, *, features_dir: str, model_dir: str, output_dir: str
) -> None:
    """Write a feature table with each patient's emergency probability, as predicted by a saved model."""
    features_df = stored.read_complete(spark, features_dir, schemas.FEATURES)
    stored.create(
        emergency.with_probability(features_df, emergency.load(model_dir)), output_dir
    )


@command
def list_queries() -> None:
    """List the predefined queries and their descriptions."""
    for name, function in catalog().items():
        print(f"{name:30} {inspect.getdoc(function)}")


@command
def query(
    spark: SparkSession, *, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables, and optionally save the full result."""
    queries = catalog()
    if name not in queries:
        raise ValueError(f"No query is called {name}; list-queries shows them all")
    return _save_if_requested(queries[name](spark, data_dir), output_dir)


def _save_if_requested(df: DataFrame, output_dir: str | None) -> DataFrame:
    return stored.create(df, output_dir) if output_dir else df


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)
