"""The warehouse tables and the cycle that loads them and raises alerts."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from airward import schemas
from airward.operators import alerts, audits, digest, locations, scores
from airward.operators.features import count_level_transitions, deduplicate_patients
from airward.operators.recency import from_micros
from airward.plans.condensed import HistorySnapshots
from airward.session import materialize, run_concurrently
from airward.sources import files, staging, stored
from airward.sources.folding import FactTable
from airward.sources.ledger import CommitLedger, CommitTotals, ledger_aggregates
from airward.sources.stored import AppendTable, KeyedTable, ReplacedTable
from airward.streaming.loading import load_new_files

log = logging.getLogger(__name__)


def create_current_view(
    facts: DataFrame, view_name: str = "current_scores"
) -> DataFrame:
    """Register a temporary view of the latest fact row for each patient."""
    current_scores = scores.current(facts)
    current_scores.createOrReplaceTempView(view_name)
    return current_scores


class Warehouse:
    """The tables under one root directory. Every step is safe to rerun or to retry after a failure."""

    def __init__(
        self, spark: SparkSession, root: str, dashboard_url: str | None = None
    ) -> None:
        self.spark = spark
        self.dashboard_url = dashboard_url
        self.facts = FactTable(
            spark, files.join_path(root, "scores"), ledger_aggregates("kafka_timestamp")
        )
        self.latest = KeyedTable(
            spark,
            files.join_path(root, "latest_scores"),
            schemas.SCORES,
            ["patient_id"],
        )
        self.condensed = HistorySnapshots(
            self.facts, files.join_path(root, "condensed_scores")
        )
        self.alerts = AppendTable(
            spark, files.join_path(root, "alerts"), schemas.ALERTS, "alert_time"
        )
        self.feature_builds = ReplacedTable(
            spark, files.join_path(root, "features"), schemas.FEATURES
        )
        self.location_builds = ReplacedTable(
            spark, files.join_path(root, "locations"), schemas.LOCATIONS
        )
        self.fact_ledger = CommitLedger(self.facts, "kafka_timestamp")
        self.alert_ledger = CommitLedger(self.alerts, "alert_time")
        self.drill_downs = stored.Commits(spark, files.join_path(root, "drill_downs"))
        self.outbox_dir = files.join_path(root, "outbox")

    def features(self) -> DataFrame:
        """Return the patient features from the last completed load, or an empty DataFrame if there is none."""
        return self.feature_builds.read()

    def locations(self) -> DataFrame:
        """Return the location dimension, or an empty DataFrame if it has not been built."""
        return self.location_builds.read()

    def take_over(
        self, facts: DataFrame | None = None, alert_log: DataFrame | None = None
    ) -> None:
        """Seed a new warehouse with the scores or alerts of a previous one. Repeated calls are no-ops."""
        for table, seed_df in ((self.facts, facts), (self.alerts, alert_log)):
            if seed_df is not None:
                if table.finished() and not table.has(0):
                    raise ValueError(
                        f"{table.path} is in use already and cannot take over earlier rows"
                    )
                table.append(seed_df, commit=0)

    def load_scores(self, staging_dir: str) -> DataFrame:
        """Load newly staged score files.

        Returns one lazily evaluated row with the number of rows loaded and the table's control totals.
        """
        is_new = col("commit").isin(load_new_files(staging_dir, self.facts))
        return self.facts.read_with_commit().agg(
            count_if(is_new).alias("rows_loaded"),
            F.count("*").alias("total_rows"),
            F.max("event_time").alias("latest_event"),
            F.sum("final_risk_score").alias("score_sum"),
        )

    def load_features(self, staging_dir: str, force: bool = False) -> bool:
        """Overwrite the features from all staged files, deduplicated by patient.

        Skips the load if the files match the last load, unless `force` is set. Returns whether the load ran.
        """
        fingerprint = staging.compute_fingerprint(self.spark, staging_dir)
        if fingerprint is None:
            raise FileNotFoundError(f"No Parquet file is staged in {staging_dir}")
        if not force and self.feature_builds.is_from(fingerprint):
            return False
        staged_features = staging.read_staged_files(
            self.spark, staging_dir, schemas.FEATURES
        )
        self.feature_builds.replace(deduplicate_patients(staged_features), fingerprint)
        return True

    def reload_features(self, staging_dir: str) -> DataFrame:
        """Fully reload the features after a rebuild, and return patient counts by risk level transition."""
        previous_features = self.features()
        self.load_features(staging_dir, force=True)
        return count_level_transitions(previous_features, self.features())

    def refresh_locations(self, patients: DataFrame | None = None) -> DataFrame:
        """Rebuild the location dimension from `patients` if provided, otherwise from any newly loaded features."""
        if patients is not None:
            return self.location_builds.replace(
                locations.build_location_dimension(patients)
            )
        source_version = f"features_{self.feature_builds.versions.last()}"
        if self.location_builds.is_from(source_version):
            return self.locations()
        return self.location_builds.replace(
            locations.build_location_dimension(self.features()), source_version
        )

    def merge_latest(self, incoming_scores: DataFrame) -> DataFrame:
        """Upsert scored rows into the latest-score table, and return all its rows with their merge_action."""
        existing_scores = self.latest.read()
        upserts = materialize(
            scores.get_score_upserts(existing_scores, incoming_scores)
        )
        if not upserts.isEmpty():
            self.latest.upsert(upserts)
        unchanged = existing_scores.join(upserts, "patient_id", "left_anti").withColumn(
            "merge_action", lit("kept")
        )
        return upserts.unionByName(unchanged)

    def refresh_latest(self) -> None:
        """Incrementally merge new fact commits into the latest-score table, without reading older commits."""
        merged_commits = stored.Commits(
            self.spark, files.join_path(self.latest.path, "_merged_loads")
        )
        if new_commits := self.facts.finished(after=merged_commits.last()):
            self.latest.upsert(
                scores.get_score_upserts(
                    self.latest.read(), self.facts.read(new_commits)
                )
            )
            merged_commits.finish(new_commits[-1])

    def raise_alerts(
        self, current_scores: DataFrame, features: DataFrame, now: datetime
    ) -> DataFrame:
        """Append the alerts due at `now` to the alert log, and return them."""
        due_alerts = alerts.get_due_alerts(
            current_scores,
            features,
            self.alert_ledger.since(now - alerts.ALERT_COOLDOWN),
            now,
        )
        return self.alerts.read([self.alerts.append(due_alerts)]).to(schemas.ALERTS)

    def post_digest(self, alert_log: DataFrame, run_time: datetime) -> DataFrame:
        """Return the run's digest message, writing it to the outbox as JSON if there are new alerts."""
        message = materialize(
            digest.build_digest_message(alert_log, run_time, self.dashboard_url)
        )
        if not message.isEmpty():
            output_dir = files.join_path(
                self.outbox_dir, f"{run_time.astimezone(timezone.utc):%Y%m%dT%H%M%SZ}"
            )
            message.write.mode("overwrite").json(output_dir)
        return message

    def compact(self, now: datetime) -> DataFrame:
        """Compact the fact table's small files for completed days, without changing any rows.

        Returns one lazily evaluated row per day with control totals and file counts before and after compaction.
        """
        original_facts = self.facts.read()
        today = now.astimezone(timezone.utc).date()
        log.info("Folded the days %s", self.facts.fold(today))
        return audits.audit_daily_partitions(original_facts, self.facts.read(), today)

    def _update_scores(self, staging_dir: str) -> tuple[CommitTotals, CommitTotals]:
        totals_before = self.fact_ledger.totals()
        load_new_files(staging_dir, self.facts)
        _, totals_after = run_concurrently(
            self.spark, self.refresh_latest, self.fact_ledger.totals
        )
        return totals_before, totals_after

    def _update_patients(self, staging_dir: str) -> bool:
        try:
            loaded = self.load_features(staging_dir)
        except FileNotFoundError:
            # The staging directory is empty during a rebuild, which must not block alerting.
            if self.feature_builds.versions.last() is None:
                raise
            log.warning(
                "Nothing is staged in %s; going on with the features loaded before",
                staging_dir,
            )
            loaded = False
        self.refresh_locations()
        return loaded

    def run_cycle(
        self, scores_dir: str, features_dir: str, now: datetime | None = None
    ) -> DataFrame:
        """Load staged data, raise alerts and post the digest; return added and total row counts per table.

        Alerts use the latest-score table and one day of the alert log, and totals are updated incrementally, so
        cost scales with the number of new rows and patients. `now` defaults to the latest arrival time.
        """
        (scores_before, scores_after), has_new_features, alerts_before = (
            run_concurrently(
                self.spark,
                lambda: self._update_scores(scores_dir),
                lambda: self._update_patients(features_dir),
                self.alert_ledger.totals,
            )
        )
        features = self.features()
        now = now or from_micros(scores_after.newest)
        self.raise_alerts(self.latest.read(), features, now)
        self.post_digest(self.alert_ledger.since(now - digest.NEW_ALERT_WINDOW), now)
        alerts_after, patient_count = run_concurrently(
            self.spark, self.alert_ledger.totals, self.feature_builds.count
        )
        log.info("Finished the warehouse cycle of %s", now)

        counts = {
            "scores": (scores_after.rows - scores_before.rows, scores_after.rows),
            "features": (patient_count if has_new_features else 0, patient_count),
            "alerts": (alerts_after.rows - alerts_before.rows, alerts_after.rows),
        }
        count_structs = [
            struct(lit(name), *(lit(count).cast("long") for count in pair))
            for name, pair in counts.items()
        ]
        return self.spark.range(1).select(
            inline(array(*count_structs)).alias(
                "table_name", "rows_added", "total_rows"
            )
        )
