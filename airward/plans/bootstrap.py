"""End-to-end pipeline from raw extracts to alerts that builds only missing artifacts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airward import schemas
from airward.operators.audits import count_table_rows
from airward.operators.features import Extracts
from airward.plans.patient_tables import build_features, build_manifest, cohort_folder
from airward.plans.warehouse import Warehouse
from airward.session import run_concurrently
from airward.sources import files, stored
from airward.sources.manifest import read_manifest
from airward.sources.topics import Topic
from airward.streaming.scoring import ScoringStream

log = logging.getLogger(__name__)


class Deployment:
    """Manages all pipeline artifacts under a single root directory."""

    def __init__(self, spark: SparkSession, root: str, topic: Topic) -> None:
        self.spark = spark
        self.features_dir = files.join_path(root, "features")
        self.cohort_dir = cohort_folder(self.features_dir)
        self.manifest_dir = files.join_path(root, "manifest")
        self.scoring = ScoringStream(
            topic,
            self.cohort_dir,
            files.join_path(root, "scored"),
            files.join_path(root, "scoring_progress"),
            "earliest",
        )
        self.warehouse = Warehouse(spark, files.join_path(root, "warehouse"))

    def _lacks(self, *paths: str) -> bool:
        return not all(files.is_complete(self.spark, path) for path in paths)

    def _build_and_score(self, source: str | Extracts, towns: DataFrame) -> None:
        needs_feature_build = self._lacks(self.features_dir, self.cohort_dir)
        if needs_feature_build:
            build_features(self.spark, source, self.features_dir, towns)
        else:
            log.info("Keeping the features and the cohort in %s", self.features_dir)
        steps = [lambda: self.scoring.run(self.spark)]
        if needs_feature_build or self._lacks(self.manifest_dir):
            steps.append(
                lambda: build_manifest(self.spark, self.features_dir, self.manifest_dir)
            )
        run_concurrently(self.spark, *steps)

    def start(
        self,
        source: str | Extracts,
        towns: DataFrame,
        now: datetime | None = None,
        earlier_scores: DataFrame | None = None,
        earlier_alerts: DataFrame | None = None,
    ) -> DataFrame:
        """Build missing tables, score unread messages, run one warehouse cycle and return `inventory`.

        `source` is read only if the features or the cohort are missing or partially written. Scores and
        alerts from a previous system are read only until they have been migrated into the warehouse.
        """
        run_concurrently(
            self.spark,
            lambda: self._build_and_score(source, towns),
            lambda: self.warehouse.take_over(earlier_scores, earlier_alerts),
        )
        self.warehouse.run_cycle(self.scoring.output_dir, self.features_dir, now)
        return self.inventory()

    def inventory(self) -> DataFrame:
        """Return the row count of each stored artifact."""
        artifacts = {
            "features": stored.read_if_complete(
                self.spark, self.features_dir, schemas.FEATURES
            ),
            "cohort": stored.read_if_complete(
                self.spark, self.cohort_dir, schemas.FEATURES
            ),
            "manifest": read_manifest(self.spark, self.manifest_dir),
            "scored": self.scoring.scored(self.spark),
            "facts": self.warehouse.facts.read(),
            "locations": self.warehouse.locations(),
            "alerts": self.warehouse.alerts.read(),
        }
        return count_table_rows(artifacts).withColumnRenamed("table_name", "artifact")
