"""The live loop, which processes provider responses into alerts one iteration at a time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from airward import schemas
from airward.operators.readings import POLL_KEY
from airward.operators.recency import from_micros
from airward.plans import weather_feed
from airward.plans.bootstrap import Deployment
from airward.sources import files
from airward.sources.topics import FolderTopic


class LiveLoop(Deployment):
    """A deployment that also stores the geocode cache and the topic under its root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.topic = FolderTopic(files.join_path(root, "topic"), timed_by_poll=True)
        self.cache_dir = files.join_path(root, "geocodes")
        super().__init__(spark, root, self.topic)

    def _unpublished(self, payloads: DataFrame) -> DataFrame:
        """Return the payloads of unpublished polls. The topic is the source of truth, so no step can lose this state."""
        min_polled_at = from_micros(
            payloads.agg(unix_micros(F.min("polled_at"))).first()[0]
        )
        published = (
            self.topic.read(self.spark)
            .select("message_key", "kafka_timestamp")
            .toDF(*POLL_KEY)
        )
        return payloads.join(
            published.where(col("polled_at") >= min_polled_at),
            list(POLL_KEY),
            "left_anti",
        )

    def turn(
        self, payloads: DataFrame, geocode_responses: DataFrame, now: datetime
    ) -> DataFrame:
        """Publish the polls up to `now`, score them, load the scores, and return the new alerts.

        The features, cohort and manifest must already be built. Each iteration is idempotent.
        """
        geocodes = weather_feed.refresh_cache(
            geocode_responses, self.cache_dir
        ).geocodes
        pending_payloads = self._unpublished(payloads.where(col("polled_at") <= now))
        weather_feed.publish_events(
            pending_payloads, geocodes, self.manifest_dir, self.topic
        )
        self.scoring.run(self.spark)
        alert_log = self.warehouse.alerts
        previous_commit = alert_log.last()
        self.warehouse.run_cycle(self.scoring.output_dir, self.features_dir, now)
        return alert_log.read(alert_log.finished(after=previous_commit)).to(
            schemas.ALERTS
        )
