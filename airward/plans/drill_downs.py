"""Dashboard drill-down queries, served from tables precomputed for all patients and locations.

Rows are clustered by patient, city or location in sorted files, so Parquet dictionaries and
statistics let a query skip nearly all unrelated rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from airward.operators import air_quality, explorer
from airward.operators.ranking import top_n_per_key
from airward.operators.recency import from_micros
from airward.operators.scores import newest_first
from airward.plans.pages import read_latest_frames, publish, stage_frame
from airward.plans.warehouse import Warehouse
from airward.schemas import SCORES
from airward.session import materialize_as_parquet


class DrillDownStore:
    """Drill-down queries as of a warehouse's last completed refresh. Unknown keys return no rows."""

    def __init__(self, warehouse: Warehouse) -> None:
        names = ("listing", "newest_scores", "location_trends", "as_of")
        *tables, as_of = read_latest_frames(
            warehouse.spark, warehouse.drill_downs.path, *names
        )
        self.listing, self.newest_scores, self.location_trends = tables
        micros, self.last_load = as_of.select(unix_micros("now"), "last_load").first()
        self.now = from_micros(micros)

    def _scores_of(self, patient_id: str) -> DataFrame:
        return self.newest_scores.where(col("patient_id") == patient_id)

    def patient_list(
        self, levels: Sequence[str] = (), city: str | None = None
    ) -> DataFrame:
        """Return the highest-risk patients at the given levels ('high' by default), optionally filtered by city."""
        return explorer.get_top_patients_from_listing(self.listing, levels, city)

    def search(self, text: str) -> DataFrame:
        """Return the highest-risk patients whose ID contains `text`."""
        return explorer.search_listing(self.listing, text)

    def history(self, patient_id: str) -> DataFrame:
        """Return a patient's latest scored rows."""
        return explorer.history(self._scores_of(patient_id))

    def trend(self, patient_id: str) -> DataFrame:
        """Return a patient's scores for the last week, falling back to older history if there are none."""
        return explorer.get_weekly_trend(self._scores_of(patient_id), self.now)

    def location_trend(self, location_id: str) -> DataFrame:
        """Return a location's hourly pollutant means over the last day."""
        return self.location_trends.where(col("location_id") == location_id)


def refresh_drill_downs(warehouse: Warehouse, now: datetime) -> DrillDownStore:
    """Refresh the drill-down tables. Histories are updated incrementally from commits since the last refresh."""
    features = warehouse.feature_builds.read_required()
    refreshes = warehouse.drill_downs
    facts = warehouse.facts
    if refreshes.last() is None:
        last_commit = max(facts.finished(), default=-1)
        scores = facts.read_with_commit().where(col("commit") <= last_commit).to(SCORES)
    else:
        previous_store = DrillDownStore(warehouse)
        new_commits = facts.finished(after=previous_store.last_load)
        last_commit = max([previous_store.last_load, *new_commits])
        scores = (
            facts.read(new_commits)
            .to(SCORES)
            .union(previous_store.newest_scores.to(SCORES))
        )
    # Window functions leave histories and trends partitioned and sorted by key, so they are written in that layout.
    histories = top_n_per_key(
        scores, ["patient_id"], newest_first(), explorer.HISTORY_LIMIT
    )
    latest_scores = stage_frame(
        warehouse.spark,
        refreshes.path,
        "newest_scores",
        histories.sortWithinPartitions("patient_id"),
    )
    # Materialize to avoid repeating the join: orderBy reads its input twice, first to sample the range boundaries.
    listing = materialize_as_parquet(
        explorer.listing(latest_scores.where(col("list_rank") == 1), features)
    )
    publish(
        warehouse.spark,
        refreshes.path,
        listing=listing.orderBy("city", "patient_id"),
        location_trends=air_quality.compute_hourly_trend_by_location(
            facts.read(), now
        ).sortWithinPartitions("location_id"),
        as_of=warehouse.spark.range(1).select(
            lit(now).alias("now"), lit(last_commit).alias("last_load")
        ),
    )
    return DrillDownStore(warehouse)
