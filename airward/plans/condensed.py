"""Daily snapshots of the fact table that let queries on recent data avoid a full history scan."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from airward.operators.recency import with_partition_date
from airward.operators.scores import current
from airward.schemas import SCORES
from airward.sources import files
from airward.sources.stored import AppendTable


class HistorySnapshots:
    """Daily snapshots of a fact table, each holding the latest row per patient before the snapshot date.

    Each snapshot is built incrementally from the previous one and records the last commit it includes,
    so late-arriving rows are still picked up.
    """

    def __init__(self, facts: AppendTable, path: str) -> None:
        self.facts = facts
        self.path = path

    def _summary(self, snapshot_date: date) -> AppendTable:
        return AppendTable(
            self.facts.spark,
            files.join_path(self.path, f"before={snapshot_date}"),
            SCORES,
        )

    def _last_summary(self, max_date: date) -> tuple[date, int] | None:
        """Return the date and last commit of the latest completed snapshot on or before `max_date`, if any."""
        markers = files.glob_paths(
            self.facts.spark, self.path, f"before=*/commit=*/{files.SUCCESS_MARKER}"
        )
        partition_values = [
            re.search(r"before=([\d-]+)/commit=(\d+)/\w+$", marker).groups()
            for marker in markers
        ]
        snapshots = [
            (date.fromisoformat(day), int(commit)) for day, commit in partition_values
        ]
        return max(
            (snapshot for snapshot in snapshots if snapshot[0] <= max_date),
            default=None,
        )

    def _rows(
        self, facts: DataFrame, snapshot_date: date, last_commit: int
    ) -> DataFrame:
        """Union a snapshot with the facts it does not cover. Partition pruning and file statistics skip the rest."""
        is_recent = col("event_date") >= snapshot_date
        is_late = (col("commit") > last_commit) & (isnull("event_date") | ~is_recent)
        incremental_rows = (
            facts.where(is_recent).union(facts.where(is_late)).drop("commit")
        )
        return incremental_rows.unionByName(
            with_partition_date(self._summary(snapshot_date).read([last_commit]))
        )

    def since(self, start_date: date) -> DataFrame:
        """Return all rows observed on or after `start_date` (UTC), plus at least each patient's latest earlier row.

        Each patient's current row, and their latest row before any time from `start_date` onward, match
        those of the full table. Writes the snapshot for `start_date` if it does not exist yet.
        """
        last_commit = self.facts.last()
        last_snapshot = self._last_summary(start_date)
        if last_commit is None:
            return self.facts.read([])
        facts = self.facts.read_with_commit().where(col("commit") <= last_commit)
        rows = (
            self._rows(facts, *last_snapshot) if last_snapshot else facts.drop("commit")
        )
        if last_snapshot and last_snapshot[0] == start_date:
            return rows
        older_rows = rows.where(isnull("event_date") | (col("event_date") < start_date))
        self._summary(start_date).append(current(older_rows), last_commit)
        return self._rows(facts, start_date, last_commit)
