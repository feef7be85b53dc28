"""Running totals for an append-only table, so that recurring jobs only need to read new commits."""

import json
from bisect import bisect_left
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, unix_micros

from airward.operators.recency import from_micros, since
from airward.sources import files
from airward.sources.stored import AppendTable


class CommitTotals(NamedTuple):
    """Row count and maximum timestamp up to a commit. The timestamp is in microseconds, or 0 if there is none."""

    rows: int = 0
    newest: int = 0


def ledger_aggregates(time_column: str) -> list[Column]:
    """Return the aggregate expressions that compute `CommitTotals`."""
    return [
        count("*").alias("rows"),
        coalesce(unix_micros(F.max(time_column)), lit(0)).alias("newest"),
    ]


class CommitLedger:
    """Caches running totals in a metadata file in each completed commit.

    Missing totals are computed from the `ledger_aggregates` observed at write time, falling back to a scan.
    """

    def __init__(self, table: AppendTable, time_column: str) -> None:
        self.table = table
        self.time_column = time_column

    def _note(self, commit: int) -> str:
        return files.join_path(self.table.folder(commit), "_totals.json")

    def _noted(self, commit: int) -> CommitTotals | None:
        spark, path = self.table.spark, self._note(commit)
        return (
            CommitTotals(**json.loads(files.first_line(spark, path)))
            if files.exists(spark, path)
            else None
        )

    def _added(self, commits: list[int]) -> dict[int, CommitTotals]:
        """Return non-cumulative totals for each commit. Empty commits may be omitted."""
        deltas = {
            commit: CommitTotals(**metrics)
            for commit in commits
            if (metrics := self.table.figures_of(commit))
        }
        if missing := [commit for commit in commits if commit not in deltas]:
            stats = (
                self.table.read_with_commit(missing)
                .groupBy("commit")
                .agg(*ledger_aggregates(self.time_column))
            )
            deltas |= {
                commit: CommitTotals(row_count, max_micros)
                for commit, row_count, max_micros in stats.collect()
            }
        return deltas

    def totals(self) -> CommitTotals:
        """Return the totals for the whole table, caching them for any new commits."""
        totals, uncached_commits = CommitTotals(), []
        for commit in self.table.newest_first():
            if cached_totals := self._noted(commit):
                totals = cached_totals
                break
            uncached_commits.append(commit)
        if uncached_commits:
            deltas = self._added(uncached_commits)
            for commit in reversed(uncached_commits):
                row_count, max_micros = deltas.get(commit, CommitTotals())
                totals = CommitTotals(
                    totals.rows + row_count, max(totals.newest, max_micros)
                )
                files.write_line(
                    self.table.spark, self._note(commit), json.dumps(totals._asdict())
                )
        return totals

    def since(self, start: datetime) -> DataFrame:
        """Read rows with a timestamp at or after `start`, pruning commits that precede the first such row."""

        def may_have_matching_rows(commit: int) -> bool:
            cached_totals = self._noted(commit)
            return cached_totals is None or from_micros(cached_totals.newest) >= start

        all_commits = self.table.begun()
        commits = filter(
            self.table.has,
            all_commits[bisect_left(all_commits, True, key=may_have_matching_rows) :],
        )
        return since(self.table.read(list(commits)), start, self.time_column)
