"""Parquet tables with atomic commits that do not require a table format on the cluster.

Spark writes each commit to its own `commit=<number>` folder, which becomes visible once it has
a success marker. Readers therefore never see a partial write, a retry overwrites only its own
incomplete output, and completed commits are immutable. Each table supports one writer at a
time.
"""

import json
from collections.abc import Iterator, Sequence
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from airward import schemas
from airward.operators.ranking import first_per_key
from airward.operators.recency import DATE_COLUMNS, with_partition_date
from airward.sources import files

# Timeout for observed metrics, since Spark reports them through an event that may be dropped under load.
FIGURES_WAIT_SECONDS = 10


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema to avoid opening files for schema inference."""
    return spark.read.schema(schema).parquet(files.literal(path))


def read_complete(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, raising FileNotFoundError if it has no success marker."""
    if not files.is_complete(spark, folder):
        raise FileNotFoundError(
            f"{folder} is missing or half written: it has no {files.SUCCESS_MARKER} marker"
        )
    return read(spark, folder, schema)


def read_if_complete(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it is missing or partially written."""
    return (
        read(spark, folder, schema)
        if files.is_complete(spark, folder)
        else empty(spark, schema)
    )


def _write_and_read_back(rows: DataFrame, folder: str, mode: str) -> DataFrame:
    rows.write.parquet(folder, mode)
    files.mark_complete(rows.sparkSession, folder)
    return read(rows.sparkSession, folder, rows.schema)


def create(rows: DataFrame, folder: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the folder already exists."""
    return _write_and_read_back(rows, folder, "errorifexists")


def replace(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet table and read it back. Use only for tables that can be rebuilt from their inputs."""
    return _write_and_read_back(rows, folder, "overwrite")


class Commits:
    """Manages the numbered commit folders under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folder(self, commit: int) -> str:
        """Return the path of a commit's folder."""
        return files.join_path(self.path, f"commit={commit}")

    def begun(self) -> list[int]:
        """Return all commit numbers, including incomplete ones, in ascending order using a single listing."""
        return sorted(
            int(folder.rpartition("=")[2])
            for folder in files.glob_paths(self.spark, self.path, "commit=*")
        )

    def newest_first(self) -> Iterator[int]:
        """Iterate over completed commit numbers in descending order, checking success markers lazily."""
        return filter(self.has, reversed(self.begun()))

    def finished(self, after: int | None = None) -> list[int]:
        """Return completed commit numbers in ascending order, optionally only those greater than `after`."""
        if after is not None:
            return [
                commit for commit in self.begun() if commit > after and self.has(commit)
            ]
        markers = files.glob_paths(
            self.spark, self.path, f"commit=*/{files.SUCCESS_MARKER}"
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix("commit=")) for marker in markers
        )

    def last(self) -> int | None:
        """Return the latest completed commit number, or None if there is none."""
        return next(self.newest_first(), None)

    def upcoming(self) -> int:
        """Return the number after the latest completed commit. Commit 0 is reserved for the initial load."""
        return (self.last() or 0) + 1

    def has(self, commit: int) -> bool:
        """Return whether the commit is complete."""
        return files.is_complete(self.spark, self.folder(commit))

    def finish(self, commit: int) -> None:
        """Mark a commit complete, making it visible to readers."""
        files.mark_complete(self.spark, self.folder(commit))


class AppendTable(Commits):
    """An append-only table. If `dated_by` is set, each commit is partitioned by that column's UTC date.

    `figures` are named aggregate metrics observed during the write, which avoids rescanning the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
        figures: Sequence[Column] = (),
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.dated_by = dated_by
        self.figures = figures
        self._split_by = [DATE_COLUMNS[dated_by]] if dated_by else []

    def _figures_file(self, commit: int) -> str:
        return files.join_path(self.folder(commit), "_figures.json")

    def _note_figures(self, commit: int, observation: Observation) -> None:
        path = self._figures_file(commit)
        thread = Thread(
            target=lambda: files.write_line(
                self.spark, path, json.dumps(observation.get)
            ),
            daemon=True,
        )
        thread.start()
        thread.join(FIGURES_WAIT_SECONDS)

    def append(self, rows: DataFrame, commit: int | None = None) -> int:
        """Append the rows and return the commit number. Retrying a completed commit is a no-op."""
        commit = self.upcoming() if commit is None else commit
        if not self.has(commit):
            rows = rows.to(self.schema)
            observation = Observation()
            if self.dated_by:
                # Rebalance by date, otherwise every task would write a file for every date.
                rows = with_partition_date(rows, self.dated_by).hint(
                    "rebalance", *self._split_by
                )
            if self.figures:
                # Observe after the last shuffle, where Spark counts each task once regardless of retries.
                rows = rows.observe(observation, *self.figures)
            rows.write.option("partitionOverwriteMode", "static").parquet(
                self.folder(commit),
                mode="overwrite",
                partitionBy=self._split_by or None,
            )
            self.finish(commit)
            if self.figures:
                self._note_figures(commit, observation)
        return commit

    def figures_of(self, commit: int) -> dict | None:
        """Return a completed commit's observed metrics by name, or None if none were recorded."""
        path = self._figures_file(commit)
        return (
            json.loads(files.first_line(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )

    def read_with_commit(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include each row's commit number in a `commit` column."""
        commits = self.finished() if commits is None else commits
        partition_schema = schemas.struct(
            commit=schemas.LONG, **dict.fromkeys(self._split_by, schemas.DATE)
        )
        schema = StructType([*self.schema, *partition_schema])
        if not commits:
            return empty(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[files.literal(self.folder(commit)) for commit in commits]
        )

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only the given commits. Later commits do not affect the result."""
        return self.read_with_commit(commits).drop("commit")


class ReplacedTable:
    """A versioned, full-refresh table. Readers see the current version until the next one is complete."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.versions = AppendTable(
            spark, path, schema, figures=[F.count("*").alias("rows")]
        )

    def _receipt(self, version: int, source: str) -> str:
        return files.join_path(self.versions.folder(version), f"_FROM_{source}")

    def replace(self, rows: DataFrame, source: str | None = None) -> DataFrame:
        """Write a new version and read it back. `source` is a short identifier for its input data."""
        version = self.versions.append(rows)
        if source:
            files.touch(self.versions.spark, self._receipt(version, source))
        return self.versions.read([version])

    def is_from(self, source: str) -> bool:
        """Return whether the current version was built from `source`."""
        version = self.versions.last()
        return version is not None and files.exists(
            self.versions.spark, self._receipt(version, source)
        )

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        version = self.versions.last()
        return self.versions.read([] if version is None else [version])

    def count(self) -> int:
        """Return the row count of the current version."""
        version = self.versions.last()
        metrics = None if version is None else self.versions.figures_of(version)
        return metrics["rows"] if metrics else self.read().count()

    def read_required(self) -> DataFrame:
        """Read the current version, raising FileNotFoundError if there is none."""
        if self.versions.last() is None:
            raise FileNotFoundError(f"{self.versions.path} has not been loaded yet")
        return self.read()


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are appended and merged with the latest full snapshot at read time. A new snapshot is
    written every `copy_every` upserts, after which older commits are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        copy_every: int = 12,
    ) -> None:
        self.path = path
        self.keys = list(keys)
        self.copy_every = copy_every
        self.changes = AppendTable(spark, files.join_path(path, "changes"), schema)
        self.copies = AppendTable(spark, files.join_path(path, "copies"), schema)

    def _live_commits(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot commit, if any, and the change commits after it."""
        snapshot = self.copies.finished()[-1:]
        return snapshot, [
            commit
            for commit in self.changes.finished()
            if not snapshot or commit > snapshot[0]
        ]

    def upsert(self, rows: DataFrame, commit: int | None = None) -> int:
        """Upsert rows, which must have unique, non-null keys. Retrying a completed commit is a no-op."""
        commit = self.changes.append(rows, commit)
        _, change_commits = self._live_commits()
        if len(change_commits) >= self.copy_every:
            self.copies.append(self.read().hint("rebalance"), change_commits[-1])
        return commit

    def read(self) -> DataFrame:
        """Read the latest row for each key. Later upserts do not affect the result."""
        snapshot, change_commits = self._live_commits()
        if snapshot:
            base = self.copies.read(snapshot)
        else:
            base = self.changes.read(change_commits[:1])
            change_commits = change_commits[1:]
        if not change_commits:
            return base
        updates = self.changes.read_with_commit(change_commits)
        latest = (
            first_per_key(updates, self.keys, [desc("commit")])
            if len(change_commits) > 1
            else updates
        )
        unchanged = base.join(updates, self.keys, "left_anti")
        return latest.drop("commit").unionByName(unchanged)
