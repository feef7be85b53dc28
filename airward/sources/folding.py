"""The fact table, with compaction of many small loads into a few large files per completed day."""

import json
import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from airward import schemas
from airward.functions.wording import lookup
from airward.sources import files
from airward.sources.stored import AppendTable, Commits

ROWS_PER_FILE = 1_000_000

# Disable the success marker, or Spark would mark a compaction complete before its coverage file is written.
_UNMARKED_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_COMPACTED_SCHEMA = StructType(
    [*schemas.SCORES, *schemas.struct(load=schemas.LONG, event_date=schemas.DATE)]
)


class _CompactionCoverage(NamedTuple):
    """Tracks which rows are compacted: those from loads up to `last_load` dated earlier than `before`.

    `days` maps each date to its compaction commit. `open_loads` lists covered loads that also have uncompacted rows.
    """

    last_load: int
    before: str
    days: dict[str, int]
    open_loads: list[int]

    def is_folded(self) -> Column:
        is_before_cutoff = col("event_date") < lit(self.before).cast("date")
        return (col("commit") <= self.last_load) & coalesce(
            is_before_cutoff, lit(False)
        )


class FactTable(AppendTable):
    """Scored rows partitioned by load and UTC date. Full-table reads use compacted partitions where available.

    A compaction becomes visible only when marked complete, so readers see each row exactly once even if
    it is interrupted. The original loads are retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, figures: Sequence[Column] = ()
    ) -> None:
        super().__init__(spark, path, schemas.SCORES, "event_time", figures)
        self.folds = Commits(spark, files.join_path(path, "_folds"))

    def _coverage(self) -> _CompactionCoverage:
        if (compaction := self.folds.last()) is None:
            return _CompactionCoverage(-1, date.min.isoformat(), {}, [])
        return _CompactionCoverage(
            **json.loads(files.first_line(self.spark, self._coverage_file(compaction)))
        )

    def _coverage_file(self, compaction: int) -> str:
        return files.join_path(self.folds.folder(compaction), "_coverage.json")

    def _with_folded(self, df: DataFrame, days: dict[str, int]) -> DataFrame:
        if not days:
            return df
        paths = [
            files.join_path(self.folds.folder(compaction), f"event_date={day}")
            for day, compaction in days.items()
        ]
        reader = self.spark.read.schema(_COMPACTED_SCHEMA).option(
            "basePath", self.folds.path
        )
        compacted = reader.parquet(*map(files.literal, paths)).withColumn(
            "commit", col("load")
        )
        return df.union(compacted.select(df.columns))

    def read_with_commit(self, commits: Sequence[int] | None = None) -> DataFrame:
        if commits is not None or not (coverage := self._coverage()).days:
            return super().read_with_commit(commits)
        loads = super().read_with_commit(
            coverage.open_loads + self.finished(after=coverage.last_load)
        )
        return self._with_folded(loads.where(~coverage.is_folded()), coverage.days)

    def fold(self, cutoff: date, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Compact the date partitions before `cutoff` that have uncompacted rows, and return their dates."""
        old = self._coverage()
        loads = old.open_loads + self.finished(after=old.last_load)
        new = old._replace(
            last_load=max([old.last_load, *loads]),
            before=max(old.before, cutoff.isoformat()),
        )
        uncompacted = self.read_with_commit(loads).where(~old.is_folded())
        day = col("event_date").cast("string")
        day_to_compact = when(new.is_folded(), day)
        open_load = when(~new.is_folded(), col("commit"))
        days, open_loads = map(
            sorted,
            uncompacted.agg(
                collect_set(day_to_compact), collect_set(open_load)
            ).first(),
        )
        if not days:
            return []

        df = self._with_folded(
            uncompacted.where(new.is_folded()),
            {key: old.days[key] for key in days if key in old.days},
        )
        file_counts = {
            key: math.ceil(count / rows_per_file)
            for key, count in df.groupBy(day).count().collect()
        }
        bucket = pmod(xxhash64("event_id", "patient_id"), lookup(day, file_counts))
        compaction = self.folds.upcoming()
        writer = (
            df.withColumnRenamed("commit", "load")
            .repartition("event_date", bucket)
            .write
        )
        writer.options(**_UNMARKED_WRITE_OPTIONS).parquet(
            self.folds.folder(compaction), "overwrite", "event_date"
        )
        new = new._replace(
            days=old.days | dict.fromkeys(days, compaction), open_loads=open_loads
        )
        files.write_line(
            self.spark, self._coverage_file(compaction), json.dumps(new._asdict())
        )
        self.folds.finish(compaction)
        return days
