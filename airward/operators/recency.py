"""Helpers for finding a table's latest timestamp and filtering by time window."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from airward.functions.times import EPOCH, utc_date

# Maps timestamp columns to their date partition columns.
DATE_COLUMNS = {"event_time": "event_date", "alert_time": "alert_date"}


def from_micros(micros: int | None) -> datetime:
    """Convert epoch microseconds to a datetime, returning the epoch for None."""
    return EPOCH + timedelta(microseconds=micros or 0)


def get_latest_time(df: DataFrame, time_col: str = "kafka_timestamp") -> datetime:
    """Return the maximum of a timestamp column, or the epoch if there is none.

    Jobs use this as a literal current time rather than a subquery, to allow predicate pushdown.
    """
    return from_micros(df.agg(unix_micros(F.max(time_col))).first()[0])


def with_partition_date(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add the date partition column, which holds the UTC date of `time_col`."""
    return df.withColumn(DATE_COLUMNS[time_col], utc_date(time_col))


def since(df: DataFrame, start: datetime, time_col: str = "event_time") -> DataFrame:
    """Filter to rows at or after `start`, pruning older partitions if the table is partitioned by date."""
    if DATE_COLUMNS.get(time_col) in df.columns:
        df = df.where(
            col(DATE_COLUMNS[time_col]) >= start.astimezone(timezone.utc).date()
        )
    return df.where(col(time_col) >= start)
