"""Helpers for building small test tables and comparing results."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

NOW = datetime(2025, 11, 2, 12, 0, tzinfo=timezone.utc)


def ago(**duration: float) -> datetime:
    """Return NOW minus the given duration."""
    return NOW - timedelta(**duration)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Columns omitted from a row are null."""
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from the rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps as timezone-aware UTC datetimes."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns) -> list:
    """Return the values of one column, or tuples for multiple columns, sorted with nulls first."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in collect_as_dicts(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] if len(row) == 1 else row for row in sorted_rows]


def score(
    patient: str, risk_score: float, observed_at: datetime | None, **others
) -> dict:
    """Build a fact row with the risk level derived from its score. Arrival time defaults to the event time."""
    risk_level = "high" if risk_score >= 18 else "medium" if risk_score >= 8 else "low"
    return {
        "event_id": f"e-{observed_at}",
        "event_time": observed_at,
        "kafka_timestamp": observed_at or NOW,
        "location_id": "alder_ma",
        "patient_id": patient,
        "weather_risk_score": 0,
        "final_risk_score": float(risk_score),
        "final_risk_level": risk_level,
    } | others


def make_message(
    offset: int,
    event: dict | str | None,
    arrival_time: datetime = NOW,
    partition: int = 0,
) -> dict:
    """Build a Kafka message. A dict event is serialized as JSON; any other value is used unchanged."""
    return {
        "kafka_offset": offset,
        "kafka_partition": partition,
        "kafka_timestamp": arrival_time,
        "message_value": json.dumps(event) if isinstance(event, dict) else event,
    }


def make_legacy_line(
    patient_id: str, address: str, birth_date: str = "1950-01-01"
) -> str:
    """Build a valid patient CSV line in the legacy format."""
    return ",".join(
        [patient_id, birth_date, *[""] * 10, "white", "", "F", "Birthplace", address]
    )


def cohort_patient(patient: str, location_id: str = "alder_ma", **others) -> dict:
    """Build a feature row with the columns required for scoring. Defaults to a patient with no risk factors."""
    flags = dict.fromkeys(
        ["has_asthma", "has_copd", "has_emphysema", "has_chronic_bronchitis"], 0
    )
    return (
        {"patient_id": patient, "location_id": location_id, "ehr_risk_score": 0}
        | flags
        | others
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under the directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Override session config values, and restore them when the context exits."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows that its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in data_dir.glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    actual_rows, expected_rows = (
        sorted(zip(*tbl.to_pydict().values()), key=_sort_key)
        for tbl in (actual_table, expected_table)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(value, rel=1e-10) if isinstance(value, float) else value
                for value in expected_row
            ]
            assert list(actual_row) == approx_row
