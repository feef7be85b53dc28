"""Tests for stored tables under retries and partial writes."""

from datetime import date
from threading import Event

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from airward import schemas
from airward.sources import stored
from airward.sources.stored import AppendTable, KeyedTable, ReplacedTable
from tests.helpers import ago, count_rows_read, score, table, values

KEY_AMOUNT_SCHEMA = schemas.struct(key=schemas.STRING, amount=schemas.LONG)


def make_amounts_df(spark, **amounts):
    return table(
        spark,
        KEY_AMOUNT_SCHEMA,
        [{"key": key, "amount": amount} for key, amount in amounts.items()],
    )


def write_without_success_marker(df, path):
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )


def test_retrying_completed_commit_is_idempotent(spark, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/odd [name]", KEY_AMOUNT_SCHEMA)
    assert append_table.read().count() == 0
    commit = append_table.append(make_amounts_df(spark, a=1))
    snapshot_df = append_table.read()
    append_table.append(make_amounts_df(spark, a=2), commit)
    append_table.append(make_amounts_df(spark, a=3))
    assert values(append_table.read(), "amount") == [1, 3]
    assert values(snapshot_df, "amount") == [1]


def test_partial_commit_is_ignored_then_overwritten(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"])
    keyed_table.upsert(make_amounts_df(spark, a=1))
    write_without_success_marker(
        make_amounts_df(spark, a=666, x=666),
        keyed_table.changes.folder(keyed_table.changes.upcoming()),
    )
    assert values(keyed_table.read(), "*") == [("a", 1)]
    keyed_table.upsert(make_amounts_df(spark, b=2))
    assert values(keyed_table.read(), "*") == [("a", 1), ("b", 2)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"])
    keyed_table.upsert(make_amounts_df(spark, a=1))
    amount = when(col("id") < 99, col("id")).otherwise(raise_error("executor lost"))
    with pytest.raises(Exception, match="executor lost"):
        keyed_table.upsert(
            spark.range(100).select(F.hex("id").alias("key"), amount.alias("amount"))
        )
    assert values(keyed_table.read(), "*") == [("a", 1)]


def test_upsert_results_are_consistent_across_full_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"], copy_every=3
    )
    expected = {}
    for step, keys in enumerate(["ab", "bc", "a", "", "cd", "d", "ae"]):
        changes = dict.fromkeys(keys, step)
        keyed_table.upsert(make_amounts_df(spark, **changes))
        expected |= changes
        assert values(keyed_table.read(), "*") == sorted(expected.items())
    assert {path.split("/")[-2] for path in keyed_table.read().inputFiles()} == {
        "commit=6",
        "commit=7",
    }


def test_date_partitioned_table_keeps_rows_with_null_event_time(spark, tmp_path):
    facts = AppendTable(spark, str(tmp_path), schemas.SCORES, "event_time")
    facts.append(
        table(
            spark,
            schemas.SCORES,
            [
                score("p", 1, event_time)
                for event_time in (ago(hours=12), ago(hours=13), None)
            ],
        )
    )
    assert values(facts.read(), "event_date") == [
        None,
        date(2025, 11, 1),
        date(2025, 11, 2),
    ]


def test_count_scans_table_only_when_observed_metrics_are_missing(
    spark, tmp_path, monkeypatch
):
    replaced_table = ReplacedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA)
    assert replaced_table.count() == 0
    replaced_table.replace(make_amounts_df(spark, a=1, b=None))
    assert (replaced_table.count(), count_rows_read(spark, replaced_table.count)) == (
        2,
        0,
    )

    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    monkeypatch.setattr(stored, "FIGURES_WAIT_SECONDS", 0)
    replaced_table.replace(make_amounts_df(spark, a=1))
    assert (replaced_table.count(), count_rows_read(spark, replaced_table.count)) == (
        1,
        1,
    )


def test_partially_written_table_reads_as_empty(spark, tmp_path):
    write_without_success_marker(make_amounts_df(spark, a=1), f"{tmp_path}/table")
    assert (
        stored.read_if_complete(spark, f"{tmp_path}/table", KEY_AMOUNT_SCHEMA).count()
        == 0
    )


def test_create_does_not_overwrite_existing_table(spark, tmp_path):
    original_df = stored.create(make_amounts_df(spark, a=1), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        stored.create(make_amounts_df(spark, a=2), f"{tmp_path}/table")
    assert values(original_df, "amount") == [1]
