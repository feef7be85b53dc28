"""Idempotency and failure recovery tests for warehouse loads, merges, alerts and the full cycle."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from airward import schemas
from airward.operators import population, scores
from airward.operators.recency import from_micros, since
from airward.plans import backfills
from airward.plans.warehouse import Warehouse, create_current_view
from airward.sources.staging import widen_integer_types
from tests.helpers import (
    NOW,
    ago,
    make_arrow_table,
    assert_tables_equal,
    cohort_patient,
    collect_as_dicts,
    make_message,
    count_rows_read,
    score,
    table,
    values,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, f"{tmp_path}/warehouse", "https://dashboard.example/?q=100%s"
    )


def stage_file(path, schema, rows):
    """Stage a file as an external tool might: uppercase columns in reverse order, 64-bit integers and a marker file."""
    arrow_table = make_arrow_table(widen_integer_types(schema), rows).select(
        schema.names[::-1]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table.rename_columns([name.upper() for name in arrow_table.column_names]),
        path,
    )
    path.with_suffix(".done").touch()


def test_staged_files_are_loaded_once_without_deduplicating_rows(
    spark, warehouse, tmp_path
):
    def load_scores():
        report_df = Warehouse(spark, f"{tmp_path}/warehouse").load_scores(
            f"{tmp_path}/staged"
        )
        return values(report_df, "rows_loaded", "total_rows")

    rows = [score("p", 5, NOW, aqi=42)] * 2
    assert load_scores() == [(0, 0)]
    stage_file(tmp_path / "staged/monday/1.parquet", schemas.SCORES, rows)
    assert load_scores() == [(2, 2)]
    stage_file(tmp_path / "staged/tuesday/1.parquet", schemas.SCORES, rows)
    assert load_scores() == [(2, 4)]
    assert load_scores() == [(0, 4)]
    assert_tables_equal(
        warehouse.facts.read().select(schemas.SCORES.names),
        table(spark, schemas.SCORES, rows * 2),
    )


def test_reload_fully_replaces_previous_features(warehouse, tmp_path):
    def make_patient(patient_id, risk_score, risk_level):
        return cohort_patient(
            patient_id,
            f"{patient_id}_ma",
            city=patient_id,
            ehr_risk_score=risk_score,
            ehr_risk_level=risk_level,
        )

    stage_file(
        tmp_path / "old/1.parquet",
        schemas.FEATURES,
        [make_patient("stays", 5, "low"), make_patient("leaves", 5, "low")],
    )
    stage_file(
        tmp_path / "new/1.parquet",
        schemas.FEATURES,
        [make_patient("stays", 12, "high")],
    )
    assert warehouse.load_features(f"{tmp_path}/old")
    assert not warehouse.load_features(f"{tmp_path}/old")
    assert warehouse.refresh_locations().count() == 2

    assert values(warehouse.reload_features(f"{tmp_path}/new"), "*") == [
        ("low", "high", 1, 1)
    ]
    assert values(warehouse.reload_features(f"{tmp_path}/new"), "*") == [
        ("high", "high", 1, 0)
    ]
    assert values(warehouse.features(), "patient_id") == ["stays"]
    assert values(warehouse.refresh_locations(), "location_id") == ["stays_ma"]


def test_failed_reload_preserves_previous_features(warehouse, tmp_path):
    stage_file(
        tmp_path / "staged/1.parquet",
        schemas.FEATURES,
        [cohort_patient("p", city="Alder")],
    )
    warehouse.load_features(f"{tmp_path}/staged")
    warehouse.refresh_locations()
    # Stage a corrupt file to make the reload fail.
    (tmp_path / "staged/2.parquet").write_text("unreadable")
    with pytest.raises(Exception, match="2.parquet"):
        warehouse.reload_features(f"{tmp_path}/staged")
    assert (warehouse.features().count(), warehouse.locations().count()) == (1, 1)


def test_compaction_preserves_rows_and_recompacts_only_partitions_with_late_data(
    spark, warehouse, monkeypatch
):
    def append_scores(risk_score, *event_times):
        warehouse.facts.append(
            table(
                spark,
                schemas.SCORES,
                [score("p", risk_score, event_time) for event_time in event_times],
            )
        )

    def read_stored_rows():
        return values(
            warehouse.facts.read_with_commit(),
            "commit",
            "event_date",
            "final_risk_score",
        )

    for risk_score in (1, 2):
        append_scores(risk_score, ago(days=2), ago(days=1), ago(days=1), NOW, None)
    original_rows = read_stored_rows()
    assert len(warehouse.facts.read().inputFiles()) == 8
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.facts.folds, "finish", lambda commit: None)
        warehouse.compact(NOW)
    assert read_stored_rows() == original_rows
    report = values(warehouse.compact(NOW), "event_day", "files_before", "files_after")
    assert report == [
        ("2025-10-31", 2, 1),
        ("2025-11-01", 2, 1),
        ("2025-11-02", 2, 2),
        ("untimed", 2, 2),
    ]
    assert (
        read_stored_rows() == original_rows and warehouse.facts.fold(NOW.date()) == []
    )

    append_scores(3, ago(days=2))
    rows_after_late_load = [*original_rows, (3, ago(days=2).date(), 3)]
    assert read_stored_rows() == rows_after_late_load
    assert warehouse.facts.fold(NOW.date()) == ["2025-10-31"]
    assert read_stored_rows() == rows_after_late_load


def test_load_features_deduplicates_patients(warehouse, tmp_path):
    for month, risk_score in ((1, 9), (2, 4)):
        feature_rows = [
            cohort_patient(
                patient_id, ehr_risk_score=risk_score, last_updated=date(2025, month, 1)
            )
            for patient_id in ("p", None)
        ]
        stage_file(
            tmp_path / f"staged/{month}.parquet", schemas.FEATURES, feature_rows * 2
        )
    warehouse.load_features(f"{tmp_path}/staged")
    assert values(warehouse.features(), "patient_id", "ehr_risk_score") == [("p", 4)]


def test_empty_staging_dir_does_not_overwrite_features(warehouse, tmp_path):
    stage_file(tmp_path / "staged/1.parquet", schemas.FEATURES, [cohort_patient("p")])
    warehouse.load_features(f"{tmp_path}/staged")
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError, match="No Parquet file"):
        warehouse.load_features(f"{tmp_path}/empty")
    assert warehouse.features().count() == 1


def test_merge_does_not_overwrite_newer_row_with_late_row(spark, warehouse):
    def merge(*rows):
        merged_df = warehouse.merge_latest(table(spark, schemas.SCORES, list(rows)))
        return values(merged_df, "patient_id", "final_risk_score", "merge_action")

    merge(score("late", 1, NOW), score("same", 2, NOW), score("untimed", 3, None))
    incoming_rows = [
        score("late", 9, ago(hours=1)),
        score("same", 2, NOW),
        score("untimed", 9, NOW),
        score("new", 9, None),
    ]
    expected = [
        ("late", 1, "kept"),
        ("new", 9, "inserted"),
        ("same", 2, "kept"),
        ("untimed", 9, "updated"),
    ]
    assert merge(*incoming_rows) == expected
    assert merge(*incoming_rows) == [
        (patient_id, risk_score, "kept") for patient_id, risk_score, _ in expected
    ]


def test_incremental_merge_matches_current_view_over_full_history(
    spark, warehouse, odd
):
    for buckets in ([2], [0, 1, 2]):
        for bucket in buckets:
            warehouse.facts.append(
                odd.score_history.where(f"pmod(hash(event_id), 3) = {bucket}")
            )
        warehouse.refresh_latest()
    create_current_view(odd.score_history, "newest")
    assert_tables_equal(
        warehouse.latest.read().select(schemas.SCORES.names),
        spark.sql("SELECT * FROM newest"),
    )


def test_condensed_history_matches_full_history_results_with_late_data(warehouse, odd):
    assert warehouse.condensed.since(NOW.date()).count() == 0
    # Every load spans all event dates. The as-of time advances, stays the same and finally moves back.
    for bucket, days_back in enumerate([6, 0, 0, 1]):
        warehouse.facts.append(
            odd.score_history.where(f"pmod(hash(event_id), 4) = {bucket}")
        )
        now = ago(days=days_back)
        day_ago = ago(days=days_back + 1)
        full_df = warehouse.facts.read()
        condensed_df = warehouse.condensed.since(day_ago.date())
        assert_tables_equal(
            population.compute_risk_changes(condensed_df, now),
            population.compute_risk_changes(full_df, now),
        )
        assert_tables_equal(since(condensed_df, day_ago), since(full_df, day_ago))
        assert condensed_df.count() < full_df.count()


def test_condensed_partition_is_not_rescanned(spark, warehouse, tmp_path):
    warehouse.facts.append(
        table(spark, schemas.SCORES, [score("p", 1, ago(days=9)), score("p", 2, NOW)])
    )
    warehouse.condensed.since(ago(days=2).date())
    # Corrupt the file so that any attempt to read it fails the test.
    [old_file] = (tmp_path / "warehouse/scores").glob(
        f"*/event_date={ago(days=9).date()}/*.parquet"
    )
    old_file.write_text("unreadable")
    assert values(warehouse.condensed.since(NOW.date()), "final_risk_score") == [1, 2]


def test_alerts_respect_cooldown_and_are_not_duplicated(spark, warehouse):
    last_alert_times = {
        "quiet": ago(hours=24),
        "due": ago(hours=24, microseconds=1),
        None: NOW,
    }
    alert_rows = [
        {"patient_id": patient_id, "alert_time": alert_time}
        for patient_id, alert_time in last_alert_times.items()
    ]
    warehouse.take_over(alert_log=table(spark, schemas.ALERTS, alert_rows))
    score_rows = [
        score(patient_id, 18, ago(days=30))
        for patient_id in ("quiet", "due", "first", "recovered", "unknown")
    ]
    current_df = scores.current(
        table(spark, schemas.SCORES, [*score_rows, score("recovered", 17.95, NOW)])
    )
    features_df = table(
        spark,
        schemas.FEATURES,
        [
            cohort_patient(patient_id)
            for patient_id in ("quiet", "due", "first", "recovered")
        ],
    )

    alerts_df = warehouse.raise_alerts(current_df, features_df, NOW)
    assert values(alerts_df, "patient_id", "alert_time") == [
        ("due", NOW),
        ("first", NOW),
    ]
    assert warehouse.raise_alerts(current_df, features_df, NOW).count() == 0
    assert warehouse.alerts.read().count() == 5


def test_non_empty_warehouse_rejects_initial_import(warehouse, odd):
    warehouse.alerts.append(odd.alert_log)
    with pytest.raises(ValueError, match="in use already"):
        warehouse.take_over(alert_log=odd.alert_log)


def test_no_digest_is_posted_without_new_alerts(warehouse, odd, tmp_path):
    assert warehouse.post_digest(odd.alert_log, ago(minutes=-16)).count() == 0
    assert not (tmp_path / "warehouse/outbox").exists()


@pytest.fixture
def cycle(warehouse, tmp_path):
    """Stage three scores and two patients, one of them high-risk, and return a callable that runs a cycle."""
    rows = [score("p", 20, NOW), score("q", 20, ago(hours=1)), score("q", 3, NOW)]
    stage_file(tmp_path / "scores/1.parquet", schemas.SCORES, rows)
    stage_file(
        tmp_path / "features/1.parquet",
        schemas.FEATURES,
        [cohort_patient(patient_id, city="Alder") for patient_id in "pq"],
    )
    return lambda: values(
        warehouse.run_cycle(f"{tmp_path}/scores", f"{tmp_path}/features"), "*"
    )


def test_cycle_is_idempotent(cycle, warehouse, tmp_path):
    assert cycle() == [("alerts", 1, 1), ("features", 2, 2), ("scores", 3, 3)]
    assert cycle() == [("alerts", 0, 1), ("features", 0, 2), ("scores", 0, 3)]
    assert values(warehouse.locations(), "location_id") == ["alder_ma"]
    [digest] = [
        json.loads(path.read_text())
        for path in (tmp_path / "warehouse/outbox").rglob("*.json")
    ]
    assert (
        digest["subject"]
        == "[RESPIRATORY ALERT] 1 new HIGH-risk patients — 2025-11-02 12:00 UTC"
    )
    assert digest["body"].endswith(warehouse.dashboard_url)


def test_later_cycle_does_not_rescan_old_scores_or_alerts(cycle, warehouse, tmp_path):
    cycle()
    # Corrupt the files so that any attempt to read them fails the test.
    for table_name in ("scores", "alerts"):
        for old_file in (tmp_path / "warehouse" / table_name).glob(
            "commit=*/*/*.parquet"
        ):
            old_file.write_text("unreadable")
    report_df = warehouse.run_cycle(
        f"{tmp_path}/scores", f"{tmp_path}/features", ago(hours=-25)
    )
    assert values(report_df, "*") == [
        ("alerts", 1, 2),
        ("features", 0, 2),
        ("scores", 0, 3),
    ]


def test_totals_do_not_scan_loaded_data(spark, odd, warehouse, tmp_path):
    warehouse.take_over(odd.score_history)
    stage_file(tmp_path / "scores/1.parquet", schemas.SCORES, [score("p", 20, NOW)])
    warehouse.load_scores(f"{tmp_path}/scores")
    assert count_rows_read(spark, warehouse.fact_ledger.totals) == 0
    assert warehouse.fact_ledger.totals().rows == odd.score_history.count() + 1


@pytest.mark.parametrize("blank_rows", [0, 2])
def test_totals_include_load_without_arrival_times(spark, warehouse, blank_rows):
    warehouse.take_over(table(spark, schemas.SCORES, [{}] * blank_rows))
    assert warehouse.fact_ledger.totals() == (blank_rows, 0)


@pytest.mark.parametrize("lost", ["nothing", "scores/commit=0", "*/commit=*"])
def test_totals_with_null_and_duplicate_rows_survive_missing_metrics_files(
    spark, cycle, warehouse, tmp_path, lost
):
    warehouse.take_over(
        table(
            spark,
            schemas.SCORES,
            [{}, score(None, 1, None, kafka_timestamp=ago(hours=-1))] * 2,
        )
    )
    warehouse.load_scores(f"{tmp_path}/scores")
    warehouse.load_features(f"{tmp_path}/features")
    for metrics_file in (tmp_path / "warehouse").glob(f"{lost}/_figures.json"):
        metrics_file.unlink()
    assert from_micros(warehouse.fact_ledger.totals().newest) == ago(hours=-1)
    assert cycle() == [("alerts", 1, 1), ("features", 0, 2), ("scores", 0, 7)]


def test_alerting_continues_during_feature_rebuild(cycle, warehouse, tmp_path):
    def run_cycle_without_staged_features():
        return values(
            warehouse.run_cycle(f"{tmp_path}/scores", f"{tmp_path}/not_yet"), "*"
        )

    with pytest.raises(FileNotFoundError, match="No Parquet file"):
        run_cycle_without_staged_features()
    warehouse.load_features(f"{tmp_path}/features")
    assert run_cycle_without_staged_features() == [
        ("alerts", 1, 1),
        ("features", 0, 2),
        ("scores", 0, 3),
    ]


def test_cycle_recovers_with_same_totals_after_failure_at_each_step(cycle, monkeypatch):
    def fail(*_):
        raise OSError("machine lost")

    for step in (
        "load_features",
        "refresh_latest",
        "refresh_locations",
        "raise_alerts",
        "post_digest",
    ):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="machine lost"
        ):
            patch.setattr(Warehouse, step, fail)
            cycle()
    assert [total for _, _, total in cycle()] == [1, 2, 3]


def test_backfill_overwrites_only_affected_partitions(spark, tmp_path):
    cohort_df = table(
        spark, schemas.FEATURES, [cohort_patient("p", ehr_risk_score=10, has_copd=1)]
    )

    def run_backfill(aqi, *days):
        readings = [
            {
                "location_id": "alder_ma",
                "event_time": f"2025-11-0{day}T23:30Z",
                "aqi": aqi,
            }
            for day in days
        ]
        messages_df = table(
            spark, schemas.MESSAGES, [make_message(0, reading) for reading in readings]
        )
        return backfills.backfill_components(
            messages_df, cohort_df, f"{tmp_path}/components"
        )

    run_backfill(0, 1, 2)
    columns = [
        "event_date",
        "scored_rows",
        "avg_weather",
        "avg_interaction",
        "avg_bonus",
        "avg_score",
    ]
    assert values(run_backfill(80, 2), *columns) == [
        (date(2025, 11, 1), 1, 0, 0, 0, 10),
        (date(2025, 11, 2), 1, 2, 1, 2, 15),
    ]


def test_rescore_writes_new_table_and_refuses_to_overwrite(spark, tmp_path):
    facts_df = table(
        spark,
        schemas.SCORES,
        [score("moved", 3, NOW, ozone=71.0), score("left", 20, None)],
    )
    cohort_df = table(
        spark,
        schemas.FEATURES,
        [cohort_patient("moved", "birch_ma", ehr_risk_score=20, has_asthma=1)],
    )
    # A cohort built from legacy records can contain duplicate patient IDs, which must not duplicate output rows.
    result = backfills.rescore(
        facts_df, cohort_df.union(cohort_df), f"{tmp_path}/rescored"
    )
    [row] = collect_as_dicts(result.facts)
    assert (row["location_id"], row["weather_risk_score"], row["final_risk_score"]) == (
        "alder_ma",
        1,
        23,
    )
    changes = values(result.changes, "old_level", "new_level", "avg_new_score")
    assert changes == [("high", "dropped", None), ("low", "high", 23)]
    with pytest.raises(AnalysisException, match="already exists"):
        backfills.rescore(facts_df, cohort_df, f"{tmp_path}/rescored")
