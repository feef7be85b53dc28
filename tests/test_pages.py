"""Tests for user-facing output: dashboard page DataFrames, patient advice and the alert digest."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import raise_error

from airward import schemas
from airward.operators import air_quality, explorer, locations, scores
from airward.plans import pages
from airward.plans.drill_downs import DrillDownStore, refresh_drill_downs
from airward.plans.warehouse import Warehouse
from airward.queries import catalog, dashboard, warehouse
from airward.queries.records import load_features
from airward.session import materialize
from airward.sources import stored
from tests.helpers import (
    NOW,
    ago,
    assert_tables_equal,
    cohort_patient,
    collect_as_dicts,
    count_rows_read,
    score,
    settings,
    table,
    values,
)


@pytest.fixture(scope="module")
def features(odd):
    return materialize(load_features(odd))


def assert_frames_equal_queries(tables, page_dir, *names):
    for name, actual_df in zip(
        names, pages.read_latest_frames(tables.spark, page_dir, *names)
    ):
        expected_df = catalog()[name](tables.spark, tables.folder)
        is_truncated = name in ("risk_weighted_exposure", "fastest_rising_patients")
        assert_tables_equal(
            actual_df,
            expected_df.where("list_rank <= 10") if is_truncated else expected_df,
        )


def test_overview_page_built_from_condensed_history_matches_queries(
    spark, odd, features, tmp_path
):
    store = Warehouse(spark, f"{tmp_path}/warehouse")
    store.take_over(odd.score_history, odd.alert_log)
    store.refresh_locations(store.feature_builds.replace(features))
    pages.refresh_all(store, str(tmp_path), NOW)
    assert (tmp_path / "warehouse/condensed_scores/before=2025-11-01").exists()
    chart_names = [
        "risk_distribution",
        "risk_trend_24h",
        "risk_map",
        "risk_by_condition_pivot",
    ]
    list_names = [
        "risk_weighted_exposure",
        "fastest_rising_patients",
        "recent_alerts",
        "recent_events",
    ]
    assert_frames_equal_queries(odd, f"{tmp_path}/overview", *chart_names, *list_names)


def test_failed_refresh_preserves_last_complete_page(spark, odd, features, tmp_path):
    facts_df = odd.score_history
    locations_df = locations.build_location_dimension(features)
    page_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="not been refreshed"):
        pages.read_latest_frames(spark, page_dir, "weather_by_location")
    pages.refresh_weather(
        facts_df, scores.current(facts_df), locations_df, NOW, page_dir
    )

    failing_df = locations_df.withColumn(
        "city", raise_error("executor lost").cast("string")
    )
    with pytest.raises(Exception, match="executor lost"):
        pages.refresh_weather(
            facts_df, scores.current(facts_df), failing_df, ago(days=9), page_dir
        )
    names = [
        "weather_by_location",
        "worst_air_locations",
        "pollutant_trend_24h",
        "monitored_locations",
    ]
    assert_frames_equal_queries(odd, page_dir, *names)


def test_no_page_is_published_without_features(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not been loaded"):
        pages.refresh_all(
            Warehouse(spark, f"{tmp_path}/warehouse"), f"{tmp_path}/pages", NOW
        )
    assert not (tmp_path / "pages").exists()


def test_drill_downs_serve_last_committed_refresh(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("machine lost")

    store = Warehouse(spark, str(tmp_path))
    store.feature_builds.replace(
        table(spark, schemas.FEATURES, [cohort_patient("p", city="Alder")])
    )
    store.facts.append(table(spark, schemas.SCORES, [score("p", 20, ago(days=9))]))
    refresh_drill_downs(store, NOW)
    store.facts.append(table(spark, schemas.SCORES, [score("p", 3, NOW)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(stored.Commits, "finish", fail_commit)
        refresh_drill_downs(store, NOW)
    assert values(
        DrillDownStore(store).patient_list(city="Alder"), "final_risk_score"
    ) == [20]

    drill_downs = refresh_drill_downs(store, NOW)
    assert values(drill_downs.history("p"), "list_rank", "final_risk_score") == [
        (1, 3),
        (2, 20),
    ]
    assert all(
        "/drill_downs/" in path for path in drill_downs.history("p").inputFiles()
    )
    no_match_dfs = [
        drill_downs.trend("q"),
        drill_downs.location_trend("x"),
        drill_downs.patient_list(["low"], "Birch"),
        drill_downs.search("q"),
    ]
    assert all(df.isEmpty() for df in no_match_dfs)


def test_histories_are_stored_once_and_fetched_without_full_scan(spark, tmp_path):
    rows = [
        score(f"p{i}", 5, ago(days=9, hours=hour))
        for i in range(200)
        for hour in range(50)
    ]
    store = Warehouse(spark, str(tmp_path))
    store.feature_builds.replace(
        table(spark, schemas.FEATURES, [cohort_patient("p7", city="Alder")])
    )
    store.take_over(table(spark, schemas.SCORES, rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            len(rows)
            < count_rows_read(spark, lambda: refresh_drill_downs(store, NOW))
            < 2.5 * len(rows)
        )
    assert (
        50
        <= count_rows_read(spark, DrillDownStore(store).history("p7").collect)
        < len(rows) / 4
    )


def test_drill_downs_preserve_duplicates_and_rows_with_null_patient_location_or_time(
    spark, tmp_path
):
    store = Warehouse(spark, str(tmp_path))
    features_df = store.feature_builds.replace(
        table(spark, schemas.FEATURES, [*map(cohort_patient, ["p", "p", None])])
    )
    assert refresh_drill_downs(store, NOW).listing.isEmpty()

    rows = [
        score("p", 20, NOW, aqi=7),
        score("p", 3, None),
        score(None, 9, NOW),
        score("q", 1, NOW, location_id=None),
    ]
    facts_df = table(spark, schemas.SCORES, rows * 2)
    store.facts.append(facts_df)
    drill_downs = refresh_drill_downs(store, NOW)
    assert_tables_equal(
        explorer.history(drill_downs.newest_scores), explorer.history(facts_df)
    )
    assert_tables_equal(
        drill_downs.listing, explorer.listing(scores.current(facts_df), features_df)
    )
    assert_tables_equal(
        drill_downs.location_trends,
        air_quality.compute_hourly_trend_by_location(facts_df, NOW),
    )


def test_reads_patient_page_by_id(spark, odd, features, tmp_path):
    fields_df = pages.refresh_patients(
        scores.current(odd.score_history), features, str(tmp_path)
    )
    patient_id = fields_df.first().patient_id
    page = dict(
        values(
            pages.read_patient_page(spark, str(tmp_path), patient_id),
            "field_name",
            "field_value",
        )
    )
    assert (len(page), page["Patient ID"]) == (14, patient_id)
    assert_frames_equal_queries(
        odd, str(tmp_path), "patient_risk_drivers", "patient_advice"
    )


def test_patient_lists_filter_by_risk_level_city_and_search_text(spark):
    patients = {
        "a_1": (30, "Alder"),
        "aB1": (10, "Alder"),
        "b%2": (20, "Birch"),
        "c33": (1, "Alder"),
    }
    scores_df = table(
        spark,
        schemas.SCORES,
        [score(pid, risk_score, NOW) for pid, (risk_score, _) in patients.items()],
    )
    features_df = table(
        spark,
        schemas.FEATURES,
        [cohort_patient(pid, city=city) for pid, (_, city) in patients.items()],
    )

    def get_ranked_ids(df):
        return [pid for _, pid in values(df, "list_rank", "patient_id")]

    assert get_ranked_ids(explorer.patient_list(scores_df, features_df)) == [
        "a_1",
        "b%2",
    ]
    assert get_ranked_ids(
        explorer.patient_list(scores_df, features_df, ["low", "high"], "Alder")
    ) == ["a_1", "c33"]
    assert get_ranked_ids(
        explorer.get_top_patients_by_city(scores_df, features_df, limit=1)
    ) == ["a_1", "b%2"]
    assert get_ranked_ids(explorer.search(scores_df, features_df, " B ")) == [
        "b%2",
        "aB1",
    ]
    assert get_ranked_ids(explorer.search(scores_df, features_df, "_")) == ["a_1"]


def test_single_location_trend_matches_filtered_trend_by_location(odd):
    location_df = air_quality.compute_hourly_trend(odd.score_history, NOW, "birch_ma")
    all_locations_df = air_quality.compute_hourly_trend_by_location(
        odd.score_history, NOW
    )
    assert_tables_equal(
        location_df,
        all_locations_df.where("location_id = 'birch_ma'").select(location_df.columns),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_advice_includes_risk_level_and_top_risk_driver(spark, request, folder):
    data_dir = str(request.getfixturevalue(folder))
    phrases = {
        "high": "is high",
        "medium": "is elevated",
        "low": "is within normal range",
    }
    units = {"PM2.5": "µg/m³", "Ozone": "ppb", "AQI": ""}
    levels = dict(
        values(
            warehouse.current_scores(spark, data_dir), "patient_id", "final_risk_level"
        )
    )
    top_drivers_df = dashboard.patient_risk_drivers(spark, data_dir).where(
        "driver_rank = 1"
    )
    driver_by_patient = {
        row["patient_id"]: row for row in collect_as_dicts(top_drivers_df)
    }

    advice_rows = collect_as_dicts(dashboard.patient_advice(spark, data_dir))
    assert sorted(row["patient_id"] for row in advice_rows) == sorted(levels)
    for row in advice_rows:
        level = levels[row["patient_id"]]
        driver = driver_by_patient.get(row["patient_id"])
        name = "air quality"
        verdict = f"Today your risk is {level.upper()}."
        if driver:
            name = driver["driver"]
            reading = Decimal(str(driver["reading"])).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
            verdict += (
                f" {name} {phrases[driver['severity']]} ({reading} {units[name]})."
            )
        assert (row["final_risk_level"], row["top_driver"], row["verdict"]) == (
            level,
            name,
            verdict,
        )
        lines = row["advice"].split("\n")
        assert len(lines) == 3 and all(lines)
        assert level == "low" or name in lines[0]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_digest_lists_top_locations_and_worst_cases_in_rank_order(
    spark, request, folder
):
    data_dir = str(request.getfixturevalue(folder))
    times = values(spark.read.parquet(f"{data_dir}/alert_log.parquet"), "alert_time")
    new_alerts = sum(
        (times[-1] - alert_time).total_seconds() <= 900 for alert_time in times
    )
    location_ids = [
        loc_id
        for _, loc_id in values(
            warehouse.alert_top_locations(spark, data_dir), "list_rank", "location_id"
        )
    ]
    patient_ids = [
        pid
        for _, pid in values(
            warehouse.alert_worst_cases(spark, data_dir), "list_rank", "patient_id"
        )
    ]

    [digest] = collect_as_dicts(warehouse.alert_digest(spark, data_dir))
    listed_ids = [
        line.split()[0].rstrip(":")
        for line in digest.pop("body").splitlines()
        if line.startswith("  ")
    ]
    assert listed_ids == location_ids + [pid or "n/a" for pid in patient_ids]
    assert digest == {
        "run_time": times[-1],
        "new_alerts": new_alerts,
        "subject": f"[RESPIRATORY ALERT] {new_alerts} new HIGH-risk patients — {times[-1]:%Y-%m-%d %H:%M} UTC",
        "top_locations": ",".join(location_ids),
        "worst_patients": ",".join(filter(None, patient_ids)),
    }
