"""Validate sketches against exact results and evaluate models on held-out data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, translate

from airward.models import aqi, emergency
from airward.operators import events, legacy, sketches
from airward.operators.records import get_latest_encounter_date
from airward.plans import backfills
from airward.queries import records, warehouse, weather
from tests.helpers import (
    assert_tables_equal,
    collect_as_dicts,
    make_legacy_line,
    values,
)


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def pairwise_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    margins = scores[labels == 1, None] - scores[labels == 0]
    return np.mean((margins > 0) + (margins == 0) / 2)


def test_approx_patients_reached_is_close_to_exact_counts(spark, tables):
    patients = defaultdict(list)
    for event_time, level, patient_id in values(
        tables.score_history, "event_time", "final_risk_level", "patient_id"
    ):
        if event_time:
            patients[event_time.date(), level].append(patient_id)
    actual = values(warehouse.approx_patients_reached(spark, tables.folder), "*")
    assert [row[:2] for row in actual] == sorted(patients)
    for day, level, *counts in actual:
        weekly_ids = {
            patient_id
            for days_ago in range(7)
            for patient_id in patients[day - timedelta(days_ago), level]
        }
        assert counts == [
            len(patients[day, level]),
            approx_count(len(set(patients[day, level]))),
            approx_count(len(weekly_ids)),
        ]


def test_estimates_reach_for_date_range_from_stored_sketches(spark, tmp_path):
    # Ten days of 40,000 patients each, with 50% overlap between consecutive days.
    facts_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(id div 40000 * 86400) AS event_time",
        "string(id - id div 40000 * 20000) AS patient_id",
        "'high' AS final_risk_level",
    )
    daily_df = backfills.summarize_reach(facts_df, f"{tmp_path}/reach")
    assert values(
        sketches.estimate_reach_between(daily_df, date(1970, 1, 2), date(1970, 1, 5)),
        "patients",
    ) == [approx_count(100_000)]


def test_approx_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, tables
):
    scores_by_location = defaultdict(list)
    for location_id, scores in values(
        tables.score_history, "location_id", "final_risk_score"
    ):
        scores_by_location[location_id].append(scores)
    actual = collect_as_dicts(warehouse.approx_score_percentiles(spark, tables.folder))
    assert sorted(row["location_id"] for row in actual) == sorted(scores_by_location)
    for row in actual:
        scores = np.array(scores_by_location[row["location_id"]])
        assert (row["scored_rows"], row["max_score"]) == (len(scores), scores.max())
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in scores
            assert (
                np.mean(scores < row[name]) - 0.01
                <= quantile
                <= np.mean(scores <= row[name]) + 0.01
            )


def test_approx_location_cardinality_is_close_to_baseline(spark, tables):
    actual = collect_as_dicts(records.approx_location_cardinality(spark, tables.folder))
    accepted_df = records.legacy_line_audit(spark, tables.folder).where(
        "verdict = 'accepted'"
    )
    line_counts = dict(values(accepted_df, "file_path", "line_count"))
    assert {row["file_path"]: row["line_count"] for row in actual} == line_counts | {
        "": sum(line_counts.values())
    }
    location_ids = set(
        values(
            records.build_patient_baseline_legacy(spark, tables.folder), "location_id"
        )
    )
    assert [row["location_count"] for row in actual if row["is_total"]] == [
        approx_count(len(location_ids))
    ]


def test_location_cardinality_deduplicates_across_files(spark):
    # Two files of 30,000 synthetic towns each, with 10,000 in common.
    town_col = translate(
        expr("string(id - id div 30000 * 10000)"), "0123456789", "abcdefghij"
    )
    line_col = format_string(
        make_legacy_line("00000000-0000-0000-0000-000000000000", "1 %s MA 01001 US"),
        town_col,
    )
    lines_df = spark.range(60_000).select(
        expr("string(id div 30000) AS file_path"), line_col.alias("line_text")
    )
    estimates = dict(
        values(
            legacy.estimate_location_cardinality(lines_df),
            "file_path",
            "location_count",
        )
    )
    assert estimates == {
        "0": approx_count(30_000),
        "1": approx_count(30_000),
        "": approx_count(50_000),
    }


def test_aqi_model_beats_linear_baseline_on_test_set_and_is_saved(sample, tmp_path):
    predictions_df = aqi.train_and_predict(sample.weather_messages, f"{tmp_path}/model")
    predictions_pdf = predictions_df.toPandas()
    train, test = (
        predictions_pdf[predictions_pdf.row_use == split] for split in ("train", "test")
    )
    assert len(train) >= 1000 and len(test) >= 200
    linear_predictions = np.polyval(np.polyfit(train.pm25, train.aqi, 1), test.pm25)
    assert (test.predicted_aqi - test.aqi).abs().mean() < (
        linear_predictions - test.aqi
    ).abs().mean()
    assert_tables_equal(
        aqi.with_predicted_aqi(
            predictions_df.drop("predicted_aqi"), aqi.load(f"{tmp_path}/model")
        ),
        predictions_df,
    )


def test_predicts_aqi_for_every_event_with_pm25_despite_missing_features(spark, odd):
    rows = collect_as_dicts(weather.learn_missing_aqi(spark, odd.folder))
    assert (
        len(rows)
        == events.decode(odd.weather_messages).where("pm25 IS NOT NULL").count()
    )
    assert all(0 <= row["predicted_aqi"] <= 301 for row in rows)
    assert all((row["row_use"] == "fill") == (row["aqi"] is None) for row in rows)


def test_emergency_model_auc_is_no_worse_than_ehr_score_and_model_is_saved(
    sample, tmp_path
):
    holdout_df = emergency.learn(sample.extracts(), sample.towns, f"{tmp_path}/model")
    labels, probabilities, ehr_scores = zip(
        *values(holdout_df, "had_emergency", "probability", "ehr_risk_score")
    )
    assert 0 < min(probabilities) and max(probabilities) < 1
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.03)
    assert (
        pairwise_auc(probabilities, labels) >= pairwise_auc(ehr_scores, labels) - 0.01
    )
    reported_auc = emergency.area_under_roc(holdout_df, col("probability"))
    assert reported_auc == pytest.approx(pairwise_auc(probabilities, labels), abs=0.002)
    assert_tables_equal(
        emergency.with_probability(
            holdout_df.drop("probability"), emergency.load(f"{tmp_path}/model")
        ),
        holdout_df,
    )


def test_records_after_holdout_snapshot_do_not_leak_into_predictions(odd, tmp_path):
    full_extracts = odd.extracts()
    latest_date = get_latest_encounter_date(full_extracts.encounters)
    cutoff_predicate = f"IS NULL OR {{0}} <= '{latest_date - timedelta(90)}'"
    snapshot_extracts = full_extracts._replace(
        conditions=full_extracts.conditions.where(
            "start_date " + cutoff_predicate.format("start_date")
        ),
        encounters=full_extracts.encounters.where(
            "encounter_date " + cutoff_predicate.format("encounter_date")
        ),
        medications=full_extracts.medications.where(
            "start_date " + cutoff_predicate.format("start_date")
        ),
    )
    full_df = emergency.learn(full_extracts, odd.towns, f"{tmp_path}/full")
    snapshot_df = emergency.learn(
        snapshot_extracts, odd.towns, f"{tmp_path}/blind", latest_date
    )
    assert set(values(full_df, "had_emergency")) == {0, 1}
    assert set(values(snapshot_df, "had_emergency")) == {0}
    assert_tables_equal(
        snapshot_df.select("patient_id", "probability"),
        full_df.select("patient_id", "probability"),
    )


def test_emergency_model_trains_in_session_with_observed_metrics(spark, odd, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    holdout_df = emergency.learn(odd.extracts(), odd.towns, f"{tmp_path}/model")
    min_probability, max_probability = holdout_df.agg(
        F.min("probability"), F.max("probability")
    ).first()
    assert 0 < min_probability <= max_probability < 1
