"""Tests for physical plans and task distribution when no table is small enough to broadcast."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    concat,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from airward import schemas, session
from airward.operators import air_quality, alerts, cooldown, explorer, scores
from airward.operators.events import decode
from airward.operators.fanout import ScoringCohort
from airward.operators.shaping import join_lookup
from airward.plans.warehouse import Warehouse
from airward.queries import catalog
from airward.queries.records import load_cohort, load_features
from airward.sources import files
from airward.sources.stored import AppendTable
from airward.streaming.loading import load_new_files
from tests.helpers import (
    NOW,
    ago,
    assert_tables_equal,
    cohort_patient,
    make_message,
    get_physical_plan,
    score,
    settings,
    table,
    values,
)

# These settings make Spark plan a few thousand rows like a table that is far too large for one task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def as_if_large(spark):
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


def largest_task_share(df, column):
    partition_ids = [
        partition_id for partition_id, _ in values(df, spark_partition_id(), column)
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_non_broadcast_cohort_matches_broadcast_scores(odd, as_if_large):
    cohort_df = session.materialize(load_cohort(odd))
    broadcast_cohort = ScoringCohort(cohort_df)
    shuffle_cohort = ScoringCohort(cohort_df, broadcast_bytes=100, block_rows=2)
    assert broadcast_cohort.is_broadcast and not shuffle_cohort.is_broadcast
    events_df = odd.weather_messages
    columns = schemas.SCORES.names
    expected = broadcast_cohort.score(events_df).select(columns).toArrow()
    assert_tables_equal(shuffle_cohort.score(events_df).select(columns), expected)
    with shuffle_cohort.kept_in_memory():
        assert_tables_equal(shuffle_cohort.score(events_df).select(columns), expected)
    assert_tables_equal(
        shuffle_cohort.rescore(odd.score_history),
        broadcast_cohort.rescore(odd.score_history),
    )


def test_scoring_spreads_skewed_patients_across_tasks(spark, as_if_large):
    patients_df = table(
        spark, schemas.FEATURES, [cohort_patient(f"p{n}") for n in range(3000)]
    )
    event_df = table(
        spark, schemas.MESSAGES, [make_message(0, {"location_id": "alder_ma"})]
    )
    scored_df = ScoringCohort(patients_df, broadcast_bytes=0, block_rows=30).score(
        event_df
    )
    assert scored_df.count() == 3000
    assert largest_task_share(scored_df, "patient_id") < 0.25


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_scoring_spreads_skewed_events_across_tasks(
    spark, as_if_large, broadcast_bytes
):
    patients_df = table(
        spark,
        schemas.FEATURES,
        [cohort_patient(f"p{n}", f"town{n % 100}") for n in range(300)],
    )
    events = [
        make_message(n, {"location_id": f"town{n % 100 if n % 3 else 0}"})
        for n in range(1500)
    ]
    cohort = ScoringCohort(patients_df, broadcast_bytes)
    with cohort.kept_in_memory():
        scored_df = cohort.score(table(spark, schemas.MESSAGES, events))
        assert largest_task_share(scored_df, "patient_id") < 0.2
        assert get_physical_plan(scored_df).index(
            "Exchange hashpartitioning"
        ) < get_physical_plan(scored_df).index("from_json")


def test_hot_key_materialization_count_is_independent_of_history_length(
    spark, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        cooldown,
        "materialize",
        lambda df: materialize_calls.append(1) or session.materialize(df),
    )
    seed_df = table(spark, schemas.SCORES, [score("p", 20, NOW)])
    for days in (20, 200):
        timestamps = explode(
            sequence(lit(NOW), lit(ago(days=-days)), expr("INTERVAL 1 MINUTE"))
        )
        alerts_df = alerts.generate_alerts_on_arrival(
            seed_df.withColumn("kafka_timestamp", timestamps),
            table(spark, schemas.ALERTS, []),
        )
        assert values(alerts_df, "alert_time") == [
            ago(minutes=-1441 * day) for day in range(days)
        ]
    assert len(materialize_calls) == 2


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with session.scratch_tables(spark) as write_scratch:
        path = write_scratch(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_lookup_join_splits_skewed_key(spark, as_if_large):
    ids_df = spark.range(30_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key", "md5(string(id)) AS x"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert largest_task_share(joined_df, concat("x", "count")) < 0.2


@pytest.mark.parametrize("operator", [scores.current, explorer.history])
def test_window_group_limit_is_applied_before_single_shuffle(odd, operator):
    post_shuffle, pre_shuffle = get_physical_plan(operator(odd.score_history)).split(
        "Exchange hashpartitioning"
    )
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle


def test_refresh_latest_sorts_only_latest_candidates(spark, tmp_path, monkeypatch):
    history = [
        score(f"p{n}", 1, ago(hours=hour), location_id=f"town{n % 3}")
        for n in range(30)
        for hour in range(50)
    ]
    sorted_row_counts = []
    original_first_per_key = scores.first_per_key
    monkeypatch.setattr(
        scores,
        "first_per_key",
        lambda df, *args: sorted_row_counts.append(df.count())
        or original_first_per_key(df, *args),
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.take_over(table(spark, schemas.SCORES, history))
    warehouse.refresh_latest()
    assert values(warehouse.latest.read(), "event_time") == [NOW] * 30
    assert sorted_row_counts == [30]


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_latest_candidates_include_all_current_rows(
    spark, odd, as_if_large, broadcast_rows
):
    edge_cases = [
        score("untimed", 1, None),
        score("untimed", 2, None),
        score("moved", 3, ago(hours=2)),
        score("moved", 4, ago(hours=1), location_id="birch_ma"),
        score("nowhere", 5, NOW, location_id=None),
        score(None, 6, ago(days=3)),
    ]
    history_df = odd.score_history.union(table(spark, schemas.SCORES, edge_cases * 2))
    assert_tables_equal(
        scores.current(scores.filter_latest_candidates(history_df, broadcast_rows)),
        scores.current(history_df),
    )


def test_load_enables_concurrent_writers_only_in_its_own_session(
    spark, tmp_path, monkeypatch
):
    def spy_append(df, commit):
        writer_limits.extend(
            int(spark_session.conf.get(conf_key))
            for spark_session in (df.sparkSession, spark)
        )
        return AppendTable.append(facts, df, commit)

    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    multi_day_df = table(
        spark, schemas.SCORES, [score(f"p{n}", 1, ago(days=n % 40)) for n in range(200)]
    )
    multi_day_df.write.parquet(f"{tmp_path}/staged")
    facts = AppendTable(spark, f"{tmp_path}/facts", schemas.SCORES, "event_time")
    monkeypatch.setattr(facts, "append", spy_append)
    load_new_files(f"{tmp_path}/staged", facts)
    assert writer_limits == [16, 0]
    assert_tables_equal(facts.read().to(schemas.SCORES), multi_day_df)


def test_patient_history_filter_is_pushed_down(odd, as_if_large):
    assert "EqualTo(patient_id,p)" in get_physical_plan(
        explorer.history(odd.score_history).where("patient_id = 'p'")
    )


def test_hourly_trend_prunes_partitions_and_columns(spark, odd, tmp_path, as_if_large):
    facts = AppendTable(spark, str(tmp_path), schemas.SCORES, "event_time")
    facts.append(odd.score_history)
    plan = get_physical_plan(air_quality.compute_hourly_trend(facts.read(), NOW))
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2025-11-01", plan)
    assert "GreaterThanOrEqual(event_time" in plan
    assert (
        "ReadSchema: struct<event_time:timestamp,pm25:double,ozone:double,aqi:int>"
        in plan
    )


def test_feature_build_shuffles_records_and_patients_once_each(odd):
    plan = get_physical_plan(load_features(odd))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("FileScan") == 5


def test_message_json_is_parsed_once(spark, odd):
    assert get_physical_plan(decode(odd.weather_messages)).count("from_json") == 1
    assert (
        get_physical_plan(catalog()["weather_coverage_gaps"](spark, odd.folder)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["weather_events_decoded", "batch_risk_scores", "respiratory_cohort"]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, odd, capsys, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        catalog()[name](spark, odd.folder).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= 8000


@pytest.mark.parametrize(
    "name",
    [
        "feature_snapshots",
        "provider_readings",
        "pollution_episodes",
        "patient_advice",
        "warehouse_status",
    ],
)
def test_plans_have_no_forced_broadcast_cross_join_or_python_udf(
    spark, odd, name, as_if_large
):
    assert not re.search(
        "Broadcast|Cartesian|EvalPython",
        get_physical_plan(catalog()[name](spark, odd.folder)),
    )


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    def make_cluster_session(**conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        **{"spark.checkpoint.dir": "s3a://bucket/work"}
    )
    assert session.new_scratch_path(configured_session, "scores").startswith(
        "s3a://bucket/work/scores-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(make_cluster_session(), "scores")


def test_defaults_respect_session_conf_and_are_unset_on_exit(spark):
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    with session.defaults(spark, {size_key: "4m", partitions_key: "99"}):
        assert (spark.conf.get(size_key), spark.conf.get(partitions_key)) == ("4m", "8")
    assert spark.conf.get(size_key, None) is None
