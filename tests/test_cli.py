"""End-to-end CLI tests, from a CSV export to alerts and pages. All input data is synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from airward import schemas
from airward.cli import main
from airward.models.emergency import PROBABILITY_EPSILON
from airward.plans import pages
from airward.plans.live_loop import LiveLoop
from airward.plans.warehouse import Warehouse
from airward.streaming import live_tables
from tests.exports import ANN, write_export, write_files
from tests.helpers import NOW, make_arrow_table, get_file_mtimes, make_message, values


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return stdout without spaces. @ expands to a directory with an export and a town list."""
    write_export(tmp_path / "export")
    write_files(tmp_path, {"towns.txt": "Alder\nNew Birch\n"})

    def run_command(command_line):
        main(
            [arg.replace("@", f"{tmp_path.as_uri()}/") for arg in command_line.split()]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def one_poll(tmp_path):
    """Write a geocode response for Alder and the provider payloads of one poll with high ozone."""
    geocode_body = {
        "results": [
            {"latitude": 42.1, "longitude": -71.1, "timezone": "America/New_York"}
        ]
    }
    geocode_response = {
        "location_id": "alder_ma",
        "fetched_at": NOW,
        "response_body": json.dumps(geocode_body),
    }
    pq.write_table(
        make_arrow_table(schemas.GEOCODE_RESPONSES, [geocode_response]),
        tmp_path / "lookups.parquet",
    )
    poll_body = json.dumps({"current": {"time": "2025-11-02T06:55", "ozone": 130}})
    poll = {
        "location_id": "alder_ma",
        "polled_at": NOW,
        "received_at": NOW,
        "response_body": poll_body,
    }
    payloads = [poll | {"feed": feed} for feed in ("weather", "air")]
    pq.write_table(
        make_arrow_table(schemas.PROVIDER_PAYLOADS, payloads),
        tmp_path / "answers.parquet",
    )


def test_poll_to_alerts_is_idempotent(spark, run, one_poll, tmp_path):
    run(
        "build-features --input-dir @export --towns @towns.txt --output-dir @system/features"
    )
    run("build-manifest --input-dir @system/features --output-dir @system/manifest")
    cmd = "poll-to-alerts --root @system --payloads @answers.parquet --responses @lookups.parquet --now 2025-11-02T12"
    assert ANN in run(cmd) and ANN not in run(cmd)
    loop = LiveLoop(spark, f"{tmp_path}/system")
    tables = (
        loop.topic.read(spark),
        loop.warehouse.facts.read(),
        loop.warehouse.alerts.read(),
    )
    assert [df.count() for df in tables] == [1, 1, 1]


def test_pipeline_runs_end_to_end_from_extracts_to_pages(
    spark, run, one_poll, tmp_path
):
    run("build-features --input-dir @export --towns @towns.txt --output-dir @features")
    run("build-manifest --input-dir @features --output-dir @manifest")
    assert "|alder_ma|Alder|1|01001|false|" in run(
        "poll-targets --manifest-dir @manifest --output-dir @targets"
    )
    run("refresh-geocodes --responses @lookups.parquet --cache-dir @cache")
    run(
        "publish --payloads @answers.parquet --cache-dir @cache --manifest-dir @manifest --topic @topic"
    )
    run(
        "score --topic @topic --cohort-dir @features_cohort --output-dir @scored --restart-dir @progress"
        " --start earliest --drain"
    )
    output = run(
        "cycle --warehouse @store --staged-scores @scored --staged-features @features --now 2025-11-02T12:00"
    )
    assert "|alerts|1|1|" in output
    assert "|5mago|green|amber|" in run(
        "status --warehouse @store --now 2025-11-02T07:00-05:00"
    )

    run("refresh-pages --warehouse @store --pages-dir @pages --now 2025-11-02T12:00")
    page = dict(
        values(
            pages.read_patient_page(spark, f"{tmp_path}/pages/patients", ANN),
            "field_name",
            "field_value",
        )
    )
    assert (page["Final Score"], page["Risk Level"], page["Oxygen"]) == (
        "22.40",
        "high",
        "Yes",
    )

    run("compact --warehouse @store --now 2025-11-03T12:00")
    run("prepare-drill-downs --warehouse @store --now 2025-11-02T12:00")
    assert ANN in run("find-patients --warehouse @store --levels high,low --city Alder")
    assert "|22.4|" in run(f"show-patient --warehouse @store --patient {ANN} --trend")
    assert "|130.0|" in run("show-location --warehouse @store --location alder_ma")

    run(
        "follow-scores --table alerts --scored-dir @scored --output-dir @instant --drain"
    )
    assert values(
        live_tables.ArrivalAlerts(spark, f"{tmp_path}/instant").read(), "patient_id"
    ) == [ANN]
    run("follow-topic --table hourly --topic @topic --output-dir @hourly --drain")
    assert values(
        live_tables.HourlyPollutants(spark, f"{tmp_path}/hourly").read(), "avg_ozone"
    ) == [130]
    run(
        "follow-provider --payloads @answers.parquet --cache-dir @cache --output-dir @paired --drain"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/paired/changes"), "ozone", "outcome"
    ) == [(130, "ok")]

    run(
        "build-features --input-dir @export --towns @towns.txt --output-dir @later --reference-date 2026-01-01"
    )
    assert "|high|medium|1|1|" in run(
        "reload-features --warehouse @store --staged-features @later"
    )
    assert "|high|high|1|1|22.4|20.0|" in run(
        "rescore --warehouse @store --cohort-dir @later_cohort --output-dir @new"
    )
    run("backfill --messages @topic --cohort-dir @later_cohort --output-dir @terms")
    assert values(
        spark.read.parquet(f"{tmp_path}/terms"), "ehr_risk_score", "avg_bonus"
    ) == [(10, 4)]


def test_builds_and_inspects_baseline(run):
    run(
        "build-baseline --input-dir @export --output-dir @baseline --run-date 2000-01-01"
    )
    assert "|55|alder_ma|1|0|0|0|0.23|3|" in run("inspect-table --table-dir @baseline")


def test_trains_models_and_reloads_them_for_inference(spark, run, odd_dir, tmp_path):
    messages_path = odd_dir / "weather_messages.parquet"
    run(f"train-aqi --messages {messages_path} --model-dir @aqi")
    run(f"fill-aqi --messages {messages_path} --model-dir @aqi --output-dir @filled")
    assert (
        min(
            values(
                spark.read.parquet(f"{tmp_path}/filled").where("aqi IS NULL"),
                "predicted_aqi",
            )
        )
        >= 0
    )

    # No patient in the export had an emergency after a training snapshot, so all labels are negative.
    run("train-emergency --input-dir @export --towns @towns.txt --model-dir @emergency")
    run("build-features --input-dir @export --towns @towns.txt --output-dir @features")
    run(
        "predict-emergency --features-dir @features --model-dir @emergency --output-dir @chances"
    )
    assert (
        values(spark.read.parquet(f"{tmp_path}/chances"), "probability")
        == [PROBABILITY_EPSILON] * 2
    )


def test_start_builds_only_missing_tables_and_resumes_stream(spark, run, tmp_path):
    def publish_and_start(offset):
        message = make_message(offset, {"location_id": "alder_ma", "ozone": 130})
        pq.write_table(
            make_arrow_table(schemas.MESSAGES, [message]),
            tmp_path / f"topic/{offset}.parquet",
        )
        return run(
            "start --root @system --input-dir @export --towns @towns.txt --topic @topic"
        )

    def get_table_mtimes():
        return [
            get_file_mtimes(tmp_path / "system" / name)
            for name in ("features", "features_cohort", "manifest")
        ]

    # Simulate an earlier run that crashed while writing the features.
    write_files(
        tmp_path,
        {"system/features/part-0.parquet": "half written", "topic/_started": ""},
    )
    assert (
        "|features|2|\n|cohort|1|\n|manifest|2|\n|scored|1|\n|facts|1|\n|locations|2|\n|alerts|1|"
        in publish_and_start(0)
    )
    mtimes_before = get_table_mtimes()
    assert "|scored|2|\n|facts|2|\n|locations|2|\n|alerts|1|" in publish_and_start(1)
    assert get_table_mtimes() == mtimes_before
    assert values(
        Warehouse(spark, f"{tmp_path}/system/warehouse").alerts.read(), "patient_id"
    ) == [ANN]


def test_runs_query_by_name(spark, run, odd_dir, tmp_path):
    assert "risk_distribution" in run("list-queries")
    assert "|high|1|" in run(
        f"query --name risk_distribution --data-dir {odd_dir} --output-dir @levels"
    )
    assert spark.read.parquet(f"{tmp_path}/levels").count() == 3
    with pytest.raises(ValueError, match="No query is called nonsense"):
        run(f"query --name nonsense --data-dir {odd_dir}")
