"""Tests for CSV export ingestion and its downstream jobs. All records are synthetic."""

import logging
from datetime import date

import pytest

from airward import schemas
from airward.plans import patient_tables
from airward.sources import files
from airward.sources.extracts import CsvExport, ExtractError, read_towns
from airward.sources.manifest import read_locations_to_poll
from tests.exports import ANN, BOB, CY, LEGACY_PATIENTS, write_export, write_files
from tests.helpers import assert_tables_equal, count_rows_read, settings, table, values


@pytest.fixture
def towns(spark):
    return table(spark, schemas.TOWNS, [{"town": "Alder"}, {"town": "New Birch"}])


def test_top_level_file_takes_precedence_over_nested_files(spark, tmp_path):
    relative_paths = ["a/b/x.csv", "c d/[e]/x.csv", "a/not_x.csv", "y.csv", "a/y.csv"]
    input_dir = write_files(tmp_path, dict.fromkeys(relative_paths, "1"))

    def find_relative_paths(filename):
        return [
            path.partition(f"{input_dir}/")[2]
            for path in files.find_files(spark, input_dir, filename)
        ]

    assert find_relative_paths("x.csv") == ["a/b/x.csv", "c d/[e]/x.csv"]
    assert find_relative_paths("y.csv") == ["y.csv"]


def test_parses_each_shard_with_its_own_header(spark, tmp_path):
    shards = {
        "1/medications.csv": 'START,STOP,PATIENT,DESCRIPTION\n2025-01-01,2025-02-01,a," Café, ""x""\nC:\\ "\n',
        "[2]/medications.csv": "\N{BYTE ORDER MARK}description,Patient,CODE,DATE\r\n"
        "Oxygen,b,7,2025-03-01T23:30:00Z\r\n",
        "3/medications.csv": "START,STOP,PATIENT,DESCRIPTION\n2025-02-30,,c,\n",
        "4/medications.csv": "",
    }
    assert values(CsvExport(spark, write_files(tmp_path, shards)).medications, "*") == [
        ("a", date(2025, 1, 1), date(2025, 2, 1), ' Café, "x"\nC:\\ '),
        ("b", date(2025, 3, 1), None, "Oxygen"),
        ("c", None, None, None),
    ]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_parsed_rows_are_independent_of_input_split_size(spark, tmp_path, split_bytes):
    notes = {
        "plain": ['one, ""line""'] * 60,
        "spanning": ["two\nlines", "a\r\n\n2025-01-01,b,c\n" * 40, "x"] * 4,
    }
    # The header ends in LF and the records in CRLF.
    records = {
        name: "".join(f'2025-01-01,"{note}",a\r\n' for note in texts)
        for name, texts in notes.items()
    }
    write_files(
        tmp_path,
        {
            f"{name}/conditions.csv": f"START,DESCRIPTION,PATIENT\n{records[name]}\n"
            for name in notes
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        conditions_df = CsvExport(spark, str(tmp_path)).conditions
        assert (conditions_df.rdd.getNumPartitions() > 6) == (split_bytes == "300")
        expected = sorted(
            ("a", note.replace('""', '"')) for texts in notes.values() for note in texts
        )
        assert values(conditions_df, "patient", "description") == expected


@pytest.mark.parametrize(
    "broken", ['"cut note', '5" tube,"cut note', '"cut note\n2025-01-01,b,"cut note']
)
def test_raises_on_stray_or_unclosed_quote(spark, tmp_path, broken):
    csv_text = (
        f"START,PATIENT,DESCRIPTION\n2025-01-01,a,{broken}\n"
        + "2025-01-01,c,Asthma\n" * 1000
    )
    with pytest.raises(
        ExtractError, match="conditions.csv has a stray or unclosed quote.*cut note"
    ):
        CsvExport(
            spark, write_files(tmp_path, {"conditions.csv": csv_text})
        ).conditions.count()


def test_shard_with_multiline_value_is_scanned_at_most_four_times(spark, tmp_path):
    line_count = 100_000
    csv_text = (
        'START,PATIENT,DESCRIPTION\n2025-01-01,a,"three\nshort\nlines"\n'
        + "2025-01-01,c,Asthma\n" * line_count
    )
    export = CsvExport(spark, write_files(tmp_path, {"conditions.csv": csv_text}))
    assert (
        line_count
        < count_rows_read(spark, lambda: export.conditions.count())
        < 4.5 * line_count
    )


@pytest.mark.parametrize("split_bytes", ["16", "128m"])
def test_multiline_parsing_preserves_empty_and_duplicate_records(
    spark, tmp_path, split_bytes
):
    records = ',,\n\n,"a\nb","c\n\n""d"",e\nf"\n2025-01-01,,"g,h"\n'
    shards = {
        "1/conditions.csv": records * 2,
        "2/conditions.csv": records.rstrip(),
        "3/conditions.csv": "",
    }
    write_files(
        tmp_path,
        {name: f"START,PATIENT,DESCRIPTION\n{text}" for name, text in shards.items()},
    )
    expected = [
        (None, None, None),
        (None, "a\nb", 'c\n\n"d",e\nf'),
        (date(2025, 1, 1), None, "g,h"),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = values(
            CsvExport(spark, str(tmp_path)).conditions,
            "start_date",
            "patient",
            "description",
        )
    assert actual == [row for row in expected for _ in range(3)]


@pytest.mark.parametrize(
    "broken", ['a "bad" note', "a bad\rnote", '"open\nx,"bad",y\nclosed"']
)
def test_raises_on_malformed_line_with_balanced_quotes(spark, tmp_path, broken):
    csv_text = f'START,PATIENT,DESCRIPTION\n2025-01-01,a,"two\nlines"\n2025-01-01,b,{broken}\n2025-01-01,c,Asthma\n'
    with pytest.raises(
        ExtractError, match="conditions.csv has a stray or unclosed quote.*bad"
    ):
        CsvExport(
            spark, write_files(tmp_path, {"conditions.csv": csv_text})
        ).conditions.count()


def test_reads_legacy_shards_by_column_name_alongside_modern_shards(
    spark, tmp_path, towns
):
    csv_text = f"ADDRESS,GENDER,ID,BIRTHPLACE,ETHNICITY,RACE,BIRTHDATE\n3 Way Alder MA 01003 US,F,{CY},,,,1950-01-01\n"
    export_dir = write_files(
        tmp_path / "in", {"old/patients.csv": csv_text + "4 Way Alder MA 01004 US,M\n"}
    )
    write_export(tmp_path / "in")
    build = patient_tables.build_features(
        spark, export_dir, f"{tmp_path}/features", towns
    )
    assert values(build.features, "patient_id", "zip", "age") == [
        (ANN, "01001", 80),
        (BOB, "01002", 35),
        (CY, "01003", 75),
    ]
    assert (
        patient_tables.build_baseline(spark, export_dir, f"{tmp_path}/baseline").count()
        == 4
    )


@pytest.mark.parametrize(
    ("replaced", "complaint"),
    [
        (
            {"encounters.csv": "PATIENT,DESCRIPTION\n"},
            "lacks required columns: DATE/START, REASONDESCRIPTION",
        ),
        ({"patients.csv": "Id,BIRTHDATE,GENDER\n"}, "unrecognised patient layout"),
        (
            {"old/patients.csv": "ID,ADDRESS\n"},
            "old/patients.csv has an unrecognised .* BIRTHDATE, BIRTHPLACE",
        ),
    ],
)
def test_invalid_header_raises_descriptive_error(spark, tmp_path, replaced, complaint):
    write_export(tmp_path)
    with pytest.raises(ExtractError, match=complaint):
        CsvExport(spark, write_files(tmp_path, replaced)).extracts()


def test_missing_extract_error_includes_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="conditions.csv"):
        CsvExport(
            spark, write_files(tmp_path, {"patients.csv": LEGACY_PATIENTS})
        ).extracts()


def test_read_towns_supports_plain_text(spark, tmp_path):
    write_files(tmp_path, {"towns.txt": "Alder\n\n New Birch \nAlder\n"})
    assert values(read_towns(spark, str(tmp_path / "towns.txt")), "town") == [
        "Alder",
        "New Birch",
    ]


@pytest.mark.parametrize("legacy", [False, True])
def test_build_features_supports_modern_and_legacy_layouts(
    spark, tmp_path, towns, legacy
):
    build = patient_tables.build_features(
        spark, write_export(tmp_path / "in", legacy), f"{tmp_path}/features", towns
    )
    assert values(
        build.features,
        "patient_id",
        "location_id",
        "zip",
        "ehr_risk_score",
        "last_updated",
    ) == [
        (ANN, "alder_ma", "01001", 12, date(2025, 6, 30)),
        (BOB, "new_birch_ma", "01002", 0, date(2025, 6, 30)),
    ]
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/features_cohort"),
        build.features.where(f"patient_id = '{ANN}'"),
    )
    counts = {
        level: (row.patient_count, row.cohort_percent)
        for level, row in build.summary.items()
    }
    assert counts == {
        "high": (1, 100),
        "medium": (0, None),
        "low": (1, 0),
        "all": (2, 50),
    }


def test_rebuild_with_new_dates_overwrites_features_and_cohort(spark, tmp_path, towns):
    args = spark, write_export(tmp_path / "in"), f"{tmp_path}/features", towns
    patient_tables.build_features(*args)
    build = patient_tables.build_features(
        *args, lookback_days=10, reference_date=date(2025, 7, 11)
    )
    assert values(build.features, "ehr_risk_score") == [0, 10]
    assert values(build.cohort, "last_updated") == [date(2025, 7, 11)]


@pytest.mark.parametrize(
    ("legacy", "locations"),
    [
        (False, ["alder_ma", "new_birch_ma", "alder_nh"]),
        (True, ["way_alder_ma", "way_new_birch_ma", "_"]),
    ],
)
def test_baseline_includes_all_patients(spark, tmp_path, caplog, legacy, locations):
    caplog.set_level(logging.INFO, "airward")
    output_dir = f"{tmp_path}/baseline"
    patient_tables.build_baseline(
        spark, write_export(tmp_path / "in", legacy), output_dir, date(2025, 11, 1)
    )
    preview_df = patient_tables.inspect_table(spark, output_dir)
    assert values(
        preview_df, "list_rank", "location_id", "baseline_risk", "total_rows"
    ) == [
        (1, locations[0], 0.35, 3),
        (2, locations[1], 0.05, 3),
        (3, locations[2], 0.05, 3),
    ]
    for log_message in (
        "Found 1 file(s) of patients",
        "Wrote 3 baseline rows",
        "baseline_risk double",
    ):
        assert log_message in caplog.text


def test_manifest_is_single_file_sorted_by_descending_patient_count(spark, tmp_path):
    location_ids = ["c_ma", "b_ma", "b_ma", "a_ma", None]
    patients = [
        {"location_id": location_id, "city": 'Oak, "Upper"', "zip": "01001"}
        for location_id in location_ids
    ]
    table(spark, schemas.FEATURES, patients).write.parquet(f"{tmp_path}/features")
    manifest_df = patient_tables.build_manifest(
        spark, f"{tmp_path}/features", f"{tmp_path}/manifest"
    )
    [manifest_path] = (tmp_path / "manifest").glob("*.csv")
    assert [
        line.partition(",")[0] for line in manifest_path.read_text().splitlines()
    ] == [
        "location_id",
        "b_ma",
        "a_ma",
        "c_ma",
    ]
    assert set(values(manifest_df, "city", "state", "zip")) == {
        ('Oak, "Upper"', None, "01001")
    }


def test_polling_requires_location_meeting_min_patient_count(spark, tmp_path):
    csv_text = "location_id,city,state,zip,lat,lon,patient_count\na_ma,,,,,,5\nb_ma,,,,,,\n,,,,,,9\n"
    manifest_dir = write_files(tmp_path, {"manifest.csv": csv_text})
    assert values(
        read_locations_to_poll(spark, manifest_dir, 0), "location_id", "patient_count"
    ) == [
        ("a_ma", 5),
        ("b_ma", 0),
    ]
    assert values(read_locations_to_poll(spark, manifest_dir, 5), "location_id") == [
        "a_ma"
    ]
    with pytest.raises(ValueError, match="at least 6"):
        read_locations_to_poll(spark, manifest_dir, 6)
