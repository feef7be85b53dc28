"""Generate small input tables from edge cases: nulls, ties, duplicates, boundary values and malformed text.

All people, locations and payloads are synthetic test data, and the malformed values are intentional.
"""

import json
import uuid
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from airward.sources.tables import SCHEMAS
from tests.helpers import ago, make_arrow_table, make_legacy_line, make_message, score

LAST_VISIT = date(2024, 2, 29)

TOWNS = [
    "Alder",
    "Birch",
    "New Birch",
    "Mount Alder",
    "Oak-By-Sea",
    "Oak-by-sea",
    "Oak By Sea",
    "Érable",
    "Unpeopled",
]
CITIES = [
    *["Alder", "Birch"] * 5,
    "ALDER",
    "new birch",
    "Mount Alder",
    "OAK-BY-SEA",
    "oak by sea",
    "érable",
]
INVALID_CITIES = [" Alder", "Aldr", "", None]
LOCATIONS = [
    *["alder_ma", "birch_ma"] * 2,
    "new_birch_ma",
    "oak_by_sea_ma",
    "_rable_ma",
    "ALDER_MA",
    "nowhere_ma",
]
ADDRESSES = [
    "1 Elm Way Alder MA 01001 US",
    "2 Elm Way New Birch MA 01002 US",
    "3 Water Fall Alder MA 01003 US",
    "4 Elm Way Mount Alder MA 01004 US",
    "5 O'Hare St. Oak-By-Sea MA 01005 US",
    "New Birch MA 01006 US",
    " Alder MA 01007 US",
    "8 Elm Way alder MA 01008 US",
    "9 Elm Way Alder NH 01009 US",
    "10 Elm Way Alder MA 1010 US",
    "11 Elm Way Alder MA 01011 US ",
    f"12 {'Long ' * 500}Birch MA 01012 US",
    "",
]
DIAGNOSES = [
    "asthma",
    "preCOPD",
    "(copd)",
    "COPD_2",
    "Emphysema",
    "Chronic bronchitis",
    "chronic  bronchitis",
]
DIAGNOSES += [
    'Pneumonia, "left"\nlobe',
    "Sinusitis",
    "Heart failure",
    "Hypertension",
    "Sprained ankle é",
    "",
    None,
]
VISITS = [
    "Emergency hospital admission for asthma",
    "emergency room",
    "Inpatient",
    "Asthma follow-up",
    "Check",
    None,
]
DRUGS = [
    "Oxygen",
    "methylPREDNISolone",
    "Levalbuterol",
    "Montelukast",
    "Aspirin",
    "Aspirin",
    None,
]
TIMESTAMP_STRINGS = [
    "2025-11-02T05:30:00Z",
    "2025-11-02T01:30:00-04:00",
    "2025-11-02T11:30:00.123456",
    "2025-11-02T11:00",
]
TIMESTAMP_STRINGS += [
    "2025-11-01T23:59:59.999999+00:00",
    "2025-11-02T16:45:00+05:30",
    "2025-02-30T00:00:00Z",
    "noon",
    None,
]
LOCAL_TIMES = [
    "2025-11-02T01:30",
    "2025-03-09T02:30",
    "2025-11-02T07:15:30",
    "soon",
    "",
    None,
]
ZONES = [
    "America/New_York",
    "America/New_York",
    "Europe/Paris",
    "Mars/Olympus",
    "",
    None,
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "[]",
    "null",
    "17",
    "<html>",
    '{"location_id": "alder_ma"',
    '{"location_id": "a"} x',
]
MEASURE_POOLS = {
    "temperature_c": [-10.5, -10.0, -0.05, 0.0, 32.0, 38.5, None],
    "pm25": [1.005, 15.0, 34.95, 35.0, 35.1, 60.25, 251.0, None],
    "ozone": [0.285, 50.0, 70.0, 70.1, 201.0, None],
    "aqi": [0, 50, 99, 100, 101, 301, None],
    "humidity": [24.9, 25.0, 70.0, 85.5, None],
}
HOURS_AGO = [0, 0.25, 0.26, 1, 6, 6.01, 23.99, 24, 24.01, 24.2, 48.3, 168, 169, 300]
SCORES = [0.0, 7.95, 8.0, 12.35, 17.95, 18.0, 18.05, 30.8, 63.0]


def _sample_row(rng: Random, **pools: list) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_json_body(rng: Random, document: dict) -> str | None:
    return (
        rng.choice(MALFORMED_JSON)
        if rng.random() < 0.15
        else json.dumps(document, indent=rng.choice([None, 1]))
    )


def _generate_patient_tables(
    rng: Random, modern_ids: list[str], legacy_ids: list[str]
) -> dict[str, list[dict]]:
    birthdates = [
        date(1949, 2, 28),
        date(1949, 3, 1),
        date(1960, 2, 29),
        date(1960, 11, 1),
        date(2030, 1, 31),
        None,
    ]
    pools = {
        "birthdate": birthdates,
        "gender": ["F", "M", None],
        "zip": ["01001", " 02002 ", "", None],
    }
    pools |= {
        "city": CITIES + INVALID_CITIES,
        "state": [*["MA"] * 20, "ma", "NH", None],
        "lat": [42.5, None],
    }
    legacy_birthdates = ["1950-01-01", "1950-02-30", "1950-1-1", ""]
    lines = [
        make_legacy_line(
            patient_id, rng.choice(ADDRESSES), rng.choice(legacy_birthdates)
        )
        for patient_id in legacy_ids * 2
    ]
    lines += [
        "",
        "Id,BIRTHDATE",
        lines[0][:50],
        lines[1] + ",extra",
        make_legacy_line("", ADDRESSES[0]),
    ]
    lines.append(make_legacy_line(legacy_ids[0].upper(), ADDRESSES[0]))
    return {
        "towns": [{"town": town} for town in TOWNS],
        "patients": _with_duplicates(
            rng,
            [_sample_row(rng, id=[patient_id], **pools) for patient_id in modern_ids],
        ),
        "patient_lines": [
            _sample_row(rng, file_path=["a.csv", "b.csv"], line_text=[line])
            for line in lines * 2
        ],
    }


def _generate_clinical_tables(
    rng: Random, patient_ids: list[str]
) -> dict[str, list[dict]]:
    patient_id_pool = [*patient_ids, "stranger", "", None]
    past_dates = [
        *(
            LAST_VISIT - timedelta(days)
            for days in (0, 1, 89, 90, 91, 180, 181, 270, 360, 361)
        ),
        None,
    ]
    all_dates = [*past_dates, LAST_VISIT + timedelta(1)]
    pools = {
        "conditions": {"start_date": all_dates, "description": DIAGNOSES},
        "encounters": {
            "encounter_date": past_dates,
            "description": VISITS,
            "reasondescription": DIAGNOSES,
        },
        "medications": {
            "start_date": all_dates,
            "stop_date": all_dates,
            "description": DRUGS,
        },
    }
    return {
        name: _with_duplicates(
            rng,
            [
                _sample_row(rng, patient=patient_id_pool, **pools[name])
                for _ in range(200)
            ],
        )
        for name in pools
    }


def _generate_location_tables(rng: Random) -> dict[str, list[dict]]:
    def sample_location(**extra_pools: list) -> dict:
        return _sample_row(
            rng,
            latitude=[42, 42.5, 41.25, "42.5", None],
            longitude=[-71.5],
            timezone=ZONES,
            **extra_pools,
        )

    def generate_geocode_response() -> dict:
        postcodes = [["01001"], ["02002", "01001"], [], None]
        results = [
            sample_location(name=["A", "B", None], postcodes=postcodes)
            for _ in range(rng.randrange(4))
        ]
        request = _sample_row(
            rng,
            location_id=LOCATIONS,
            zip=["01001", " 02002 ", " ", None],
            fetched_at=[ago(), ago(days=1)],
        )
        return request | {
            "response_body": _generate_json_body(rng, {"results": results})
        }

    def generate_cache_file(poller_id: int) -> dict:
        entries = {
            name: rng.choice(
                [sample_location(resolved_name=["A", None])] * 4 + [{}, None, 3]
            )
            for name in LOCATIONS[:5]
        }
        return {
            "file_path": f"poller-{poller_id}.json",
            "file_body": _generate_json_body(rng, entries),
        }

    unresolved_response = {
        "location_id": "lost_ma",
        "fetched_at": ago(),
        "response_body": "{}",
    }
    return {
        "geocode_responses": _with_duplicates(
            rng,
            [unresolved_response, *(generate_geocode_response() for _ in range(25))],
        ),
        "geocode_cache": [generate_cache_file(poller_id) for poller_id in range(8, 12)],
    }


def _generate_weather_tables(rng: Random) -> dict[str, list[dict]]:
    arrival_times = [ago(hours=hours) for hours in HOURS_AGO]

    def generate_topic_message(offset: int) -> dict:
        event_ids = [*(f"e{i}" for i in range(40)), 7, None, None]
        event = _sample_row(
            rng,
            event_id=event_ids,
            event_time=TIMESTAMP_STRINGS,
            location_id=[*LOCATIONS, None],
            **MEASURE_POOLS,
        )
        event |= rng.choice(
            [
                {},
                {},
                {"aqi": 42.0},
                {"aqi": 2**31},
                {"pm25": "12.5"},
                {"zip": 1001},
                {"more": [{}]},
            ]
        )
        return make_message(
            offset,
            _generate_json_body(rng, event),
            rng.choice(arrival_times),
            rng.randrange(3),
        )

    def generate_provider_payload() -> dict:
        current = _sample_row(
            rng,
            time=LOCAL_TIMES,
            temperature_2m=[3, -1.5, "cold"],
            pm2_5=[9.5, None],
            us_aqi=[42, 42.0],
        )
        poll = _sample_row(
            rng,
            location_id=[*LOCATIONS, "lost_ma"],
            polled_at=arrival_times[:6],
            received_at=arrival_times[:2],
        )
        body = rng.choice(
            [{"current": current}] * 6 + [{"current": None}, {"error": True}]
        )
        return poll | {
            "feed": rng.choice(["weather", "air"] * 5 + ["pollen"]),
            "response_body": _generate_json_body(rng, body),
        }

    idle_partition_message = make_message(
        0, {"location_id": "alder_ma"}, ago(days=3), partition=9
    )
    return {
        "weather_messages": [
            idle_partition_message,
            *map(generate_topic_message, range(150)),
        ],
        "provider_payloads": _with_duplicates(
            rng, [generate_provider_payload() for _ in range(200)]
        ),
    }


def _generate_warehouse_tables(
    rng: Random, patient_ids: list[str]
) -> dict[str, list[dict]]:
    timestamps = [ago(hours=hours) for hours in HOURS_AGO]
    event_times = [*timestamps, ago(hours=-4), None]
    score_rows = []
    for i in range(220):
        event = _sample_row(
            rng,
            event_id=[f"h{i}"],
            kafka_timestamp=timestamps,
            location_id=LOCATIONS,
            **MEASURE_POOLS,
        )
        event_time = rng.choice(event_times)
        # Score the first patient for every event so that their history exceeds the display limit.
        score_rows += [
            score(patient_id, rng.choice(SCORES), event_time, **event)
            for patient_id in (patient_ids[0], rng.choice(patient_ids[1:]))
        ]
    score_rows += [score("untimed-a7", 20, None), score("long-gone", 20, ago(days=20))]
    alert_pools = {
        "patient_id": [*patient_ids[::3], None],
        "alert_time": timestamps,
        "location_id": LOCATIONS,
        "aqi": [51, 52, None],
    }
    alert_pools |= {
        "final_risk_score": SCORES[5:],
        "weather_risk_score": [3],
        "age": [70, None],
    }
    alert_pools |= dict.fromkeys(
        ["has_asthma", "has_copd", "uses_oxygen"], [0, 1, None]
    )
    return {
        "score_history": _with_duplicates(rng, score_rows),
        "alert_log": _with_duplicates(
            rng, [_sample_row(rng, **alert_pools) for _ in range(60)]
        ),
    }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    patient_ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(80)]
    modern_ids = patient_ids[:60]
    legacy_ids = patient_ids[60:]
    return (
        _generate_patient_tables(rng, modern_ids, legacy_ids)
        | _generate_clinical_tables(rng, patient_ids)
        | _generate_location_tables(rng)
        | _generate_weather_tables(rng)
        | _generate_warehouse_tables(rng, modern_ids)
    )


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    """Write every input table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return data_dir
