"""Compare each catalog query with its reference SQL statement executed in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airward.queries import catalog
from airward.queries.statements import StatementCatalog
from tests.helpers import assert_tables_equal, run_sql

QUERIES = catalog()
STATEMENTS = StatementCatalog()
EXACT = [name for name in QUERIES if name in STATEMENTS]

# Queries that must return rows even on empty input, plus one of each job type that persists its result.
ON_EMPTY_TABLES = [
    "address_rule_comparison",
    "alert_schedule_replay",
    "backfill_score_components",
    "bootstrap_and_run",
    "ehr_level_summary",
    "poll_to_alerts",
    "refresh_overview_page",
    "refresh_weather_page",
    "rescore_history",
    "score_from_nearest_town",
    "serve_drill_downs",
    "statewide_summary",
    "stream_current_scores",
    "warehouse_status",
]
CASES = [(dataset, name) for dataset in ("sample", "odd") for name in EXACT]
CASES += [("empty", name) for name in ON_EMPTY_TABLES]


def compare(spark, name, data_dir):
    assert_tables_equal(
        QUERIES[name](spark, str(data_dir)), run_sql(STATEMENTS.text(name), data_dir)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Map each selected case to its future. Cases run concurrently because a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (dataset, name): pool.submit(compare, spark, name, data_dirs[dataset])
        for dataset, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
