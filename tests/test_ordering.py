"""Validate order-dependent operators against plain Python, using skewed data where one key has half the rows."""

from random import Random

import pytest
from pyspark.sql.functions import col, desc, floor

from airward.operators.cooldown import compute_firing_times
from airward.operators.ranking import with_global_row_number, top_n, top_n_per_key
from airward.operators.sequences import with_earlier_max, with_previous
from tests.helpers import settings, values

KEYS = ["hot"] * 4 + ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    return [
        (rng.choice(KEYS), pos, rng.choice([None, rng.randrange(1000)]))
        for pos in rng.sample(range(900), 400)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "key string, place long, amount long")


def test_top_n_returns_ranked_rows(frame, rows):
    top_positions = sorted((pos for _, pos, _ in rows), reverse=True)[:5]
    assert values(top_n(frame, [desc("place")], 5), "list_rank", "place") == list(
        enumerate(top_positions, start=1)
    )


def test_top_n_per_key_ranks_within_each_key(frame, rows):
    positions = {
        key: sorted(pos for row_key, pos, _ in rows if row_key == key) for key in KEYS
    }
    expected = [
        (key, rank, pos)
        for key in positions
        for rank, pos in enumerate(positions[key][:60], start=1)
    ]
    assert values(
        top_n_per_key(frame, ["key"], ["place"], 60), "key", "list_rank", "place"
    ) == sorted(expected)


def test_global_row_number_is_contiguous_across_range_partitions(spark, frame, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = values(
            with_global_row_number(frame, ["key", "place"], "number"),
            "number",
            "key",
            "place",
        )
    assert actual == [
        (row_number, *row)
        for row_number, row in enumerate(sorted(row[:2] for row in rows), start=1)
    ]


@pytest.mark.parametrize("stretch_length", [1, 25, 10_000])
def test_earlier_max_is_independent_of_bucket_size(frame, rows, stretch_length):
    def get_earlier_max(key, pos):
        return max(
            (
                row[2]
                for row in rows
                if row[0] == key and row[1] < pos and row[2] is not None
            ),
            default=None,
        )

    bucket_col = floor(col("place") / stretch_length)
    actual_df = with_earlier_max(
        frame, "before", col("amount"), ["key"], "place", bucket_col
    )
    assert dict(values(actual_df, "place", "before")) == {
        pos: get_earlier_max(key, pos) for key, pos, _ in rows
    }


@pytest.mark.parametrize("stretch_length", [1, 25, 10_000])
def test_finds_previous_row_across_bucket_boundaries(frame, rows, stretch_length):
    def get_previous_position(key, pos):
        return max(
            (row[1] for row in rows if row[0] == key and row[1] < pos), default=None
        )

    actual_df = with_previous(
        frame, "before", "key", "place", floor(col("place") / stretch_length)
    )
    assert dict(values(actual_df, "place", "before")) == {
        pos: get_previous_position(key, pos) for key, pos, _ in rows
    }


@pytest.mark.parametrize("spans_per_pass", [7, 1000])
def test_firing_times_match_brute_force(spark, spans_per_pass):
    rng, cooldown = Random(5), 40
    spans, expected = [], []
    for key, span_count in {"hot": 24, "exact": 7, "single": 1}.items():
        boundaries = sorted(rng.sample(range(-200, 400), 2 * span_count))
        next_allowed_time = boundaries[0]
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            spans.append((key, start, end, f"from {start}"))
            for timestamp in range(start, end + 1):
                if timestamp >= next_allowed_time:
                    expected.append((key, timestamp, f"from {start}"))
                    next_allowed_time = timestamp + cooldown
    spans_df = spark.createDataFrame(
        spans, "key string, opens long, closes long, note string"
    )
    firings_df = compute_firing_times(
        spans_df, "key", cooldown, spans_per_pass=spans_per_pass
    )
    assert values(firings_df, "key", "fires_at", "note") == sorted(expected)


def test_tie_breaker_applies_when_identical_spans_exceed_pass_size(spark):
    spans = [
        ("key", timestamp, timestamp, weight)
        for timestamp in (0, 5, 10)
        for weight in range(4)
    ]
    spans_df = spark.createDataFrame(
        spans, "key string, opens long, closes long, weight int"
    )
    firings_df = compute_firing_times(
        spans_df, "key", gap=10, ties=[desc("weight")], spans_per_pass=3
    )
    assert values(firings_df, "fires_at", "weight") == [(0, 3), (10, 3)]
