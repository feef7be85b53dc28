"""Validate the nearest-neighbor search over towns against a brute-force comparison of all pairs."""

import math
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import udf

from airward.operators import nearest
from airward.operators.nearest import EARTH_RADIUS_M, find_nearest_donors
from airward.session import materialize
from tests.helpers import values


def distance_metres(origin, destination):
    def to_unit_vector(location):
        lat_rad = math.radians(location["lat"])
        lon_rad = math.radians(location["lon"])
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return round(
        2
        * EARTH_RADIUS_M
        * math.asin(math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2)
    )


def test_finds_nearest_donor_at_any_distance_and_across_antimeridian(spark):
    def make_locations(points):
        return [
            {"location_id": f"t{i:03}", "lat": lat, "lon": lon}
            for i, (lat, lon) in enumerate(points)
        ]

    rng = Random(1)
    nearby_points = [(rng.uniform(41, 43), rng.uniform(-73, -70)) for _ in range(120)]
    donors = make_locations(
        [*nearby_points[:40], nearby_points[0], (10.0, 179.99), (89.99, 5.0)]
    )
    targets = make_locations(
        [*nearby_points, (10.0, -179.99), (90.0, -100.0), (-60.0, 60.0)]
    )
    actual_df = find_nearest_donors(
        *(
            spark.createDataFrame(pa.Table.from_pylist(rows))
            for rows in (targets, donors)
        )
    )
    assert values(actual_df, "location_id", "distance_m", "donor_location_id") == [
        (
            target["location_id"],
            *min(
                (distance_metres(target, donor), donor["location_id"])
                for donor in donors
            ),
        )
        for target in targets
    ]


def assert_nearest(spark, target_points, donor_points):
    targets, donors = (
        [
            {"location_id": f"t{i:04}", "lat": lat, "lon": lon}
            for i, (lat, lon) in enumerate(points)
        ]
        for points in (target_points, donor_points)
    )
    actual_df = find_nearest_donors(
        *(
            spark.createDataFrame(pa.Table.from_pylist(rows))
            for rows in (targets, donors)
        )
    )
    assert values(actual_df, "location_id", "distance_m", "donor_location_id") == [
        (
            target["location_id"],
            *min(
                (distance_metres(target, donor), donor["location_id"])
                for donor in donors
            ),
        )
        for target in targets
    ]


@pytest.mark.parametrize("latitude", [42.0, 39.0], ids=["among_them", "far_away"])
def test_prunes_candidate_pairs_when_donors_are_dense(spark, monkeypatch, latitude):
    def make_random_points(count, min_lat):
        return [
            (min_lat + rng.random() / 20, -72 + rng.random() / 20) for _ in range(count)
        ]

    rng = Random(2)
    pair_count = spark.sparkContext.accumulator(0)
    materialized_dfs = []
    distance_col = nearest._distance_m()
    counting_udf = udf(lambda distance: pair_count.add(1) or distance, "long")
    monkeypatch.setattr(nearest, "_distance_m", lambda: counting_udf(distance_col))
    monkeypatch.setattr(
        nearest,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert_nearest(
        spark, make_random_points(100, latitude), make_random_points(2000, 42.0)
    )
    assert 100 <= pair_count.value < 100 * 30
    assert max(df.count() for df in materialized_dfs) < 100 * 30


def test_breaks_rounded_distance_ties_by_lowest_id_across_grid_cells(spark):
    rng = Random(3)
    degrees_per_metre = math.degrees(1 / EARTH_RADIUS_M)
    polar_coords = [
        (rng.uniform(499.6, 500.4) * degrees_per_metre, rng.uniform(0, math.tau))
        for _ in range(300)
    ]
    ring_points = [
        (radius * math.sin(angle), radius * math.cos(angle))
        for radius, angle in polar_coords
    ]
    cluster_points = [
        (1 + rng.random() * degrees_per_metre / 100, 1.0) for _ in range(100)
    ]
    assert_nearest(spark, [(0.0, 0.0), (1.001, 1.0)], ring_points + cluster_points)
