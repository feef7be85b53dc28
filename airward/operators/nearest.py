"""Nearest-neighbour fallback scoring: towns without fresh weather use the nearest town that has it (the donor)."""

import math
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asin,
    col,
    collect_list,
    cos,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

from airward.operators.audits import STALE_AFTER
from airward.operators.events import KAFKA_POSITION_COLUMNS, with_weather_scores
from airward.operators.ranking import first_per_key
from airward.operators.scores import patient_factor_columns, with_final_score
from airward.operators.shaping import join_lookup
from airward.session import materialize

EARTH_RADIUS_M = 6_371_000

# The root cube of the spatial grid encloses the Earth. A cube's side is divided by _SPLIT_FACTOR until
# the cube has at most _MAX_LEAF_DONORS donors or is one metre wide.
_ROOT_CUBE_SIDE_M = 4**12
_SPLIT_FACTOR = 4
_MAX_LEAF_DONORS = 32
# A donor up to a metre farther than the nearest can tie with it after rounding.
_TIE_MARGIN_M = 1.01

_AXES = ("x", "y", "z")
_LOCATION_COLUMNS = ("location_id", "lat", "lon")


def _to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert lat/lon to Cartesian coordinates in metres from the root cube's corner.

    This avoids special cases at the poles and the antimeridian.
    """
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return {
        axis: component * EARTH_RADIUS_M + _ROOT_CUBE_SIDE_M / 2
        for axis, component in zip(_AXES, unit_vector)
    }


def _cube_key(side_m: int) -> Column:
    """Return the key of the cube with side `side_m` that contains the row's point."""
    return array(
        lit(side_m), *(floor(col(axis) / side_m).cast("int") for axis in _AXES)
    )


def _chord_distance_m(get_coordinate: Callable[[str], Column]) -> Column:
    """Return the Euclidean distance from the row's point to another, which preserves great-circle distance ordering."""
    dx, dy, dz = (get_coordinate(axis) - col(axis) for axis in _AXES)
    return sqrt(dx**2 + dy**2 + dz**2)


def _distance_m() -> Column:
    def haversine(axis: str) -> Column:
        return sin(radians(col(f"donor_{axis}") - col(axis)) / 2) ** 2

    angle_haversine = haversine("lat") + cos(radians("lat")) * cos(
        radians("donor_lat")
    ) * haversine("lon")
    return F.round(
        2 * EARTH_RADIUS_M * asin(sqrt(least(angle_haversine, lit(1.0))))
    ).cast("long")


def _summarize_subcubes(donor_points: DataFrame, side_m: int) -> DataFrame:
    """For each cube of side `side_m`, list its non-empty subcubes with a donor count, bounding box and sample donor."""
    min_corner, max_corner = (
        struct(*(agg_fn(axis).alias(axis) for axis in _AXES))
        for agg_fn in (F.min, F.max)
    )
    subcubes = donor_points.groupBy(
        _cube_key(side_m).alias("cube"),
        _cube_key(side_m // _SPLIT_FACTOR).alias("part"),
    ).agg(
        count("*").alias("donors"),
        min_corner.alias("low"),
        max_corner.alias("high"),
        F.min(struct(*_AXES)).alias("witness"),
    )
    summary = struct("part", "donors", "low", "high", "witness")
    return subcubes.groupBy("cube").agg(collect_list(summary).alias("parts"))


def _refine_candidate_cubes(
    candidate_cubes: DataFrame, subcubes: DataFrame
) -> DataFrame:
    """Replace each location's candidate cubes with their subcubes within the search radius.

    The radius (`reach`) is the distance to the nearest sample donor (`witness`) so far, plus the tie margin.
    Subcubes are pruned before the array is exploded, so only the few remaining ones are shuffled.
    """

    def distance_upper_bound(subcube: Column) -> Column:
        return _chord_distance_m(lambda axis: subcube["witness"][axis]) + _TIE_MARGIN_M

    def distance_lower_bound(subcube: Column) -> Column:
        return _chord_distance_m(
            lambda axis: greatest(
                subcube["low"][axis], least(subcube["high"][axis], col(axis))
            )
        )

    return (
        candidate_cubes.join(subcubes, "cube")
        .withColumn(
            "reach", least("reach", array_min(transform("parts", distance_upper_bound)))
        )
        .withColumn(
            "near",
            explode(
                F.filter(
                    "parts",
                    lambda subcube: distance_lower_bound(subcube) <= col("reach"),
                )
            ),
        )
        .withColumns(
            {"cube": col("near.part"), "gap": distance_lower_bound(col("near"))}
        )
        .select(*_LOCATION_COLUMNS, *_AXES, "cube", "near.donors", "gap", "reach")
        .withColumn(
            "reach", F.min("reach").over(Window.partitionBy(*_LOCATION_COLUMNS))
        )
        .where(col("gap") <= col("reach"))
        .drop("gap")
    )


def _find_candidate_donors(locations: DataFrame, donor_points: DataFrame) -> DataFrame:
    """Pair each location with a small set of candidates for its nearest donor."""
    side_m = _ROOT_CUBE_SIDE_M
    leaf_dfs = []
    cube_keys = []
    candidate_cubes = locations.withColumns(
        {"cube": _cube_key(side_m), "reach": lit(math.inf)}
    )
    while not leaf_dfs or not candidate_cubes.isEmpty():
        candidate_cubes = materialize(
            _refine_candidate_cubes(
                candidate_cubes, _summarize_subcubes(donor_points, side_m)
            )
        )
        side_m //= _SPLIT_FACTOR
        is_leaf = (col("donors") <= _MAX_LEAF_DONORS) | lit(side_m < _SPLIT_FACTOR)
        leaf_dfs.append(candidate_cubes.where(is_leaf))
        cube_keys.append(_cube_key(side_m))
        candidate_cubes = candidate_cubes.where(~is_leaf)
    donors_by_cube = (
        donor_points.withColumn("cube", explode(array(*cube_keys)))
        .withColumn("point", struct(*_AXES))
        .drop(*_AXES)
    )
    candidate_pairs = reduce(DataFrame.union, leaf_dfs).join(donors_by_cube, "cube")
    return candidate_pairs.where(
        _chord_distance_m(lambda axis: col("point")[axis]) <= col("reach")
    )


def find_nearest_donors(locations: DataFrame, donors: DataFrame) -> DataFrame:
    """Return each location's nearest donor and its distance in whole metres, breaking ties by lowest id.

    Both inputs need location_id, lat and lon. There is no distance limit. A branch-and-bound search descends
    from large cubes to small ones, pruning any cube whose donors are all farther than one already seen. Each
    location is therefore compared with few donors, however dense or distant they are.
    """
    donor_points = donors.groupBy(
        col("lat").alias("donor_lat"), col("lon").alias("donor_lon")
    )
    donor_points = donor_points.agg(
        F.min("location_id").alias("donor_location_id")
    ).withColumns(_to_cartesian("donor_lat", "donor_lon"))
    candidate_pairs = _find_candidate_donors(
        locations.select(*_LOCATION_COLUMNS).withColumns(_to_cartesian("lat", "lon")),
        materialize(donor_points),
    )
    nearest_donor = F.min(
        struct(_distance_m().alias("distance_m"), "donor_location_id")
    ).alias("best")
    return (
        candidate_pairs.groupBy(*_LOCATION_COLUMNS)
        .agg(nearest_donor)
        .select("location_id", "best.donor_location_id", "best.distance_m")
    )


def score_from_nearest(
    events: DataFrame, cohort: DataFrame, geocodes: DataFrame, now: datetime
) -> DataFrame:
    """Score cohort patients whose town has no fresh event against the nearest donor's latest event.

    If the town has no valid coordinates or no donor exists, only patient_id and location_id are populated.
    """
    fresh_events = events.where(col("event_time") > now - STALE_AFTER)
    latest_first = [
        desc(name)
        for name in ("event_time", "kafka_timestamp", *KAFKA_POSITION_COLUMNS)
    ]
    latest_events = materialize(
        with_weather_scores(first_per_key(fresh_events, ["location_id"], latest_first))
    )
    unmatched_patients = materialize(
        cohort.select("location_id", *patient_factor_columns()).join(
            latest_events, "location_id", "left_anti"
        )
    )
    has_valid_coordinates = (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    valid_geocodes = materialize(
        geocodes.where(has_valid_coordinates).select("location_id", "lat", "lon")
    )
    nearest_donors = find_nearest_donors(
        *(
            valid_geocodes.join(df, "location_id", "left_semi")
            for df in (unmatched_patients, latest_events)
        )
    )
    donor_events = nearest_donors.join(
        latest_events.withColumnRenamed("location_id", "donor_location_id"),
        "donor_location_id",
    )
    return with_final_score(
        join_lookup(unmatched_patients, donor_events, "location_id")
    ).select(
        *[
            "patient_id",
            "location_id",
            "donor_location_id",
            "distance_m",
            "event_id",
            "event_time",
        ],
        *["weather_risk_score", "final_risk_score"],
        when(isnotnull("donor_location_id"), col("final_risk_level")).alias(
            "final_risk_level"
        ),
    )
