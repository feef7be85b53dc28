"""Approximate distinct counts and percentiles using mergeable sketches of bounded size."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from airward.operators.recency import with_partition_date

# 2^14 registers: a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_sketch(column: str) -> Column:
    """Aggregate a string column into a HyperLogLog sketch of its distinct values."""
    return hll_sketch_agg(column, SKETCH_PRECISION)


def build_daily_reach_sketches(scores: DataFrame) -> DataFrame:
    """Return the scored row count and a sketch of distinct patients per UTC date and risk level."""
    return (
        with_partition_date(scores.where(col("event_time").isNotNull()))
        .groupBy("event_date", "final_risk_level")
        .agg(
            count("*").alias("scored_rows"),
            distinct_sketch("patient_id").alias("patient_sketch"),
        )
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct patients per level from `build_daily_reach_sketches` output."""
    week_window = (
        Window.partitionBy("final_risk_level")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "event_date",
        "final_risk_level",
        "scored_rows",
        hll_sketch_estimate("patient_sketch").alias("patients_day"),
        hll_sketch_estimate(hll_union_agg("patient_sketch").over(week_window)).alias(
            "patients_week"
        ),
    )


def estimate_reach_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct patients per level in an inclusive date range from `build_daily_reach_sketches` output."""
    return (
        daily_sketches.where(col("event_date").between(start_date, end_date))
        .groupBy("final_risk_level")
        .agg(hll_sketch_estimate(hll_union_agg("patient_sketch")).alias("patients"))
    )


def estimate_score_percentiles(scores: DataFrame) -> DataFrame:
    """Estimate the final score's median and upper percentiles per location, with exact count and maximum."""
    quantiles = percentile_approx(
        "final_risk_score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return scores.groupBy("location_id").agg(
        count("*").alias("scored_rows"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("final_risk_score").alias("max_score"),
    )
