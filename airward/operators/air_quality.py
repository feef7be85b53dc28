"""Air quality exposure metrics for the scored population.

The fact table has one row per event and patient, so these means weight each event by the number
of patients exposed. "The last day" starts 24 hours before `now` and has no upper bound.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from airward.functions.decimals import exact_mean, round_half_up, rounded_mean
from airward.functions.scoring import RiskThresholds, has_risk_level
from airward.functions.times import DAY, HOUR, period_number, utc_hour
from airward.operators.ranking import top_n
from airward.operators.recency import since
from airward.operators.sequences import with_earlier_max
from airward.session import materialize_as_parquet


class Pollutant(NamedTuple):
    """Display settings for a measure, with its thresholds for elevated and bad readings."""

    measure: str
    label: str
    unit: str
    elevated: int
    bad: int
    chart_digits: int


POLLUTANTS = (
    Pollutant("pm25", "PM2.5", "µg/m³", elevated=15, bad=35, chart_digits=2),
    Pollutant("ozone", "Ozone", "ppb", elevated=50, bad=70, chart_digits=2),
    Pollutant("aqi", "AQI", "", elevated=50, bad=100, chart_digits=1),
)

# Guideline limits for daily means, and severity thresholds for the share of locations exceeding one.
DAILY_GUIDELINES = {"pm25": 15, "ozone": 70, "aqi": 100}
BREACH_THRESHOLDS = RiskThresholds(medium=0.2, high=0.5)

# A chart's axis maximum is at least this multiple of the pollutant's `bad` threshold.
AXIS_HEADROOM = 1.25
EPISODE_PM25_THRESHOLD = 35


def _compute_hourly_means(df: DataFrame, *keys: str) -> DataFrame:
    means = [
        rounded_mean(pollutant.measure, pollutant.chart_digits).alias(
            f"avg_{pollutant.measure}"
        )
        for pollutant in POLLUTANTS
    ]
    return df.groupBy(*keys, utc_hour("event_time").alias("hour_start")).agg(*means)


def compute_hourly_trend(
    scores: DataFrame, now: datetime, location_id: str | None = None
) -> DataFrame:
    """Compute hourly mean PM2.5, ozone and AQI over the last day, optionally filtered to one location."""
    if location_id is not None:
        scores = scores.where(col("location_id") == location_id)
    return _compute_hourly_means(since(scores, now - DAY))


def compute_hourly_trend_by_location(scores: DataFrame, now: datetime) -> DataFrame:
    """Compute hourly means per location over the last day, with the axis maximum for each chart."""
    location_window = Window.partitionBy("location_id")
    axis_limits = {
        f"{pollutant.measure}_ceiling": greatest(
            F.max(f"avg_{pollutant.measure}").over(location_window),
            lit(pollutant.bad * AXIS_HEADROOM),
        )
        for pollutant in POLLUTANTS
    }
    return _compute_hourly_means(since(scores, now - DAY), "location_id").withColumns(
        axis_limits
    )


def compute_daily_means(scores: DataFrame, now: datetime) -> DataFrame:
    """Compute unrounded means per location over the last day, as input to the other location metrics."""
    return (
        since(scores, now - DAY)
        .groupBy("location_id")
        .agg(
            exact_mean("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
            exact_mean("pm25").alias("avg_pm25"),
            exact_mean("ozone").alias("avg_ozone"),
            exact_mean("temperature_c").alias("avg_temp_c"),
            exact_mean("humidity").alias("avg_humidity"),
            count("*").alias("events"),
        )
    )


def round_daily_means(means: DataFrame) -> DataFrame:
    """Round the means from `compute_daily_means` to one decimal place for display."""
    return means.withColumns(
        {name: F.round(name, 1) for name in means.columns if name.startswith("avg_")}
    )


def _select_air_quality_means(means: DataFrame) -> DataFrame:
    return round_daily_means(means.select("location_id", "avg_aqi", "avg_pm25"))


def get_worst_locations(means: DataFrame, limit: int = 15) -> DataFrame:
    """Return the locations with the highest mean AQI in the output of `compute_daily_means`."""
    return top_n(
        _select_air_quality_means(means),
        [desc_nulls_last("avg_aqi"), "location_id"],
        limit,
    )


def get_top_exposure_locations(
    means: DataFrame, current_risk: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top locations by exposure: mean AQI from `compute_daily_means` times patient count."""
    patient_counts = current_risk.groupBy("location_id").agg(
        count("*").alias("patient_count")
    )
    score = round_half_up(col("avg_aqi") * col("patient_count"), 1)
    exposure = (
        _select_air_quality_means(means)
        .join(patient_counts, "location_id")
        .withColumn("exposure_score", score)
    )
    return top_n(exposure, [desc_nulls_last("exposure_score"), "location_id"], limit)


def count_guideline_breaches(means: DataFrame) -> DataFrame:
    """Count the locations exceeding each pollutant's guideline in the output of `compute_daily_means`."""
    pollutant_stats = [
        struct(
            lit(measure).alias("pollutant"),
            lit(guideline).alias("threshold"),
            count("*").alias("total_locations"),
            count_if(col(f"avg_{measure}") > guideline).alias("locations_over"),
        )
        for measure, guideline in DAILY_GUIDELINES.items()
    ]
    share = col("share_over")
    return (
        means.agg(array(*pollutant_stats).alias("lines"))
        .select(inline("lines"))
        .withColumn("share_over", try_divide("locations_over", "total_locations"))
        .withColumn(
            "severity",
            when(share.isNull(), "info").otherwise(BREACH_THRESHOLDS.of(share)),
        )
        .withColumn(
            "share_text", concat(rint(share * 100).cast("int"), lit("% of locations"))
        )
    )


def find_pollution_episodes(
    scores: DataFrame, threshold: float = EPISODE_PM25_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive PM2.5 observations above the threshold per location, with exposed patient counts.

    Observations are grouped into episodes (gaps and islands) by the last preceding one at or below the threshold.
    """
    observation_keys = ["location_id", "event_time"]
    valid_scores = scores.where(col("event_time").isNotNull() & col("pm25").isNotNull())
    observations = materialize_as_parquet(
        valid_scores.groupBy(*observation_keys).agg(F.max("pm25").alias("reading"))
    )
    clean_time = when(col("reading") <= threshold, col("event_time"))
    hour_bucket = period_number("event_time", HOUR)
    with_last_clean = with_earlier_max(
        observations,
        "last_clean",
        clean_time,
        ["location_id"],
        "event_time",
        hour_bucket,
    )
    # last_clean can be null for a location's first episode. Wrapping it in a struct makes the join key null-safe.
    exceedances = materialize_as_parquet(
        with_last_clean.where(col("reading") > threshold).withColumn(
            "episode", struct("last_clean")
        )
    )

    episode_keys = ["location_id", "episode"]
    episode_stats = exceedances.groupBy(*episode_keys).agg(
        F.min("event_time").alias("started"),
        F.max("event_time").alias("ended"),
        count("*").alias("observations"),
        F.max("reading").alias("peak_pm25"),
    )
    patient_counts = (
        valid_scores.join(exceedances, observation_keys)
        .groupBy(*episode_keys, "patient_id")
        .agg(bool_or(has_risk_level("high")).alias("was_high"))
        .groupBy(*episode_keys)
        .agg(count("*").alias("patients"), count_if("was_high").alias("high_patients"))
    )
    return episode_stats.join(patient_counts, episode_keys).drop("episode")
