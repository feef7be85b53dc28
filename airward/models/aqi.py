"""Regression model that imputes missing AQI values from an event's other measures.

AQI is a nonlinear function of the worst pollutant, and individual sensors produce outliers.
Tree-based models handle this where a linear model does not.
"""

import logging
import math
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, greatest, lit, when

from airward.operators.events import KAFKA_POSITION_COLUMNS, decode
from airward.operators.recency import get_latest_time
from airward.schemas import MEASURES
from airward.session import materialize, run_concurrently

log = logging.getLogger(__name__)

FEATURE_COLUMNS = tuple(measure for measure in MEASURES if measure != "aqi")
# Replaces null or infinite inputs. It is below any valid reading, so a tree can isolate it with a split.
MISSING_VALUE_SENTINEL = -1000.0
HOLDOUT_PERIOD = timedelta(hours=12)


def _with_feature_vector(events: DataFrame) -> DataFrame:
    inputs = array(
        *[
            when(F.abs(name) < math.inf, col(name)).otherwise(MISSING_VALUE_SENTINEL)
            for name in FEATURE_COLUMNS
        ]
    )
    return events.withColumn("features", array_to_vector(inputs))


def train(events: DataFrame) -> RandomForestRegressionModel:
    """Fit a random forest to events with a known AQI. If the input is empty, the model always predicts 0."""
    if events.isEmpty():
        events = events.sparkSession.range(1).select(
            *(lit(0.0).alias(measure) for measure in MEASURES)
        )
    estimator = RandomForestRegressor(
        labelCol="aqi",
        numTrees=10,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=5,
        featureSubsetStrategy="all",
        seed=1,
    )
    return estimator.fit(_with_feature_vector(events))


def with_predicted_aqi(
    events: DataFrame, model: RandomForestRegressionModel
) -> DataFrame:
    """Add a non-null, non-negative predicted_aqi column to a batch or streaming DataFrame of events."""
    predicted_aqi = greatest("prediction", lit(0.0)).alias("predicted_aqi")
    return model.transform(_with_feature_vector(events)).select(
        *events.columns, predicted_aqi
    )


def load(model_dir: str) -> RandomForestRegressionModel:
    """Load a model saved by `train_and_predict`."""
    return RandomForestRegressionModel.load(model_dir)


def train_and_predict(messages: DataFrame, model_dir: str) -> DataFrame:
    """Train on messages before the holdout period, save the model, and predict AQI for every event with PM2.5.

    The row_use column marks each event as 'train', 'test' or 'fill' (AQI is missing and must be imputed).
    """
    row_use = (
        when(col("aqi").isNull(), "fill")
        .when(
            col("kafka_timestamp") >= get_latest_time(messages) - HOLDOUT_PERIOD, "test"
        )
        .otherwise("train")
    )
    valid_events = decode(messages, MEASURES).where(col("pm25").isNotNull())
    dataset = materialize(
        valid_events.select(
            *KAFKA_POSITION_COLUMNS, row_use.alias("row_use"), *MEASURES
        )
    )
    model = train(dataset.where(col("row_use") == "train"))
    predictions = with_predicted_aqi(dataset, model)
    mae = avg(F.abs(col("predicted_aqi") - col("aqi")))
    test_metrics = predictions.where(col("row_use") == "test").agg(count("*"), mae)
    _, metrics_row = run_concurrently(
        dataset.sparkSession, lambda: model.save(model_dir), test_metrics.first
    )
    log.info("Mean absolute AQI error on %d held-out events: %s", *metrics_row)
    return predictions
