"""Test the AQI model on topics with insufficient training data. All messages are synthetic."""

from airward import schemas
from airward.models import aqi
from tests.helpers import make_message, table, values


def test_predicts_with_infinite_reading_and_empty_training_set(spark, tmp_path):
    infinite_reading = '{"location_id": "a", "pm25": 1e999}'
    messages = [
        make_message(0, infinite_reading),
        make_message(1, {"location_id": "a", "pm25": 9, "aqi": 4}),
    ]
    predictions_df = aqi.train_and_predict(
        table(spark, schemas.MESSAGES, messages), f"{tmp_path}/model"
    )
    assert values(predictions_df, "row_use", "predicted_aqi") == [
        ("fill", 0),
        ("test", 0),
    ]
