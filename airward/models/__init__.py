"""Spark ML models, persisted so that new data can be scored without retraining."""
