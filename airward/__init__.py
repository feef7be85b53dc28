"""Respiratory risk scoring on Spark, combining health records with local weather and air quality data."""

__version__ = "0.1.0"
