"""Read the system's inputs from a folder of Parquet tables named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from airward import schemas
from airward.operators.features import Extracts
from airward.sources import files, stored

SCHEMAS = {
    "towns": schemas.TOWNS,
    "patients": schemas.PATIENTS,
    "patient_lines": schemas.PATIENT_LINES,
    "conditions": schemas.CONDITIONS,
    "encounters": schemas.ENCOUNTERS,
    "medications": schemas.MEDICATIONS,
    "weather_messages": schemas.MESSAGES,
    "provider_payloads": schemas.PROVIDER_PAYLOADS,
    "geocode_responses": schemas.GEOCODE_RESPONSES,
    "geocode_cache": schemas.GEOCODE_CACHE,
    "score_history": schemas.SCORES,
    "alert_log": schemas.ALERTS,
}


class Tables:
    """The input tables in a data folder. Each name in SCHEMAS is exposed as a lazily loaded attribute."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no table called {name}")
        df = stored.read(self.spark, self.path(name), SCHEMAS[name])
        setattr(self, name, df)
        return df

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return files.join_path(self.folder, f"{name}.parquet")

    def extracts(self, legacy: bool = False) -> Extracts:
        """Return the four health record extracts, with patients in either the modern or the legacy layout."""
        patients = self.patient_lines if legacy else self.patients
        return Extracts(patients, self.conditions, self.encounters, self.medications)
