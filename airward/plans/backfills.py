"""Batch backfill jobs over retained history."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from airward.functions.scoring import has_risk_level
from airward.operators import scores, sketches
from airward.operators.fanout import SKEW_JOIN_CONF, ScoringCohort
from airward.operators.features import deduplicate_patients
from airward.operators.recency import with_partition_date
from airward.schemas import SCORES
from airward.session import defaults
from airward.sources import files, stored

# Use a higher broadcast threshold than usual, since the alternative is shuffling the entire history.
RESCORING_BROADCAST_BYTES = 192 * 1024**2


class RescoringResult(NamedTuple):
    """The new fact table as stored, and a summary of risk level changes."""

    facts: DataFrame
    changes: DataFrame


def _overwrite_date_partitions(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite only the event_date partitions present in `df` and return the full table."""
    spark = df.sparkSession
    # Rebalance to write well-sized files per date, splitting oversized dates across several files.
    writer = df.hint("rebalance", "event_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(output_dir, mode="overwrite", partitionBy="event_date")
    files.make_folder(spark, output_dir)
    return stored.read(spark, output_dir, df.schema).select(df.columns)


def backfill_components(
    messages: DataFrame, cohort: DataFrame, output_dir: str
) -> DataFrame:
    """Score retained messages as the stream would, and write the score components per patient and day."""
    scored = ScoringCohort(cohort).score(messages)
    with defaults(messages.sparkSession, SKEW_JOIN_CONF):
        return _overwrite_date_partitions(
            scores.aggregate_daily_components(scored), output_dir
        )


def summarize_reach(facts: DataFrame, output_dir: str) -> DataFrame:
    """Write a sketch of distinct patients per day and risk level, and return the full table."""
    return _overwrite_date_partitions(
        sketches.build_daily_reach_sketches(facts), output_dir
    )


def rescore(facts: DataFrame, cohort: DataFrame, output_dir: str) -> RescoringResult:
    """Rescore the history with `cohort` and write it to `output_dir`, which must not exist yet.

    The new fact table is the `dropped=false` partition, subpartitioned by event date. Rows for patients
    outside the cohort go to `dropped=true`. All rows keep their old score and level, so changes are
    counted from the written output and the history is joined only once.
    """
    rescored = ScoringCohort(
        deduplicate_patients(cohort), RESCORING_BROADCAST_BYTES
    ).rescore(facts)
    df = with_partition_date(rescored).withColumn("dropped", has_risk_level("dropped"))
    partition_cols = ["dropped", "event_date"]
    df.hint("rebalance", *partition_cols).write.parquet(
        output_dir, mode="errorifexists", partitionBy=partition_cols
    )
    written = stored.read(facts.sparkSession, output_dir, df.schema)
    return RescoringResult(
        written.where("NOT dropped").select(*SCORES.names, "event_date"),
        scores.count_level_changes(written),
    )
