"""Fan-out join that scores every cohort patient against every weather event for their town.

The output is far larger than either input, and the join key is skewed: one town may hold a third of the
patients or events. The work must therefore be partitioned by a finer-grained key than the town.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from airward.operators.events import (
    ID_AND_MEASURES,
    KAFKA_POSITION_COLUMNS,
    decode,
    with_weather_scores,
)
from airward.operators.scores import patient_factor_columns, rescored, with_final_score
from airward.schemas import SCORES
from airward.session import (
    defaults,
    materialize,
    partition_count,
    materialize_as_parquet,
)

# Broadcast size limit for the cohort, and the estimated size of a row excluding its string columns.
MAX_BROADCAST_BYTES = 48 * 1024**2
ROW_OVERHEAD_BYTES = 64

# Above the broadcast limit, skewed towns are salted into blocks of about this many patients. The block
# size grows with the cohort as needed, so that at most MAX_SKEWED_TOWNS towns count as skewed.
BLOCK_ROWS = 500
MAX_SKEWED_TOWNS = 100_000

# Each event fans out to many rows, so a skewed event partition is worth splitting well below
# Spark's default AQE skew threshold.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}

# AQE cannot split the partitions of a cached cohort, so every town is salted up front: it is split into
# blocks, the blocks are replicated (`_lanes`), and each event is routed to one replica by its Kafka position.
CACHED_BLOCKS = 8
CACHED_SPREAD = 64

_BLOCK_KEY = ["location_id", "_block"]


class ScoringCohort:
    """A cohort snapshot prepared for a broadcast or salted join with events, depending on its size.

    The required columns are materialized in shared storage, so the cohort table can be rebuilt while it is in use.
    """

    def __init__(
        self,
        cohort: DataFrame,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        patients = materialize(
            cohort.select("location_id", *patient_factor_columns(), "last_updated")
        )
        row_bytes = (
            octet_length(concat_ws("", "location_id", "patient_id"))
            + ROW_OVERHEAD_BYTES
        )
        self.size, size_bytes, self.built_for = patients.agg(
            count("*"), coalesce(F.sum(row_bytes), lit(0)), F.max("last_updated")
        ).first()
        self.is_broadcast = size_bytes <= broadcast_bytes
        self._block_rows = max(block_rows, math.ceil(self.size / MAX_SKEWED_TOWNS))
        self._patients = patients.drop("last_updated")
        self._partitions = partition_count(cohort.sparkSession)
        self._cached: DataFrame | None = None

    @cached_property
    def _crowded_towns(self) -> DataFrame:
        block_count = ceil(count("*") / self._block_rows).alias("_blocks")
        return materialize(
            self._patients.groupBy("location_id")
            .agg(block_count)
            .where(col("_blocks") > 1)
        )

    def _with_layout(self, df: DataFrame, cached: bool) -> DataFrame:
        """Add the block count (`_blocks`) and replica count (`_lanes`) for each row's town."""
        block_count = greatest("_blocks", lit(CACHED_BLOCKS if cached else 1))
        layout_columns = {
            "_blocks": block_count,
            "_lanes": ceil((CACHED_SPREAD if cached else 1) / block_count),
        }
        return df.join(
            broadcast(self._crowded_towns), "location_id", "left"
        ).withColumns(layout_columns)

    def _in_blocks(self, cached: bool) -> DataFrame:
        salt = pmod(xxhash64("patient_id"), "_blocks")
        block_count = col("_blocks")
        replica_salts = explode(
            sequence(salt, col("_lanes") * block_count - 1, block_count)
        )
        return (
            self._with_layout(self._patients, cached)
            .withColumn("_block", replica_salts)
            .drop("_blocks", "_lanes")
        )

    def _laid_out(self) -> DataFrame:
        """Return the patient side of the join: unsalted for a broadcast join, salted otherwise."""
        if self._cached is not None:
            return self._cached
        return self._patients if self.is_broadcast else self._in_blocks(cached=False)

    @contextmanager
    def kept_in_memory(self) -> Iterator[None]:
        """Cache the cohort across micro-batches, partitioned so that each batch shuffles only the events."""
        patients = self._patients
        if not self.is_broadcast:
            salted_patients = self._in_blocks(cached=True).repartition(
                self._partitions, *_BLOCK_KEY
            )
            patients = salted_patients.sortWithinPartitions(*_BLOCK_KEY)
        self._cached = patients.cache()
        try:
            yield
        finally:
            self._cached = None
            patients.unpersist()

    def _pair_with(self, events: DataFrame) -> DataFrame:
        if self.is_broadcast:
            # The topic is partitioned by town, so repartition to balance the output across tasks.
            return events.repartition(self._partitions, *KAFKA_POSITION_COLUMNS).join(
                broadcast(self._laid_out()), "location_id"
            )
        replica = pmod(xxhash64(*KAFKA_POSITION_COLUMNS), "_lanes")
        block_salts = explode(
            sequence(replica * col("_blocks"), (replica + 1) * col("_blocks") - 1)
        )
        salted_events = self._with_layout(
            events, cached=self._cached is not None
        ).withColumn("_block", block_salts)
        return salted_events.join(self._laid_out().hint("merge"), _BLOCK_KEY).drop(
            "_block", "_blocks", "_lanes"
        )

    def score(self, messages: DataFrame) -> DataFrame:
        """Decode Kafka messages and return one row per event and patient in its town, with all score components.

        Weather scores are computed once per event, before the join. Supports batch and streaming input.
        """
        scores = with_final_score(
            self._pair_with(with_weather_scores(decode(messages, ID_AND_MEASURES)))
        )
        return scores.withColumn("cohort_date", lit(self.built_for).cast("date"))

    def score_in_batch(self, messages: DataFrame) -> DataFrame:
        """Return the fact rows for a batch of messages. A shuffle join runs eagerly, with AQE skew handling."""
        facts = self.score(messages).to(SCORES)
        if self.is_broadcast:
            return facts
        with defaults(messages.sparkSession, SKEW_JOIN_CONF):
            return materialize_as_parquet(facts)

    def rescore(self, facts: DataFrame) -> DataFrame:
        """Rescore stored fact rows with `scores.rescored`. Patients are matched regardless of their current location."""
        factors = self._patients.drop("location_id")
        return rescored(facts, broadcast(factors) if self.is_broadcast else factors)
