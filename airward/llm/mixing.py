"""Mix the sources of a corpus to target weights using systematic sampling.

Within a source, documents get consecutive intervals whose length is their expected copy count. All intervals
are shifted by one random offset, and a document is sampled once per integer in its interval. Documents are
sorted by size, so a source's sampled word count differs from its target by at most its longest document.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airward.llm.frames import row_key, with_group_position
from airward.llm.tasks import make_text_udf
from airward.llm.words import WordBatch
from airward.session import scratch_tables, materialize_as_parquet

# Decimal sums are exact, so rounding errors cannot give a document an extra copy.
_COPIES_TYPE = "decimal(24,15)"
_COUNT_TYPE = "decimal(12,0)"


def _source_as_string() -> Column:
    return col("source").cast("string").alias("source")


def _synthetic_row_id() -> Column:
    """Return an arbitrary row ID. Once materialized, it lets large groups of duplicates be numbered in parallel."""
    return monotonically_increasing_id().alias("serial")


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(WordBatch(texts).counts)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to sources sorted by code point, nulls last."""
    with scratch_tables(docs.sparkSession) as materialize:
        sources = with_group_position(
            docs.select(_source_as_string()).distinct(),
            [],
            [col("source").asc_nulls_last()],
            materialize,
        )
        weight = lit([float(value) for value in cycle])[
            (col("position") % len(cycle)).cast("int")
        ]
        return materialize_as_parquet(sources.select("source", weight.alias("weight")))


def with_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add `target`, a weighted share of `budget` times the total size, to rows with `source_size` and `weight`.

    Each target is capped at `max_repeats` times the source's size, and the excess is redistributed by weight
    until no source exceeds its cap. Any budget that cannot be allocated is left unused.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * lit(float(max_repeats))
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum(size) * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Build a per-row sampling plan: doc_id, text_hash, source, size, source_size, target and copies.

    Sizes count words separated by ASCII whitespace. `weights` has `source` and `weight`; sources with a missing
    or non-positive weight are not sampled. Targets come from `with_source_targets`. `copies` is the source's
    target divided by its size, rounded down or up, and is deterministic for the given rows and seed.

    A null source is its own group, and null or wordless text has size 0 and no copies. Size ties are broken by
    ID hash, then text hash. Every row counts as a document, even if it is a duplicate or has no ID.
    Other columns are ignored, and empty input produces an empty plan.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("The budget and the repeats cannot be negative")
    word_count = make_text_udf(docs.sparkSession, _count_words, "long")(
        col("text").cast("string")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        doc_sizes = materialize(
            docs.select(
                _source_as_string(), row_key(), word_count.alias("size")
            ).select("*", _synthetic_row_id())
        )
        sizes_and_weights = doc_sizes.select("source", "size").unionByName(
            weights.select(_source_as_string(), "weight"), allowMissingColumns=True
        )
        totals = sizes_and_weights.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        targets = with_source_targets(
            materialize(totals.where(isnotnull("source_size"))), budget, max_repeats
        )
        sort_cols = [
            col("size"),
            xxhash64("key.doc_id", lit(seed)),
            col("key"),
            col("serial"),
        ]
        ranked = with_group_position(doc_sizes, ["source"], sort_cols, materialize)
        with_targets = ranked.join(
            targets, ranked["source"].eqNullSafe(targets["source"])
        ).drop(targets["source"])

        # Expected copies are constant within a source, so the prefix sum is that value times the position.
        expected_copies = try_divide("target", "source_size").cast(_COPIES_TYPE)
        offset = (pmod(xxhash64("source", lit(seed)), lit(10**9)) / 10**9).cast(
            _COPIES_TYPE
        )
        start, end = (
            floor(offset + (col("position") + step).cast(_COUNT_TYPE) * expected_copies)
            for step in (0, 1)
        )
        copies = when(col("size") > 0, end - start).otherwise(0).cast("long")
        return materialize_as_parquet(
            with_targets.select(
                "key.*",
                "source",
                "size",
                "source_size",
                "target",
                copies.alias("copies"),
            )
        )


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Distribute the `copies` of each duplicate group (keyed by `equals`) as evenly as possible over its `rows`."""
    sort_cols = [xxhash64(col("document").cast("string")), col("serial")]
    row_copies = expr("copies div rows + int(position < copies % rows)").alias("share")
    with scratch_tables(duplicates.sparkSession) as materialize:
        ranked = with_group_position(
            materialize(duplicates.select("*", _synthetic_row_id())),
            ["equals"],
            sort_cols,
            materialize,
        )
        return materialize_as_parquet(
            ranked.select("document", row_copies).where(col("share") > 0)
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as the plan specifies, preserving its ID and all other columns.

    Rows with the same source, ID and text split their combined planned copies.
    """
    keyed_docs = docs.select(
        row_key().withField("source", _source_as_string()).alias("equals"),
        struct("*").alias("document"),
    )
    quotas = plan.groupBy(struct("doc_id", "text_hash", "source").alias("equals"))
    quotas = materialize_as_parquet(
        quotas.agg(count("*").alias("rows"), F.sum("copies").alias("copies")).where(
            "copies > 0"
        )
    )
    is_divisible = col("copies") % col("rows") == 0
    sampled = keyed_docs.join(quotas.where(is_divisible), "equals").select(
        "document", expr("copies div rows").alias("share")
    )
    if not quotas.where(~is_divisible).isEmpty():
        sampled = sampled.union(
            _distribute_copies(keyed_docs.join(quotas.where(~is_divisible), "equals"))
        )
    return sampled.select("document", explode(sequence(lit(1), "share"))).select(
        "document.*"
    )
