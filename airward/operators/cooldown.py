"""Alert throttling: fire as early as possible, then suppress repeats for a cooldown period."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from airward.functions.times import floor_div
from airward.operators.ranking import SortOrder, top_n_per_key
from airward.session import materialize

SPANS_PER_PASS = 1000


def _apply_cooldown(spans: Column, gap: int) -> Column:
    """Reduce sorted spans to those that fire, trimmed to start at their first firing, and the cooldown end time."""

    def merge_span(state: Column, span: Column) -> Column:
        first_firing = greatest(span["opens"], state["free"])
        cooldown_end = (
            first_firing + (floor_div(span["closes"] - first_firing, gap) + 1) * gap
        )
        firing_spans = array_append(
            state["firing"], span.withField("opens", first_firing)
        )
        next_state = struct(cooldown_end.alias("free"), firing_spans.alias("firing"))
        return when(first_firing <= span["closes"], next_state).otherwise(state)

    initial_state = struct(
        lit(None).cast("long").alias("free"), F.slice(spans, 1, 0).alias("firing")
    )
    return aggregate(spans, initial_state, merge_span)


def compute_firing_times(
    spans: DataFrame,
    key: str,
    gap: int,
    ties: SortOrder = (),
    spans_per_pass: int = SPANS_PER_PASS,
) -> DataFrame:
    """Return one row per key and firing time (fires_at), with the other columns of the containing span.

    A span is the inclusive integer interval from `opens` to `closes`. A key's spans must be disjoint or
    identical; among identical spans, the first in `ties` order is used. A key fires at the earliest
    time within a span that is at least `gap` after its previous firing.

    Each firing depends on the previous one, so a key's spans must be processed sequentially. Each pass
    handles the earliest `spans_per_pass` spans per key, which is usually all of them. Keys with more
    resume in later passes, so no task holds more than `spans_per_pass` spans for any key.
    """
    payload_cols = [
        column for column in spans.columns if column not in (key, "opens", "closes")
    ]
    sorted_spans = sort_array(
        collect_list(struct("list_rank", "opens", "closes", *payload_cols))
    ).alias("spans")
    next_pass_start = get("spans", spans_per_pass - 1)["closes"] + 1
    pass_results = []
    while True:
        batch = (
            top_n_per_key(spans, [key], ["opens", *ties], spans_per_pass)
            .groupBy(key)
            .agg(sorted_spans)
        )
        processed = materialize(
            batch.select(
                key,
                _apply_cooldown(col("spans"), gap).alias("walk"),
                next_pass_start.alias("unseen"),
            )
        )
        pass_results.append(processed.select(key, inline("walk.firing")))
        pending_keys = processed.where(col("unseen").isNotNull())
        if pending_keys.isEmpty():
            break
        spans = materialize(
            spans.join(
                pending_keys.select(
                    key, greatest("walk.free", "unseen").alias("resume")
                ),
                key,
            )
            .where(col("closes") >= col("resume"))
            .withColumn("opens", greatest("opens", "resume"))
            .drop("resume")
        )
    firing_times = explode(sequence("opens", "closes", lit(gap).cast("long")))
    return reduce(DataFrame.unionByName, pass_results).select(
        key, firing_times.alias("fires_at"), *payload_cols
    )
