"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    transform,
    xxhash64,
)

from airward.session import Materializer

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
SPANS_SCHEMA = "array<struct<start:bigint,end:bigint>>"


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_utf8(column_name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(col(column_name).cast("string")).alias(column_name)


def row_key() -> Column:
    """Return a composite key that sorts by id first and distinguishes texts with duplicate or null ids."""
    return F.struct(doc_id(), xxhash64(sanitize_utf8()).alias("text_hash")).alias("key")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row no matter where or how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Using a generator expression prevents a downstream filter from re-evaluating the struct.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, fields)


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Sequence[Column], store: Materializer
) -> DataFrame:
    """Add per-key aggregates to each row without shuffling all rows of a key to a single task.

    The aggregates are combined map-side and materialised. This leaves a plain join, whose skewed partitions
    Spark can split. It cannot do so for a window or for a join that reads directly from an aggregation.
    """
    return df.join(store(df.groupBy(key).agg(*aggregates)), key)


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    store: Materializer,
) -> DataFrame:
    """Add `position`, the zero-based row number within each group, ordered by `order_cols`.

    Groups are range-partitioned and numbered in parallel. Only the partition row counts are combined, to get offsets.
    """
    group_key = F.struct(lit(0), *group_cols)
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumns(
        {"_group": group_key, "_range": spark_partition_id()}
    )
    partitioned_df = store(partitioned_df)
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_range"))
    partition_counts = partitioned_df.groupBy("_group", "_range").count()
    partition_offsets = partition_counts.select(
        "_group", "_range", (running_count - col("count")).alias("_base")
    )
    local_position = (
        row_number().over(Window.partitionBy("_group", "_range").orderBy(*order_cols))
        - 1
    )
    joined_df = partitioned_df.join(partition_offsets, ["_group", "_range"])
    return joined_df.select(
        *df.columns, (col("_base") + local_position).alias("position")
    )
