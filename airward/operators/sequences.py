"""Lag and running maximum operators that tolerate key skew.

A window partitioned only by key would sort a hot key in one task. Instead, `bucket` splits each key
into ranges that are processed in parallel, and only one row per bucket is carried forward to later ones.
`bucket` must be non-decreasing in `order_col`. Keys and `order_col` must not be null, and `order_col`
must be unique within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lag, when


def with_previous(
    df: DataFrame, output_col: str, key: str, order_col: str, bucket: Column
) -> DataFrame:
    """Add the previous row's `order_col` value within each key."""
    bucket_window = Window.partitionBy(key, "_stretch")
    # The first rows of a key's buckets share one window partition. All other rows stay partitioned by bucket.
    boundary_window = Window.partitionBy(
        key, when(isnotnull(output_col), col("_stretch"))
    ).orderBy(order_col)
    return (
        df.withColumn("_stretch", bucket)
        .withColumns(
            {
                output_col: lag(order_col).over(bucket_window.orderBy(order_col)),
                "_last": F.max(order_col).over(bucket_window),
            }
        )
        .withColumn(
            output_col, coalesce(output_col, lag("_last").over(boundary_window))
        )
        .drop("_stretch", "_last")
    )


def with_earlier_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
) -> DataFrame:
    """Add the running maximum of `value` within each key, excluding the current row.

    `df` is read twice, so materialize it first if it is expensive to compute.
    """
    bucket_keys = [*keys, "_stretch"]
    df = df.withColumns({"_stretch": bucket, "_value": value})

    def preceding_max(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("_value").over(window)

    prior_bucket_max = (
        df.groupBy(*bucket_keys)
        .agg(F.max("_value").alias("_value"))
        .select(*bucket_keys, preceding_max(keys, "_stretch").alias("_carried"))
    )
    return (
        df.join(prior_bucket_max, bucket_keys)
        .withColumn(
            output_col, greatest("_carried", preceding_max(bucket_keys, order_col))
        )
        .drop("_stretch", "_value", "_carried")
    )
