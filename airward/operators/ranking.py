"""Ranking and deduplication operators that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from airward.session import materialize

SortOrder = Sequence[Column | str]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in list_rank.

    For limits up to spark.sql.optimizer.windowGroupLimitThreshold (1000 by default), Spark applies the
    limit in each input task before the shuffle, so no single task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("list_rank", row_number).where(col("list_rank") <= limit)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(rows, keys, order, 1).drop("list_rank")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are exact duplicates.

    Selecting whole rows is faster than `dropDuplicates`, which aggregates each string column.
    """
    return first_per_key(rows, [key], [key])


def top_n(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows overall, numbered from 1 in a leading list_rank column.

    Each task keeps its local top rows, and only the final `limit` rows are numbered.
    """
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("list_rank"), "*"
    )


def with_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a global row number starting at 1, without a single-partition sort.

    Rows are range-partitioned by `order` and numbered within each partition, then offset by the row
    count of all preceding partitions. The offsets table has one row per shuffle partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_shift"))
    )
    return (
        partitioned.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy("_range").orderBy(*order)),
        )
        .join(broadcast(offsets), "_range")
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop("_range", "_shift")
    )
