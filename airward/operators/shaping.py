"""Helpers that improve Spark query plans without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, explode, lit


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but stop later filters from re-evaluating an expensive expression.

    Spark inlines a column's expression into every predicate that uses it, but never pushes such a
    filter below the generator that produces the column. Filters on other columns are still pushed down.
    """
    return df.withColumn(output_col, explode(array(expr)))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts the lookup table if it is small. Otherwise it splits the skewed partition, but only
    when both sides come directly from a shuffle whose partitioning no later step relies on. Joining on
    string copies of the join keys ensures this, even if the lookup table was just grouped by them.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_conditions = [
        concat(left, lit("")) == concat(right, lit(""))
        for left, right in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
