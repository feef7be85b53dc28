"""Predefined queries that take (spark, data_dir) and read a directory of Parquet tables.

Each runs an operator or a job with its default parameters. The reference time is the latest arrival time
in the relevant table, so results do not depend on the wall clock. Jobs write to a new directory under
spark.checkpoint.dir; call the job directly to choose the output path. The `sql` directory contains
equivalent plain SQL queries, which the tests use to verify the results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airward.queries import dashboard, records, streams, warehouse, weather


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (records, weather, streams, warehouse, dashboard)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
