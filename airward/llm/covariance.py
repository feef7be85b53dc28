"""Per-group minimum covariance determinant (MCD) estimation using only built-in DataFrame functions.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) replaces a group's estimate with the mean
and covariance of the rows closest to it. It is implemented as an aggregation: tasks sum moments into narrow
distance buckets, which are then selected in order of increasing distance. This uses every row without
sorting any, and distributes large groups across all tasks.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    median,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from airward.session import Materializer

_BANDS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile with `dof` degrees of freedom."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the ratio of the full covariance of normal data to that of its central `support` fraction."""
    return support / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (chi_square_quantile(support, n_dims) / (n_dims + 2)) ** (1 / 3)
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance from `vector` to `center`, given the flattened `precision` matrix."""
    diffs = [f"(vector[{dim}] - center[{dim}])" for dim in range(n_dims)]
    pairs = combinations_with_replacement(range(n_dims), 2)
    terms = (
        expr(f"{1 + (i != j)} * precision[{i * n_dims + j}] * {diffs[i]} * {diffs[j]}")
        for i, j in pairs
    )
    return reduce(operator.add, terms)


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Compute `inverse` and `log_det` of a flattened positive definite matrix by in-place Gauss-Jordan elimination."""

    def eliminate(acc: Column, k: Column) -> Column:
        cells = acc["inverse"]
        pivot = cells[k * n_dims + k]

        def update_cell(value: Column, index: Column) -> Column:
            i = (index / n_dims).cast("int")
            j = index % n_dims
            pivot_row = when(j == k, 1.0).otherwise(cells[k * n_dims + j]) / pivot
            other_row = (
                when(j == k, 0.0).otherwise(value) - cells[i * n_dims + k] * pivot_row
            )
            return when(i == k, pivot_row).otherwise(other_row)

        log_det = acc["log_det"] + log(pivot)
        return struct(
            transform(cells, update_cell).alias("inverse"), log_det.alias("log_det")
        )

    initial_state = struct(matrix.alias("inverse"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(n_dims - 1)), initial_state, eliminate)


def _initialize_estimates(df: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Create two initial estimates per group, at its median and its mean, with `floors` as standard deviations."""
    vector, dims = col("vector"), range(len(floors))
    # Round the values to keep the aggregation buffer of the exact median small.
    medians = [
        median(rint(vector[i] / (floors[i] / 8))) * (floors[i] / 8) for i in dims
    ]
    centers = array(array(*medians), array(*(avg(vector[i]) for i in dims)))
    centers_df = df.groupBy("group").agg(centers.alias("centers"))
    precision = lit([(i == j) / floors[i] ** 2 for i in dims for j in dims]).alias(
        "precision"
    )
    initial_log_det = lit(float("inf")).alias("log_det")
    return centers_df.select(
        "group",
        posexplode("centers").alias("start", "center"),
        precision,
        initial_log_det,
    )


def _make_concentration_step(
    df: DataFrame, floors: Sequence[float], support: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a C-step that refits each estimate on its closest rows and keeps the previous `log_det` as `before`."""
    n_dims, vector = len(floors), col("vector")
    dims = range(n_dims)
    correction = _consistency_factor(support, n_dims)
    moments = {f"m{i}": vector[i] for i in dims}
    moments |= {
        f"m{i}_{j}": vector[i] * vector[j]
        for i, j in combinations_with_replacement(dims, 2)
    }
    bucket = floor(
        log2(1 + squared_mahalanobis_distance(n_dims)) * _BANDS_PER_DOUBLING
    ).alias("band")
    bucket_aggs = [
        count("*").alias("count"),
        *(F.sum(value).alias(name) for name, value in moments.items()),
    ]

    window = Window.partitionBy("group", "start")
    n_rows = F.sum("count").over(window)
    n_closer = F.sum("count").over(window.orderBy("band")) - col("count")
    weight = least(lit(1.0), (n_rows * support - n_closer) / col("count"))
    means = [
        expr(f"sum(share * {name}) / sum(share * count) AS {name}") for name in moments
    ]

    def covariance(i: int, j: int) -> Column:
        return (
            expr(f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}") * correction
            + (i == j) * floors[i] ** 2
        )

    inverted = _invert_matrix(
        array(*(covariance(i, j) for i in dims for j in dims)), n_dims
    )
    precision_and_log_det = inline(array(inverted)).alias("precision", "log_det")
    center = array(*(f"m{i}" for i in dims)).alias("center")

    def c_step(estimates: DataFrame) -> DataFrame:
        by_bucket = df.join(estimates, "group").groupBy(
            "group", "start", col("log_det").alias("before"), bucket
        )
        support_df = (
            by_bucket.agg(*bucket_aggs)
            .withColumns({"n_rows": n_rows, "share": weight})
            .where(col("share") > 0)
        )
        keys = ["group", "start", "before", "n_rows"]
        return (
            support_df.groupBy(*keys)
            .agg(*means)
            .select(*keys, center, precision_and_log_det)
        )

    return c_step


def fit_robust_covariance(
    df: DataFrame,
    floors: Sequence[float],
    store: Materializer,
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Return `n_rows`, `center` and the flattened `precision` matrix of the `vector` column for each `group`.

    The estimate uses the `support` fraction of the group with the smallest covariance determinant found from
    either initialisation. The squared `floors` are added to the variances, so a feature that is constant in
    most rows does not turn all remaining rows into outliers. Iteration stops once no determinant decreases.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0 or max_steps < 1:
        raise ValueError(
            "The support must be from 0.5 to below 1, and the floors and the steps positive"
        )
    c_step = _make_concentration_step(df, floors, support)
    estimates = store(_initialize_estimates(df, floors))
    for _ in range(max_steps):
        estimates = store(c_step(estimates))
        if estimates.where(
            col("before") - col("log_det") > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    best = F.min(struct("log_det", "start", "n_rows", "center", "precision")).alias(
        "best"
    )
    return (
        estimates.groupBy("group")
        .agg(best)
        .select("group", "best.n_rows", "best.center", "best.precision")
    )
