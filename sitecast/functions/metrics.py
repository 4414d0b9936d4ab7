"""Error metrics, accuracy ratings and the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

# Exclusive upper bounds on mean absolute error for the "excellent" and "good" ratings.
EXCELLENT_MAE = 0.10
GOOD_MAE = 0.20

# Additive smoothing gives empty bins a nonzero proportion, so the logarithm is always defined.
_BIN_SMOOTHING = 0.5


def mean_absolute_error(error: Column) -> Column:
    return avg(F.abs(error))


def mean_squared(error: Column) -> Column:
    return avg(error * error)


def root_mean_squared_error(error: Column) -> Column:
    return sqrt(mean_squared(error))


def has_multiple_values(value: Column) -> Column:
    """Check for at least two distinct values; partial aggregation can give a constant group a nonzero variance."""
    return F.min(value) != F.max(value)


def regression_metric_columns(error: Column, label: Column) -> list[Column]:
    """Return aggregates for row count, MSE, RMSE, MAE and R-squared (null if all labels are equal)."""
    unexplained_variance_ratio = try_divide(mean_squared(error), var_pop(label))
    return [
        F.count("*").alias("row_count"),
        mean_squared(error).alias("mse"),
        root_mean_squared_error(error).alias("rmse"),
        mean_absolute_error(error).alias("mae"),
        when(has_multiple_values(label), 1 - unexplained_variance_ratio).alias("r2"),
    ]


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(100.0 * part, total)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def clip_to_unit(rate: Column) -> Column:
    """Clip ``rate`` to [0, 1]; null becomes 0."""
    return least(greatest(rate, lit(0.0)), lit(1.0))


def round_for_comparison(mean: Column) -> Column:
    """Round a mean so that floating-point summation order cannot affect a threshold comparison."""
    return F.round(mean, 9)


def accuracy_rating(mae: Column) -> Column:
    return (
        when(mae < EXCELLENT_MAE, "excellent")
        .when(mae < GOOD_MAE, "good")
        .otherwise("retrain")
    )


def histogram(value: Column, bin_edges: Sequence[float]) -> Column:
    """Return an array of bin counts. Values on an edge fall in the upper bin, and nulls are ignored."""
    bin_index = sum((value >= edge).cast("int") for edge in bin_edges)
    return array(*(F.count(when(bin_index == i, 1)) for i in range(len(bin_edges) + 1)))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def population_stability_index(baseline: Column, current: Column) -> Column:
    """Compute the PSI of two histograms with the same bins; 0 if their distributions are identical."""

    def to_proportions(counts: Column) -> Column:
        smoothed = transform(counts, lambda count: count + _BIN_SMOOTHING)
        return transform(smoothed, lambda count: count / array_sum(smoothed))

    return array_sum(
        zip_with(
            to_proportions(current),
            to_proportions(baseline),
            lambda p, q: (p - q) * ln(p / q),
        )
    )
