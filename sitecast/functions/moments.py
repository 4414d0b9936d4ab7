"""Statistical moments as a struct that can be persisted and later merged across groups."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

_AGGREGATIONS = {
    "count": F.count,
    "mean": avg,
    "variance": var_pop,
    "least": F.min,
    "most": F.max,
}


def measure(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Compute the moments of the non-null values, as an aggregate or over a window."""
    aggregates = (agg_func(value) for agg_func in _AGGREGATIONS.values())
    return _build_moments_struct(
        *(agg.over(window) if window is not None else agg for agg in aggregates)
    )


def from_zeros(count: Column) -> Column:
    return _build_moments_struct(count, *[lit(0.0)] * 4)


def merge(left: Column, right: Column) -> Column:
    """Merge the moments of two groups using a numerically stable formula. Either may be null or empty."""
    count = left["count"] + right["count"]
    weight = try_divide(right["count"], count)
    delta = right["mean"] - left["mean"]
    merged = _build_moments_struct(
        count,
        left["mean"] + weight * delta,
        (1 - weight) * (left["variance"] + weight * delta * delta)
        + weight * right["variance"],
        least(left["least"], right["least"]),
        greatest(left["most"], right["most"]),
    )
    return when(
        left["count"] > 0, when(right["count"] > 0, merged).otherwise(left)
    ).otherwise(right)


def mean(moments: Column) -> Column:
    """Return the mean, or null for an empty group."""
    return when(moments["count"] > 0, moments["mean"])


def sample_stddev(moments: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, and exactly 0 if all are equal."""
    count = moments["count"]
    stddev = sqrt(moments["variance"] * try_divide(count, count - 1))
    return when(
        count > 1, when(moments["least"] < moments["most"], stddev).otherwise(0.0)
    )


def _build_moments_struct(*stats: Column) -> Column:
    return struct(
        *(stat.alias(name) for name, stat in zip(_AGGREGATIONS, stats, strict=True))
    )
