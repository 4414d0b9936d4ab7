"""Column expression helpers for per-row array operations using built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In a lambda, Spark would re-evaluate it at every reference."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    The stride doubles with each pass, which takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def stride_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(
        values, lambda array: aggregate(stride_exponents(array), array, scan_step)
    )


def running_sum(values: Column) -> Column:
    return prefix_scan(values, lambda acc, value: acc + value)
