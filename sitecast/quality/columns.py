"""Generic profiling helpers. Each profile requires a single table scan."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from sitecast.sources.schemas import TableSpec


def describe_tables(
    specs: Iterable[TableSpec], profile_fn: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Profile each table and union the results, adding a ``table_name`` column."""
    profile_dfs = (
        profile_fn(spec).select(lit(spec.name).alias("table_name"), "*")
        for spec in specs
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def date_span(spec: TableSpec) -> list[Column]:
    """Return the ``first_date`` and ``last_date`` aggregates, which are null if the table has no date column."""
    date_col = col(spec.date_column) if spec.date_column else lit(None).cast("date")
    return [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]


def compute_group_stats(
    df: DataFrame, spec: TableSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, the date range and each column's ``nulls_in_<name>`` per group, for later roll-up."""
    null_counts = (
        null_count(column).alias(f"nulls_in_{column}") for column in spec.columns
    )
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), *date_span(spec), *null_counts
    )


def total(count_col: Column | str) -> Column:
    """Sum a count column across groups, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(count_col), lit(0))


def overall_date_span() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def null_profile(group_stats_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each column's position, data type and null count from the output of :func:`compute_group_stats`."""

    def build_metrics(field: StructField) -> list[Column]:
        return [
            lit(spec.columns.index(field.name) + 1).alias("column_position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            total("row_count").alias("row_count"),
            total(f"nulls_in_{field.name}").alias("null_count"),
        ]

    return _aggregate_per_column(group_stats_df, spec.schema, build_metrics)


def value_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count and total string length, to detect data loss in a copy."""

    def build_metrics(field: StructField) -> list[Column]:
        matches_field = col("position") == df.columns.index(field.name)
        value_col = _value_column(field)
        frequency = when(matches_field, col("count"))
        total_chars = (
            total(frequency * length(value_col))
            if isinstance(field.dataType, StringType)
            else lit(None)
        )
        return [
            total(frequency).alias("row_count"),
            null_count(value_col, frequency).alias("null_count"),
            count_if(matches_field & col(value_col).isNotNull()).alias(
                "distinct_count"
            ),
            total_chars.cast("bigint").alias("total_chars"),
        ]

    return _aggregate_per_column(_value_counts(df), df.schema, build_metrics)


def null_count(column: str, weight: Column | None = None) -> Column:
    """Count the nulls in a column, optionally weighting each row by ``weight``."""
    return (
        count("*") - count(column)
        if weight is None
        else total(when(col(column).isNull(), weight))
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct value, including null, per column ``position``.

    Tasks hold aggregation state for every distinct value, so each entry must be narrow: one field per data type and
    one counter. Per-column distinct counts in one aggregation would give every entry fields and counters for all
    columns.
    """
    value_cols = dict.fromkeys(map(_value_column, df.schema))

    def build_value_struct(position: int, field: StructField) -> Column:
        values = (
            (col(field.name) if name == _value_column(field) else lit(None)).alias(name)
            for name in value_cols
        )
        return struct(lit(position).alias("position"), *values)

    value_structs = array(
        *(
            build_value_struct(position, field)
            for position, field in enumerate(df.schema)
        )
    )
    return df.select(inline(value_structs)).groupBy("position", *value_cols).count()


def _value_column(field: StructField) -> str:
    return f"{field.dataType.simpleString()}_value"


def _aggregate_per_column(
    df: DataFrame, schema: StructType, metrics_fn: Callable[[StructField], list[Column]]
) -> DataFrame:
    metric_structs = (
        struct(lit(field.name).alias("column_name"), *metrics_fn(field))
        for field in schema
    )
    return df.agg(array(*metric_structs).alias("columns")).select(inline("columns"))
