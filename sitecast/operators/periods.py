"""Helpers for finding a table's date coverage and assigning rows to periods relative to its latest date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, datediff, explode, when

from sitecast.settings import Period


def distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct non-null dates, oldest first. Dates have low cardinality, so this is safe on large tables."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def last_day(df: DataFrame, date_col: str) -> date | None:
    """Eagerly compute the latest date, or return None if ``df`` is empty."""
    return df.agg(F.max(date_col)).first()[0]


def last_day_subquery(df: DataFrame, date_col: str) -> Column:
    """Return the latest date as a scalar subquery, which Spark evaluates first and then pushes down to scans."""
    return df.agg(F.max(date_col)).scalar()


def explode_by_period(
    df: DataFrame,
    date_col: str,
    latest_date: Column,
    periods: Mapping[str, Period],
    output_col: str,
) -> DataFrame:
    """Emit each row once for every period that contains its date, with the period name in ``output_col``."""
    start_date = date_sub(
        latest_date, max(period.oldest for period in periods.values())
    )
    labels = [
        when(col("_age").between(min_age, max_age), name)
        for name, (max_age, min_age) in periods.items()
    ]
    return (
        df.filter(col(date_col) >= start_date)
        .withColumn("_age", datediff(latest_date, date_col))
        .select(explode(array(*labels)).alias(output_col), *df.columns)
        .filter(col(output_col).isNotNull())
    )
