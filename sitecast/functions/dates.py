"""Date literals, date filters and calendar features."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    dayofweek,
    expr,
    last_day,
    lit,
    month,
    quarter,
)

_SUNDAY, _SATURDAY = 1, 7
_MONTH_END_DAYS = 3

CALENDAR_FEATURES = (
    "day_of_week",
    "day_of_month",
    "month",
    "quarter",
    "is_weekend",
    "is_month_end",
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def date_range(first: date, last: date) -> list[date]:
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_array(days: Iterable[date]) -> Column:
    return expr(f"array({_format_sql_dates(days)})").cast("array<date>")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Check whether a date column is in ``days``, using a predicate that allows partition and row group pruning."""
    sql_dates = _format_sql_dates(days)
    return expr(f"`{column}` IN ({sql_dates})") if sql_dates else lit(False)


def is_in_date_range(column: str, first: date | None, last: date | None) -> Column:
    """Check whether a date column is within an inclusive range. Pass None to leave either end unbounded."""
    meets_lower_bound = (
        lit(True) if first is None else col(column) >= date_literal(first)
    )
    return (
        meets_lower_bound
        if last is None
        else meets_lower_bound & (col(column) <= date_literal(last))
    )


def is_weekday_in_range(
    day_of_week: Column, first: date | None, last: date | None
) -> Column:
    """Check whether a weekday (Sunday = 1) occurs in a date range. An unbounded range includes every weekday."""
    if first is None or last is None or (last - first).days >= 6:
        return lit(True)
    return day_of_week.isin(
        [day.isoweekday() % 7 + 1 for day in date_range(first, last)]
    )


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the calendar feature columns for ``day``, keyed by name. Weekdays run from 1 (Sunday) to 7 (Saturday)."""
    return {
        "day_of_week": dayofweek(day),
        "day_of_month": dayofmonth(day),
        "month": month(day),
        "quarter": quarter(day),
        "is_weekend": dayofweek(day).isin(_SUNDAY, _SATURDAY).cast("int"),
        "is_month_end": (datediff(last_day(day), day) < _MONTH_END_DAYS).cast("int"),
    }


def _format_sql_dates(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in days)
