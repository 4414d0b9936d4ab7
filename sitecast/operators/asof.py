"""As-of joins: look up the latest history row at or before a given time.

Both sides are unioned into one timeline per key and history values are forward-filled, so the cost scales
with the sum of the input sizes rather than their product.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, date_trunc, desc, last, struct

from sitecast.operators.joins import lookup_join


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
    *,
    strict: bool = False,
    slice_by: str | None = None,
) -> DataFrame:
    """Left-join each row to the latest ``history`` row as of its time, preserving the row count.

    See :func:`carry_forward` for the arguments. Only the distinct keys and times of ``df`` enter the
    timeline, so they need not be unique. Rows with a null key or time bypass the shuffle.
    """
    probe_cols = [*keys, time_col]
    can_match = reduce(
        lambda a, b: a & b, (col(column).isNotNull() for column in probe_cols)
    )
    matchable = df.filter(can_match)
    matches = carry_forward(
        matchable.select(*probe_cols).distinct(),
        history,
        keys,
        time_col,
        history_time_col,
        strict=strict,
        slice_by=slice_by,
    )
    value_cols = [column for column in history.columns if column not in keys]
    joined = lookup_join(matchable, matches, probe_cols, "left").select(
        *df.columns, *value_cols
    )
    return joined.unionByName(df.filter(~can_match), allowMissingColumns=True)


def carry_forward(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
    *,
    strict: bool = False,
    slice_by: str | None = None,
) -> DataFrame:
    """Run an as-of join for ``probes`` that are already unique per key and time.

    Args:
        probes: Left side of the join.
        history: Right side of the join. Ties on key and time resolve to the greatest row, comparing the other
            columns from left to right with nulls lowest. All joined values come from that row.
        keys: Equi-join keys. Null keys never match.
        time_col: The time column of ``probes``.
        history_time_col: The time column of ``history``. The two sides must share no column names except the keys.
        strict: Whether the history row must be strictly earlier than the probe.
        slice_by: A ``date_trunc`` unit such as "hour" that splits the timeline into separately filled slices.
            Dates naturally bound the size of a window partition, but timestamps do not.
    """
    value_cols = [column for column in history.columns if column not in keys]
    match_struct = struct(
        history_time_col,
        *(column for column in value_cols if column != history_time_col),
    )
    deduped_history = (
        history.dropna(subset=[*keys, history_time_col])
        .groupBy(*keys, col(history_time_col).alias(time_col))
        .agg(F.max(match_struct).alias("_match"))
    )
    timeline = probes.unionByName(deduped_history, allowMissingColumns=True)
    timeline = timeline.withColumn("_is_probe", col("_match").isNull())
    order_cols = [col(time_col), desc("_is_probe") if strict else asc("_is_probe")]
    if slice_by is None:
        filled = _forward_fill(timeline, keys, order_cols)
    else:
        filled = _forward_fill_by_slice(
            timeline.withColumn("_slice", date_trunc(slice_by, time_col)),
            keys,
            order_cols,
        )
    return filled.select(
        *probes.columns, *(col("_match")[column].alias(column) for column in value_cols)
    )


def _forward_fill(
    timeline: DataFrame, keys: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return timeline.withColumn(
        "_match", last("_match", ignorenulls=True).over(window)
    ).filter("_is_probe")


def _forward_fill_by_slice(
    timeline: DataFrame, keys: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Forward-fill each time slice independently, falling back to the latest value from preceding slices."""
    slice_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallbacks = (
        timeline.groupBy(*slice_keys)
        .agg(F.max("_match").alias("_closing"))
        .select(
            *slice_keys, F.max("_closing").over(preceding_window).alias("_inherited")
        )
    )
    filled = _forward_fill(timeline, slice_keys, order_cols).join(
        fallbacks, slice_keys, "left"
    )
    return filled.withColumn("_match", coalesce("_match", "_inherited"))
