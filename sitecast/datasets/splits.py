"""Time-based splitting of labels into train, validation and test sets."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, inline, lit, struct, when

from sitecast.features.views import TIME_COLUMN
from sitecast.operators.periods import explode_by_period, last_day_subquery
from sitecast.settings import SplitDays


def split_by_time(labels: DataFrame, split_days: SplitDays) -> DataFrame:
    """Return one row per label and split covering its date, tagged with ``split_name``. Other labels are dropped."""
    return explode_by_period(
        labels,
        TIME_COLUMN,
        last_day_subquery(labels, TIME_COLUMN),
        split_days.periods,
        "split_name",
    )


def describe_splits(
    labels: DataFrame, presets: Mapping[str, SplitDays], horizons: Sequence[int]
) -> DataFrame:
    """Return the date range and label count of each split for every combination of preset and horizon."""
    splits = [
        struct(*map(lit, (preset, horizon, split_name, *period)))
        for preset, split_days in presets.items()
        for horizon in horizons
        for split_name, period in replace(split_days, horizon=horizon).periods.items()
    ]
    daily_counts = labels.groupBy(TIME_COLUMN).count()
    in_split = col(TIME_COLUMN).between(col("start_date"), col("end_date"))
    return (
        daily_counts.withColumn("latest", last_day_subquery(daily_counts, TIME_COLUMN))
        .select(
            "*",
            inline(array(*splits)).alias(
                "preset", "horizon", "split_name", "oldest", "newest"
            ),
        )
        .withColumns(
            {
                "start_date": date_sub("latest", "oldest"),
                "end_date": date_sub("latest", "newest"),
            }
        )
        .groupBy("preset", "horizon", "split_name", "start_date", "end_date")
        .agg(F.sum(when(in_split, col("count")).otherwise(0)).alias("row_count"))
    )
