"""Compact summary of the reports before a cutoff date, sufficient to compute the history features.

Rolling windows are row-based, so they can span years for a site that rarely reports, and the weekday profile covers
the full history. Together they need only 37 rows per site: its last 30 reports and its fill rate moments per weekday.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dayofweek, desc, row_number

from sitecast.functions import moments
from sitecast.functions.dates import is_in_date_range
from sitecast.network.occupancy import settled_occupancy
from sitecast.settings import HISTORY_START

LONG_WINDOW = 30
"""Number of reports in the longest rolling window."""

SITE_WEEKDAY_KEY = ["site_id", "day_of_week"]

_DATE_COLUMN = "occupancy_date"


@dataclass(frozen=True)
class HistorySummary:
    """Summary of the reports before ``cutoff``, with a bounded number of rows per site.

    Attributes:
        cutoff: Exclusive end date of the summary.
        tails: Each site's latest deduplicated reports, regardless of age, in the occupancy schema.
        weekdays: Fill rate ``moments`` per site and ``day_of_week``.
    """

    cutoff: date
    tails: DataFrame
    weekdays: DataFrame

    @classmethod
    def of(
        cls, occupancy: DataFrame, cutoff: date, start: date = HISTORY_START
    ) -> Self:
        """Summarise the reports from ``start`` (inclusive) to ``cutoff`` (exclusive)."""
        reports = settled_occupancy(
            occupancy.filter(
                is_in_date_range(_DATE_COLUMN, start, cutoff - timedelta(1))
            )
        )
        return cls(
            cutoff, _get_latest_reports(reports), _aggregate_weekday_moments(reports)
        )

    def advanced_to(self, cutoff: date, occupancy: DataFrame) -> Self:
        """Return the summary for a later cutoff, reading only the days between the two cutoffs."""
        reports_before_cutoff = occupancy.filter(
            is_in_date_range(_DATE_COLUMN, None, cutoff - timedelta(1))
        )
        latest_reports = _get_latest_reports(
            self.tails.unionByName(
                settled_occupancy(self._later(reports_before_cutoff))
            )
        )
        return type(self)(
            cutoff, latest_reports, self.weekdays_with_later(reports_before_cutoff)
        )

    def with_later(self, occupancy: DataFrame) -> DataFrame:
        """Union ``tails`` with the reports since the cutoff.

        From the cutoff onward, rolling windows over the result match those over the full ``occupancy`` history.
        """
        return self.tails.unionByName(self._later(occupancy))

    def weekdays_with_later(self, occupancy: DataFrame) -> DataFrame:
        """Merge ``weekdays`` with the moments of the reports since the cutoff."""
        new_moments = _aggregate_weekday_moments(
            settled_occupancy(self._later(occupancy))
        ).withColumnRenamed("moments", "later")
        joined_df = self.weekdays.join(new_moments, SITE_WEEKDAY_KEY, "full")
        return joined_df.select(
            *SITE_WEEKDAY_KEY,
            moments.merge(col("moments"), col("later")).alias("moments")
        )

    def _later(self, occupancy: DataFrame) -> DataFrame:
        return occupancy.filter(
            is_in_date_range(_DATE_COLUMN, self.cutoff, None)
        ).select(self.tails.columns)


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy("site_id").orderBy(desc(_DATE_COLUMN))
    )
    return (
        reports.withColumn("age", recency_rank)
        .filter(col("age") <= LONG_WINDOW)
        .drop("age")
    )


def _aggregate_weekday_moments(reports: DataFrame) -> DataFrame:
    weekday = dayofweek(_DATE_COLUMN).alias("day_of_week")
    return reports.groupBy("site_id", weekday).agg(
        moments.measure("fill_rate").alias("moments")
    )
