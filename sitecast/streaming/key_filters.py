"""Partition pruning with Bloom filters, for tables whose key does not include the partition date."""

from datetime import date

from pyspark.sql import DataFrame

from sitecast.operators.bloom import (
    FILTER_COLUMNS,
    build_filters,
    find_candidate_groups,
)
from sitecast.operators.periods import distinct_days
from sitecast.sources.schemas import BIGINT, DATE, TableSpec, columns, daily_table
from sitecast.sources.warehouse import Warehouse


class KeyBloomFilters:
    """One Bloom filter of keys per date partition, stored in a sidecar table.

    Each filter is written before the data and covers both the incoming rows and the rows they replace. An interrupted
    write can therefore cause false positives, but never false negatives. A partition without a filter is always
    scanned, and its filter is built with the next batch.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self._day, self._key = spec.date_column, spec.key
        schema = columns(**{self._day: DATE}, **dict.fromkeys(FILTER_COLUMNS, BIGINT))
        self._table = warehouse.table(spec)
        self._filters = warehouse.table(
            daily_table(f"{spec.name}_keys", schema, (self._day, "block"), self._day)
        )

    def days_that_may_hold(self, df: DataFrame) -> list[date]:
        """Return the dates of all partitions that contain a key from ``df``, with occasional false positives."""
        candidates = find_candidate_groups(
            self._filters.read(), self._day, df, self._key
        )
        return sorted(
            {*distinct_days(candidates, self._day), *self._days_without_filter()}
        )

    def announce(self, df: DataFrame) -> None:
        """Rebuild and resize the affected filters to include the keys in ``df``. Call this before writing ``df``."""
        existing = self._table.read_days(
            {*distinct_days(df, self._day), *self._days_without_filter()}
        )
        keys = existing.select(self._day, *self._key).union(
            df.select(self._day, *self._key)
        )
        self._filters.rewrite(build_filters(keys, self._day, self._key))

    def _days_without_filter(self) -> set[date]:
        return set(
            filter(
                self._table.has_rows_on,
                set(self._table.days()) - set(self._filters.days()),
            )
        )
