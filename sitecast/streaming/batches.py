"""Micro-batch stream processing with exactly-once merges into a target table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from sitecast.errors import UnsafeWriteError
from sitecast.operators.joins import broadcast_if_small
from sitecast.session import checkpoint
from sitecast.sources.schemas import TableSpec
from sitecast.sources.stored import PartitionKey, StoredTable
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse
from sitecast.streaming.key_filters import KeyBloomFilters

MAX_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Stream:
    """A streaming job defined by a source table, a target table and a micro-batch handler.

    Spark can replay the last batch after a restart, so ``apply_batch`` must be idempotent.
    """

    source: TableSpec
    target: TableSpec
    apply_batch: Callable[[Warehouse, DataFrame, int], None]

    def start(
        self,
        reader: TableReader,
        warehouse: Warehouse,
        *,
        interval: str | None = None,
        max_files: int = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if None, until all available files are read."""
        writer = (
            reader.read_stream(self.source, max_files)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.apply_batch(warehouse, batch, batch_id)
            )
            .option(
                "checkpointLocation", f"{warehouse.folder}/_streams/{self.target.name}"
            )
        )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return writer.trigger(**trigger).start()

    def catch_up(
        self,
        reader: TableReader,
        warehouse: Warehouse,
        *,
        max_files: int = MAX_FILES_PER_BATCH,
    ) -> DataFrame:
        """Process all available files and return the target table."""
        self.start(reader, warehouse, max_files=max_files).awaitTermination()
        return self.result(warehouse)

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.table(self.target).read()


def merge_batch(
    table: StoredTable,
    batch: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
    bloom_filters: KeyBloomFilters | None = None,
) -> list[date]:
    """Merge a batch into a table with one row per key and return the batch's partition dates.

    ``aggregate`` reduces rows to one per key. It is applied to the batch, then to the union of that result and the
    existing rows, so it must be associative and commutative. The batch ID is committed with the write, so a replayed
    batch is skipped. If the key does not include the date, ``bloom_filters`` avoid scanning every date partition for
    the batch's keys. Once used, they must be passed with every batch.
    """
    updates = checkpoint(aggregate(batch))
    partitions = table.parts_of(updates)
    if _is_new_batch(table, batch_id):
        previous = _find_previous_partitions(table, updates, partitions, bloom_filters)
        if bloom_filters:
            bloom_filters.announce(updates)
        table.rewrite_parts(
            aggregate(table.read_parts(partitions + previous).unionByName(updates)),
            previous,
            batch_id,
        )
    return sorted({day for day, *_ in partitions})


def _is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return False for a replay of the last merged batch. Raise for an older ID, which indicates a lost checkpoint."""
    last_batch_id = table.last_batch_id
    if last_batch_id is not None and batch_id < last_batch_id:
        raise UnsafeWriteError(
            f"{table.path} is ahead of its stream's checkpoint; going on would count rows twice"
        )
    return batch_id != last_batch_id


def _find_previous_partitions(
    table: StoredTable,
    updates: DataFrame,
    partitions: list[PartitionKey],
    bloom_filters: KeyBloomFilters | None,
) -> list[PartitionKey]:
    """Find the partitions that currently hold the updated keys, for tables whose key does not include the date.

    In such tables, an existing row can be in its key's bucket under any date and may move to another date. Only the
    keys in those buckets are read, and they are not shuffled as long as the batch's key hashes can be broadcast.
    """
    spec = table.spec
    if spec.date_column in spec.key or not (days := table.days()):
        return []
    if bloom_filters and not (days := bloom_filters.days_that_may_hold(updates)):
        return []
    existing = table.read_parts(
        [(day, *bucket) for bucket in {part[1:] for part in partitions} for day in days]
    )
    key_hashes = broadcast_if_small(
        updates.select(xxhash64(*spec.key).alias("key_hash"))
    )
    return table.parts_of(
        existing.join(key_hashes, xxhash64(*spec.key) == col("key_hash"), "left_semi")
    )
