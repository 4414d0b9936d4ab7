"""Partition-level writes to Parquet tables, with recovery from interrupted rewrites.

Tables are plain partitioned Parquet that any tool can read. Rows are only replaced through Spark's overwrite
mode, and only in tables created by this module. Only one job at a time may use a table.
"""

import secrets
from collections import Counter
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count, lit, pmod, xxhash64

from sitecast.errors import SchemaError, UnsafeWriteError
from sitecast.functions.dates import is_in_dates
from sitecast.operators.periods import distinct_days
from sitecast.session import run_in_parallel, small_frame
from sitecast.sources.schemas import KEY_BUCKET, LOAD_BATCH, TableSpec
from sitecast.sources.tables import TableReader

_INITIAL_BATCH_ID = "initial"

PartitionKey = tuple[date] | tuple[date, int]
"""Identifies a partition that can be rewritten independently: a date, or one bucket within a date."""


class StoredTable:
    """A writable Parquet table. Opening it completes any interrupted rewrite unless ``recover`` is False."""

    def __init__(
        self, table_reader: TableReader, spec: TableSpec, *, recover: bool = True
    ) -> None:
        self.spec = spec
        self.path = table_reader.path(spec)
        self._spark = table_reader.spark
        self._files = table_reader.files
        self._state_path = f"{table_reader.folder}/_state/{spec.name}.json"
        self._staging_path = f"{table_reader.folder}/_staging/{spec.name}"
        if recover:
            self._finish_rewrite()

    @property
    def last_batch_id(self) -> int | None:
        """The ID of the latest micro-batch merged into the table."""
        return self._state().get("batch_id")

    def read(self) -> DataFrame:
        """Read the table, which is empty if never written. The result is valid until its partitions are overwritten."""
        return self._read([self.path])

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given dates. For a partitioned table created by this module, other partitions are not listed."""
        if not (self.spec.partition_by and self._is_own()):
            return self.read().filter(is_in_dates(self.spec.date_column, days))
        return self.read_parts([(day,) for day in days])

    def read_parts(self, partitions: Collection[PartitionKey]) -> DataFrame:
        return self._read(
            [self.path + self._folder(key) for key in sorted(set(partitions))],
            basePath=self.path,
        )

    def parts_of(self, rows: DataFrame) -> list[PartitionKey]:
        """Collect the distinct partition keys of ``rows``. The result is bounded by the number of dates and buckets."""
        partition_cols = (
            [self.spec.date_column, self._bucket()]
            if self.spec.buckets
            else [self.spec.date_column]
        )
        return sorted(
            map(tuple, rows.select(*partition_cols).dropna().distinct().collect())
        )

    def days(self) -> list[date]:
        """List the partition dates in ascending order, including those of empty partitions."""
        prefix = f"{self.spec.date_column}="
        dir_names = (
            name for name in self._files.names_in(self.path) if name.startswith(prefix)
        )
        return sorted(
            date.fromisoformat(name.removeprefix(prefix)) for name in dir_names
        )

    def last_day(self) -> date | None:
        """Return the date of the latest non-empty partition, using only file listings."""
        return next(filter(self.has_rows_on, reversed(self.days())), None)

    def has_rows_on(self, day: date) -> bool:
        return any(
            name[0] not in "._"
            for name in self._files.names_in(self.path + self._folder((day,)))
        )

    def rows_per_batch(
        self, batch_dates: Collection[date], days: Collection[date]
    ) -> Counter[date]:
        """Count the rows of each given morning load batch within the given date partitions."""
        paths = (
            self.path + self._folder((day, batch_date))
            for day in days
            for batch_date in batch_dates
        )
        if not (existing_paths := list(filter(self._files.exists, paths))):
            return Counter()
        reader = self._spark.read.schema(
            f"{LOAD_BATCH} date, {self.spec.schema.toDDL()}"
        ).option("basePath", self.path)
        return Counter(
            dict(reader.parquet(*existing_paths).groupBy(LOAD_BATCH).count().collect())
        )

    def total_per_day(self, days: Collection[date], agg_expr: Column) -> Counter[date]:
        """Compute a count or sum for each given date. Dates without rows default to 0."""
        return Counter(
            dict(
                self.read_days(days)
                .groupBy(self.spec.date_column)
                .agg(agg_expr)
                .collect()
            )
        )

    def overwrite(
        self,
        rows: DataFrame,
        observation: Observation | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table with rows not derived from it. An interruption loses the old data; see :meth:`replace`.

        Disable ``rebalance`` to avoid a shuffle when ``rows`` is read directly from an identically partitioned table.
        """
        writer = self._writer(rows, observation, rebalance=rebalance)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )

    def replace(self, rows: DataFrame, observation: Observation | None = None) -> None:
        """Like :meth:`overwrite`, but an interrupted write recovers to either the old data or the new data.

        ``observation`` receives the number of rows written as its ``rows`` metric.
        """
        if self._files.exists(self.path):
            self._stage_and_apply(
                _observe_row_count(rows, observation), lambda _: {"whole": True}
            )
        else:
            self.overwrite(rows, observation)

    def append(self, rows: DataFrame) -> None:
        # Jobs with the same attempt ID share a temporary directory. A random ID avoids committing a killed job's files.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(rows).options(**attempt_options).mode("append").parquet(self.path)

    def put(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``rows``. Idempotent, so safe to retry after a failure."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def truncate(self) -> None:
        self.overwrite(self._no_rows())

    def clear_days(self, days: Collection[date]) -> None:
        """Truncate the given date partitions without reading or rewriting any others."""
        self._clear([self._folder((day,)) for day in days])

    def rewrite(
        self, rows: DataFrame, days: Collection[date] = (), batch_id: int | None = None
    ) -> None:
        """Like :meth:`put`, but all-or-nothing: an interrupted write is either not applied or completed on recovery.

        The rows are staged and a write-ahead record is saved before the table is modified, so they may be
        derived from the partitions that they replace.

        Args:
            rows: The new content of their partitions, or of the whole table if it is unpartitioned.
            days: Date partitions to truncate if ``rows`` has no data for them.
            batch_id: A micro-batch ID to record in the same commit.
        """
        self.rewrite_parts(rows, [(day,) for day in days], batch_id)

    def rewrite_parts(
        self,
        rows: DataFrame,
        partitions: Collection[PartitionKey],
        batch_id: int | None = None,
    ) -> None:
        """Like :meth:`rewrite`, but the partitions to truncate may be individual buckets."""

        def plan_truncation(staged_df: DataFrame) -> dict:
            written = self.parts_of(staged_df) if partitions else []
            return {
                "empty": sorted(
                    map(
                        self._folder,
                        set(partitions) - set(written) - {key[:1] for key in written},
                    )
                )
            }

        self._stage_and_apply(rows, plan_truncation, batch_id)

    def upsert(self, rows: DataFrame) -> None:
        """Update rows with a matching key and insert the rest, rewriting only the affected date partitions."""
        existing_df = self.read_days(distinct_days(rows, self.spec.date_column))
        unchanged_df = existing_df.join(rows, list(self.spec.key), "left_anti")
        self.rewrite(unchanged_df.unionByName(rows.select(*self.spec.columns)))

    def _stage_and_apply(
        self,
        rows: DataFrame,
        plan_commit: Callable[[DataFrame], dict],
        batch_id: int | None = None,
    ) -> None:
        self._claim()
        with self._files.staging_folder(self._staging_path) as staging_dir:
            data_path = f"{staging_dir}/rows"
            self._conform(rows).write.parquet(data_path)
            pending = {
                "rows": data_path.removeprefix(self._staging_path),
                **plan_commit(self._read_staged(data_path)),
            }
            last_batch_id = self.last_batch_id if batch_id is None else batch_id
            self._files.write_json(
                self._state_path, {"batch_id": last_batch_id, "pending": pending}
            )
            self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        state = self._state()
        if pending := state.pop("pending", None):
            write = self.overwrite if pending.get("whole") else self.put
            write(self._read_staged(self._staging_path + pending["rows"]))
            if pending.get("empty"):
                self._clear(pending["empty"])
            self._files.write_json(self._state_path, state)

    def _clear(self, subdirs: Collection[str]) -> None:
        self._claim()
        empty_df = self._no_rows()

        def truncate(path: str) -> None:
            # partitionBy stops Spark from writing an empty data file at the wrong directory level.
            writer = empty_df.write.partitionBy(self.spec.date_column).mode("overwrite")
            writer.option("partitionOverwriteMode", "static").parquet(path)

        run_in_parallel(
            self._spark,
            truncate,
            filter(self._files.exists, (self.path + subdir for subdir in subdirs)),
        )

    def _state(self) -> dict:
        return self._files.read_json(self._state_path) or {}

    def _is_own(self) -> bool:
        return self._files.exists(self._state_path)

    def _claim(self) -> None:
        """Mark a new table as owned by this module, and reject writes to external data such as source tables."""
        if not self._is_own():
            if self._files.exists(self.path):
                raise UnsafeWriteError(
                    f"{self.path} was not created by sitecast and will not be changed"
                )
            self._files.write_json(self._state_path, {})

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select the schema's columns by name and cast them to their declared types."""
        if missing := [name for name in self.spec.columns if name not in rows.columns]:
            raise SchemaError(
                f"Rows for table {self.spec.name} lack {', '.join(missing)}"
            )
        select_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.spec.schema
        ]
        if LOAD_BATCH in self.spec.partition_by:
            select_exprs.append(
                LOAD_BATCH
                if LOAD_BATCH in rows.columns
                else f"'{_INITIAL_BATCH_ID}' AS {LOAD_BATCH}"
            )
        return rows.selectExpr(*select_exprs)

    def _writer(
        self, rows: DataFrame, obs: Observation | None = None, *, rebalance: bool = True
    ) -> DataFrameWriter:
        self._claim()
        rows = self._conform(rows)
        if not self.spec.partition_by:
            return _observe_row_count(rows, obs).write
        if self.spec.buckets:
            rows = rows.withColumn(KEY_BUCKET, self._bucket())
        # Rebalancing writes a small date partition as one file and splits a large one across many tasks.
        output_df = (
            rows.hint("rebalance", self.spec.partition_by[0]) if rebalance else rows
        )
        return _observe_row_count(output_df, obs).write.partitionBy(
            *self.spec.partition_by
        )

    def _read(self, paths: list[str], **options: str) -> DataFrame:
        existing_paths = [path for path in paths if self._files.exists(path)]
        if not existing_paths:
            return self._no_rows()
        reader = self._spark.read.schema(self.spec.schema).options(**options)
        return reader.parquet(*existing_paths).select(*self.spec.columns)

    def _read_staged(self, path: str) -> DataFrame:
        return self._spark.read.schema(self.spec.schema).parquet(path)

    def _no_rows(self) -> DataFrame:
        return small_frame(self._spark, [], self.spec.schema)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.spec.key), lit(self.spec.buckets))

    def _folder(self, values: tuple) -> str:
        """Return the partition path, relative to the table root, for these values of the leading partition columns."""
        return "".join(
            f"/{column}={value}"
            for column, value in zip(self.spec.partition_by, values, strict=False)
        )


def _observe_row_count(rows: DataFrame, observation: Observation | None) -> DataFrame:
    """Attach an optional row count metric. Apply after the last shuffle, or retried tasks may be counted twice."""
    return (
        rows
        if observation is None
        else rows.observe(observation, count("*").alias("rows"))
    )
