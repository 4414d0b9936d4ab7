"""The warehouse that jobs write to, and scratch copies of it for dry runs."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitecast.errors import UnsafeWriteError
from sitecast.session import run_in_parallel, scratch_folder
from sitecast.sources.schemas import CORE_TABLES, INGEST_LOG, TableSpec, daily_table
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import TableReader


class Warehouse(TableReader):
    """A directory of writable tables, with the feature views, datasets and models built from them.

    Each environment can have its own ``root_dir`` for predictions, features and models while sharing the
    core tables and the ingest log in one ``core_dir``. With ``recover=False``, reads never complete an
    interrupted rewrite, so they are safe while another job is writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        core_dir: str | None = None,
        recover: bool = True,
    ) -> None:
        super().__init__(spark, root_dir)
        self._recover = recover
        self._core = self if core_dir is None else TableReader(spark, core_dir)

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self._home_of(spec), spec, recover=self._recover)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def read_days(self, spec: TableSpec, days: Collection[date]) -> DataFrame:
        return self.table(spec).read_days(days)

    def file_digests(self, spec: TableSpec) -> dict[str, int]:
        # Open the table first to complete any pending rewrite, which would change its files.
        self.table(spec)
        return TableReader.file_digests(self._home_of(spec), spec)

    @property
    def history_id(self) -> str | None:
        """An ID that changes when loaded rows are removed or replaced, invalidating all environments' derived data."""
        return (self.files.read_json(self._history_path) or {}).get("id")

    def start_new_history(self) -> None:
        self.files.write_json(self._history_path, {"id": uuid.uuid4().hex})

    def copy_from(self, source: TableReader, specs: Collection[TableSpec]) -> None:
        """Replace the given tables with unmodified copies from ``source``."""
        self.check_apart_from(source, specs)
        source_dfs = {spec: source.read(spec) for spec in specs}
        run_in_parallel(
            self.spark, lambda spec: self.table(spec).replace(source_dfs[spec]), specs
        )
        if set(specs) & set(CORE_TABLES):
            self.start_new_history()

    def check_apart_from(
        self, source: TableReader, specs: Collection[TableSpec]
    ) -> None:
        for spec in specs:
            if self.files.is_same(source.path(spec), self.table(spec).path):
                raise UnsafeWriteError(
                    f"Table {spec.name} cannot be replaced from itself"
                )

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Save a report as a table, overwriting any previous version, and read it back."""
        table = self.table(TableSpec(name, df.schema))
        table.overwrite(df)
        return table.read()

    def save_daily_report(self, name: str, df: DataFrame, date_column: str) -> None:
        """Save a report, overwriting only the date partitions present in ``df``."""
        self.table(daily_table(name, df.schema, (), date_column)).put(df)

    def _home_of(self, spec: TableSpec) -> TableReader:
        return self._core if spec in (*CORE_TABLES, INGEST_LOG) else self

    @property
    def _history_path(self) -> str:
        return f"{self._core.folder}/_state/_history.json"


class ScratchWarehouse(Warehouse):
    """A scratch warehouse for running a job without modifying the source tables.

    The tables listed in ``copies`` are copied so that the job can modify them. Reads of any other table fall
    back to the source unless the job has created it.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, copies: Collection[TableSpec] = ()
    ) -> None:
        super().__init__(spark, scratch_folder(spark))
        self.source = TableReader(spark, source_dir)
        self.copy_from(self.source, copies)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.source.read(spec) if self._is_borrowed(spec) else super().read(spec)

    def read_days(self, spec: TableSpec, days: Collection[date]) -> DataFrame:
        return (
            self.source.read_days(spec, days)
            if self._is_borrowed(spec)
            else super().read_days(spec, days)
        )

    def file_digests(self, spec: TableSpec) -> dict[str, int]:
        return (
            self.source.file_digests(spec)
            if self._is_borrowed(spec)
            else super().file_digests(spec)
        )

    def _is_borrowed(self, spec: TableSpec) -> bool:
        return not self.files.exists(self.path(spec)) and self.files.exists(
            self.source.path(spec)
        )
