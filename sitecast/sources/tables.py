"""Read-only access to a directory of Parquet tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, regexp_extract, substring_index, xxhash64

from sitecast.errors import SchemaError
from sitecast.functions.dates import is_in_dates
from sitecast.sources import schemas
from sitecast.sources.files import FileSystemClient
from sitecast.sources.schemas import TableSpec

# By default, Spark silently skips files that are over a week older than the newest file it has seen.
_ANY_FILE_AGE = "1000000d"


class TableReader:
    """Reader for tables stored under one root as ``<name>.parquet``, either a single file or a directory.

    Tables are read with their declared schemas, which avoids a schema inference job.
    """

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self.spark = spark
        self.folder = str(root_dir).rstrip("/")
        self.files = FileSystemClient(spark)

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return (
            self.spark.read.schema(spec.schema)
            .parquet(self.path(spec))
            .select(*spec.columns)
        )

    def read_days(self, spec: TableSpec, days: Collection[date]) -> DataFrame:
        return self.read(spec).filter(is_in_dates(spec.date_column, days))

    def read_undeclared(self, spec: TableSpec) -> DataFrame:
        """Read the table with its inferred schema. Unlike :meth:`read`, missing columns are not filled with nulls."""
        return self.spark.read.parquet(self.path(spec))

    def read_stream(self, spec: TableSpec, max_files_per_batch: int) -> DataFrame:
        """Stream the table's existing and new files, regardless of their modification times."""
        options = {
            "maxFilesPerTrigger": max_files_per_batch,
            "maxFileAge": _ANY_FILE_AGE,
        }
        reader = self.spark.readStream.schema(spec.schema).options(**options)
        # The file source requires a directory or a glob, so match a single file with a one-alternative glob.
        is_single_file = self.files.is_file(self.path(spec))
        path = (
            f"{self.folder}/{{{spec.name}}}.parquet"
            if is_single_file
            else self.path(spec)
        )
        return reader.parquet(path).select(*spec.columns)

    def file_digests(self, spec: TableSpec) -> dict[str, int]:
        """Return a digest per date partition for change detection. Other files are grouped under the empty string.

        Only file names, sizes and modification times are hashed; no rows are read.
        """
        if not self.files.exists(self.path(spec)):
            return {}
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(spec))
        )
        partition_date = regexp_extract(
            "path", f"/{spec.name}.parquet/{spec.date_column}=([0-9-]+)/", 1
        )
        digest = xxhash64(
            substring_index("path", "/", -1), "length", "modificationTime"
        )
        return dict(files_df.groupBy(partition_date).agg(bit_xor(digest)).collect())

    def check_schema(
        self, spec: TableSpec, ignored_columns: Collection[str] = ()
    ) -> None:
        """Raise ``SchemaError`` if a declared column is missing from the files or has the wrong type."""
        stored_dtypes = self.read_undeclared(spec).dtypes
        # The session decides whether timestamps are inferred with a time zone; both types can be read as declared.
        actual_types = {
            name: "timestamp_ntz" if dtype == "timestamp" else dtype
            for name, dtype in stored_dtypes
        }
        expected_types = {
            field.name: field.dataType.simpleString() for field in spec.schema
        }
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')} but should be {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype and name not in ignored_columns
        ]
        if mismatches:
            raise SchemaError(f"Table {spec.name}: {'; '.join(mismatches)}")

    @property
    def sites(self) -> DataFrame:
        return self.read(schemas.SITES)

    @property
    def parcels(self) -> DataFrame:
        return self.read(schemas.PARCELS)

    @property
    def attempts(self) -> DataFrame:
        return self.read(schemas.ATTEMPTS)

    @property
    def occupancy(self) -> DataFrame:
        return self.read(schemas.OCCUPANCY)

    @property
    def predictions(self) -> DataFrame:
        return self.read(schemas.PREDICTIONS)

    @property
    def ingest_log(self) -> DataFrame:
        return self.read(schemas.INGEST_LOG)

    @property
    def artifact_versions(self) -> DataFrame:
        return self.read(schemas.ARTIFACT_VERSIONS)
