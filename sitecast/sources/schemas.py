"""Schemas, keys and partition layouts of all input tables.

Parquet does not enforce keys. Uniqueness can only be assumed for sites, the staging tables and the catalogue.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sitecast.functions.geo import Point

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Values of delivery_attempts.delivery_status that jobs act on.
DELIVERED_TO_CUSTOMER = "DELIVERED_TO_CUSTOMER"
DELIVERED_TO_SITE = "DELIVERED_TO_SITE"
FAILED_NO_CAPACITY = "FAILED_NO_CAPACITY"

# Values of ingest_log.phase.
MORNING = "morning"
EVENING = "evening"

# Values of artifact_versions.artifact_kind.
MODEL = "model"
DATASET = "dataset"
FEATURE_VIEW = "feature_view"

SITE_LOCATION = Point("latitude", "longitude")
DESTINATION = Point("destination_lat", "destination_lon")

LOAD_BATCH = "load_batch"
"""Partition column, nested under the date, that identifies a row's load batch. Not part of the table schema."""

KEY_BUCKET = "key_bucket"
"""Partition column, nested under the date, that holds the hash bucket of a row's key. Not part of the table schema."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema, declared key, date column and partition columns.

    ``buckets`` is the number of ``KEY_BUCKET`` partitions per date, and must not change once data is written.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    date_column: str | None = None
    partition_by: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def daily_table(
    name: str,
    schema: StructType,
    key: tuple[str, ...],
    date_column: str,
    buckets: int = 0,
) -> TableSpec:
    """Define a table partitioned by date and, optionally, by key bucket within each date."""
    return TableSpec(
        name,
        schema,
        key,
        date_column,
        (date_column, KEY_BUCKET) if buckets else (date_column,),
        buckets,
    )


SITES = TableSpec(
    "sites",
    columns(
        site_id=BIGINT,
        site_name=STRING,
        site_type=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        address=STRING,
        capacity=BIGINT,
        opening_hours=STRING,
        is_active=BOOLEAN,
        created_at=TIMESTAMP,
    ),
    key=("site_id",),
)

PARCELS = TableSpec(
    "parcels",
    columns(
        tracking_number=STRING,
        destination_lat=DOUBLE,
        destination_lon=DOUBLE,
        destination_address=STRING,
        parcel_size=STRING,
        weight_kg=DOUBLE,
        created_date=DATE,
        created_at=TIMESTAMP,
    ),
    key=("tracking_number",),
    date_column="created_date",
    partition_by=("created_date", LOAD_BATCH),
)

ATTEMPTS = TableSpec(
    "delivery_attempts",
    columns(
        attempt_id=STRING,
        tracking_number=STRING,
        attempt_date=DATE,
        attempt_number=BIGINT,
        delivery_status=STRING,
        site_id=BIGINT,
        driver_id=BIGINT,
        attempt_time=STRING,
        failure_reason=STRING,
        created_at=TIMESTAMP,
    ),
    key=("attempt_id",),
    date_column="attempt_date",
    partition_by=("attempt_date", LOAD_BATCH),
)

OCCUPANCY = daily_table(
    "occupancy",
    columns(
        site_id=BIGINT,
        occupancy_date=DATE,
        daily_deliveries=BIGINT,
        fill_rate=DOUBLE,
        created_at=TIMESTAMP,
    ),
    key=("site_id", "occupancy_date"),
    date_column="occupancy_date",
)

PREDICTIONS = daily_table(
    "predictions",
    columns(
        prediction_id=BIGINT,
        site_id=BIGINT,
        prediction_date=DATE,
        predicted_fill_rate=DOUBLE,
        model_version=STRING,
        prediction_timestamp=TIMESTAMP,
        actual_fill_rate=DOUBLE,
        prediction_error=DOUBLE,
    ),
    key=("site_id", "prediction_date", "model_version"),
    date_column="prediction_date",
)

INGEST_LOG = TableSpec(
    "ingest_log",
    columns(
        log_id=BIGINT,
        batch_date=DATE,
        logged_at=TIMESTAMP,
        phase=STRING,
        records_added=BIGINT,
        load_status=STRING,
        notes=STRING,
    ),
    key=("batch_date", "phase"),
    date_column="batch_date",
)

ARTIFACT_VERSIONS = TableSpec(
    "artifact_versions",
    columns(
        artifact_id=BIGINT,
        artifact_kind=STRING,
        artifact_name=STRING,
        version_name=STRING,
        created_on=TIMESTAMP,
        is_default=BOOLEAN,
        built_from=ArrayType(
            columns(artifact_kind=STRING, artifact_name=STRING, version_name=STRING)
        ),
    ),
    key=("artifact_kind", "artifact_name", "version_name"),
)

STAGED_PARCELS = TableSpec(
    "staged_parcels",
    columns(
        staged_id=BIGINT,
        batch_date=DATE,
        tracking_number=STRING,
        destination_lat=STRING,
        destination_lon=STRING,
        destination_address=STRING,
        parcel_size=STRING,
        weight_kg=STRING,
        created_date=STRING,
    ),
    key=("staged_id",),
    date_column="batch_date",
)

STAGED_ATTEMPTS = TableSpec(
    "staged_attempts",
    columns(
        staged_id=BIGINT,
        batch_date=DATE,
        attempt_id=STRING,
        tracking_number=STRING,
        attempt_date=STRING,
        attempt_number=STRING,
        delivery_status=STRING,
        site_id=BIGINT,
        driver_id=BIGINT,
        attempt_time=STRING,
        failure_reason=STRING,
    ),
    key=("staged_id",),
    date_column="batch_date",
)

STAGED_SCORES = TableSpec(
    "staged_scores",
    columns(
        site_id=BIGINT,
        prediction_date=DATE,
        model_version=STRING,
        output_score=DOUBLE,
        scored_at=TIMESTAMP,
    ),
    date_column="prediction_date",
)

CORE_TABLES = (SITES, PARCELS, ATTEMPTS, OCCUPANCY)
"""The site network and its history. These tables make up a full load and are read by every environment."""
