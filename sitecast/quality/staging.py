"""Parse staged strings into typed rows and identify the first invalid field of each rejected row."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructField, StructType

from sitecast.functions.parsing import (
    Parser,
    clock_time,
    decimal_number,
    iso_date,
    make_text_parser,
    whole_number,
)
from sitecast.sources import schemas
from sitecast.sources.schemas import TableSpec, daily_table


@dataclass(frozen=True)
class Feed:
    """Mapping from a staging table to its target table, with field parsers listed in validation order."""

    staged: TableSpec
    target: TableSpec
    parsers: Mapping[str, Parser]
    optional: frozenset[str]

    @property
    def rejects(self) -> TableSpec:
        """The quarantine table that stores each batch's rejected rows with their raw values."""
        schema = StructType(
            [*self.staged.schema, StructField("failed_column", schemas.STRING)]
        )
        return daily_table(
            f"rejected_{self.target.name}", schema, self.staged.key, "batch_date"
        )

    def failed_column(self) -> Column:
        """Return the name of a staged row's first invalid field, or null if the row is valid."""
        return coalesce(*(when(self._fails(name), name) for name in self.parsers))

    def convert(self, staged_df: DataFrame) -> DataFrame:
        """Parse every staged row and add ``failed_column``. All parsed fields are null if any field is invalid."""
        validated_df = staged_df.withColumn("failed_column", self.failed_column())
        is_valid = col("failed_column").isNull()
        parsed_cols = (
            when(is_valid, parse(col(name))).alias(name)
            for name, parse in self.parsers.items()
        )
        return validated_df.select(
            "staged_id", "batch_date", "failed_column", *parsed_cols
        )

    def valid_rows(self, staged_df: DataFrame) -> DataFrame:
        parsed_cols = (
            parse(col(name)).alias(name) for name, parse in self.parsers.items()
        )
        return staged_df.filter(self.failed_column().isNull()).select(
            "batch_date", *parsed_cols
        )

    def rejected_rows(self, staged_df: DataFrame) -> DataFrame:
        return staged_df.withColumn("failed_column", self.failed_column()).dropna(
            subset=["failed_column"]
        )

    def _fails(self, name: str) -> Column:
        parsed_is_null = self.parsers[name](col(name)).isNull()
        return (
            col(name).isNotNull() & parsed_is_null
            if name in self.optional
            else parsed_is_null
        )


def _already_typed(value: Column) -> Column:
    return value


# Maximum string lengths match the target column definitions.
PARCEL_FEED = Feed(
    schemas.STAGED_PARCELS,
    schemas.PARCELS,
    {
        "tracking_number": make_text_parser(50),
        "destination_lat": decimal_number,
        "destination_lon": decimal_number,
        "destination_address": make_text_parser(500),
        "parcel_size": make_text_parser(10),
        "weight_kg": decimal_number,
        "created_date": iso_date,
    },
    optional=frozenset({"destination_address"}),
)

ATTEMPT_FEED = Feed(
    schemas.STAGED_ATTEMPTS,
    schemas.ATTEMPTS,
    {
        "attempt_id": make_text_parser(50),
        "tracking_number": make_text_parser(50),
        "attempt_date": iso_date,
        "attempt_number": whole_number,
        "delivery_status": make_text_parser(50),
        "site_id": _already_typed,
        "driver_id": _already_typed,
        "attempt_time": clock_time,
        "failure_reason": make_text_parser(100),
    },
    optional=frozenset({"site_id", "failure_reason"}),
)

FEEDS = (PARCEL_FEED, ATTEMPT_FEED)
