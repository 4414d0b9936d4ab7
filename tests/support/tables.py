"""Helpers for building small test tables. Row factories supply defaults for fields that a test does not set."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sitecast.session import small_frame
from sitecast.sources import schemas
from sitecast.sources.warehouse import ScratchWarehouse

INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.PREDICTIONS,
    schemas.INGEST_LOG,
    schemas.ARTIFACT_VERSIONS,
    schemas.STAGED_PARCELS,
    schemas.STAGED_ATTEMPTS,
    schemas.STAGED_SCORES,
)

NOW = datetime(2025, 1, 1, 12)


def day(day_number: int) -> date:
    """Convert a day number to a date. Day 1 is Monday, 1 July 2024, the history start date."""
    return date(2024, 6, 30) + timedelta(day_number)


def at(day_number: int, hour: int = 22) -> datetime:
    return datetime.combine(day(day_number), time(hour))


def write_rows(path: Path, spec: schemas.TableSpec, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(spec.schema)), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table and return the folder path. Tables not given in ``rows`` are written empty."""
    assert set(rows) <= {spec.name for spec in INPUT_TABLES}
    for spec in INPUT_TABLES:
        write_rows(folder / f"{spec.name}.parquet", spec, rows.get(spec.name, []))
    return str(folder)


def make_warehouse(spark, folder: Path, **rows: list[dict]) -> ScratchWarehouse:
    """Create a warehouse with the given stored tables. Staged tables are available through its ``source``."""
    stored_specs = [
        spec
        for spec in INPUT_TABLES
        if spec.name in rows and not spec.name.startswith("staged_")
    ]
    return ScratchWarehouse(spark, write_tables(folder, **rows), stored_specs)


def make_df(spark, spec: schemas.TableSpec, rows):
    return small_frame(
        spark,
        [[row.get(column) for column in spec.columns] for row in rows],
        spec.schema,
    )


def append_rows(warehouse, spec: schemas.TableSpec, *rows: dict) -> None:
    warehouse.table(spec).append(make_df(warehouse.spark, spec, rows))


def site(site_id, capacity=10, lat=50.0, lon=10.0, **other):
    row = dict(
        site_id=site_id,
        site_name=f"Site {site_id}",
        site_type="SHOP",
        capacity=capacity,
        is_active=True,
    )
    return row | dict(latitude=lat, longitude=lon) | other


def parcel(tracking_no, on=1, lat=50.0, lon=10.0, **other):
    row = dict(
        tracking_number=tracking_no,
        parcel_size="S",
        weight_kg=1.0,
        created_date=day(on),
    )
    return row | dict(destination_lat=lat, destination_lon=lon) | other


def attempt(tracking_no, on=1, site_id=None, **other):
    row = dict(
        attempt_id=f"{tracking_no}_A",
        tracking_number=tracking_no,
        attempt_date=day(on),
        attempt_number=1,
    )
    status = "ATTEMPTED" if site_id is None else schemas.DELIVERED_TO_SITE
    return (
        row
        | dict(
            delivery_status=status, site_id=site_id, driver_id=1, attempt_time="12:00"
        )
        | other
    )


def report(site_id, on, fill_rate, **other):
    row = dict(
        site_id=site_id, occupancy_date=day(on), fill_rate=fill_rate, created_at=at(on)
    )
    return row | dict(daily_deliveries=max(1, int(10 * fill_rate))) | other


def prediction(site_id, on, predicted_rate, version="v1", **other):
    row = dict(
        prediction_id=1000 * site_id + on,
        site_id=site_id,
        prediction_date=day(on),
        model_version=version,
    )
    return (
        row
        | dict(predicted_fill_rate=predicted_rate, prediction_timestamp=at(on, 6))
        | other
    )


def make_ingest_log_rows(*entries: tuple[int, str]):
    return [
        dict(
            log_id=10 * index,
            batch_date=day(on),
            phase=phase,
            records_added=1,
            load_status="SUCCESS",
        )
        for index, (on, phase) in enumerate(entries, start=1)
    ]


def staged(batches: dict[int, list[dict]]):
    """Convert parcel or attempt rows, keyed by batch day number, to staged rows for that day's morning load."""
    rows = [(on, row) for on, batch in batches.items() for row in batch]
    typed_columns = ("site_id", "driver_id")
    return [
        {
            column: value if value is None or column in typed_columns else str(value)
            for column, value in row.items()
        }
        | dict(staged_id=staged_id, batch_date=day(on))
        for staged_id, (on, row) in enumerate(rows)
    ]
