"""Reporting and export jobs."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitecast.errors import UnsafeWriteError
from sitecast.functions.metrics import GOOD_MAE
from sitecast.models import gate
from sitecast.monitoring import accuracy, alerts, comparison
from sitecast.monitoring.outcomes import with_outcome
from sitecast.quality.columns import describe_tables, value_profile
from sitecast.quality.profiles import Profile
from sitecast.session import checkpoint, run_in_parallel
from sitecast.sources.csv import read_csv, write_csv
from sitecast.sources.schemas import CORE_TABLES
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUALITY_SECTIONS = {
    "overview": Profile.overview,
    "samples": Profile.samples,
    "profile_columns": Profile.columns,
    "profile_sites": Profile.sites,
    "profile_parcels": Profile.parcels,
    "profile_attempts": Profile.attempts,
    "final_outcomes": Profile.final_outcomes,
    "site_redirections": Profile.redirections,
    "profile_occupancy": Profile.occupancy,
}


def write_quality_report(source: TableReader, report_warehouse: Warehouse) -> DataFrame:
    """Profile the source data before loading, save each report section as a table, and return the overview.

    Empty tables and five sample rows per table are also logged.

    Raises:
        SchemaError: A table has a missing column or a type mismatch.
    """
    run_in_parallel(source.spark, source.check_schema, CORE_TABLES)
    profile = Profile(source).stored()

    def save_section(name: str) -> tuple[str, DataFrame]:
        return name, report_warehouse.save_report(name, QUALITY_SECTIONS[name](profile))

    sections = dict(run_in_parallel(source.spark, save_section, QUALITY_SECTIONS))
    for row in sections["overview"].filter(col("row_count") == 0).collect():
        log.warning("Table %s is empty", row.table_name)
    for table_name, sample_row in sections["samples"].collect():
        log.info("Sample of %s: %s", table_name, sample_row)
    return sections["overview"]


def export_csv(tables: TableReader, output_dir: str) -> DataFrame:
    """Write one CSV directory per core table, overwriting any previous export at that location.

    Returns:
        A profile of every column read back from the CSV files, for comparison with the source tables.

    Raises:
        UnsafeWriteError: A table's directory exists but was not created by a previous export.
    """
    paths = {spec: f"{output_dir}/{spec.name}" for spec in CORE_TABLES}
    schemas_path = f"{output_dir}/_schemas.json"
    if not tables.files.exists(schemas_path) and any(
        map(tables.files.exists, paths.values())
    ):
        raise UnsafeWriteError(
            f"{output_dir} holds table folders that are not from an earlier export"
        )
    tables.files.write_json(
        schemas_path, {spec.name: spec.schema.simpleString() for spec in CORE_TABLES}
    )
    run_in_parallel(
        tables.spark,
        lambda spec: write_csv(tables.read(spec), paths[spec]),
        CORE_TABLES,
    )
    return describe_tables(
        CORE_TABLES,
        lambda spec: value_profile(read_csv(tables.spark, paths[spec], spec.schema)),
    )


def store_site_errors(warehouse: Warehouse) -> DataFrame:
    """Save per-site forecast error metrics to ``site_error_metrics`` and return them."""
    evaluated_df = with_outcome(warehouse.predictions, warehouse.occupancy)
    return warehouse.save_report(
        "site_error_metrics", accuracy.errors_by_site(evaluated_df)
    )


def record_error_alerts(warehouse: Warehouse, max_mae: float = GOOD_MAE) -> DataFrame:
    """Save alerts to ``error_alerts`` for sites whose forecast MAE over the last week exceeds ``max_mae``."""
    alerts_df = checkpoint(
        alerts.error_alerts(
            warehouse.predictions, warehouse.occupancy, warehouse.sites, max_mae
        )
    )
    warehouse.save_daily_report("error_alerts", alerts_df, "week_ending")
    return alerts_df


def gate_stored_versions(
    warehouse: Warehouse, thresholds: Mapping[str, float]
) -> DataFrame:
    """Evaluate each model version with stored predictions against each threshold, recording an alert per failure."""
    decisions_df = checkpoint(
        comparison.gate_decisions(
            warehouse.predictions, warehouse.occupancy, thresholds
        )
    )
    gate.record_failures(warehouse, decisions_df.filter(col("decision") == gate.ALERT))
    return decisions_df
