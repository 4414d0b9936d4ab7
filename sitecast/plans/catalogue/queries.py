"""Queries on artifact versions and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.catalogue import versions
from sitecast.catalogue.registry import Registry
from sitecast.functions.dates import utc_now
from sitecast.sources.schemas import ARTIFACT_VERSIONS
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse


def resolve_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the default version of each model and each unpinned feature view."""
    return versions.select_default_versions(
        TableReader(spark, data_dir).artifact_versions
    )


def expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old versions as of the latest catalogue entry and return the dropped models and datasets."""
    warehouse = ScratchWarehouse(spark, data_dir, [ARTIFACT_VERSIONS])
    latest_created_on = warehouse.artifact_versions.agg(F.max("created_on")).first()[0]
    return (
        Registry(warehouse)
        .expire(latest_created_on or utc_now())
        .drop("is_default", "built_from")
    )


def prediction_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stored predictions to their upstream model, dataset and feature view versions."""
    tables = TableReader(spark, data_dir)
    return versions.trace_prediction_lineage(
        tables.predictions, tables.artifact_versions
    )


def feature_view_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the datasets, models and stored predictions downstream of each feature view version."""
    tables = TableReader(spark, data_dir)
    return versions.summarize_view_impact(tables.predictions, tables.artifact_versions)
