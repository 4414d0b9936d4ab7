"""Queries on the ``artifact_versions`` table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    make_dt_interval,
    max_by,
    struct,
    when,
)

from sitecast.functions.parsing import version_numbers
from sitecast.operators.graph import find_reachable_nodes
from sitecast.settings import EXPIRY_DAYS, MODEL_NAME
from sitecast.sources.schemas import ARTIFACT_VERSIONS, DATASET, FEATURE_VIEW, MODEL


def select_default_versions(catalogue: DataFrame) -> DataFrame:
    """Select the version of each model and feature view to use when none is pinned.

    Models use the promoted version and feature views use the highest version number. Both fall back to the newest.
    """
    kind = col("artifact_kind")
    version = col("version_name")
    recency = struct("created_on", "artifact_id")
    parts = version_numbers(version)
    promoted = max_by(version, when((kind == MODEL) & col("is_default"), recency))
    highest = max_by(
        version,
        when((kind == FEATURE_VIEW) & parts.isNotNull(), struct(parts, recency)),
    )
    newest = max_by(version, recency)
    chosen_by = (
        when(promoted.isNotNull(), "PROMOTED")
        .when(highest.isNotNull(), "HIGHEST")
        .otherwise("NEWEST")
    )
    return (
        catalogue.filter(kind.isin(MODEL, FEATURE_VIEW))
        .groupBy("artifact_kind", "artifact_name")
        .agg(
            coalesce(promoted, highest, newest).alias("chosen_version"),
            chosen_by.alias("chosen_by"),
            newest.alias("newest_version"),
        )
    )


def matches_artifact(kind: str, name: str) -> Column:
    return (col("artifact_kind") == kind) & (col("artifact_name") == name)


def champion_version(catalogue: DataFrame, model_name: str = MODEL_NAME) -> Column:
    """Return the model's default version as a scalar subquery, which is null if the model has no versions."""
    return (
        select_default_versions(catalogue.filter(matches_artifact(MODEL, model_name)))
        .select("chosen_version")
        .scalar()
    )


def find_expired_versions(
    catalogue: DataFrame, now: Column, expiry_days: int = EXPIRY_DAYS
) -> DataFrame:
    """Return versions older than ``expiry_days``: unpromoted models, and datasets no retained model depends on."""
    kind = col("artifact_kind")
    is_past_retention = col("created_on") < now - make_dt_interval(
        days=lit(expiry_days)
    )
    is_expired_model = (kind == MODEL) & is_past_retention & ~col("is_default")
    artifacts = catalogue.withColumn("node", _node())
    candidates = artifacts.filter(
        is_expired_model | ((kind == DATASET) & is_past_retention)
    )
    if candidates.isEmpty():
        return catalogue.limit(0)
    retained_models = artifacts.filter((kind == MODEL) & ~is_expired_model).select(
        "node"
    )
    in_use = find_reachable_nodes(
        retained_models,
        _build_lineage_edges(catalogue).filter(
            col("next_node.artifact_kind") == DATASET
        ),
    )
    return candidates.join(in_use, "node", "left_anti").select(*catalogue.columns)


def trace_prediction_lineage(
    predictions: DataFrame, catalogue: DataFrame, model_name: str = MODEL_NAME
) -> DataFrame:
    """Return each model version that made predictions, along with all of its upstream artifacts.

    Referenced artifacts that are missing from the catalogue are included with ``is_registered`` set to false.
    """
    upstream = find_reachable_nodes(
        _aggregate_model_usage(predictions, model_name), _build_lineage_edges(catalogue)
    )
    return upstream.join(
        catalogue.select(_node().alias("node"), "artifact_id"), "node", "left"
    ).select(
        "model_version",
        "node.*",
        "depth",
        col("artifact_id").isNotNull().alias("is_registered"),
        "prediction_rows",
        "first_date",
        "last_date",
    )


def summarize_view_impact(
    predictions: DataFrame, catalogue: DataFrame, model_name: str = MODEL_NAME
) -> DataFrame:
    """Count all datasets, models and predictions transitively downstream of each registered feature view version."""
    kind = col("artifact_kind")
    views = catalogue.filter(kind == FEATURE_VIEW).select(
        col("artifact_name").alias("view_name"),
        col("version_name").alias("view_version"),
        _node().alias("node"),
    )
    downstream = find_reachable_nodes(
        views, _build_lineage_edges(catalogue).toDF("next_node", "node")
    )
    return (
        downstream.join(catalogue.withColumn("node", _node()), "node")
        .join(_aggregate_model_usage(predictions, model_name), "node", "left")
        .groupBy("view_name", "view_version")
        .agg(
            count_if(kind == DATASET).alias("datasets"),
            count_if(kind == MODEL).alias("models"),
            bool_or((kind == MODEL) & col("is_default")).alias("feeds_promoted_model"),
            coalesce(F.sum("prediction_rows"), lit(0)).alias("prediction_rows"),
        )
    )


def _aggregate_model_usage(predictions: DataFrame, model_name: str) -> DataFrame:
    """Return the prediction count, date range and lineage node of each model version that made predictions."""
    model_node = struct(
        lit(MODEL).alias("artifact_kind"),
        lit(model_name).alias("artifact_name"),
        col("model_version").alias("version_name"),
    )
    usage = predictions.groupBy("model_version").agg(
        count("*").alias("prediction_rows"),
        F.min("prediction_date").alias("first_date"),
        F.max("prediction_date").alias("last_date"),
    )
    return usage.withColumn("node", model_node)


def _node() -> Column:
    return struct(*ARTIFACT_VERSIONS.key)


def _build_lineage_edges(catalogue: DataFrame) -> DataFrame:
    """Build edges from each artifact to its direct inputs, dropping inputs with any null field."""
    inputs = catalogue.select(_node().alias("node"), "built_from").select(
        "node", inline("built_from")
    )
    return inputs.dropna().select("node", _node().alias("next_node"))
