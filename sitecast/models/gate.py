"""Model quality gate: promote a model if its test error is within the threshold, otherwise raise an alert."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sitecast.session import small_frame
from sitecast.sources.schemas import DOUBLE, STRING, TableSpec, columns
from sitecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROMOTE = "promote_model"
ALERT = "send_alert"
GATE_METRIC = "test_mean_squared"

GATE_ALERTS = TableSpec(
    "gate_alerts",
    columns(model_version=STRING, metric=STRING, value=DOUBLE, threshold=DOUBLE),
    key=("model_version", "metric", "value", "threshold"),
)


def round_mse(mse: Column) -> Column:
    """Round the MSE to the four decimal places used for reporting and gating."""
    # Round off floating-point noise first so that summation order cannot change how a halfway value rounds.
    return F.round(F.round(mse, 12), 4)


def gate_decision(test_mse: Column, threshold: Column | float) -> Column:
    """Return ``PROMOTE`` if the MSE is at or below the threshold, or ``ALERT`` if it is higher or null."""
    return when(test_mse <= threshold, PROMOTE).otherwise(ALERT)


def with_gate_decision(df: DataFrame, threshold: float) -> DataFrame:
    """Add ``mean_squared`` (the rounded ``mse``) and the gate's ``decision``."""
    rounded = df.withColumn("mean_squared", round_mse(col("mse")))
    return rounded.withColumn("decision", gate_decision(col("mean_squared"), threshold))


def record_failures(warehouse: Warehouse, failures: DataFrame) -> None:
    """Append one alert per distinct (``model_version``, ``test_mean_squared``, ``threshold``) not already stored."""
    table = warehouse.table(GATE_ALERTS)
    alerts = failures.select(
        "model_version", lit(GATE_METRIC), GATE_METRIC, "threshold"
    ).toDF(*GATE_ALERTS.columns)
    table.append(alerts.subtract(table.read()))


def record_failure(
    warehouse: Warehouse, version: str, test_mse: float | None, threshold: float
) -> None:
    log.warning(
        "Version %s is not promoted: %s is %s, the limit %s",
        version,
        GATE_METRIC,
        test_mse,
        threshold,
    )
    schema = f"model_version string, {GATE_METRIC} double, threshold double"
    record_failures(
        warehouse,
        small_frame(warehouse.spark, [(version, test_mse, threshold)], schema),
    )
