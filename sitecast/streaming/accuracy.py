"""Streaming updates of actuals and daily accuracy metrics from occupancy reports and their corrections."""

from pyspark.sql import DataFrame

from sitecast.jobs.actuals import store_actuals
from sitecast.monitoring.accuracy import DAY_AND_VERSION, error_metrics
from sitecast.monitoring.outcomes import with_outcome
from sitecast.network.occupancy import settled_occupancy
from sitecast.operators.periods import distinct_days
from sitecast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    OCCUPANCY,
    PREDICTIONS,
    STRING,
    columns,
    daily_table,
)
from sitecast.sources.warehouse import Warehouse
from sitecast.streaming.batches import Stream, merge_batch

SETTLED_REPORTS = daily_table(
    "settled_reports", OCCUPANCY.schema, OCCUPANCY.key, "occupancy_date"
)
LIVE_ACCURACY = daily_table(
    "live_accuracy",
    columns(
        prediction_date=DATE,
        model_version=STRING,
        predictions_evaluated=BIGINT,
        mae=DOUBLE,
        rmse=DOUBLE,
        mean_error=DOUBLE,
    ),
    key=DAY_AND_VERSION,
    date_column="prediction_date",
)


def update_accuracy(warehouse: Warehouse, reports: DataFrame, batch_id: int) -> None:
    """Deduplicate and merge the batch's reports, then update prediction actuals and metrics for the affected dates."""
    reports_table = warehouse.table(SETTLED_REPORTS)
    report_dates = merge_batch(reports_table, reports, settled_occupancy, batch_id)
    prediction_dates = distinct_days(
        warehouse.read_days(PREDICTIONS, report_dates), "prediction_date"
    )
    actuals_df = reports_table.read_days(prediction_dates)
    store_actuals(warehouse, actuals_df, prediction_dates, overwrite=True)
    evaluated_df = with_outcome(
        warehouse.read_days(PREDICTIONS, prediction_dates), actuals_df
    )
    warehouse.table(LIVE_ACCURACY).put(
        evaluated_df.groupBy(*DAY_AND_VERSION).agg(*error_metrics())
    )


ACCURACY_STREAM = Stream(OCCUPANCY, LIVE_ACCURACY, update_accuracy)
