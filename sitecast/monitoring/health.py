"""Daily health metrics for a serving model: prediction error and data drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, try_divide, unix_date

from sitecast.functions import metrics
from sitecast.monitoring.drift import DEMAND_EDGES, FILL_RATE_EDGES

DRIFT_MEASURES = {
    "fill_rate_psi": ("fill_rate", FILL_RATE_EDGES),
    "demand_psi": ("daily_parcel_demand", DEMAND_EDGES),
}


def drift_reference(training_features: DataFrame) -> dict[str, list[int]]:
    """Compute the reference histogram for each drift metric from the training period's feature rows."""
    return dict(
        zip(
            DRIFT_MEASURES,
            training_features.agg(*_histograms("training")).first(),
            strict=True,
        )
    )


def daily_health(
    recent_features: DataFrame, reference: Mapping[str, Sequence[int]], window_days: int
) -> DataFrame:
    """Compute MAE per day and model version, plus MAE and PSI over the trailing ``window_days``.

    Args:
        recent_features: Feature rows with ``model_version``, ``predicted_fill_rate`` and, once available,
            ``fill_rate``. Unscored rows count towards drift only.
        reference: The model's reference histograms from :func:`drift_reference`.
        window_days: The length of the trailing window, including the current day.
    """
    version_window = Window.partitionBy("model_version").orderBy(
        unix_date("feature_date")
    )

    def trailing_sum(daily_total: Column | str) -> Column:
        return F.sum(daily_total).over(version_window.rangeBetween(1 - window_days, 0))

    def trailing_psi(name: str) -> Column:
        _, edges = DRIFT_MEASURES[name]
        current = array(
            *(
                trailing_sum(col(f"daily_{name}")[bin_index])
                for bin_index in range(len(edges) + 1)
            )
        )
        return metrics.population_stability_index(
            lit(list(reference[name])).cast("array<bigint>"), current
        ).alias(name)

    abs_error = F.abs(col("predicted_fill_rate") - col("fill_rate"))
    daily = recent_features.groupBy("feature_date", "model_version").agg(
        count("predicted_fill_rate").alias("sites_scored"),
        count(abs_error).alias("predictions_evaluated"),
        F.sum(abs_error).alias("total_error"),
        *_histograms("daily"),
    )
    return daily.select(
        col("feature_date").alias("prediction_date"),
        "model_version",
        "sites_scored",
        "predictions_evaluated",
        try_divide("total_error", "predictions_evaluated").alias("mae"),
        try_divide(
            trailing_sum("total_error"), trailing_sum("predictions_evaluated")
        ).alias("trailing_mae"),
        *map(trailing_psi, DRIFT_MEASURES),
    )


def _histograms(prefix: str) -> list[Column]:
    return [
        metrics.histogram(col(column), edges).alias(f"{prefix}_{name}")
        for name, (column, edges) in DRIFT_MEASURES.items()
    ]
