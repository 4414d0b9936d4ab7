"""Side-by-side rollout of a new feature view version alongside the current one."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from sitecast.datasets.snapshots import Snapshot
from sitecast.errors import NoDataError
from sitecast.features.store import FeatureStore, require_enabled
from sitecast.features.views import FORECAST, TIME_COLUMN
from sitecast.functions.dates import utc_now
from sitecast.jobs.scoring import score_range
from sitecast.jobs.training import train_on_range
from sitecast.models.boosting import DEFAULT_BOOSTING_PARAMS, SCORE, BoostingParams
from sitecast.monitoring.outcomes import SITE_DAY
from sitecast.operators.periods import last_day
from sitecast.settings import BASE, Deployment, SplitDays
from sitecast.sources.schemas import PREDICTIONS
from sitecast.sources.warehouse import Warehouse


def roll_out(
    warehouse: Warehouse,
    deployments: Mapping[str, Deployment],
    *,
    split_days: SplitDays = BASE.split_days,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    now: datetime | None = None,
) -> DataFrame:
    """Publish each deployment's feature views, train a model on them, and score the same dates with every model.

    ``deployments`` is keyed by the model version to create. Each model is fitted on the train period and pinned to the
    view versions its deployment publishes; explicit deployment pins take precedence. Once all are saved, each model is
    loaded and scored from its own stored views, from the test period through tomorrow. No model is promoted.

    Returns:
        The stored forecasts joined with their input features and ``view_versions``.

    Raises:
        NoDataError: The train period has no labels.
        VersionError: A view is disabled or pinned to a missing version, or a model version already exists.
    """
    now, latest_date = now or utc_now(), last_day(warehouse.occupancy, "occupancy_date")
    if latest_date is None:
        raise NoDataError("There is no occupancy to train on")
    train_bounds, (test_start, _) = (
        split_days.periods[name].dates(latest_date) for name in ("train", "test")
    )
    for version, deployment in deployments.items():
        require_enabled(FORECAST.views, deployment)
        FeatureStore(warehouse).publish(FORECAST.views, deployment, now)
        published_versions = {
            view.name: deployment.version_of(view.name) for view in FORECAST.views
        }
        pinned = replace(deployment, pins={**published_versions, **deployment.pins})
        train_on_range(
            warehouse,
            *train_bounds,
            version=version,
            deployment=pinned,
            boosting=boosting,
            now=now,
        )
    runs = {
        version: score_range(
            warehouse,
            test_start,
            latest_date + timedelta(1),
            model_version=version,
            now=now,
        )
        for version in deployments
    }

    def join_features(version: str, snapshot: Snapshot) -> DataFrame:
        forecasts_df = warehouse.predictions.filter(
            col("model_version") == version
        ).select(*PREDICTIONS.key, SCORE)
        view_versions = create_map(
            *(lit(item) for pair in snapshot.view_versions.items() for item in pair)
        )
        features_df = snapshot.rows.withColumnRenamed(TIME_COLUMN, "prediction_date")
        return forecasts_df.join(features_df, list(SITE_DAY)).withColumn(
            "view_versions", view_versions
        )

    return reduce(
        DataFrame.unionByName,
        (join_features(version, run.snapshot) for version, run in runs.items()),
    )
