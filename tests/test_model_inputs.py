"""Tests that scoring requires feature views to match the definitions and schemas used in training."""

from dataclasses import replace

import pytest
from sitecast.errors import InputsChangedError
from sitecast.features.store import FeatureStore
from sitecast.features.views import GEOSPATIAL
from sitecast.jobs import scoring, training
from sitecast.jobs.drift_retraining import retrain_on_drift
from sitecast.models.boosting import BoostingParams
from sitecast.settings import Deployment
from sitecast.sources.schemas import PARCELS
from tests.support.tables import (
    day,
    make_ingest_log_rows,
    parcel,
    report,
    site,
    make_warehouse,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    parcels = [parcel("A", 2), parcel("B", 2, lat=50.015)]
    tables = dict(
        sites=[site(1)],
        occupancy=[report(1, 1, 0.5)],
        ingest_log=make_ingest_log_rows((2, "morning")),
    )
    return make_warehouse(spark, tmp_path, parcels=parcels, **tables)


def overwrite(warehouse, view=GEOSPATIAL, **parameters):
    FeatureStore(warehouse).publish(
        [view], Deployment(allow_overwrite=True, parameters={view.name: parameters})
    )


def with_other_columns(parcels, sites):
    df = GEOSPATIAL.build(parcels, sites).drop("demand_capacity_ratio")
    return df.withColumn("daily_parcel_demand", df.daily_parcel_demand.cast("string"))


def test_scoring_fails_until_changed_feature_view_is_restored(warehouse):
    training.train_on_range(
        warehouse, None, day(1), promote=True, boosting=BoostingParams(trees=1)
    )
    cases = [
        (
            GEOSPATIAL,
            {"metres": 1001},
            "DEFINITION_CHANGED",
            "was {'metres': 1000.0} and is {'metres': 1001}",
        ),
        (
            replace(GEOSPATIAL, revision=2),
            {},
            "DEFINITION_CHANGED",
            "revision was 1 and is 2",
        ),
        (
            replace(GEOSPATIAL, build=with_other_columns),
            {},
            "SCHEMA_CHANGED",
            "is string.*double and is missing",
        ),
    ]
    for view, parameters, expected_kind, message_pattern in cases:
        overwrite(warehouse, view, **parameters)
        for job in (scoring.score_pending, retrain_on_drift):
            with pytest.raises(InputsChangedError, match=message_pattern) as exc_info:
                job(warehouse)
            assert exc_info.value.kind == expected_kind
    assert warehouse.predictions.isEmpty()
    overwrite(warehouse, metres=1000)
    assert scoring.score_pending(warehouse).count() == 1
