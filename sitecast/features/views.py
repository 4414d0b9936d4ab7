"""Feature views: named groups of features that share a definition and are published together."""

import inspect
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitecast.features import history, surroundings
from sitecast.functions.dates import (
    CALENDAR_FEATURES,
    is_in_date_range,
    is_weekday_in_range,
)
from sitecast.sources.schemas import ATTEMPTS, OCCUPANCY, PARCELS, SITES, TableSpec
from sitecast.sources.tables import TableReader

TIME_COLUMN = "feature_date"
VIEW_KEY = ("site_id", TIME_COLUMN)


class ChangeScope(Enum):
    """The days of a view that can be affected when one day of source data changes."""

    OWN_DAY = auto()
    FROM_THEN_ON = auto()
    SAME_WEEKDAY = auto()
    ALL_DAYS = auto()


@dataclass(frozen=True)
class FeatureView:
    """Definition of a group of features, with at most one row per site and day.

    Attributes:
        name: The name under which versions are published.
        build: Function that takes the ``sources`` as positional DataFrames and any parameters as keyword arguments.
        sources: The tables that the features depend on.
        features: The output columns available as model inputs.
        takes_range: Whether ``build`` also accepts a first and last date, which may have no source data yet.
        reach: The days to recompute when one day of source data changes.
        takes_summary: Whether ``build`` accepts a ``summary`` in place of older occupancy data.
        revision: Must be incremented whenever a change to ``build`` alters its output.
    """

    name: str
    build: Callable[..., DataFrame]
    sources: tuple[TableSpec, ...]
    features: tuple[str, ...]
    takes_range: bool = False
    reach: ChangeScope = ChangeScope.FROM_THEN_ON
    takes_summary: bool = False
    revision: int = 1

    def definition(self, parameters: Mapping[str, object]) -> dict[str, object]:
        """Return the builder, revision, sources and parameters (including defaults) in their stored JSON form."""
        signature_params = inspect.signature(self.build).parameters.values()
        defaults = {
            param.name: param.default
            for param in signature_params
            if param.default not in (None, param.empty)
        }
        view_definition = {
            "builder": getattr(self.build, "func", self.build).__qualname__,
            "revision": self.revision,
            "sources": [spec.name for spec in self.sources],
            "parameters": defaults | dict(parameters),
        }
        return json.loads(json.dumps(view_definition, default=str))

    def compute(
        self,
        reader: TableReader,
        first: date | None = None,
        last: date | None = None,
        **parameters: object
    ) -> DataFrame:
        """Compute the view for a date range. Spark pushes the filter down to the scans unless history is needed."""
        source_dfs = [reader.read(spec) for spec in self.sources]
        if self.takes_range:
            return self.build(*source_dfs, first, last, **parameters)
        features_df = self.build(*source_dfs, **parameters).filter(
            is_in_date_range(TIME_COLUMN, first, last)
        )
        # A view that needs the full history of each weekday can still skip weekdays outside the range.
        return (
            features_df.filter(is_weekday_in_range(col("day_of_week"), first, last))
            if "day_of_week" in self.features
            else features_df
        )


@dataclass(frozen=True)
class FeatureSet:
    """A model's inputs: feature views, plus optional calendar features derived from each row's date.

    ``computed_as`` optionally lists fewer views with the same features, to share work when computing on demand.
    """

    name: str
    views: tuple[FeatureView, ...]
    adds_calendar: bool = False
    computed_as: tuple[FeatureView, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        view_features = tuple(
            feature for view in self.views for feature in view.features
        )
        return view_features + (CALENDAR_FEATURES if self.adds_calendar else ())


_TREND_FEATURES = (
    "fill_rate_7d_avg",
    "fill_rate_30d_avg",
    "fill_rate_7d_stddev",
    "fill_rate_1d_change",
    "fill_rate_7d_change",
    "is_high_capacity",
    "is_over_capacity",
)
_WEEKDAY_PROFILE_FEATURES = ("avg_fill_rate_by_dow", "stddev_fill_rate_by_dow")

HISTORICAL = FeatureView(
    "historical_features",
    history.historical_features,
    (OCCUPANCY,),
    ("daily_deliveries", *_TREND_FEATURES),
    takes_summary=True,
)
TEMPORAL = FeatureView(
    "temporal_features",
    history.temporal_features,
    (OCCUPANCY,),
    (*CALENDAR_FEATURES, *_WEEKDAY_PROFILE_FEATURES),
    reach=ChangeScope.SAME_WEEKDAY,
    takes_summary=True,
)
GEOSPATIAL = FeatureView(
    "geospatial_features",
    surroundings.geospatial_features,
    (PARCELS, SITES),
    (
        "num_nearby_competing_sites",
        "total_nearby_site_capacity",
        "daily_parcel_demand",
        "demand_capacity_ratio",
    ),
    reach=ChangeScope.OWN_DAY,
)
LEAK_FREE = FeatureView(
    "leak_free_features",
    history.leak_free_features,
    (OCCUPANCY, SITES),
    ("prev_deliveries", *_TREND_FEATURES, *_WEEKDAY_PROFILE_FEATURES),
    takes_range=True,
    takes_summary=True,
)
DELIVERY_SUCCESS = FeatureView(
    "delivery_success_features",
    surroundings.delivery_success_features,
    (ATTEMPTS, PARCELS, SITES),
    ("nearby_attempts", "door_deliveries", "success_rate_prev_7d"),
)
_REPORTED_DAY = FeatureView(
    "reported_day_features",
    history.reported_day_features,
    (OCCUPANCY,),
    (*HISTORICAL.features, *TEMPORAL.features),
)

SAME_DAY = FeatureSet(
    "occupancy",
    (HISTORICAL, TEMPORAL, GEOSPATIAL),
    computed_as=(_REPORTED_DAY, GEOSPATIAL),
)
"""Twenty features for a completed day. Several leak that day's fill rate, so they cannot be used for forecasting."""

FORECAST = FeatureSet("forecast", (LEAK_FREE, GEOSPATIAL), adds_calendar=True)
"""Twenty features that are all available on the morning of the forecast day."""

VIEWS = {
    view.name: view
    for view in (HISTORICAL, TEMPORAL, GEOSPATIAL, LEAK_FREE, DELIVERY_SUCCESS)
}
FEATURE_SETS = {feature_set.name: feature_set for feature_set in (SAME_DAY, FORECAST)}
