"""Business constants and per-environment configuration presets."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

HISTORY_START = date(2024, 7, 1)
"""Occupancy before this date is excluded from all historical features."""

NEARBY_METRES = 1000.0
"""Search radius around a site for competitors and parcel demand."""

ALERT_THRESHOLD = 0.85
"""A fill rate strictly above this threshold counts as near capacity."""

MODEL_NAME = "capacity_model"
"""The catalogue name of the model whose versions appear in the predictions table."""

FIRST_VIEW_VERSION = "1.0"
EXPIRY_DAYS = 7


class Period(NamedTuple):
    """An inclusive date range, expressed as offsets in days before the latest labelled date."""

    oldest: int
    newest: int

    def dates(self, latest_date: date) -> tuple[date, date]:
        """Return the start and end dates."""
        return latest_date - timedelta(self.oldest), latest_date - timedelta(
            self.newest
        )


@dataclass(frozen=True)
class SplitDays:
    """Lengths of the train, validation and test periods, and the gap after each of them.

    A period of n days covers n + 1 dates. Adjacent periods share their boundary date when the horizon is 0
    and are disjoint when it is 1 or more.
    """

    train: int = 60
    validation: int = 15
    test: int = 15
    horizon: int = 0

    def __post_init__(self) -> None:
        if min(self.train, self.validation, self.test, self.horizon) < 0:
            raise ValueError(
                f"Split lengths and the horizon cannot be negative: {self}"
            )

    @property
    def periods(self) -> dict[str, Period]:
        """The periods keyed by split name, in chronological order."""
        test = Period(self.horizon + self.test, self.horizon)
        validation = self._before(test, self.validation)
        return {
            "train": self._before(validation, self.train),
            "validation": validation,
            "test": test,
        }

    def _before(self, next_period: Period, days: int) -> Period:
        end_offset = next_period.oldest + self.horizon
        return Period(end_offset + days, end_offset)


@dataclass(frozen=True)
class Deployment:
    """Configuration for publishing and consuming feature views. All mappings are keyed by view name.

    Attributes:
        versions: The version to publish.
        disabled: Views that are neither published nor used.
        allow_overwrite: Whether publishing may replace an existing version.
        parameters: Version-specific arguments for the view definition, such as the radius in ``metres``.
        pins: The versions that datasets are pinned to, so that publishing a newer one does not affect them.
        site_buckets: If nonzero, training reads copies of the views bucketed by site into this many buckets, and
            combines them without a shuffle. Each bucket is read by one task, so use at least one per cluster core.
    """

    versions: Mapping[str, str] = field(default_factory=dict)
    disabled: frozenset[str] = frozenset()
    allow_overwrite: bool = False
    parameters: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    pins: Mapping[str, str] = field(default_factory=dict)
    site_buckets: int = 0

    def __post_init__(self) -> None:
        if self.site_buckets < 0:
            raise ValueError(
                f"The number of site buckets cannot be negative: {self.site_buckets}"
            )

    def version_of(self, view_name: str) -> str:
        return self.versions.get(view_name, FIRST_VIEW_VERSION)


@dataclass(frozen=True)
class Environment:
    """Settings that differ between development, staging and production."""

    split_days: SplitDays = SplitDays()
    max_test_mse: float = 0.7
    alert_threshold: float = ALERT_THRESHOLD
    deployment: Deployment = field(default_factory=Deployment)


BASE = Environment()

ENVIRONMENTS = {
    "base": BASE,
    "dev": Environment(
        split_days=SplitDays(30, 7, 7),
        alert_threshold=0.90,
        deployment=Deployment(
            versions={"historical_features": "1.2"},
            disabled=frozenset({"temporal_features"}),
            allow_overwrite=True,
            pins={"historical_features": "1.2"},
        ),
    ),
    "staging": Environment(
        split_days=SplitDays(75, 20, 20),
        deployment=Deployment(
            versions={"historical_features": "1.1"}, pins={"historical_features": "1.0"}
        ),
    ),
    "prod": Environment(
        split_days=SplitDays(90, 20, 20), max_test_mse=0.65, alert_threshold=0.80
    ),
}
