"""User-facing exceptions raised by sitecast jobs."""


class SitecastError(Exception):
    """Base class for sitecast job failures."""


class NoDataError(SitecastError):
    """The input tables contain no data for the job to process."""


class SchemaError(SitecastError):
    """An input column is missing or does not match its declared type."""


class VersionError(SitecastError):
    """A model, dataset or feature view version is missing or does not match the requested version."""


class InputsChangedError(VersionError):
    """A model's inputs have changed since it was trained. ``kind`` and ``differences`` describe the mismatch."""

    def __init__(self, model: str, kind: str, differences: list[str]) -> None:
        super().__init__(f"The {model} may not score, {kind}: {'; '.join(differences)}")
        self.kind, self.differences = kind, differences


class UnsafeWriteError(SitecastError):
    """A write was rejected because it could cause data loss or duplication."""
