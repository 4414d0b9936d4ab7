"""Registry of a warehouse's versioned artifacts and their catalogue entries."""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when

from sitecast.catalogue.versions import (
    select_default_versions,
    find_expired_versions,
    matches_artifact,
)
from sitecast.errors import VersionError
from sitecast.functions.dates import timestamp_literal
from sitecast.session import small_frame
from sitecast.settings import EXPIRY_DAYS
from sitecast.sources.schemas import ARTIFACT_VERSIONS, MODEL
from sitecast.sources.stored import StoredTable
from sitecast.sources.warehouse import Warehouse

LATEST = "latest"

_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class Artifact(NamedTuple):
    """One version of a model, dataset or feature view."""

    kind: str
    name: str
    version: str

    def __str__(self) -> str:
        return f"{self.kind} {self.name} at version {self.version}"

    def is_storable(self) -> bool:
        return all(_FOLDER_NAME_PATTERN.fullmatch(part) for part in self)

    def is_row(self) -> Column:
        return matches_artifact(self.kind, self.name) & (
            col("version_name") == self.version
        )


def version_from_timestamp(timestamp: datetime) -> str:
    return f"v{timestamp:%Y%m%d_%H%M%S}"


class Registry:
    """Stores each artifact version in its own directory.

    A version is available once its ``manifest.json`` is written, and until the manifest marks it as expired.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._files = warehouse.files

    def folder(self, artifact: Artifact) -> str:
        if not artifact.is_storable():
            raise VersionError(
                f"Names and versions may hold only letters, digits and . _ -, unlike {artifact}"
            )
        return f"{self.warehouse.folder}/{artifact.kind}s/{artifact.name}/{artifact.version}"

    def manifest(self, artifact: Artifact) -> dict | None:
        """Return the version's manifest, or None if the version is missing, partially written or expired."""
        manifest = self._files.read_json(self._manifest_path(artifact))
        return manifest if manifest and "expired_on" not in manifest else None

    def require(self, artifact: Artifact) -> dict:
        if (manifest := self.manifest(artifact)) is not None:
            return manifest
        if self._files.exists(self._manifest_path(artifact)):
            raise VersionError(f"The {artifact} has expired")
        raise VersionError(f"{self.warehouse.folder} has no {artifact}")

    @contextmanager
    def writing(
        self,
        artifact: Artifact,
        built_from: Sequence[Artifact] = (),
        **metadata: object,
    ) -> Iterator[str]:
        """Yield the version's directory, then write or overwrite its manifest if the block succeeds."""
        yield self.folder(artifact)
        self._files.write_json(
            self._manifest_path(artifact), {"built_from": built_from, **metadata}
        )

    def amend(self, artifact: Artifact, **metadata: object) -> None:
        self._files.write_json(
            self._manifest_path(artifact), self.require(artifact) | metadata
        )

    def register(self, artifacts: Collection[Artifact], now: datetime) -> None:
        """Add stored versions and their lineage to the catalogue, skipping any that are already registered."""
        catalogue = self._catalogue.read()
        is_requested = col("version_name").isin(
            [artifact.version for artifact in artifacts]
        )
        max_id, existing_keys = catalogue.agg(
            F.max("artifact_id"),
            collect_set(when(is_requested, struct(*ARTIFACT_VERSIONS.key))),
        ).first()
        new_artifacts = [
            artifact for artifact in artifacts if artifact not in existing_keys
        ]
        rows = [
            (
                artifact_id,
                *artifact,
                now,
                False,
                [tuple(source) for source in self.require(artifact)["built_from"]],
            )
            for artifact_id, artifact in enumerate(
                new_artifacts, start=(max_id or 0) + 1
            )
        ]
        if rows:
            self._catalogue.append(
                small_frame(
                    self.warehouse.spark, rows, ARTIFACT_VERSIONS.schema
                ).coalesce(1)
            )

    def promote(self, model: Artifact, now: datetime) -> None:
        """Register a saved model and make it the only default version for that model name."""
        self.register([model], now)
        is_default = when(
            matches_artifact(MODEL, model.name), model.is_row()
        ).otherwise(col("is_default"))
        self._catalogue.rewrite(
            self._catalogue.read().withColumn("is_default", is_default)
        )

    def resolve(
        self, kind: str, name: str, pinned: str | None = None, *, fallback: bool = True
    ) -> Artifact | None:
        """Return the pinned version if given, otherwise the catalogue's default, or None if there is none.

        The pin "latest" resolves to the newest version, whether or not it is promoted.

        Raises:
            VersionError: The pinned version is unavailable, or no model is promoted and ``fallback`` is False.
        """
        if pinned not in (None, LATEST):
            self.require(artifact := Artifact(kind, name, pinned))
            return artifact
        selected = select_default_versions(
            self._catalogue.read().filter(matches_artifact(kind, name))
        ).first()
        if selected is None:
            return None
        if pinned == LATEST:
            return Artifact(kind, name, selected.newest_version)
        if kind == MODEL and selected.chosen_by != "PROMOTED" and not fallback:
            raise VersionError(
                f"No version of model {name} is promoted, and falling back to the newest is off"
            )
        return Artifact(kind, name, selected.chosen_version)

    def promoted(self, name: str) -> Artifact | None:
        """Return the model's promoted version, or None if there is none."""
        selected = select_default_versions(
            self._catalogue.read().filter(
                matches_artifact(MODEL, name) & col("is_default")
            )
        ).first()
        return selected and Artifact(MODEL, name, selected.chosen_version)

    def expire(self, now: datetime, expiry_days: int = EXPIRY_DAYS) -> DataFrame:
        """Soft-delete expired versions, remove them from the catalogue, and return the removed rows.

        They can no longer be loaded, pinned or reused. Their directories are left for the storage owner to clean up.
        """
        catalogue = self._catalogue.read()
        # Safe to collect: the catalogue has one row per version and does not grow with data volume.
        expired = find_expired_versions(
            catalogue, timestamp_literal(now), expiry_days
        ).collect()
        for artifact in (
            Artifact(row.artifact_kind, row.artifact_name, row.version_name)
            for row in expired
        ):
            if artifact.is_storable() and self.manifest(artifact):
                self.amend(artifact, expired_on=now)
        if expired:
            self._catalogue.rewrite(
                catalogue.filter(
                    ~col("artifact_id").isin([row.artifact_id for row in expired])
                )
            )
        rows = (row.asDict(recursive=True).values() for row in expired)
        return small_frame(self.warehouse.spark, rows, ARTIFACT_VERSIONS.schema)

    @property
    def _catalogue(self) -> StoredTable:
        return self.warehouse.table(ARTIFACT_VERSIONS)

    def _manifest_path(self, artifact: Artifact) -> str:
        return f"{self.folder(artifact)}/manifest.json"
