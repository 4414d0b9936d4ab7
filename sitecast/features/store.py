"""Versioned storage for feature views.

A version identifies a definition: a view and the parameters it was published with. Publishing only overwrites an
existing version when explicitly allowed, while refreshing keeps its rows in sync with the source tables. Views that
depend on the sites are stored with a snapshot of the site list, so a new list can be applied as a diff.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sitecast.catalogue.registry import Artifact, Registry
from sitecast.errors import VersionError
from sitecast.features.buckets import BucketedCopy
from sitecast.features.incremental import update_days
from sitecast.features.site_changes import (
    DELETE,
    SITE_LIST,
    changed_rows,
    follows_sites,
    merge_changes,
)
from sitecast.features.summary_store import compute_days
from sitecast.features.views import TIME_COLUMN, VIEW_KEY, FeatureView, ChangeScope
from sitecast.functions.dates import date_range, is_in_date_range, utc_now
from sitecast.session import run_in_parallel
from sitecast.settings import Deployment
from sitecast.sources.schemas import FEATURE_VIEW, SITES, STRING, TableSpec, daily_table
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse

Digests = Mapping[str, Mapping[str, int]]


def view_artifact(view: FeatureView, version: str) -> Artifact:
    return Artifact(FEATURE_VIEW, view.name, version)


def view_table_spec(name: str, schema: StructType) -> TableSpec:
    return daily_table(name, schema, VIEW_KEY, TIME_COLUMN)


def require_enabled(views: Iterable[FeatureView], deployment: Deployment) -> None:
    if disabled := [view.name for view in views if view.name in deployment.disabled]:
        raise VersionError(
            f"This needs {', '.join(disabled)}, which the deployment has disabled"
        )


class FeatureStore:
    """Manages the published feature views of a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._registry = Registry(warehouse)
        self._last_written: dict[FeatureView, tuple[Artifact, dict]] = {}

    def publish(
        self,
        views: Collection[FeatureView],
        deployment: Deployment,
        now: datetime | None = None,
    ) -> dict[FeatureView, str]:
        """Publish views and return the status of each: DISABLED, CREATED, OVERWRITTEN or KEPT.

        If this instance last wrote a view with the same definition and source files, those rows are copied to the
        new version to avoid recomputing and reshuffling them.
        """
        statuses = {view: self._outcome(view, deployment) for view in views}
        versions = {
            view: deployment.version_of(view.name)
            for view in views
            if statuses[view] != "DISABLED"
        }
        views_to_write = [view for view in versions if statuses[view] != "KEPT"]
        source_digests = self._source_digests(views_to_write)

        def write_view(view: FeatureView) -> None:
            self._write(
                view,
                versions[view],
                deployment.parameters.get(view.name, {}),
                source_digests,
            )

        run_in_parallel(self._spark, write_view, views_to_write)
        self._registry.register(
            [view_artifact(*entry) for entry in versions.items()], now or utc_now()
        )
        return statuses

    def read(
        self,
        view: FeatureView,
        version: str,
        first: date | None = None,
        last: date | None = None,
        num_buckets: int = 0,
    ) -> DataFrame:
        """Read a pinned version, optionally for a date range. Raises ``VersionError`` if it was never published.

        Views that include days without data are stored through the day after the latest report. Later days are
        computed on demand from the version's definition. If ``num_buckets`` is set, stored rows are read from a
        copy bucketed by site.
        """
        artifact = view_artifact(view, version)
        manifest = self._open(artifact)
        table = self._table(artifact, manifest)
        if num_buckets:
            artifact_reader = TableReader(self._spark, self._registry.folder(artifact))
            features_df = BucketedCopy(artifact_reader, table.spec, num_buckets).read(
                first, last
            )
        elif first and last:
            features_df = table.read_days(date_range(first, last))
        else:
            features_df = table.read().filter(
                is_in_date_range(TIME_COLUMN, first, last)
            )
        if view.takes_range and last and not table.has_rows_on(last):
            last_stored_day = table.last_day()
            if last_stored_day is None or last_stored_day < last:
                first_missing_day = max(
                    filter(
                        None,
                        (first, last_stored_day and last_stored_day + timedelta(1)),
                    ),
                    default=None,
                )
                features_df = features_df.unionByName(
                    compute_days(
                        view,
                        self._warehouse,
                        first_missing_day,
                        last,
                        **manifest["parameters"],
                    )
                )
        return features_df

    def column_types(self, view: FeatureView, version: str) -> dict[str, str]:
        schema = StructType.fromJson(
            self._registry.require(view_artifact(view, version))["schema"]
        )
        return {field.name: field.dataType.simpleString() for field in schema}

    def definitions(self, versions: Mapping[FeatureView, str]) -> dict[str, dict]:
        """Return the currently stored definition of each version, keyed by view name."""
        artifacts = (view_artifact(*entry) for entry in versions.items())
        return {
            artifact.name: self._registry.require(artifact)["definition"]
            for artifact in artifacts
        }

    def apply_site_changes(
        self, view: FeatureView, version: str, sites: DataFrame
    ) -> DataFrame:
        """Incrementally update a stored version to match a full rebuild from a new list of ``sites``.

        Changed rows are staged and recorded in the manifest before the view is modified, so an interrupted update
        is completed the next time it is opened. :meth:`refresh` does this automatically with the warehouse's sites.

        Returns:
            The key, ``change_type`` and features of each changed row: the new values, or the old ones for deletes.

        Raises:
            VersionError: The version is missing, has a different definition, or has no site list snapshot.
        """
        artifact = view_artifact(view, version)
        manifest = self._open_to_change(view, artifact)
        if not manifest["site_list"]:
            raise VersionError(f"The {artifact} cannot be updated site by site")
        table = self._table(artifact, manifest)
        site_list_name = self._store_sites(artifact, sites)
        changes_name = _generate_id("changes")
        old_sites, new_sites = (
            self._side_table(artifact, name, SITE_LIST).read()
            for name in (manifest["site_list"], site_list_name)
        )
        changes = self._changes_table(artifact, manifest, changes_name)
        changes.overwrite(
            changed_rows(
                view,
                table,
                self._warehouse,
                old_sites,
                new_sites,
                manifest["parameters"],
            )
        )
        # Clear the sites digest so the next refresh compares this list with the warehouse's.
        source_digests = manifest["sources"] | {SITES.name: {}}
        self._registry.amend(
            artifact,
            site_list=site_list_name,
            pending_changes=changes_name,
            sources=source_digests,
        )
        self._open(artifact)

        output_columns = [*VIEW_KEY, "change_type", *view.features]
        is_deleted = col("change_type") == DELETE
        upserted_df = (
            changes.read()
            .filter(~is_deleted)
            .select(*VIEW_KEY, "change_type")
            .join(table.read(), list(VIEW_KEY))
        )
        return upserted_df.select(output_columns).union(
            changes.read().filter(is_deleted).select(output_columns)
        )

    def refresh(self, versions: Mapping[FeatureView, str]) -> dict[FeatureView, str]:
        """Sync views with their source tables and return the status of each: CURRENT, MERGED or REBUILT.

        Changes are detected from the source file listings. A merge rewrites only the days they can affect.
        """
        source_digests = self._source_digests(versions)
        statuses = run_in_parallel(
            self._spark,
            lambda view: self._refresh(view, versions[view], source_digests),
            versions,
        )
        return dict(zip(versions, statuses, strict=True))

    def published(
        self, views: Iterable[FeatureView], pins: Mapping[str, str]
    ) -> dict[FeatureView, str]:
        """Return the pinned version of each published view, or its highest version if it is not pinned."""
        resolved = {
            view: self._registry.resolve(FEATURE_VIEW, view.name, pins.get(view.name))
            for view in views
        }
        return {
            view: artifact.version
            for view, artifact in resolved.items()
            if artifact is not None
        }

    def make_current(
        self, views: Collection[FeatureView], deployment: Deployment, now: datetime
    ) -> dict[FeatureView, str]:
        """Refresh published views, publish the rest as configured in ``deployment``, and return their versions.

        Raises:
            VersionError: A view is disabled, or pinned to a version that does not exist.
        """
        require_enabled(views, deployment)
        versions = self.published(views, deployment.pins)
        self.refresh(versions)
        if unpublished := [view for view in views if view not in versions]:
            self.publish(unpublished, deployment, now)
        return {
            view: versions.get(view) or deployment.version_of(view.name)
            for view in views
        }

    def _outcome(self, view: FeatureView, deployment: Deployment) -> str:
        if view.name in deployment.disabled:
            return "DISABLED"
        if (
            self._registry.manifest(
                view_artifact(view, deployment.version_of(view.name))
            )
            is None
        ):
            return "CREATED"
        return "OVERWRITTEN" if deployment.allow_overwrite else "KEPT"

    def _write(
        self,
        view: FeatureView,
        version: str,
        parameters: Mapping[str, object],
        source_digests: Digests,
    ) -> None:
        artifact = view_artifact(view, version)
        definition = view.definition(parameters)
        current_digests = {
            spec.name: source_digests[spec.name] for spec in view.sources
        }
        reusable_table = self._written_alike(view, definition, current_digests)
        features_df = (
            reusable_table.read()
            if reusable_table
            else view.compute(self._warehouse, **parameters)
        )
        metadata = {
            # Write to a new table so the version being overwritten stays readable until the manifest is updated.
            "table": _generate_id("rows"),
            "schema": (
                reusable_table.spec.schema if reusable_table else features_df.schema
            ).jsonValue(),
            "entity_keys": VIEW_KEY,
            "time_column": TIME_COLUMN,
            "features": view.features,
            "parameters": dict(parameters),
            "definition": definition,
            "sources": current_digests,
            "site_list": (
                self._store_sites(artifact, self._warehouse.sites)
                if follows_sites(view)
                else None
            ),
        }
        with self._registry.writing(artifact, **metadata):
            self._table(artifact, metadata).overwrite(
                features_df, rebalance=reusable_table is None
            )
        self._last_written[view] = artifact, self._registry.require(artifact)

    def _written_alike(
        self, view: FeatureView, definition: Mapping, source_digests: Digests
    ) -> StoredTable | None:
        """Return the view's last written table if it is unmodified and its definition and source digests match."""
        if view not in self._last_written:
            return None
        artifact, manifest = self._last_written[view]
        inputs_match = (
            manifest["definition"] == definition
            and manifest["sources"] == source_digests
        )
        return (
            self._table(artifact, manifest)
            if inputs_match and self._registry.manifest(artifact) == manifest
            else None
        )

    def _refresh(self, view: FeatureView, version: str, source_digests: Digests) -> str:
        artifact = view_artifact(view, version)
        stored_digests = self._open(artifact)["sources"]
        current_digests = {
            spec.name: source_digests[spec.name] for spec in view.sources
        }
        if stored_digests == current_digests:
            return "CURRENT"
        manifest = self._open_to_change(view, artifact)
        table = self._table(artifact, manifest)
        parameters = manifest["parameters"]
        changes_by_source = {
            name: {
                day
                for day, _ in stored_digests[name].items()
                ^ current_digests[name].items()
            }
            for name in current_digests
        }
        sites_changed = manifest["site_list"] and changes_by_source.pop(SITES.name)
        changed_days = set().union(*changes_by_source.values())
        # A change to files outside any date partition may affect every row.
        if "" in changed_days or view.reach is ChangeScope.ALL_DAYS:
            table.replace(view.compute(self._warehouse, **parameters))
            site_list_name = manifest["site_list"] and self._store_sites(
                artifact, self._warehouse.sites
            )
            self._registry.amend(
                artifact, sources=current_digests, site_list=site_list_name
            )
            return "REBUILT"
        if sites_changed:
            self.apply_site_changes(view, version, self._warehouse.sites)
        if changed_days:
            update_days(
                view,
                table,
                self._warehouse,
                sorted(map(date.fromisoformat, changed_days)),
                parameters,
            )
        self._registry.amend(artifact, sources=current_digests)
        return "MERGED"

    def _open(self, artifact: Artifact) -> dict:
        """Load the version's manifest and apply any pending site changes."""
        manifest = self._registry.require(artifact)
        if changes_name := manifest.get("pending_changes"):
            merge_changes(
                self._table(artifact, manifest),
                self._changes_table(artifact, manifest, changes_name).read(),
            )
            self._registry.amend(artifact, pending_changes=None)
        return manifest

    def _open_to_change(self, view: FeatureView, artifact: Artifact) -> dict:
        """Open a version for update, validating its definition so rows from different definitions are never mixed."""
        manifest = self._open(artifact)
        if manifest["definition"] != view.definition(manifest["parameters"]):
            raise VersionError(
                f"The {artifact} was published with another definition; publish this one anew"
            )
        return manifest

    def _store_sites(self, artifact: Artifact, sites: DataFrame) -> str:
        name = _generate_id("sites")
        self._side_table(artifact, name, SITE_LIST).overwrite(sites)
        return name

    def _source_digests(self, views: Iterable[FeatureView]) -> Digests:
        specs = {spec for view in views for spec in view.sources}
        return dict(
            run_in_parallel(
                self._spark,
                lambda spec: (spec.name, self._warehouse.file_digests(spec)),
                specs,
            )
        )

    def _table(self, artifact: Artifact, manifest: Mapping) -> StoredTable:
        spec = view_table_spec(
            manifest["table"], StructType.fromJson(manifest["schema"])
        )
        return StoredTable(
            TableReader(self._spark, self._registry.folder(artifact)), spec
        )

    def _changes_table(
        self, artifact: Artifact, manifest: Mapping, name: str
    ) -> StoredTable:
        return self._side_table(
            artifact,
            name,
            StructType.fromJson(manifest["schema"]).add("change_type", STRING),
        )

    def _side_table(
        self, artifact: Artifact, name: str, schema: StructType
    ) -> StoredTable:
        return StoredTable(
            TableReader(self._spark, self._registry.folder(artifact)),
            TableSpec(name, schema),
        )


def _generate_id(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
