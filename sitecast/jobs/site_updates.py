"""Sites table updates, applied incrementally to the dependent feature views."""

from pyspark.sql import DataFrame

from sitecast.errors import SchemaError
from sitecast.features.site_changes import DELETE, INSERT, UPDATE, follows_sites
from sitecast.features.store import FeatureStore
from sitecast.features.views import VIEWS
from sitecast.session import small_frame
from sitecast.sources.schemas import SITES
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse

_REPORT_SCHEMA = "view_name string, version_name string, rows_inserted bigint, rows_updated bigint, rows_deleted bigint"


def update_sites(source: TableReader, warehouse: Warehouse) -> DataFrame:
    """Overwrite the sites table from the source and apply the changes to the highest version of each dependent view.

    Other versions pick up the changes on their next refresh.

    Returns:
        One row per view with its inserted, updated and deleted row counts.

    Raises:
        SchemaError: The source has a missing column or a duplicate ``site_id``. Nothing is modified.
    """
    warehouse.check_apart_from(source, [SITES])
    source.check_schema(SITES, ["created_at"])
    if duplicate := source.sites.groupBy("site_id").count().filter("count > 1").first():
        raise SchemaError(f"Site {duplicate.site_id} is listed more than once")
    warehouse.table(SITES).replace(source.sites)
    store, report = FeatureStore(warehouse), []
    for view, version in store.published(
        filter(follows_sites, VIEWS.values()), {}
    ).items():
        counts = dict(
            store.apply_site_changes(view, version, warehouse.sites)
            .groupBy("change_type")
            .count()
            .collect()
        )
        report.append(
            (
                view.name,
                version,
                *(
                    counts.get(change_type, 0)
                    for change_type in (INSERT, UPDATE, DELETE)
                ),
            )
        )
    return small_frame(warehouse.spark, report, _REPORT_SCHEMA)
