"""Queries on feature views and the feature store."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from sitecast.features import history, surroundings, views
from sitecast.features.incremental import merge_new_reports
from sitecast.features.store import FeatureStore, view_table_spec
from sitecast.features.views import TIME_COLUMN, FeatureView
from sitecast.session import run_in_parallel, small_frame
from sitecast.settings import ENVIRONMENTS
from sitecast.sources.schemas import SITE_LOCATION
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse

_REFRESH_INTERVAL = timedelta(hours=168)
_DEPLOYMENT_REPORT_SCHEMA = (
    "deployment string, view_name string, version_name string, outcome string, row_count bigint, "
    "site_count bigint, first_date date, last_date date"
)


def historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling averages, volatility, changes and capacity flags from each site's reported fill rates."""
    return views.HISTORICAL.compute(TableReader(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features and each site's typical fill rate for the day of the week."""
    return views.TEMPORAL.compute(TableReader(spark, data_dir))


def geospatial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute competition, nearby capacity and daily parcel demand within one kilometre of each site."""
    return views.GEOSPATIAL.compute(TableReader(spark, data_dir))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical features per site and day from earlier days only, as of the morning of scoring."""
    return views.LEAK_FREE.compute(TableReader(spark, data_dir))


def delivery_success_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily attempt volume and the previous week's home delivery success rate around each site."""
    return views.DELIVERY_SUCCESS.compute(TableReader(spark, data_dir))


def neighbor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total capacity of competing sites within one kilometre of each site."""
    return surroundings.compute_competition_features(
        TableReader(spark, data_dir).sites
    ).drop(*SITE_LOCATION)


def daily_parcel_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels created each day with destinations within one kilometre of each site."""
    tables = TableReader(spark, data_dir)
    return surroundings.parcel_demand(tables.parcels, tables.sites)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's typical fill rate and its variability by day of the week."""
    return history.compute_weekday_profile(TableReader(spark, data_dir).occupancy)


def publish_feature_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the three same-day views to one store with the base, staging and dev configs, and report each outcome."""
    store = FeatureStore(ScratchWarehouse(spark, data_dir))
    report = [
        row
        for name in ("base", "staging", "dev")
        for row in _deploy(spark, store, name)
    ]
    return small_frame(spark, report, _DEPLOYMENT_REPORT_SCHEMA)


def refresh_historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the historical view as of a week before the latest load, refresh it and return the merge result."""
    warehouse = ScratchWarehouse(spark, data_dir)
    occupancy = warehouse.occupancy
    last_refresh = occupancy.agg(F.max("created_at") - _REFRESH_INTERVAL).scalar()
    is_new = coalesce(col("created_at") > last_refresh, lit(False))
    stale_features = history.historical_features(occupancy.filter(~is_new))
    view_table = warehouse.table(
        view_table_spec(views.HISTORICAL.name, stale_features.schema)
    )
    view_table.overwrite(stale_features)
    return merge_new_reports(view_table, occupancy, is_new)


def _deploy(spark: SparkSession, store: FeatureStore, environment: str) -> list[tuple]:
    deployment = ENVIRONMENTS[environment].deployment
    outcomes = store.publish(views.SAME_DAY.views, deployment)

    def build_report_row(view: FeatureView) -> tuple:
        version = deployment.version_of(view.name)
        agg_exprs = [
            count("*"),
            count_distinct("site_id"),
            F.min(TIME_COLUMN),
            F.max(TIME_COLUMN),
        ]
        is_disabled = view.name in deployment.disabled
        stats = (
            [None] * len(agg_exprs)
            if is_disabled
            else store.read(view, version).agg(*agg_exprs).first()
        )
        return environment, view.name, version, outcomes[view], *stats

    return run_in_parallel(spark, build_report_row, outcomes)
