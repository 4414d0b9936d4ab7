"""The daily demand feature, updated incrementally from the stream of announced parcels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.features.store import view_table_spec
from sitecast.features.surroundings import parcel_demand
from sitecast.sources.schemas import BIGINT, DATE, PARCELS, columns
from sitecast.sources.warehouse import Warehouse
from sitecast.streaming.batches import Stream, merge_batch

LIVE_DEMAND = view_table_spec(
    "live_demand",
    columns(site_id=BIGINT, feature_date=DATE, daily_parcel_demand=BIGINT),
)


def update_demand(warehouse: Warehouse, parcels: DataFrame, batch_id: int) -> None:
    """Add the micro-batch's parcels to the demand of each nearby site, reusing the batch feature logic."""

    def sum_demand(df: DataFrame) -> DataFrame:
        return df.groupBy(*LIVE_DEMAND.key).agg(
            F.sum("daily_parcel_demand").alias("daily_parcel_demand")
        )

    merge_batch(
        warehouse.table(LIVE_DEMAND),
        parcel_demand(parcels, warehouse.sites),
        sum_demand,
        batch_id,
    )


DEMAND_STREAM = Stream(PARCELS, LIVE_DEMAND, update_demand)
