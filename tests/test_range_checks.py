"""Tests that radius aggregations shuffle their totals only once."""

from sitecast.features.surroundings import parcel_demand
from sitecast.sources.tables import TableReader


def test_daily_totals_join_to_sites_without_extra_shuffle(spark, data_dirs):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    tables = TableReader(session, data_dirs["awkward"])
    plan = (
        parcel_demand(tables.parcels, tables.sites)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" not in plan
