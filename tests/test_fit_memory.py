"""Tests that concurrent model fits are limited by how much training data can be cached at once."""

from sitecast.models import boosting
from sitecast.models.boosting import LOGISTIC, BoostingParams, max_concurrent_fits
from tests.support.tables import report, site


def test_fit_concurrency_decreases_with_row_count(spark):
    assert (
        max_concurrent_fits(spark, 0, [BoostingParams()])
        >= max_concurrent_fits(spark, 1000, [BoostingParams()])
        >= 10
    )
    assert max_concurrent_fits(spark, 10**9, [BoostingParams()]) == 1
    assert max_concurrent_fits(
        spark, 1000, [BoostingParams(), BoostingParams(loss=LOGISTIC)]
    ) == max_concurrent_fits(spark, 2000, [BoostingParams()])
