"""Tests that sketch-based queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from sitecast.plans.monitoring.queries import (
    approx_error_quantiles,
    approx_fill_rate_quantiles,
)
from sitecast.plans.plain_sql import plain_sql
from sitecast.plans.quality.queries import approx_distinct_parcels
from tests.support.compare import collect_sorted_rows, run_sql

pytestmark = pytest.mark.parametrize("data", ["medium", "awkward", "empty"])


def assert_quantiles(estimates, quantiles, sorted_values, tolerance):
    """Assert that each estimate occurs in ``sorted_values`` within the allowed rank error of its quantile."""
    assert estimates == sorted(estimates)
    max_rank_error = tolerance * len(sorted_values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - max_rank_error
            <= quantile * len(sorted_values)
            <= max_rank + max_rank_error
        )


def test_approx_distinct_parcels_within_tolerance(spark, data_dirs, data):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT tracking_number)
        FROM (SELECT *, unnest([strftime(attempt_date, '%Y-%m'), 'ALL']) AS period FROM delivery_attempts)
        GROUP BY period
    """
    actual = approx_distinct_parcels(spark, data_dirs[data])
    expected = run_sql(data_dirs[data], exact_sql)
    for (period, row_count, estimate, attempts_per_parcel), expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert (period, row_count, attempts_per_parcel) == (
            *expected_row[:2],
            row_count / estimate,
        )
        assert estimate == pytest.approx(expected_row[2], rel=0.03)


def test_approx_error_quantiles_within_tolerance(spark, data_dirs, data):
    exact_sql = """
        SELECT model_version, list_sort(list(abs(prediction_error))) FROM predictions
        WHERE actual_fill_rate IS NOT NULL AND prediction_error IS NOT NULL GROUP BY model_version
    """
    actual = approx_error_quantiles(spark, data_dirs[data])
    expected = run_sql(data_dirs[data], exact_sql)
    for (version, row_count, *estimates, max_error), (expected_version, errors) in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert (version, row_count, max_error) == (
            expected_version,
            len(errors),
            errors[-1],
        )
        assert_quantiles(estimates, [0.5, 0.9, 0.99], errors, tolerance=0.002)


def test_approx_fill_rate_quantiles_within_tolerance(spark, data_dirs, data):
    exact_sql = f"""
        SELECT site_type, date_trunc('week', occupancy_date)::DATE AS monday, list_sort(list(fill_rate))
        FROM ({plain_sql("settled_occupancy")}) JOIN sites USING (site_id) GROUP BY site_type, monday
    """
    actual = approx_fill_rate_quantiles(spark, data_dirs[data])
    expected = run_sql(data_dirs[data], exact_sql)
    for (site_type, week, row_count, *estimates), (*group_key, rates) in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert [site_type, week, row_count] == [*group_key, len(rates)]
        assert_quantiles(estimates, [0.1, 0.5, 0.9], rates, tolerance=0.01)
