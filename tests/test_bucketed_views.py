"""Tests that bucketed copies of feature views match the stored rows, stay in sync, and combine without a shuffle."""

from dataclasses import replace
from pathlib import Path

import pytest

from sitecast.datasets.assembly import build_label_spine
from sitecast.features.store import view_table_spec
from sitecast.features.views import SAME_DAY
from sitecast.session import small_frame
from sitecast.settings import BASE
from sitecast.sources.schemas import BIGINT, DATE, columns
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import TableReader
from tests.support.tables import at, day

VIEW = view_table_spec("rows", columns(site_id=BIGINT, feature_date=DATE, value=BIGINT))


def values(spark, *rows):
    return small_frame(
        spark,
        [(site_id, day(day_number), value) for site_id, day_number, value in rows],
        VIEW.schema,
    )


def list_bucket_files(reader):
    return set(Path(reader.folder).glob("*-buckets.parquet/*/*.parquet"))


@pytest.fixture
def home(spark, tmp_path):
    """Return a reader for a view of 20 sites on two days each in July and August, at a path that needs quoting."""
    reader = TableReader(spark, tmp_path / "a site's views")
    rows = [
        (site_id, day_number, day_number)
        for site_id in range(20)
        for day_number in (1, 31, 32, 40)
    ]
    StoredTable(reader, VIEW).overwrite(values(spark, *rows))
    return reader


def test_rejects_negative_bucket_count():
    with pytest.raises(ValueError, match="buckets"):
        replace(BASE.deployment, site_buckets=-1)
