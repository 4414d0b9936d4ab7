import os
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from sitecast.session import build_session, local_settings
from tests.support.awkward import generate_edge_case_rows
from tests.support.tables import write_tables

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            **local_settings(os.cpu_count()),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories: two provided scale factors, an edge-case dataset and an empty dataset."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
