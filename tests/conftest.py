"""Shared pytest fixtures."""

import pytest
from shelfrank.session import build_session
from tests import samples
from tests.support import get_shared_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # Executor-loss tests may fail the same stage several times before detecting the failure.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Use a zone far from UTC with daylight saving to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def market() -> str:
    """Shared marketplace dataset, large enough to reach every limit and cutoff."""
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def market_work(tmp_path_factory) -> str:
    """Work directory shared by all jobs on ``market``, so that each stage is built only once."""
    return str(tmp_path_factory.mktemp("market-work"))


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory) -> str:
    """Dataset of sixteen events with hand-computed expected results."""
    return write_tables(tmp_path_factory.mktemp("small-shop"), **samples.small_shop())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Dataset of a few hundred events covering the edge cases that the jobs must handle."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def awkward_work(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("awkward-work"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
