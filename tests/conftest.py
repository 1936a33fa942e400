import os
from pathlib import Path

import pytest

from searchlens.operators.skew import HOT_GROUP_SETTING
from searchlens.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import setting, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "searchlens tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-Xmn384m -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "4",
            # The test data spans a DST transition in this time zone, which exposes time-zone-dependent logic.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(spark, awkward, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in awkward}
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def hot_groups(spark):
    """Simulate a large cluster: treat groups over three rows as skewed, and disable auto-broadcast and AQE coalescing."""
    conf_overrides = {
        HOT_GROUP_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with setting(spark, conf_overrides):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request):
    """Run a test once with the default config and once with nearly all groups treated as skewed."""
    if request.param == "hot":
        request.getfixturevalue("hot_groups")
