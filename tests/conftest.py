import os
from pathlib import Path

import pytest

from gatesight.session import start_session
from gatesight.sources import scratch
from tests import awkward_data
from tests.support import force_skew_handling, write_data_folder


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = start_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # The tables are too small for the JVM's optimising compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST and a half-hour offset exposes timestamps not handled in UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    if not spark.conf.get(scratch.CHECKPOINT_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark


@pytest.fixture
def spark(session):
    with scratch.scope():
        yield session


@pytest.fixture
def large_scale(spark):
    with force_skew_handling(spark):
        yield


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward_data.generate_all_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def eventless_dir(awkward_tables, tmp_path_factory) -> str:
    """Create a data directory with a model, views, a schedule and a catalogue, but no events."""
    table_names = (
        "forest_nodes",
        "analyst_views",
        "attack_schedule",
        "watched_resources",
    )
    tables = {name: awkward_tables[name] for name in table_names}
    return write_data_folder(tmp_path_factory.mktemp("eventless"), **tables)
