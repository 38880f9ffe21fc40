import uuid

import pytest

from tallyweave.session import build_session, session_settings
from tests import odd_tables
from tests.support import LOW_THRESHOLD_CONF, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a DST transition in March to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session("tallyweave-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def hot(spark):
    """Force small inputs through the hot-key code paths, with automatic broadcast joins disabled."""
    with session_settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture
def table_name():
    return f"t_{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Data directory with small, skewed tables of edge-case rows."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory in which every table except ``center_lines`` is empty."""
    tables = {
        name: rows if name == "center_lines" else []
        for name, rows in odd_tables.generate_tables(seed=1).items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir):
    """Data directory, parametrized over the edge-case and sample datasets."""
    return odd_dir if request.param == "odd" else data_dir(request.param)
