import pytest

from tallyhouse.session import start_session
from tallyhouse.sources.keyed import RANGE_ROWS
from tallyhouse.sources.scratch import CHECKPOINT_DIR_KEY
from tests.shops import write_edge_case_shop, write_sized_shop, write_small_shop
from tests.support import LARGE_SCALE_CONF, make_arrow_table, session, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    if spark_session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        spark_session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return spark_session


@pytest.fixture
def shuffling(spark):
    """Return a session that treats every table as too large to broadcast or fit in one partition."""
    return session(spark, LARGE_SCALE_CONF)


@pytest.fixture
def ranged(spark):
    """Return a session whose keyed tables have 100 ids per range partition."""
    return session(spark, {RANGE_ROWS: "100"})


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a table name and rows."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture(scope="session")
def pocket(tmp_path_factory):
    return write_small_shop(tmp_path_factory.mktemp("pocket"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def long(tmp_path_factory):
    return write_sized_shop(tmp_path_factory.mktemp("long"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))
