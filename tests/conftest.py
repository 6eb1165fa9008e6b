import os

import pytest

from cellframe import build_session
from cellframe.operators import skew
from cellframe.sources.storage import JobOutput
from tests.awkward import write_edge_case_tables
from tests.support import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to exercise the code paths for tables too large to broadcast."""
    spark.conf.set(skew.BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(skew.BROADCAST_SETTING)


@pytest.fixture(scope="module")
def checked_plans(spark):
    """Assert that each query plan is scalable before it is checkpointed, written or collected."""

    def with_plan_check(method, df_arg_index):
        def wrapper(*args):
            assert_scalable(args[df_arg_index])
            return method(*args)

        return wrapper

    df_class = type(spark.range(0))
    actions = [
        (df_class, "checkpoint", 0),
        (df_class, "collect", 0),
        (JobOutput, "write", 2),
    ]
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name, df_arg_index in actions:
            patch.setattr(
                cls,
                method_name,
                with_plan_check(getattr(cls, method_name), df_arg_index),
            )
        yield


@pytest.fixture
def few_shards(monkeypatch):
    """Lower the shard limit so shard IDs wrap around on small arrays, as they do on large ones."""
    monkeypatch.setattr(skew, "MAX_SHARDS", 2)


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory of generated tables with realistic sample data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    """Write schema-valid edge-case rows for every table and return the directory."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session", params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)
