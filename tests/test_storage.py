from types import SimpleNamespace

import pytest

from cellframe.plans.catalog import jobs
from cellframe.sources import storage
from tests.support import assert_same_rows


def test_outputs_and_checkpoints_use_configured_dir(spark):
    shared_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    first_dir, second_dir = (storage.JobOutput(spark, "job").folder for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(f"{shared_dir}/tables/")
    assert storage.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_write_logs_row_count(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "cellframe"):
        storage.JobOutput(spark, "job", str(tmp_path)).write(
            "quarantine", spark.range(3)
        )
    assert f"wrote 3 rows to {tmp_path}/quarantine" in caplog.messages


def mock_session_without_checkpoint_dir(master, warehouse):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse}
    )


@pytest.mark.parametrize(
    ("master", "warehouse"), [("local[2]", "file:/w"), ("yarn", "hdfs:/w")]
)
def test_falls_back_to_warehouse_dir_when_accessible_to_all_executors(
    master, warehouse
):
    shared_dir = storage.get_shared_dir(
        mock_session_without_checkpoint_dir(master, warehouse)
    )
    assert shared_dir == f"{warehouse}/cellframe"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_with_local_warehouse_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_dir(mock_session_without_checkpoint_dir(master, "file:/w"))


@pytest.mark.parametrize("name", ["random_uniform", "stack_matrices", "matrix_product"])
def test_result_is_recomputed_after_executor_loss(spark, awkward_tables, name):
    result = jobs()[name](spark, awkward_tables)
    expected = result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result.collect(), expected)
