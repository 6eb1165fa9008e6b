"""Run streaming queries over all available data, resuming from the last checkpoint."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellframe.sources.storage import JobOutput
from cellframe.streaming.store import KeyedTable

# There is no watermark, so late rows are always accepted and state is never evicted. RocksDB keeps
# state off-heap, and changelog checkpointing uploads only the changes from each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily modifies the session config, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def process_available_batches(
    stream_df: DataFrame,
    output: JobOutput,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_handler`` on each new micro-batch of updated rows until none remain.

    After a crash the last batch is replayed with the same ID, so the handler must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", output.path("progress"))
        .trigger(availableNow=True)
        .foreachBatch(batch_handler)
    )
    with _QUERY_START_LOCK, _default_session_settings(
        stream_df.sparkSession, STATE_SETTINGS
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame, output: JobOutput, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into the table ``name`` and return the updated table."""
    table = KeyedTable(
        stream_df.sparkSession, output.path(name), stream_df.schema, keys
    )
    process_available_batches(stream_df, output, table.upsert)
    return table.read()


@contextmanager
def _default_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the config it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
