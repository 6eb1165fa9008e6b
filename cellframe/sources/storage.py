"""Job output tables and checkpoints, written to storage shared by all executors."""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a warehouse subdirectory.

    Cluster executors cannot access a warehouse on the driver's local disk, so a local warehouse is
    only used in local mode.
    """
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return checkpoint_dir
    sc = spark.sparkContext
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if re.fullmatch(r"local(\[.*\])?", sc.master) or not warehouse_dir.startswith(
        ("file:", "/")
    ):
        return f"{warehouse_dir.rstrip('/')}/cellframe"
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{get_shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def checkpoint_and_measure(df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and compute SQL aggregates over the result, returning 0 for NULL.

    An ``Observation`` would avoid the extra scan, but it blocks on a listener event, which a busy
    cluster may drop.
    """
    checkpointed_df = checkpoint(df)
    return checkpointed_df, [
        metric or 0 for metric in checkpointed_df.selectExpr(*aggregates).first()
    ]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class JobOutput:
    """The output directory for the tables of a single job run.

    If ``output_dir`` is omitted, the run gets a new directory under ``tables`` in the shared
    directory, separate from the checkpoints. Existing tables are never overwritten: writing the
    same table again raises an error.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.folder = (
            output_dir or f"{get_shared_dir(spark)}/tables/{job}-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet, log the row count and path, and return the written table."""
        df.write.mode("errorifexists").parquet(self.path(name))
        written_df = df.sparkSession.read.schema(df.schema).parquet(self.path(name))
        if log.isEnabledFor(logging.INFO):
            log.info("wrote %d rows to %s", written_df.count(), self.path(name))
        return written_df
