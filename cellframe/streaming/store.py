"""A merge-on-read Parquet table that supports streaming upserts."""

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from cellframe.operators.frames import union_all
from cellframe.operators.records import latest_per_key

BASE = "base"
CHANGES = "changes"
MERGED = "merged"
INITIAL_BATCH_ID = -1
NUM_BUCKETS = 32

log = logging.getLogger(__name__)


class CommittedPart(NamedTuple):
    """A committed directory: the base, one batch's changes, or compacted changes up to a batch."""

    batch_id: int
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        """The name of the part's directory and commit marker."""
        return f"{self.kind}_{self.batch_id}_{self.attempt}"


class KeyedTable:
    """A table with one current row per key, stored as an optional base plus incremental changes.

    Each batch writes only its changed rows. Reads select the latest row per key, ordered by the
    ``order`` columns, if any, and then by batch ID. Every ``compact_every`` batches, the changes are
    compacted into a single part to keep reads cheap. The base is never rewritten.

    Each write goes to a new directory and becomes visible only once its commit marker exists, so
    readers never see a partial batch and replaying a batch after a crash is idempotent. Compacted
    parts are retained until the next compaction to allow for in-flight reads and replays, and are
    deleted only by the instance that wrote them.

    With ``bucket_by``, each part is partitioned by :meth:`bucket` and sorted by ``sort_by``, so
    filters on ``_bucket`` and the sort columns can prune partitions and skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_every: int = 16,
        bucket_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.order = order
        self.compact_every = compact_every
        self.bucket_by, self.sort_by = bucket_by, sort_by
        self._written: list[CommittedPart] = []

    def bucket(self) -> Column:
        """Return an expression for a row's hash bucket."""
        return pmod(F.hash(*self.bucket_by), lit(NUM_BUCKETS))

    def is_empty(self, before: int | None = None) -> bool:
        """Return whether the table has no commits, or none prior to batch ``before`` if given."""
        return not self._live_parts(before)

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` as the base snapshot, unless the table already has commits."""
        if self.is_empty():
            self._commit(df, INITIAL_BATCH_ID, BASE)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows. ``df`` must have at most one row per key."""
        self._commit(df, batch_id, CHANGES)
        if (
            sum(part.kind == CHANGES for part in self._live_parts())
            >= self.compact_every
        ):
            self._commit(
                self.read(only=f"_batch > {INITIAL_BATCH_ID}"), batch_id, MERGED
            )
            self._retire(before=batch_id)

    def versions(self, before: int | None = None) -> DataFrame:
        """Return all stored row versions with their ``_batch``, without deduplicating by key."""
        schema = StructType(list(self.schema))
        if self.bucket_by:
            schema.add("_bucket", "integer")
        reader = self.spark.read.schema(schema)
        part_dfs = [
            reader.parquet(f"{self.path}/{part.name}").withColumn(
                "_batch", lit(part.batch_id)
            )
            for part in self._live_parts(before)
        ]
        return (
            union_all(part_dfs) if part_dfs else self.spark.createDataFrame([], schema)
        )

    def read(self, before: int | None = None, only: Column | str = "true") -> DataFrame:
        """Return the current rows, or the snapshot just prior to batch ``before``.

        The ``only`` predicate is applied before deduplication. If it matches any version of a key,
        it must also match the latest version.
        """
        df = self.versions(before).where(only)
        if len(self._live_parts(before)) > 1:
            df = latest_per_key(df, self.keys, [*self.order, "_batch"])
        return df.select(*self.schema.names)

    def _commit(self, df: DataFrame, batch_id: int, kind: str) -> None:
        part = CommittedPart(batch_id, kind, uuid.uuid4().hex)
        df = df.select(*self.schema.names)
        partition_cols = ["_bucket"] if self.bucket_by else []
        if self.bucket_by:
            df = df.withColumn("_bucket", self.bucket()).hint("rebalance", "_bucket")
            df = df.sortWithinPartitions("_bucket", *self.sort_by)
        df.write.partitionBy(partition_cols).parquet(f"{self.path}/{part.name}")
        marker_path, file_system = self._locate(f"_commits/{part.name}")
        file_system.create(marker_path, False).close()
        self._written.append(part)
        log.info("committed %s to %s", part.name, self.path)

    def _retire(self, before: int) -> None:
        """Delete this instance's obsolete parts, keeping those needed to replay batch ``before``."""
        retained_parts = self._live_parts(before)
        for part in [
            p for p in self._written if p.batch_id < before and p not in retained_parts
        ]:
            for relative_path in (f"_commits/{part.name}", part.name):
                path, file_system = self._locate(relative_path)
                file_system.delete(path, True)
            self._written.remove(part)

    def _live_parts(self, before: int | None = None) -> list[CommittedPart]:
        """List the base, the latest merged part and subsequent changes, one attempt per batch."""
        commits_dir, file_system = self._locate("_commits")
        statuses = (
            file_system.listStatus(commits_dir)
            if file_system.exists(commits_dir)
            else []
        )
        parsed_names = (status.getPath().getName().split("_") for status in statuses)
        parts_by_batch: dict[int, CommittedPart] = {}
        for part in sorted(
            CommittedPart(int(batch_id), kind, attempt)
            for kind, batch_id, attempt in parsed_names
        ):
            if before is not None and part.batch_id >= before:
                break
            if part.kind == MERGED:
                parts_by_batch = {
                    batch_id: p
                    for batch_id, p in parts_by_batch.items()
                    if p.kind == BASE
                }
            parts_by_batch[part.batch_id] = part
        return list(parts_by_batch.values())

    def _locate(self, relative_path: str) -> tuple:
        """Return the Hadoop path under the table root and the file system for its URI scheme."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{relative_path}")
        return path, path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
