"""Token ids in raw binary shards, with constant-time lookup by document key.

A store is a directory containing:

* ``shards/<number>.bin``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit
  otherwise. Sorted by name, the files hold the documents in ascending key order.
* ``index/<bucket>.idx``: a minimal perfect hash function and its slots for the keys in this
  bucket, as three NumPy arrays. A slot holds a document's location and a 32-bit fingerprint of
  its key. Keys are not stored, so unknown keys have a false positive rate of one in four billion.
* ``catalog``: a Parquet table with the location of every row.
* ``layout``: a single-row Parquet table. It is written last and marks the store as complete.

Each file's content is determined by its name, so task retries are idempotent.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, xxhash64

from cellframe.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    split_batches,
    binary_array_from_offsets,
)
from cellframe.llm.columns import select_doc_texts
from cellframe.llm.files import create_file, open_file
from cellframe.llm.perfect_hash import PerfectHash
from cellframe.llm.tokens import get_max_token_id, create_worker_encoder
from cellframe.operators.ordered import with_running_aggregates
from cellframe.operators.skew import join_broadcast_or_salted
from cellframe.session import get_target_parallelism
from cellframe.sources.storage import JobOutput, checkpoint_and_measure

KEYS_PER_BUCKET = 2**16
SHARDS_PER_TASK = 10**6
# Documents that start in the same block of this many ids are fetched in a single read.
IDS_PER_READ = 2**20

PLACE = ("shard", "offset", "n_tokens", "start")
SLOT = np.dtype([("fingerprint", "<i4"), *((name, "<i8") for name in PLACE)])


@dataclass(frozen=True)
class TokenStore:
    """A completed token store: its directory, bytes per token id, and number of index buckets."""

    folder: str
    id_bytes: int
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the store that :func:`write_token_store` wrote to ``folder``."""
        layout = spark.read.parquet(f"{folder}/layout").first()
        return cls(folder, layout.id_bytes, layout.buckets)

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up ``shard, offset, n_tokens, start`` for each distinct ``doc_id`` in the store.

        ``offset`` is the document's token offset within its shard, and ``start`` within the store.
        """

        def probe_bucket(queries: pa.Table) -> pa.Table:
            with open_file(
                _index_path(self.folder, queries["bucket"][0].as_py())
            ) as file:
                buffer = io.BytesIO(file.read())
            perfect_hash = PerfectHash(np.load(buffer), np.load(buffer))
            slots = np.load(buffer)
            slot_idx = perfect_hash.slots(queries["key"].to_numpy().view(np.uint64))
            hits = np.flatnonzero(slot_idx >= 0)
            hits = hits[
                slots["fingerprint"][slot_idx[hits]]
                == queries["fingerprint"].to_numpy()[hits]
            ]
            locations = {name: slots[name][slot_idx[hits]] for name in PLACE}
            return pa.table({"doc_id": queries["doc_id"].take(hits), **locations})

        distinct_keys = keys.select(col("doc_id").cast("bigint")).distinct()
        schema = ", ".join(f"{name} bigint" for name in ("doc_id", *PLACE))
        hashed_keys = distinct_keys.withColumns(_index_hash_columns(self.buckets))
        return hashed_keys.groupBy("bucket").applyInArrow(probe_bucket, schema)

    def read(self, keys: DataFrame) -> DataFrame:
        """Read ``start, n_tokens`` and ``ids`` for each distinct ``doc_id`` in the store.

        Token ids are returned as little-endian 32-bit integers, regardless of their width on disk.
        """

        def read_block(locations: pa.Table) -> pa.Table:
            offsets = locations["offset"].to_numpy()
            lengths = locations["n_tokens"].to_numpy()
            start = int(offsets.min())
            end = int((offsets + lengths).max())
            with open_file(
                _shard_path(self.folder, locations["shard"][0].as_py())
            ) as file:
                raw = file.read_at((end - start) * self.id_bytes, start * self.id_bytes)
            block = np.frombuffer(raw, f"<u{self.id_bytes}", end - start)
            documents = [
                block[offset : offset + length]
                for offset, length in zip(offsets - start, lengths)
            ]
            ids = binary_array_from_offsets(
                np.concatenate(documents, dtype="<u4"), 4 * lengths_to_offsets(lengths)
            )
            return locations.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids
            )

        locations = self.locate(keys).withColumn(
            "stretch", expr(f"offset div {IDS_PER_READ}")
        )
        # Set the partition count explicitly: these rows are tiny compared with the data they load.
        partitioned = locations.repartition(
            get_target_parallelism(keys.sparkSession), "shard", "stretch"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return partitioned.groupBy("shard", "stretch").applyInArrow(read_block, schema)


def write_token_store(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    output_dir: str | None = None,
    shard_ids: int = 2**28,
) -> TokenStore:
    """Tokenize ``doc_id, text``, appending ``end_id`` to each text, then write and index the ids.

    A shard is closed once it reaches ``shard_ids`` ids. Documents are never split across shards.
    A NULL or empty text encodes to just ``end_id``. NULL is a valid key and sorts first. Rows with
    duplicate keys are all written, ordered by text hash, and the index points to the first.
    Other columns are ignored. Empty input produces an empty store. Fails if the output directory
    already contains a store.
    """
    spark = docs.sparkSession
    output = JobOutput(spark, "token_store", output_dir)
    id_bytes = 2 if max(get_max_token_id(tokenizer_path), end_id) < 2**16 else 4
    encoder = create_worker_encoder(spark, tokenizer_path, end_id)
    shard_locations = _write_shards(
        select_doc_texts(docs), encoder, output.folder, id_bytes, shard_ids
    )
    catalog = output.write("catalog", shard_locations)

    shard_sizes = catalog.groupBy("shard").agg(
        F.sum("n_tokens").alias("ids"), count("*").alias("rows")
    )
    shard_sizes, (n_rows,) = checkpoint_and_measure(shard_sizes, "sum(rows)")
    shard_ends = with_running_aggregates(
        shard_sizes, [], ["shard"], sums={"end": col("ids")}
    )
    shard_starts = shard_ends.select(
        "shard", (col("end") - col("ids")).alias("shard_start")
    )
    locations = join_broadcast_or_salted(catalog, shard_starts, ["shard"], ["offset"])
    locations = locations.withColumn("start", col("shard_start") + col("offset"))

    store = TokenStore(output.folder, id_bytes, n_rows // KEYS_PER_BUCKET + 1)
    key_count_df = _write_index(locations, store).agg(F.sum("keys").alias("keys"))
    layout = {"id_bytes": lit(store.id_bytes), "buckets": lit(store.buckets)}
    output.write("layout", key_count_df.withColumns(layout))
    return store


def _write_shards(
    texts: DataFrame,
    encoder: WorkerSingleton,
    folder: str,
    id_bytes: int,
    shard_ids: int,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard = TaskContext.get().partitionId() * SHARDS_PER_TASK
        shard_offset = 0
        for chunk in split_batches(batches):
            ids, lengths = encoder.get().encode(chunk["text"])
            locations = {
                "doc_id": chunk["doc_id"],
                "shard": np.full(len(chunk), shard),
                "offset": shard_offset + lengths_to_offsets(lengths)[:-1],
                "n_tokens": lengths,
            }
            yield shard, ids, pa.record_batch(locations)
            shard_offset += len(ids)
            if shard_offset >= shard_ids:
                shard, shard_offset = shard + 1, 0

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(encode_batches(batches), itemgetter(0)):
            with create_file(_shard_path(folder, shard)) as file:
                for _, ids, locations in chunks:
                    file.write(ids.astype(f"<u{id_bytes}").tobytes())
                    yield locations

    sort_cols = ["doc_id", "text_hash"]
    partitioned = texts.withColumn("text_hash", xxhash64("text")).repartitionByRange(
        *sort_cols
    )
    schema = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
    return partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        write_partition, schema
    )


def _write_index(locations: DataFrame, store: TokenStore) -> DataFrame:
    """Write an index file per bucket, including empty ones, and return each ``keys`` count."""

    def write_bucket(bucket: pa.Table, entries: pa.Table) -> pa.Table:
        keys = entries["key"].to_numpy().view(np.uint64)
        perfect_hash = PerfectHash.build(keys)
        slots = np.zeros(len(keys), SLOT)
        slot_idx = perfect_hash.slots(keys)
        for name in SLOT.names:
            slots[name][slot_idx] = entries[name].to_numpy()
        with create_file(
            _index_path(store.folder, bucket["bucket"][0].as_py())
        ) as file:
            for array in (*perfect_hash, slots):
                np.save(file, array)
        return pa.table({"keys": [len(keys)]})

    first_locations = locations.groupBy("doc_id").agg(
        F.min(struct(*PLACE)).alias("place")
    )
    entries = first_locations.select("doc_id", "place.*").withColumns(
        _index_hash_columns(store.buckets)
    )
    buckets = (
        locations.sparkSession.range(store.buckets).toDF("bucket").groupBy("bucket")
    )
    return buckets.cogroup(entries.groupBy("bucket")).applyInArrow(
        write_bucket, "keys bigint"
    )


def _index_hash_columns(buckets: int) -> dict[str, Column]:
    # xxHash64 is a bijection on 64-bit integers, so distinct ids never collide.
    key = xxhash64("doc_id")
    return {
        "key": key,
        "fingerprint": F.hash("doc_id"),
        "bucket": pmod(key, lit(buckets)),
    }


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:014d}.bin"


def _index_path(folder: str, bucket: int) -> str:
    return f"{folder}/index/{bucket:08d}.idx"
