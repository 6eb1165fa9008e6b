"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch every text in a single pass. Documents with identical shingle sets are linked by digest,
   and only the one with the smallest id continues to the next step.
2. Documents that match in a band share a bucket. Buckets with the same minimum id (the *leader*)
   are merged into one *candidate group*, so a text is shuffled once per leader, not once per band.
3. Split each candidate group into blocks of bounded size. A task compares the full shingle sets
   within a block and returns only a spanning forest of the edges, never all matching pairs.
4. In multi-block groups, compare the members outside the largest component with every block,
   unless an upper bound based on shingle counts rules out any match. No edge within a bucket is
   lost, and a very large group of near-duplicates, which step 3 has already connected, is
   processed in linear time.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cellframe.llm.batches import (
    split_batches,
    lengths_to_parent_indices,
    set_default_arrow_batch_size,
)
from cellframe.llm.columns import select_doc_texts
from cellframe.llm.components import connected_components
from cellframe.llm.shingle_sets import (
    compute_band_keys,
    choose_band_width,
    compute_similarity_sketches,
    build_shingle_sets,
    cluster_by_similarity,
)
from cellframe.operators.skew import MeasuredLookup, join_broadcast_or_salted
from cellframe.sources.storage import checkpoint, checkpoint_and_measure

# Target documents per block. Blocks hold fewer when the documents exceed the shingle budget.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 2**18

# Composite key that identifies a row even when doc_id is not unique.
ROW = ["doc_id", "text_hash"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id, text`` row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their full shingle sets is at least ``threshold``. Banding misses a pair exactly
    at the threshold with probability at most ``miss_rate``, and more similar pairs far less often.
    Each component is identified by its smallest id, which is the document that is kept.

    NULL texts and texts without words are never linked. Rows with a NULL id are not linked either;
    they are kept with a NULL component. Rows sharing an id are treated as one document with the
    union of their edges. Other columns are ignored, and empty input produces empty output.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_doc_texts(docs).withColumn("text_hash", xxhash64("text"))
    sketches = checkpoint(
        _compute_sketches(texts, shingle_words, choose_band_width(threshold, miss_rate))
    )
    eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    with_min_id = _join_min_id(eligible, "digest", "other", "left")
    deduplicated = with_min_id.where("other IS NULL OR other = doc_id")

    members, has_large_groups = _build_candidate_groups(deduplicated, texts)
    edges = _find_verified_edges(_assign_blocks(members), shingle_words, min_similarity)
    components = connected_components(
        edges.union(with_min_id.select("doc_id", "other").dropna())
    )
    if has_large_groups:
        large_groups = members.where("blocks > 1")
        unresolved = _find_unresolved_members(
            large_groups, components, shingle_words, min_similarity
        )
        if unresolved.rows:
            edges = _find_verified_edges(
                _across_blocks(large_groups, unresolved), shingle_words, min_similarity
            )
            components = connected_components(edges.union(components.table))

    with_components = components.joined_to(
        sketches.select(*ROW, "n_shingles"), ["doc_id"], ROW, "left"
    )
    return with_components.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    If the kept id has multiple rows, the one whose text sorts last is retained.
    """
    id_counts = near_duplicate_groups(docs, **options).groupBy("doc_id", "kept").count()
    affected_ids = MeasuredLookup.of(
        id_counts.where("doc_id IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    unique_docs = affected_ids.joined_to(
        docs, ["doc_id"], ["doc_id", "text"], "left_anti"
    )
    duplicate_ids = MeasuredLookup.of(affected_ids.table.where("kept"))
    if not duplicate_ids.rows:
        return unique_docs
    duplicate_docs = duplicate_ids.joined_to(
        docs, ["doc_id"], ["doc_id", "text"], "left_semi"
    )
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    return unique_docs.unionByName(
        duplicate_docs.groupBy("doc_id").agg(max_text_row).select("row.*")
    )


def _compute_sketches(texts: DataFrame, shingle_words: int, width: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ROW},
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "buckets": list(
                        compute_band_keys(
                            compute_similarity_sketches(shingle_sets), width
                        )
                    ),
                }
            )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _join_min_id(rows: DataFrame, key: str, name: str, how: str) -> DataFrame:
    """Join each row to the minimum id for its ``key``, for keys shared by multiple ids."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("largest")
    )
    shared_keys = id_ranges.where(col(name) < col("largest")).drop("largest")
    return join_broadcast_or_salted(rows, shared_keys, [key], ROW, how)


def _build_candidate_groups(
    sketches: DataFrame, texts: DataFrame
) -> tuple[DataFrame, bool]:
    """Return group members with their text and ``blocks``, and whether any group is multi-block."""
    banded = sketches.select(*ROW, "n_shingles", explode("buckets").alias("bucket"))
    with_leader = _join_min_id(banded, "bucket", "leader", "inner")
    members = checkpoint(with_leader.drop("bucket").distinct())
    with_blocks = MeasuredLookup.of(
        join_broadcast_or_salted(
            members, _compute_block_counts(members, "blocks"), ["leader"], ROW
        )
    )
    with_texts = with_blocks.joined_to(texts, ROW, ROW)
    checkpointed, (row_count, max_blocks) = checkpoint_and_measure(
        with_texts, "count(*)", "max(blocks)"
    )
    # Duplicate rows would overfill their block. They are rare, so only shuffle when there are any.
    return (
        checkpoint(checkpointed.distinct())
        if row_count > with_blocks.rows
        else checkpointed
    ), max_blocks > 1


def _compute_block_counts(members: DataFrame, name: str) -> DataFrame:
    block_fraction = greatest(
        lit(1 / BLOCK_DOCUMENTS), col("n_shingles") / BLOCK_SHINGLES
    )
    return members.groupBy("leader").agg(
        ceil(F.sum(least(block_fraction, lit(0.5)))).alias(name)
    )


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64(*ROW), col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(block_count_col) - 1)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block, replicating the leader to all blocks to connect them."""
    is_leader = col("doc_id") == col("leader")
    block_ids = when(is_leader, _all_block_ids("blocks")).otherwise(
        array(_hash_block_id("blocks"))
    )
    return members.select("leader", explode(block_ids).alias("block"), "doc_id", "text")


def _across_blocks(large_groups: DataFrame, unresolved: MeasuredLookup) -> DataFrame:
    """Pair every block of a candidate group with every block of its unresolved members."""
    block_counts = _compute_block_counts(unresolved.table, "stray_blocks")
    members = join_broadcast_or_salted(large_groups, block_counts, ["leader"], ROW)
    unresolved_members = unresolved.joined_to(
        members, ["leader", *ROW], ROW, "left_semi"
    )

    def assign_block_pair(
        rows: DataFrame, block: Column, unresolved_block: Column
    ) -> DataFrame:
        block_cols = block.alias("block"), unresolved_block.alias("stray_block")
        return rows.select("leader", *block_cols, "doc_id", "text")

    replicated = assign_block_pair(
        members, _hash_block_id("blocks"), explode(_all_block_ids("stray_blocks"))
    )
    return replicated.union(
        assign_block_pair(
            unresolved_members,
            explode(_all_block_ids("blocks")),
            _hash_block_id("stray_blocks"),
        )
    )


def _find_verified_edges(
    blocks: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Link each ``doc_id`` to ``other``, the smallest id in its similarity cluster in a block."""

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        shingle_sets = build_shingle_sets(block["text"].combine_chunks(), shingle_words)
        root_ids = ids[cluster_by_similarity(shingle_sets, min_similarity)]
        return pa.table(
            {"doc_id": ids[ids != root_ids], "other": root_ids[ids != root_ids]}
        )

    block_key = blocks.drop("doc_id", "text").columns
    # Block sizes vary widely. Range partitioning balances them where hashing would cause skew.
    repartitioned = blocks.repartitionByRange(*block_key)
    return repartitioned.groupBy(*block_key).applyInArrow(
        verify_block, "doc_id bigint, other bigint"
    )


def _find_unresolved_members(
    large_groups: DataFrame,
    components: MeasuredLookup,
    shingle_words: int,
    min_similarity: Fraction,
) -> MeasuredLookup:
    """Return members outside their group's largest component that could still have a match."""
    labeled = components.joined_to(
        large_groups.drop("text"), ["doc_id"], ["leader", "doc_id"], "left"
    )
    labeled = labeled.withColumn("component_id", coalesce("component_id", "doc_id"))
    component_stats = labeled.groupBy("leader", "component_id").agg(
        count("*").alias("members"), F.min("n_shingles").alias("shortest")
    )
    group_stats = component_stats.groupBy("leader").agg(
        F.max(struct("members", "component_id"))["component_id"].alias("largest"),
        F.min("shortest").alias("shortest"),
    )
    with_stats = join_broadcast_or_salted(labeled, group_stats, ["leader"], ROW)
    unresolved = MeasuredLookup.of(with_stats.where("component_id != largest"))
    # Verifying one block of unresolved members takes a single pass, which is no more than pruning.
    if unresolved.rows <= BLOCK_DOCUMENTS:
        return unresolved

    exclusive_counts = _count_exclusive_shingles(large_groups, shingle_words)
    with_counts = join_broadcast_or_salted(
        unresolved.table, exclusive_counts, ["text_hash"], ROW, "left"
    )
    max_intersection = expr("n_shingles - coalesce(private, 0)")
    min_union = col("n_shingles") + greatest(col("shortest") - max_intersection, lit(0))
    can_match = (
        max_intersection * min_similarity.denominator
        >= min_union * min_similarity.numerator
    )
    return MeasuredLookup.of(with_counts.where(can_match))


def _count_exclusive_shingles(large_groups: DataFrame, shingle_words: int) -> DataFrame:
    """Count each text's shingles that appear in no other text in ``large_groups``.

    This gives an upper bound on its similarity to the other texts without pairwise comparisons,
    which prunes texts that share only boilerplate as well as heavily edited copies.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
            unique = np.unique_all(np.concatenate(shingle_sets))
            text_hashes = chunk["text_hash"].take(
                lengths_to_parent_indices(list(map(len, shingle_sets)))[unique.indices]
            )
            yield pa.record_batch(
                {
                    "shingle": unique.values.view(np.int64),
                    "texts": unique.counts,
                    "owner": text_hashes,
                }
            )

    distinct_texts = large_groups.select("text_hash", "text").distinct()
    partial_counts = distinct_texts.mapInArrow(
        count_shingles, "shingle bigint, texts bigint, owner bigint"
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.sum("texts").alias("texts"), F.min("owner").alias("text_hash")
    )
    return (
        totals.where("texts = 1").groupBy("text_hash").agg(count("*").alias("private"))
    )
