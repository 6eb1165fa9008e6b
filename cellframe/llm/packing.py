"""Pack documents into training sequences using lexical retrieval.

A model learns more from a sequence of related documents than from arbitrarily adjacent ones. Each
window starts with a seed document and is filled with the unused documents that a BM25 index ranks
highest for that seed. The document that overflows is split, and its remainder seeds the next
window. Only the last window of a shard needs padding.

Tracking unused documents is inherently sequential, so the index is sharded by document and each
shard is packed independently. Term statistics cover the whole corpus. Documents are partitioned by
their *lead* term, a MinHash of their vocabulary, so documents with more words in common are more
likely to share a shard. A lead term too large for one shard is spread over as many as it needs.
The texts are shuffled once.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from cellframe.llm.batches import (
    ROW_OVERHEAD_BYTES,
    WorkerSingleton,
    lengths_to_offsets,
    byte_lengths,
    chunk_bounds,
    split_batches,
    binary_array_from_offsets,
    coalesce_batches,
    lengths_to_parent_indices,
    set_default_arrow_batch_size,
    ranges,
    run_length_encode,
    split_words,
    build_normalization_table,
)
from cellframe.llm.columns import select_doc_texts
from cellframe.llm.tokens import create_worker_encoder

# Hashing words into a fixed number of buckets caps the corpus statistics at a few megabytes.
NUM_TERM_BUCKETS = 2**18
NORMALIZATION_TABLE = build_normalization_table(string.whitespace + string.punctuation)
# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
# Above this fraction of a shard's texts, a term is cheaper as a dense row than as a posting list.
DENSE_TERM_FRACTION = 0.08

SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


class CorpusStatistics(NamedTuple):
    """IDF per term, cumulative byte offsets per lead term, and mean words per document."""

    idf: np.ndarray
    lead_bounds: np.ndarray
    mean_words: float


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 1024,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``window`` tokens, one row per segment.

    A segment covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is located at ``offset`` in sequence ``sequence_id``. Its token ids are stored in ``ids`` as
    little-endian 32-bit integers. Every word is indexed, and all words of a seed form its query.

    Every row is packed, including rows with a NULL or duplicate id. A NULL or empty text encodes to
    just ``end_id``, and a long text spans as many sequences as needed. Ties are broken by the
    smaller id, so the result does not depend on partitioning. Other columns are ignored, and empty
    input produces empty output.
    """
    spark = docs.sparkSession
    texts = select_doc_texts(docs)
    set_default_arrow_batch_size(spark)
    statistics = WorkerSingleton(
        spark, CorpusStatistics, *compute_corpus_statistics(texts)
    )
    encoder = create_worker_encoder(spark, tokenizer_path, end_id)

    @arrow_udf("bigint")
    def assign_shard(text: pa.Array, row_hash: pa.Array) -> pa.Array:
        lead_terms = np.concatenate(
            [_minhash_terms(*_hash_words(text[a:b])) for a, b in chunk_bounds(text)]
        )
        low, high = (
            statistics.get().lead_bounds[lead_terms + shift] for shift in (0, 1)
        )
        return pa.array(
            (low + row_hash.to_numpy() % np.maximum(high - low, 1)) // shard_bytes
        )

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        # Only duplicate rows can overfill a shard, in which case it is packed in several parts.
        for shard in coalesce_batches(batches, 4 * shard_bytes):
            shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            token_ids, lengths = encoder.get().encode(shard["text"])
            order = compute_packing_order(
                Bm25Index(shard["text"], statistics.get()), lengths, window
            )
            yield _split_into_segments(
                shard["doc_id"], token_ids, lengths, order, window, next_sequence_id
            )
            next_sequence_id += -(-len(token_ids) // window)

    sharded = texts.withColumn(
        "shard", assign_shard("text", xxhash64("doc_id", "text"))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, SEGMENT_SCHEMA)


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one ``sequence_id, ids, doc_ids, offsets`` row per sequence."""
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute term statistics over all texts.

    Each task pre-aggregates its counts, and at most ``NUM_TERM_BUCKETS`` rows reach the driver.
    """
    count_cols = ["documents", "led_documents", "led_words", "led_bytes"]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(count_cols), NUM_TERM_BUCKETS), np.int64)
        for chunk in split_batches(batches):
            hashes, word_counts = _hash_words(chunk["text"])
            np.add.at(totals[0], _build_postings(hashes, word_counts)[0], 1)
            lead_terms = _minhash_terms(hashes, word_counts)
            row_bytes = byte_lengths(chunk["text"]) + ROW_OVERHEAD_BYTES
            for total, increments in zip(totals[1:], (1, word_counts, row_bytes)):
                np.add.at(total, lead_terms, increments)
        seen_terms = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [seen_terms, *totals[:, seen_terms]], ["term", *count_cols]
        )

    schema = ", ".join(f"{name} bigint" for name in ["term", *count_cols])
    partial_counts = texts.select("text").mapInArrow(count_terms, schema)
    term_counts = (
        partial_counts.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .toArrow()
    )
    totals = np.zeros((len(count_cols), NUM_TERM_BUCKETS), np.int64)
    totals[:, term_counts["term"].to_numpy()] = [
        term_counts[name].to_numpy() for name in count_cols
    ]
    doc_freq, docs_per_lead, words_per_lead, bytes_per_lead = totals
    num_docs = max(docs_per_lead.sum(), 1)
    idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    return CorpusStatistics(
        idf, lengths_to_offsets(bytes_per_lead), max(words_per_lead.sum(), 1) / num_docs
    )


class Bm25Index:
    """Inverted index for one shard. Terms found in only one text cannot match and are omitted."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        hashes, word_counts = _hash_words(texts)
        terms, doc_indices, term_freqs = _build_postings(hashes, word_counts)
        _, doc_freqs = run_length_encode(terms)
        shared = np.flatnonzero(np.repeat(doc_freqs > 1, doc_freqs))
        terms = terms[shared]
        doc_indices = doc_indices[shared]
        term_freqs = term_freqs[shared]
        length_norm = K1 * (1 - B + B * word_counts / statistics.mean_words)

        self._owners = doc_indices
        self._weights = (
            statistics.idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[doc_indices])
        )
        self._list_sizes = doc_freqs[doc_freqs > 1]
        self._list_starts = lengths_to_offsets(self._list_sizes)

        list_ids = lengths_to_parent_indices(self._list_sizes)
        is_dense = self._list_sizes > DENSE_TERM_FRACTION * len(texts)
        dense = np.flatnonzero(is_dense[list_ids])
        sparse = np.flatnonzero(~is_dense[list_ids])
        dense_rows = lengths_to_offsets(is_dense)[list_ids[dense]]
        self._rows = np.zeros((is_dense.sum(), len(texts)), np.float32)
        self._rows[dense_rows, doc_indices[dense]] = self._weights[dense]
        self._rows_of = _group_by_parent(dense_rows, doc_indices[dense], len(texts))
        self._lists_of = _group_by_parent(
            list_ids[sparse], doc_indices[sparse], len(texts)
        )

    def scores(self, seed_index: int) -> np.ndarray:
        """Return the BM25 score of every text, using the text at ``seed_index`` as the query."""
        list_ids = self._lists_of[seed_index]
        postings = ranges(self._list_starts[list_ids], self._list_sizes[list_ids])
        dense_scores = self._rows[self._rows_of[seed_index]].sum(axis=0)
        return dense_scores + np.bincount(
            self._owners[postings], self._weights[postings], len(dense_scores)
        )


def compute_packing_order(
    index: Bm25Index, lengths: np.ndarray, window: int
) -> list[int]:
    """Return the order in which a shard's documents are packed into windows."""
    used_mask = np.zeros(len(lengths))
    used_mask[0] = -np.inf
    order, filled_tokens = [0], lengths[0]
    while len(order) < len(lengths):
        scores = index.scores(order[-1]) + used_mask
        filled_tokens %= window
        while filled_tokens < window and len(order) < len(lengths):
            best = int(scores.argmax())
            scores[best] = used_mask[best] = -np.inf
            order.append(best)
            filled_tokens += lengths[best]
    return order


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NORMALIZATION_TABLE)
    return words.hashes(), words.counts


def _to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_TERM_BUCKETS - 1)


def _minhash_terms(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return the term id of each text's minimum word hash, or 0 for a text without words."""
    lead_terms = np.zeros(len(word_counts), np.int64)
    lead_terms[word_counts > 0] = _to_term_ids(
        np.minimum.reduceat(
            hashes, lengths_to_offsets(word_counts)[:-1][word_counts > 0]
        )
    )
    return lead_terms


def _build_postings(
    hashes: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of term id, document index and term frequency, sorted by term."""
    pairs, term_freqs = run_length_encode(
        np.sort(_to_term_ids(hashes) << 32 | lengths_to_parent_indices(word_counts))
    )
    return pairs >> 32, pairs & (2**32 - 1), term_freqs


def _group_by_parent(
    values: np.ndarray, parent_indices: np.ndarray, num_parents: int
) -> list[np.ndarray]:
    order = np.argsort(
        parent_indices.astype(np.min_scalar_type(num_parents)), kind="stable"
    )
    return np.split(
        values[order],
        np.cumsum(np.bincount(parent_indices, minlength=num_parents))[:-1],
    )


def _split_into_segments(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    order: list[int],
    window: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Concatenate the documents in ``order`` and split at document and window boundaries."""
    documents = np.split(token_ids, np.cumsum(lengths)[:-1])
    token_stream = np.concatenate([documents[i] for i in order])
    doc_offsets = lengths_to_offsets(lengths[order])
    boundaries = np.union1d(doc_offsets, np.arange(0, len(token_stream), window))
    positions = np.searchsorted(doc_offsets, boundaries[:-1], side="right") - 1
    doc_indices = np.array(order)[positions]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": boundaries[:-1] - doc_offsets[positions],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": first_sequence_id + boundaries[:-1] // window,
            "offset": boundaries[:-1] % window,
            "ids": binary_array_from_offsets(
                token_stream, boundaries * token_stream.itemsize
            ),
        }
    )
