"""Detect exact and fuzzy benchmark matches in a corpus and remove contaminated documents.

Text is normalized to lowercase letters and digits, with each run of other characters collapsed to
one space. Benchmark items are split into windows with 50% overlap so that partial copies are also
found. The search is implemented in :mod:`cellframe.llm.qgrams`. The benchmark is sent to the
executors in size-bounded blocks, each of which requires one corpus scan and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, sort_array, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from cellframe.llm.batches import (
    ROW_OVERHEAD_BYTES,
    WorkerSingleton,
    split_batches,
    set_default_arrow_batch_size,
)
from cellframe.llm.columns import row_key, select_doc_texts, unique_column_name
from cellframe.llm.qgrams import WindowMatch, WindowIndex
from cellframe.operators.frames import union_all
from cellframe.operators.skew import join_broadcast_or_salted
from cellframe.sources.storage import checkpoint

LEAK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "text_hash", "item_id", "start", "end"], pa.int64()),
        "similarity": pa.float64(),
        "coverage": pa.float64(),
    }
)


@dataclass(frozen=True)
class ContaminationDetector:
    """Search documents (``doc_id, text``) for benchmark items (``item_id, text``).

    A window of ``window`` characters matches with up to ``edit_rate`` edits per character, capped
    so that at least one q-gram stays intact. A shorter item forms a single window. Items that are
    NULL or shorter than ``min_chars`` characters are skipped to avoid false positives.

    Documents are searched in full, and NULL text is considered clean. Each row is evaluated on its
    own text, even if its id is NULL or duplicated. Duplicate items count once and extra columns are
    ignored. If the benchmark is empty, every document is clean.
    """

    window: int = 100
    min_chars: int = 30
    q: int = 8
    edit_rate: float = 0.1
    block_chars: int = 2**21

    def __post_init__(self):
        if not 1 < self.q <= self.min_chars <= self.window:
            raise ValueError("the sizes must satisfy 1 < q <= min_chars <= window")

    def spans(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per leaked span: ``doc_id, text_hash, item_id, start, end``.

        Offsets are zero-based code point positions in the original text. ``similarity`` is the
        span's best window score, and ``coverage`` is the fraction of the item's windows it matches.
        """
        set_default_arrow_batch_size(docs.sparkSession)
        texts = select_doc_texts(docs).withColumn("text_hash", xxhash64("text"))
        return union_all(
            [self._scan(texts, block) for block in self._blocks(benchmark)]
        ).distinct()

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id, contaminated, n_spans, item_ids, similarity``."""
        spans_by_doc = self.spans(docs, benchmark).groupBy(
            struct("doc_id", "text_hash").alias("key")
        )
        leak_stats = spans_by_doc.agg(
            count("*").alias("n_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
        doc_keys = docs.select(row_key().alias("key"))
        return join_broadcast_or_salted(
            doc_keys, leak_stats, ["key"], ["key"], "left"
        ).selectExpr(
            "key.doc_id",
            "n_spans IS NOT NULL AS contaminated",
            "coalesce(n_spans, 0) AS n_spans",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(similarity, 0) AS similarity",
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out contaminated documents, preserving all input columns."""
        key_col = unique_column_name(docs, "key")
        leaked_keys = self.spans(docs, benchmark).select(
            struct("doc_id", "text_hash").alias(key_col)
        )
        keyed_docs = docs.withColumn(key_col, row_key())
        return join_broadcast_or_salted(
            keyed_docs, leaked_keys.distinct(), [key_col], [key_col], "left_anti"
        ).drop(key_col)

    def _blocks(self, benchmark: DataFrame) -> Iterator[list]:
        """Yield items in blocks of about ``block_chars`` characters, always at least one block."""
        block, block_size = [], 0
        for item in (
            benchmark.select("item_id", "text").dropna(subset="text").toLocalIterator()
        ):
            if block_size >= self.block_chars:
                yield block
                block, block_size = [], 0
            block.append(item)
            block_size += max(len(item.text), ROW_OVERHEAD_BYTES // 8)
        yield block

    def _scan(self, texts: DataFrame, block: list) -> DataFrame:
        item_ids, item_texts = zip(*block) if block else ([None], [""])
        index_params = self.window, self.min_chars, self.q, self.edit_rate
        index = WorkerSingleton(
            texts.sparkSession, WindowIndex, item_texts, *index_params
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            window_counts = index.get().window_counts
            for chunk in split_batches(batches):
                leaks = [
                    {
                        "doc_id": chunk["doc_id"][span.text].as_py(),
                        "text_hash": chunk["text_hash"][span.text].as_py(),
                        "item_id": item_ids[span.item],
                        "start": span.start,
                        "end": span.end,
                        "similarity": span.similarity,
                        "coverage": len(windows) / window_counts[span.item],
                    }
                    for span, windows in _merge_overlapping_matches(
                        index.get().search(chunk["text"].to_pylist())
                    )
                ]
                yield pa.RecordBatch.from_pylist(leaks, LEAK_SCHEMA)

        leaked_spans = checkpoint(
            texts.mapInArrow(scan_partition, from_arrow_schema(LEAK_SCHEMA))
        )
        index.release()
        return leaked_spans


def _merge_overlapping_matches(
    matches: list[WindowMatch],
) -> list[tuple[WindowMatch, set[int]]]:
    """Merge overlapping matches per text and item, returning each span with its matched windows.

    ``matches`` must be sorted.
    """
    spans = []
    for match in matches:
        prev, windows = spans[-1] if spans else (None, None)
        if (
            prev
            and (prev.text, prev.item) == (match.text, match.item)
            and match.start <= prev.end
        ):
            end = max(prev.end, match.end)
            similarity = max(prev.similarity, match.similarity)
            windows.add(match.window)
            spans[-1] = prev._replace(end=end, similarity=similarity), windows
        else:
            spans.append((match, {match.window}))
    return spans
