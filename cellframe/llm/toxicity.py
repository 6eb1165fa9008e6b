"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Training uses a bounded sample of labelled documents. Spark counts their word stems to select the
lexicon, and computes their features. Both the lexicon and the trees overfit their training data,
so the examples are split into folds: each example's features use the lexicon fitted on the other
folds, and the calibration is fitted on out-of-fold margins.

Scoring is a single pass with no shuffle, and a score depends only on the text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, arrow_udf, col, lit, pmod, xxhash64

from cellframe.llm.batches import (
    CHUNK_BYTES,
    chunk_bounds,
    split_batches,
    set_default_arrow_batch_size,
)
from cellframe.llm.boosting import BoostedTrees, Calibration
from cellframe.llm.columns import select_doc_texts
from cellframe.llm.fingerprints import shingle_hashes
from cellframe.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    extract_dense_features,
    count_stem_occurrences,
)
from cellframe.operators.skew import join_broadcast_or_salted
from cellframe.sources.storage import checkpoint

NUM_FOLDS = 4
STEMS_PER_TIER = 500
# Per-character score multiplier, so a shorter stem must score clearly higher to be preferred.
STEM_LENGTH_BONUS = 1.03


class TierThresholds(NamedTuple):
    """Minimums for a stem to enter a tier: occurrences in toxic texts, in total and per toxic
    example, and ``lift``, the ratio of its rate in toxic texts to its rate in clean ones.
    """

    uses: int
    uses_per_example: float
    lift: float


# Both minimum counts exceed the per-text cap, so a single repetitive text cannot add a stem.
STRONG = TierThresholds(6, 0.02, 12)
WEAK = TierThresholds(6, 0.02, 6)


class ToxicityModel(NamedTuple):
    """A fitted lexicon, trees and calibration. Takes kilobytes, regardless of corpus size."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. NULL is scored as empty text."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = [
                extract_dense_features(texts[start:stop], self.lexicon)
                for start, stop in chunk_bounds(texts)
            ]
            return pa.array(
                self.calibration.chances(self.trees.margins(np.concatenate(features)))
            )

        return toxicity(text)

    def clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose ``text`` scores below ``threshold``, preserving all columns."""
        return docs.where(self.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Fit on up to ``max_examples`` ids sampled by hash from ``labels``, with texts from ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a NULL label or id are dropped, and
    an id with both labels is toxic. Exact and near-duplicate texts count once. Other columns are
    ignored. If the sample is empty or has no toxic examples, every text scores 0.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    examples = checkpoint(_sample_training_examples(docs, labels, max_examples))
    *held_out_lexicons, lexicon = _fit_lexicons(examples)
    features, targets, fold_ids = _build_training_data(examples, held_out_lexicons)
    margins = np.zeros(len(features))
    for held_out in (fold_ids == fold for fold in range(NUM_FOLDS)):
        trees = BoostedTrees.fit(features[~held_out], targets[~held_out])
        margins[held_out] = trees.margins(features[held_out])
    return ToxicityModel(
        lexicon, BoostedTrees.fit(features, targets), Calibration.fit(margins, targets)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample ``text, toxic, fold`` rows, deduplicated by label and minimum shingle hash."""
    valid_labels = labels.select("doc_id", (col("toxic") != 0).alias("toxic")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(limit)
    labelled = join_broadcast_or_salted(
        select_doc_texts(docs), sampled_labels, ["doc_id"], ["doc_id"]
    )
    minhash = array_min(shingle_hashes(col("text"), 5)).alias("family")
    deduplicated = labelled.groupBy(minhash, "toxic").agg(F.min("text").alias("text"))
    return deduplicated.select(
        "text", "toxic", pmod("family", lit(NUM_FOLDS)).alias("fold")
    )


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one fitted on all examples."""
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 4 * CHUNK_BYTES):
            group_ids = np.asarray(chunk["toxic"]) * NUM_FOLDS + np.asarray(
                chunk["fold"]
            )
            stems, counts = count_stem_occurrences(
                chunk["text"], group_ids, len(count_cols)
            )
            yield pa.record_batch([stems, *counts.T], ["stem", *count_cols])

    schema = ", ".join(["stem string", *(f"{name} bigint" for name in count_cols)])
    partial_counts = examples.mapInArrow(count_stems, schema)
    totals = partial_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    odds = (n_toxic + 1) / (n_clean + 1)
    clean_expr = " + ".join(count_cols[:NUM_FOLDS])
    toxic_expr = " + ".join(count_cols[NUM_FOLDS:])
    # Safe to collect: the sample bounds this table, and few stems are far more common in toxic texts.
    is_candidate = f"{toxic_expr} >= greatest({WEAK.uses}, {WEAK.lift / 2 * odds} * ({clean_expr}))"
    candidates = totals.where(is_candidate).toArrow().sort_by("stem")
    stems = candidates["stem"].to_pylist()
    counts = np.array([candidates[name].to_numpy() for name in count_cols]).reshape(
        2, NUM_FOLDS, len(stems)
    )
    return [
        Lexicon(
            *(
                _select_stems(tier, stems, train_counts.sum(axis=1), n_toxic, odds)
                for tier in (STRONG, WEAK)
            )
        )
        for train_counts in (
            counts[:, np.arange(NUM_FOLDS) != held_out]
            for held_out in range(NUM_FOLDS + 1)
        )
    ]


def _select_stems(
    tier: TierThresholds,
    stems: list[str],
    counts: np.ndarray,
    n_toxic: int,
    odds: float,
) -> list[str]:
    """Select a tier's stems, by descending likelihood ratio against independence from the label.

    If one stem is a prefix of another, only the higher-scoring one is kept. Near ties go to the
    longer stem: "trash" rather than "tra", which would also match "travel".
    """
    clean_counts, toxic_counts = counts
    is_frequent = toxic_counts >= max(tier.uses, tier.uses_per_example * n_toxic)
    eligible = np.flatnonzero(
        is_frequent & (toxic_counts >= tier.lift * odds * (clean_counts + 1))
    )
    expected = np.outer([1, odds], clean_counts + toxic_counts + 1) / (1 + odds)
    scores = (counts * np.log((counts + 0.5) / expected)).sum(axis=0)
    scores *= STEM_LENGTH_BONUS ** np.array([len(stem) for stem in stems])
    selected: list[str] = []
    for stem in (stems[idx] for idx in sorted(eligible, key=lambda idx: -scores[idx])):
        if len(selected) == STEMS_PER_TIER:
            break
        if not any(
            stem.startswith(other) or other.startswith(stem) for other in selected
        ):
            selected.append(stem)
    return selected


def _build_training_data(
    examples: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, ...]:
    """Collect features, labels and fold ids, sorted so the order is independent of partitioning."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, NUM_FOLDS * CHUNK_BYTES):
            for fold in np.unique(chunk["fold"]):
                fold_batch = chunk.filter(np.asarray(chunk["fold"]) == fold)
                features = extract_dense_features(fold_batch["text"], lexicons[fold])
                rows = np.column_stack(
                    [features, fold_batch["toxic"], fold_batch["fold"]]
                )
                yield pa.record_batch({"row": list(rows)})

    featurized = examples.mapInArrow(featurize, "row array<double>").toArrow()["row"]
    rows = (
        featurized.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES) + 2)
    )
    rows = rows[np.lexsort(rows.T)]
    return rows[:, :-2], rows[:, -2], rows[:, -1]
