"""Construction, sketching and exact comparison of word shingle sets.

A set is a sorted array of 64-bit shingle hashes. These kernels process one bounded chunk or block
of texts at a time; :mod:`cellframe.llm.near_duplicates` decides which texts are compared.
"""

import string
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cellframe.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    hash_uint64,
    lengths_to_parent_indices,
    ranges,
    run_length_encode,
    split_words,
    build_normalization_table,
)

NORMALIZATION_TABLE = build_normalization_table(string.whitespace)

SKETCH_SIZE = 256
# The top bits of a sketch value store its hashing round, so earlier rounds always take precedence.
PLACEMENT_BITS = 10
EMPTY_BIN = np.uint64(2**64 - 1)

SHINGLES_PER_PRODUCT = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashed shingles of ``width`` words for each text.

    A text with fewer words yields one shingle, and a text with no words yields an empty set.
    """
    words = split_words(texts, NORMALIZATION_TABLE)
    # Zero-pad each text so that a short text still forms one complete shingle.
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        run_length_encode(np.sort(rolling_hashes[start : start + size]))[0]
        for start, size in zip(offsets, sizes)
    ]


def compute_similarity_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one sketch per set; coordinates match with probability equal to Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the
    first round that hits it. A set is finished once all its bins are filled. Each round in the
    second half targets one fixed bin, so no bin stays empty. This takes O(t log t + n) steps for t
    bins, with the same concentration bounds as t independent hash functions (Dahlgaard, Knudsen
    and Thorup, "Fast similarity sketching", 2017).
    """
    sketches = np.full((len(shingle_sets), SKETCH_SIZE), EMPTY_BIN)
    elements = np.concatenate(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unfilled = np.flatnonzero(sizes)
    for round_index in range(2 * SKETCH_SIZE):
        if not len(unfilled):
            break
        hashes = hash_uint64(elements, round_index)
        bin_keys = hashes.view(np.int64) if round_index < SKETCH_SIZE else round_index
        flat_indices = np.repeat(unfilled * SKETCH_SIZE, sizes[unfilled]) + (
            bin_keys & (SKETCH_SIZE - 1)
        )
        values = hashes >> np.uint64(PLACEMENT_BITS) | np.uint64(
            round_index << 64 - PLACEMENT_BITS
        )
        np.minimum.at(sketches.ravel(), flat_indices, values)
        has_empty_bin = sketches[unfilled].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            elements = elements[np.repeat(has_empty_bin, sizes[unfilled])]
            unfilled = unfilled[has_empty_bin]
    return sketches


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest band width whose miss rate at ``threshold`` is at most ``miss_rate``."""
    for width in range(SKETCH_SIZE, 0, -1):
        if (1 - threshold**width) ** (SKETCH_SIZE // width) <= miss_rate:
            return width
    raise ValueError(f"no banding finds pairs of similarity {threshold} that reliably")


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit LSH key for each band of ``width`` coordinates in each sketch."""
    num_coords = SKETCH_SIZE // width * width
    coord_hashes = hash_uint64(
        sketches[:, :num_coords]
        + np.arange(num_coords, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return coord_hashes.reshape(len(sketches), -1, width).sum(axis=2).view(np.int64)


def cluster_by_similarity(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets are adjacent if their exact Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection = _intersection_sizes(np.concatenate(shingle_sets), sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = (
        intersection * threshold.denominator >= union * threshold.numerator
    ) & (intersection > 0)
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(shingle_sets))
    while True:
        min_labels = np.where(adjacency, labels, len(shingle_sets)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Multiply the incidence matrix of shingles shared by two or more sets by its transpose."""
    order = np.argsort(elements)
    _, counts = run_length_encode(elements[order])
    rows = lengths_to_parent_indices(sizes)[order][np.repeat(counts > 1, counts)]
    columns = lengths_to_parent_indices(counts[counts > 1])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for offset in range(0, np.count_nonzero(counts > 1), SHINGLES_PER_PRODUCT):
        start, stop = np.searchsorted(columns, [offset, offset + SHINGLES_PER_PRODUCT])
        incidence = np.zeros((len(sizes), columns[stop - 1] - offset + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
