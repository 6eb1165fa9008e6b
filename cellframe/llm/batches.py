"""Vectorized helpers for processing Arrow batches of text within a task."""

import string
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
CHUNK_BYTES = 2**20
# Added to each row's text size, so that chunks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 512

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WorkerSingleton:
    """An object built lazily, once per Python worker, from plain broadcast data of bounded size."""

    def __init__(self, spark: SparkSession, factory: Callable, *data):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        """Return this worker's instance, cached for the lifetime of its copy of the broadcast."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]

    def release(self) -> None:
        """Unpersist the broadcast on the executors. Tasks that still need it fetch it again."""
        self._shared.unpersist()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Spark's default is 16 times larger, and both the executor and the Python worker retain their
    batch buffers. This setting does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def chunk_bounds(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterable[tuple[int, int]]:
    """Return row ranges of about ``target_bytes`` to bound kernel memory. Texts are never split."""
    end_offsets = np.cumsum(byte_lengths(texts) + ROW_OVERHEAD_BYTES)
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return pairwise([0, *split_indices.tolist(), len(texts)] if len(texts) else [])


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty slices with about ``target_bytes`` of data in ``column``."""
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in chunk_bounds(batch[column], target_bytes)
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce ``batches`` into batches of up to about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for chunk in split_batches(batches, min(target_bytes, CHUNK_BYTES)):
        buffer.append(chunk)
        buffered_bytes += (byte_lengths(chunk["text"]) + ROW_OVERHEAD_BYTES).sum()
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for NULL."""
    return np.asarray(pc.binary_length(texts).fill_null(0), np.int64)


def concat_utf8(texts: pa.Array, separator: bytes = b"") -> bytes:
    """Concatenate the texts as UTF-8 bytes, joined by ``separator``."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    return separator.join(encoded.to_numpy(zero_copy_only=False))


def binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``data``, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    offsets = np.flatnonzero(is_boundary)
    return values[offsets[:-1]], np.diff(offsets)


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different bijection."""
    values = values + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts as byte ranges of ``data``, with a word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing its 8-byte block hashes."""
        hashes = self._part_hashes(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_counts)
        offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = self._part_hashes(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct strings and each word's index."""
        words = binary_array_from_offsets(
            self.data[self.data != SPACE], lengths_to_offsets(self.lengths)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary.view(pa.string()), encoded.indices.to_numpy()

    def _part_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[starts]
        remaining_bytes = remaining_bytes.view(np.uint64)
        blocks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        return hash_uint64(blocks + remaining_bytes * GOLDEN_RATIO_64)


def split_words(texts: pa.Array, normalization_table: bytes) -> TokenizedTexts:
    """Normalize texts with a table from :func:`build_normalization_table` and split on spaces."""
    padded = b" %b        " % concat_utf8(texts, b" ")
    data = np.frombuffer(padded.translate(normalization_table), np.uint8)
    is_space = data == SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets(byte_lengths(texts) + 1))
    )
    return TokenizedTexts(data, starts, boundaries[1::2] - boundaries[::2], counts)
