"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cellframe.llm.batches import (
    GOLDEN_RATIO_64,
    WorkerSingleton,
    lengths_to_offsets,
    byte_lengths,
    chunk_bounds,
    binary_array_from_offsets,
    concat_utf8,
    ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker's cache uses 16 MB for slots, plus up to 48 MB for words and 32 MB for token ids.
SLOT_BITS = 22
REMEMBERED_WORDS = 3 * 2**19
REMEMBERED_IDS = 2**23
# Words shorter than this are their own cache key, padded with a byte that never occurs in UTF-8.
KEY_BYTES = 24
KEY_FILLERS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
WORDS_PER_CALL = 256


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def create_worker_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> WorkerSingleton:
    """Create a per-worker :class:`Encoder`. Only the driver needs the tokenizer file."""
    return WorkerSingleton(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8"), end_id
    )


def get_max_token_id(tokenizer_path: str) -> int:
    """Return the largest token id in a tokenizer's vocabulary."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())


class Encoder:
    """Tokenizes texts without truncation and appends ``end_id``. NULL is treated as empty text.

    No special tokens are added, and special token strings in the input are encoded as plain text.

    Byte-level tokenizers never merge across word boundaries, so for those each distinct word is
    encoded once and its ids are cached. This gives identical output several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memory = (
            WordTokenCache()
            if _splits_at_word_boundaries(json.loads(tokenizer_json))
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit ids of one or more texts and the token count per text."""
        encode_fn = self._encode_by_word if self._memory else self._encode_whole
        encoded_chunks = [
            encode_fn(texts[start:stop]) for start, stop in chunk_bounds(texts)
        ]
        ids, counts = map(np.concatenate, zip(*encoded_chunks))
        return np.insert(ids, np.cumsum(counts), self._end_id), counts + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data = concat_utf8(texts)
        text_offsets = lengths_to_offsets(byte_lengths(texts))
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, counts = self._memory.recall(data, word_offsets, self._encode_words)
        return ids, np.diff(
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_encode_whole`, but concatenates words that cannot merge, for speed."""
        data = concat_utf8(words)
        offsets = lengths_to_offsets(byte_lengths(words))
        split_offsets = np.union1d(
            offsets[~_find_word_boundaries(data)[offsets]], offsets[::WORDS_PER_CALL]
        )
        ids, _ = self._encode_whole(
            binary_array_from_offsets(np.frombuffer(data, np.uint8), split_offsets)
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class WordTokenCache:
    """A word-to-token-ids cache, backed by a hash table with vectorized lookups.

    Each entry stores the word itself, so a hash collision causes a cache miss, never a wrong id.
    """

    def __init__(self):
        self._start_afresh(0, 0)

    def recall(
        self, data: bytes, offsets: np.ndarray, encode_fn: Callable
    ) -> tuple[np.ndarray, ...]:
        """Return ids and token counts for the words at ``offsets``; ``encode_fn`` handles misses."""
        if self._words + len(offsets) > len(self._entries) or self._used + len(
            data
        ) > len(self._ids):
            self._start_afresh(len(offsets), len(data))
        padded = np.frombuffer(data + bytes(KEY_BYTES), np.uint8)
        lengths = np.minimum(np.diff(offsets), KEY_BYTES)
        keys = np.ndarray(len(data), f"V{KEY_BYTES}", padded, strides=(1,))[
            offsets[:-1]
        ]
        keys = keys.view(np.uint64).reshape(-1, KEY_BYTES // 8) | KEY_FILLERS.take(
            lengths, axis=0
        )
        hashes = reduce(
            lambda acc, x: (acc ^ acc >> 32 ^ x) * GOLDEN_RATIO_64,
            keys.T,
            GOLDEN_RATIO_64,
        )
        slots = (hashes >> 64 - SLOT_BITS).view(np.int64)

        entries = self._entries.take(self._slots.take(slots), axis=0)
        misses = np.flatnonzero(
            reduce(np.bitwise_or, map(np.bitwise_xor, keys.T, entries.T))
        )
        new_words = (
            binary_array_from_offsets(padded, offsets).take(misses).dictionary_encode()
        )
        ids, counts = encode_fn(new_words.dictionary)
        self._ids[self._used : self._used + len(ids)] = ids
        packed_spans = (self._used + lengths_to_offsets(counts)[:-1]) << 32 | counts
        self._used += len(ids)
        entries[misses, :-1], entries[misses, -1] = (
            keys[misses],
            packed_spans[new_words.indices],
        )
        to_insert = misses[np.unique(new_words.indices, return_index=True)[1]]
        to_insert = to_insert[lengths[to_insert] < KEY_BYTES]
        entry_idx = self._words + np.arange(len(to_insert))
        self._entries[entry_idx], self._slots[slots[to_insert]] = (
            entries[to_insert],
            entry_idx,
        )
        self._words += len(to_insert)

        packed_spans = entries[:, -1].astype(np.int64)
        counts = packed_spans & (2**32 - 1)
        return self._ids.take(ranges(packed_spans >> 32, counts)), counts

    def _start_afresh(self, words: int, ids: int) -> None:
        """Clear the cache, which also evicts stale words. Entry 0 is a sentinel matching no word."""
        self._slots = np.zeros(2**SLOT_BITS, np.int32)
        self._entries = np.empty(
            (max(REMEMBERED_WORDS, words + 1), KEY_BYTES // 8 + 1), np.uint64
        )
        self._entries[0, :-1], self._words = KEY_FILLERS[0], 1
        self._ids, self._used = np.empty(max(REMEMBERED_IDS, ids), "<u4"), 0


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of offsets where the byte-level regex always splits, whatever follows.

    These are before whitespace that follows a visible character, and before punctuation that
    follows a letter or digit. Characters that may be Unicode spaces are left to the tokenizer.
    """

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_visible = byte_mask(bytes(range(0x21, 0x7F))).copy()
    is_visible[1:] |= byte_mask(bytes(range(0xC3, 0xE0)))[:-1]
    is_visible[2:] |= byte_mask(bytes([0xE0, *range(0xE4, 0xEF)]))[:-2]
    is_alphanumeric = byte_mask((string.ascii_letters + string.digits).encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & byte_mask(b" \n")[1:]
    is_boundary[1:-1] |= (
        is_alphanumeric[:-1] & byte_mask(string.punctuation.encode())[1:]
    )
    return is_boundary
