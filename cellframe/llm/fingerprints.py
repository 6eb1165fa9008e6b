"""Compact one-permutation MinHash document fingerprints, built from native column expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash. An empty bin copies the first non-empty bin in its own probe sequence (Shrivastava, "Optimal
densification for fast and accurate minwise hashing", 2017). Only a few low-order bits of each bin
are stored, and the similarity estimate is corrected for the resulting random collisions (Li and
König, "b-bit minwise hashing", 2010). No shuffle is required.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from cellframe.llm.columns import bind_once, null_to_empty

WORD_BITS = 32
HEX_DIGITS_PER_WORD = WORD_BITS // 4
DIRECT_PROBES = 12


def shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Hash each shingle of ``shingle_size`` lowercased words. Shorter texts form one shingle."""
    words = regexp_extract_all(lower(null_to_empty(text)), lit(r"\S+"), 0)

    def hash_shingles(word_hashes: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(word_hashes) - (shingle_size - 1), lit(1))
        )
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, shingle_size))
        )

    return bind_once(transform(words, lambda word: xxhash64(word)), hash_shingles)


@dataclass(frozen=True)
class Fingerprinter:
    """Compute and compare hex-encoded fingerprints of ``bins`` bins with ``bits`` bits each.

    Every text gets a fingerprint computed from its full content, and identical word sequences get
    identical fingerprints. NULL is treated as empty text, which is similar only to other texts
    with no words.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < WORD_BITS
            or self.bins.bit_count() > 1
        ):
            raise ValueError(
                "bins must be a power of two from 32 on, and bits one up to 16"
            )

    def with_fingerprints(
        self, docs: DataFrame, output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of ``text`` as ``output_col``, replacing any column of that name."""
        return docs.withColumn(output_col, self.fingerprint(col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a text column."""
        minima = bind_once(
            sort_array(shingle_hashes(text, self.shingle_words)), self._minima
        )
        return bind_once(bind_once(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; NULL if either is NULL."""
        low_bit_mask = sum(1 << offset for offset in range(0, WORD_BITS, self.bits))

        def decode_word(fingerprint: Column, word_index: Column) -> Column:
            digits = substring(
                fingerprint, word_index * HEX_DIGITS_PER_WORD + 1, HEX_DIGITS_PER_WORD
            )
            return conv(digits, 16, 10).cast("bigint")

        def count_mismatches(xor_bits: Column) -> Column:
            mismatch_bits = xor_bits
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(shiftright(xor_bits, shift))
            return bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        def add_mismatches(acc: Column, word_index: Column) -> Column:
            return acc + bind_once(
                decode_word(left, word_index).bitwiseXOR(
                    decode_word(right, word_index)
                ),
                count_mismatches,
            )

        n_mismatches = aggregate(self._word_numbers(), lit(0), add_mismatches)
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return bind_once(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _bin(self, value: Column) -> Column:
        """Map a hash to its bin index, preserving the sort order of signed hashes."""
        return (
            shiftright(value, 65 - self.bins.bit_length()).cast("int") + self.bins // 2
        )

    def _gap(self, sorted_hashes: Column, value: Column, index: Column) -> Column:
        """Count the empty bins between a hash and its predecessor; -1 if they share a bin."""
        return self._bin(value) - coalesce(
            self._bin(get(sorted_hashes, index - 1)) + 1, lit(0)
        )

    def _minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, index: self._gap(sorted_hashes, value, index) >= 0,
        )

    def _densified(self, minima: Column) -> Column:
        """Densify the signature so that every bin has a value.

        Each empty bin probes a few hash-selected bins, then falls back to all bins in hash order.
        This is as uniform as unbounded probing but keeps the expression size bounded.
        """

        def pad_with_nulls(value: Column, index: Column) -> Column:
            padding = array_repeat(
                lit(None).cast("bigint"), self._gap(minima, value, index)
            )
            return concat(padding, array(value))

        def fill_bin(sparse_bins: Column, bin_index: Column) -> Column:
            probes = (
                F.hash(bin_index, lit(n)).bitwiseAND(self.bins - 1)
                for n in range(DIRECT_PROBES)
            )
            ranks = transform(
                minima, lambda value: self._rank(bin_index, self._bin(value))
            )
            fallback_bin = array_min(ranks).bitwiseAND(self.bins - 1).cast("int")
            value = coalesce(
                *(
                    get(sparse_bins, probe)
                    for probe in (bin_index, *probes, fallback_bin)
                )
            )
            # Rehash with the bin index so that bins copying the same value collide independently.
            return xxhash64(value, bin_index)

        bin_indices = sequence(lit(0), lit(self.bins - 1))
        return bind_once(
            flatten(transform(minima, pad_with_nulls)),
            lambda sparse_bins: transform(
                bin_indices, lambda bin_index: fill_bin(sparse_bins, bin_index)
            ),
        )

    def _rank(self, bin_index: Column, candidate_bin: Column) -> Column:
        """Return a candidate bin's sort key in a probe sequence, with its index in the low bits."""
        return (
            xxhash64(bin_index, candidate_bin)
            .bitwiseAND(-self.bins)
            .bitwiseOR(candidate_bin)
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = WORD_BITS // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def encode_word(word_index: Column) -> Column:
            bin_values = F.slice(values, word_index * bins_per_word + 1, bins_per_word)
            return lpad(
                F.hex(aggregate(bin_values, lit(0).cast("bigint"), append_bits)),
                HEX_DIGITS_PER_WORD,
                "0",
            )

        return lower(array_join(transform(self._word_numbers(), encode_word), ""))

    def _word_numbers(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // WORD_BITS - 1))
