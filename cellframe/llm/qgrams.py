"""Approximate string matching of benchmark windows against a chunk of texts.

By the q-gram lemma, a window of m characters that matches with at most k edits shares at least
m + 1 - q(k + 1) q-grams with the matched text, and these lie on at most k + 1 adjacent diagonals.
Shared q-grams are therefore counted in overlapping diagonal bands, and only bands that reach this
threshold are aligned. The filter has no false negatives (Rasmussen, Stoye and Myers, "Efficient
q-gram filters for finding all epsilon-matches over a given length", 2006).
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cellframe.llm.batches import (
    SPACE,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_length_encode,
)

# A lone surrogate never occurs in valid text, so it can separate texts without matching anything.
FILLER = "\ud800"
GRAM_MULTIPLIER = np.uint32(0x9E3779B1)

HITS_PER_STEP = 2**16
BANDS_PER_STEP = 2**12
# Each alignment cell is encoded as edit count * EDIT + the start column of its path.
EDIT = 2**16


class WindowMatch(NamedTuple):
    """A match of an item's window (index ``window``) in ``text`` at ``[start, end)``."""

    text: int
    item: int
    start: int
    end: int
    window: int
    similarity: float


class WindowIndex:
    """A q-gram index over the overlapping windows of benchmark items."""

    def __init__(
        self,
        items: Sequence[str],
        window: int,
        min_chars: int,
        q: int,
        edit_rate: float,
    ):
        self._window = window
        self._q = q
        self._folding = _folding()
        patterns = [self._windows(item, min_chars) for item in items]
        self.window_counts = np.array([len(item_windows) for item_windows in patterns])
        patterns = [pattern for item_windows in patterns for pattern in item_windows]
        self._items = lengths_to_parent_indices(self.window_counts)
        self._lengths = lengths = np.array(
            [len(pattern) for pattern in patterns], np.int64
        )
        self._patterns = np.zeros((len(patterns), window), np.uint32)
        for row, pattern in zip(self._patterns, patterns):
            row[: len(pattern)] = pattern

        self._budgets = np.minimum(
            (lengths * edit_rate + 1e-9).astype(np.int64), lengths // q - 1
        )
        self._needed = lengths + 1 - q * (self._budgets + 1)
        self._slack = int(self._budgets.max(initial=0))
        self._bin_bits = self._slack.bit_length()

        window_ids = lengths_to_parent_indices(lengths - q + 1)
        offsets = ranges(np.zeros_like(lengths), lengths - q + 1)
        self._table_bits = min(len(window_ids).bit_length() + 4, 24)
        slots = self._slots(self._patterns.ravel())[window_ids * window + offsets]
        self._counts = np.bincount(slots, minlength=2**self._table_bits).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._counts).astype(np.int32)
        self._is_known = self._counts > 0
        # Entry + text position gives the window id (high 32 bits) and the diagonal (low 32 bits).
        self._entries = ((window_ids << 32) - offsets)[np.argsort(slots)]

    def search(self, texts: Sequence[str]) -> list[WindowMatch]:
        """Return each band's best match within the edit budget, sorted by text, item and start."""
        separator = FILLER * (self._window + 4 * 2**self._bin_bits)
        symbols, source_positions = self._normalized(separator.join(["", *texts, ""]))
        text_starts = lengths_to_offsets(
            [len(text) + len(separator) for text in texts]
        ) + len(separator)
        matches = set()
        bands = self._promising_bands(symbols)
        for offset in range(0, len(bands), BANDS_PER_STEP):
            window_ids, starts, ends, edits = self._align(
                symbols, bands[offset : offset + BANDS_PER_STEP]
            )
            starts = source_positions[starts]
            ends = source_positions[ends - 1] + 1
            text_ids = np.searchsorted(text_starts, ends) - 1
            starts = np.maximum(starts, text_starts[text_ids]) - text_starts[text_ids]
            ends = (
                np.minimum(ends, text_starts[text_ids + 1] - len(separator))
                - text_starts[text_ids]
            )
            columns = (
                text_ids,
                self._items[window_ids],
                starts,
                ends,
                window_ids,
                1 - edits / self._lengths[window_ids],
            )
            matches.update(map(WindowMatch, *(column.tolist() for column in columns)))
        return sorted(matches)

    def _normalized(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and their positions in the original text.

        Letters are lowercased, and each run of non-alphanumeric characters becomes one space.
        """
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self._folding.take(code_points)
        keep = symbols != SPACE
        keep[1:] |= symbols[:-1] != SPACE
        source_positions = np.flatnonzero(keep)
        return symbols.take(source_positions), source_positions

    def _windows(self, item: str, min_chars: int) -> list[np.ndarray]:
        symbols = self._normalized(item + " ")[0][:-1]
        last_start = max(len(symbols) - self._window, 0)
        starts = (
            [*range(0, last_start, self._window // 2), last_start]
            if len(symbols) >= min_chars
            else []
        )
        return [symbols[start : start + self._window] for start in starts]

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return each q-gram's hash table slot. Collisions only add hits, so no match is lost."""
        hashes = np.zeros(max(len(symbols) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= GRAM_MULTIPLIER
        return hashes >> (32 - self._table_bits)

    def _promising_bands(self, symbols: np.ndarray) -> np.ndarray:
        """Return the two-bin bands with enough hits, encoded as window id and first diagonal."""
        slots = self._slots(symbols)
        positions = np.flatnonzero(self._is_known.take(slots))
        starts = self._starts[slots[positions]]
        counts = self._counts[slots[positions]]
        # Repetitive text yields many hits, so process them in batches overlapping by a match length.
        _, batch_starts = np.unique(
            lengths_to_offsets(counts)[:-1] // HITS_PER_STEP, return_index=True
        )
        candidates = [np.empty(0, np.int64)]
        for batch_start, batch_end in zip(
            batch_starts, [*batch_starts[1:], len(positions)]
        ):
            batch = slice(batch_start, batch_end + self._window + self._slack)
            hits = self._entries[ranges(starts[batch], counts[batch])]
            hits += np.repeat(positions[batch], counts[batch])
            bins, hit_counts = run_length_encode(np.sort(hits >> self._bin_bits))
            hit_counts[:-1] += np.where(np.diff(bins) == 1, hit_counts[1:], 0)
            bands = bins << self._bin_bits
            candidates.append(bands[hit_counts >= self._needed[bands >> 32]])
        return np.unique(np.concatenate(candidates))

    def _align(self, symbols: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run banded alignment; return window id, span and edit count for matches within budget."""
        window_ids = bands >> 32
        min_diagonals = (bands & (2**32 - 1)) - self._slack
        width = 2 * (2**self._bin_bits + self._slack)
        lengths = self._lengths[window_ids]
        columns = np.arange(width, dtype=np.int32)[:, None]
        region = symbols.take(
            min_diagonals + np.arange(width + self._window)[:, None], mode="clip"
        )
        costs = np.repeat(columns, len(bands), axis=1)
        final_costs = np.empty_like(costs)
        for i, pattern_symbols in enumerate(self._patterns[window_ids].T):
            next_costs = costs + (region[i : i + width] != pattern_symbols) * np.int32(
                EDIT
            )
            np.minimum(next_costs[:-1], costs[1:] + EDIT, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - columns * EDIT) + columns * EDIT
            np.copyto(final_costs, costs, where=lengths == i + 1)
        edits, start_column = np.divmod(final_costs.min(axis=0), EDIT)
        alignments = (
            window_ids,
            min_diagonals + start_column,
            min_diagonals + final_costs.argmin(axis=0) + lengths,
            edits,
        )
        return tuple(
            column[edits <= self._budgets[window_ids]] for column in alignments
        )


def _folding() -> np.ndarray:
    """Build a table mapping alphanumeric code points to lowercase and the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(np.strings.isalnum(code_points.view("U1")), code_points, SPACE)
    for uppercase in np.flatnonzero(np.strings.isupper(code_points.view("U1"))):
        table[uppercase] = table[ord(chr(uppercase).lower()[0])]
    table[ord(FILLER)] = ord(FILLER)
    return table
