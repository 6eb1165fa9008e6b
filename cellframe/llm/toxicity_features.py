"""Dense text feature extraction for the toxicity classifier."""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellframe.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    concat_utf8,
    lengths_to_parent_indices,
    run_length_encode,
    split_words,
    build_normalization_table,
)

# Common English insults and profanity. Corpus-specific terms are learned from the labels.
INSULTS = (
    "asshole bastard bitch bullshit clown crap cretin disgusting dumb dumbass fool freak fuck "
    "fucking garbage idiot idiotic imbecile jerk loser moron pathetic scum scumbag shit stupid "
    "trash ugly useless vermin worthless"
).split()
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur tu toi vous dich dir dein euch tú usted".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
# Matches digits or symbols between letters, or a vowel repeated three times.
OBFUSCATION_PATTERN = r"[a-z][0-9@$*]+[a-z]|aaa|eee|iii|ooo|uuu"

NORMALIZATION_TABLE = build_normalization_table(
    string.whitespace + re.sub("[@$*]", "", string.punctuation)
)
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "exclamations": "!?",
}

# A stem is a prefix of a word plus its trailing space, so a short word has an exact-match stem.
STEM_LENGTHS = (3, 4, 5, 6, 7, 9, 12)
# Cap on the occurrences of a stem counted per text.
MAX_STEM_OCCURRENCES = 4
PROXIMITY_WORDS, BURST_WORDS = 4, 100

# "abusive" counts insults and strong stems; "suspect" adds weak stems. "aimed" counts abusive words
# near a second-person pronoun, and "burst" is the maximum number of abusive words in one window.
COUNT_FEATURES = ("abusive", "suspect", "aimed")
LEXICON_CLASSES = ("insult", "strong", "weak")
WORD_CLASSES = (
    *COUNT_FEATURES,
    *LEXICON_CLASSES,
    "second_person",
    "obfuscated",
    "obfuscated_abuse",
)
FEATURE_NAMES = (
    *(f"{name}_density" for name in WORD_CLASSES),
    *COUNT_FEATURES,
    "burst",
    "words",
    "word_length",
    *CHARACTER_CLASSES,
)


class Lexicon(NamedTuple):
    """Stems that are strongly or weakly associated with toxicity in the labelled data."""

    strong: Sequence[str] = ()
    weak: Sequence[str] = ()


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per full text. Each distinct word is classified once."""
    words = split_words(texts, NORMALIZATION_TABLE)
    vocabulary, word_ids = words.vocabulary()
    offsets = lengths_to_offsets(words.counts)
    n_words = np.maximum(words.counts, 1)
    class_masks = _classify_words(vocabulary, lexicon)
    positions = {
        name: np.flatnonzero(mask[word_ids]) for name, mask in class_masks.items()
    }
    abusive = positions["abusive"]
    positions["aimed"] = abusive[
        _count_within_window(
            abusive, positions["second_person"], offsets, PROXIMITY_WORDS
        )
        > 0
    ]

    features = {
        name: np.diff(np.searchsorted(positions[name], offsets))
        for name in WORD_CLASSES
    }
    features |= {f"{name}_density": count / n_words for name, count in features.items()}
    features |= {"words": words.counts, "word_length": byte_lengths(texts) / n_words}
    features |= {"burst": np.zeros(len(texts)), **_character_rates(texts)}
    text_indices = np.searchsorted(offsets, abusive, side="right") - 1
    np.maximum.at(
        features["burst"],
        text_indices,
        _count_within_window(abusive, abusive, offsets, BURST_WORDS),
    )
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def count_stem_occurrences(
    texts: pa.Array, group_ids: np.ndarray, n_groups: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the stems in ``texts`` and a stem-by-group matrix of their occurrence counts."""
    words = split_words(texts, NORMALIZATION_TABLE)
    vocabulary, word_ids = words.vocabulary()
    normalized = _normalize_leetspeak(vocabulary)
    text_indices = lengths_to_parent_indices(words.counts)
    lengths = pc.utf8_length(normalized).to_numpy()[word_ids]
    all_stems, all_counts = [], []
    for prev_length, length in zip((STEM_LENGTHS[0] - 1, *STEM_LENGTHS), STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        pair_keys = (
            stems.indices.to_numpy()[word_ids].astype(np.int64) * len(texts)
            + text_indices
        )
        pair_keys, counts = run_length_encode(np.sort(pair_keys[lengths > prev_length]))
        stem_ids, text_ids = np.divmod(pair_keys, len(texts))
        totals = np.zeros((len(stems.dictionary), n_groups), np.int64)
        np.add.at(
            totals.ravel(),
            stem_ids * n_groups + group_ids[text_ids],
            np.minimum(counts, MAX_STEM_OCCURRENCES),
        )
        distinct_stem_ids, _ = run_length_encode(stem_ids)
        all_stems.append(stems.dictionary.take(distinct_stem_ids))
        all_counts.append(totals[distinct_stem_ids])
    return pa.concat_arrays(all_stems), np.concatenate(all_counts)


def _classify_words(vocabulary: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    normalized = _normalize_leetspeak(vocabulary)
    is_insult = _matches_regex(normalized, f"^(?:{'|'.join(INSULTS)})s? ")
    is_strong, is_weak = (_starts_with_any(normalized, stems) for stems in lexicon)
    is_obfuscated = _matches_regex(vocabulary, OBFUSCATION_PATTERN)
    return {
        "abusive": is_insult | is_strong,
        "suspect": is_insult | is_strong | is_weak,
        "insult": is_insult,
        "strong": is_strong,
        "weak": is_weak,
        "second_person": _starts_with_any(
            normalized, [f"{word} " for word in SECOND_PERSON]
        ),
        "obfuscated": is_obfuscated,
        "obfuscated_abuse": is_obfuscated & (is_insult | is_strong),
    }


def _normalize_leetspeak(vocabulary: pa.Array) -> pa.Array:
    """Lowercase each word, replace leetspeak characters with letters, and append a space."""
    terminated = pc.binary_join_element_wise(pc.utf8_lower(vocabulary), " ", "")
    _, offsets, data = terminated.buffers()
    translated = pa.py_buffer(bytes(data or b"").translate(LEETSPEAK_TABLE))
    return pa.Array.from_buffers(
        pa.string(), len(terminated), [None, offsets, translated]
    )


def _matches_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _starts_with_any(words: pa.Array, stems: Sequence[str]) -> np.ndarray:
    alternation = "|".join(rf"\Q{stem}\E" for stem in sorted(stems))
    return (
        _matches_regex(words, f"^(?:{alternation})")
        if stems
        else np.zeros(len(words), bool)
    )


def _count_within_window(
    centres: np.ndarray, positions: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Count the ``positions`` within ``radius`` words of each centre, in the same text."""
    next_text_idx = np.searchsorted(offsets, centres, side="right")
    window_start = np.maximum(centres - radius, offsets[next_text_idx - 1])
    window_end = np.minimum(centres + radius + 1, offsets[next_text_idx])
    return np.searchsorted(positions, window_end) - np.searchsorted(
        positions, window_start
    )


def _character_rates(texts: pa.Array) -> dict[str, np.ndarray]:
    data = concat_utf8(texts)
    lengths = byte_lengths(texts)
    rates = {}
    for name, chars in CHARACTER_CLASSES.items():
        mask = data.translate(bytes(chr(byte) in chars for byte in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        rates[name] = np.diff(
            np.searchsorted(positions, lengths_to_offsets(lengths))
        ) / np.maximum(lengths, 1)
    return rates
