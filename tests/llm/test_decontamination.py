"""Tests for benchmark decontamination. All benchmark items and corrupted copies are synthetic."""

from itertools import product

import numpy as np
import pytest

from cellframe.llm import qgrams
from cellframe.llm.decontamination import ContaminationDetector
from tests.llm.corpus import documents, edge_case_texts, random_text
from tests.support import create_df


def benchmark(spark, rows):
    return create_df(spark, list(rows), "item_id bigint, text string")


def apply_random_edits(rng, text, num_edits, letters="xyz"):
    for _ in range(num_edits):
        position, num_deleted, num_inserted = rng.randrange(len(text)), *rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        text = (
            text[:position]
            + rng.choice(letters) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, using unbanded DP."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros_like(offsets)
    for char in pattern:
        row = np.minimum(row + 1, np.r_[row[0] + 1, row[:-1] + (text_chars != char)])
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


@pytest.mark.parametrize(
    ("letters", "hits_per_step"), [("abcdefgh", 2**21), ("ab", 500)]
)
def test_qgram_search_matches_full_alignment(rng, monkeypatch, letters, hits_per_step):
    monkeypatch.setattr(qgrams, "HITS_PER_STEP", hits_per_step)

    def random_string(length):
        return "".join(rng.choices(letters, k=length))

    items = [random_string(length) for length in (30, 41, 64, 80, 100, 100)] + [
        "a" * 90
    ]
    variants = [
        apply_random_edits(rng, item, num_edits, letters)
        for item in items
        for num_edits in range(16)
    ]
    texts = [
        random_string(rng.choice([0, 70])) + variant + random_string(rng.choice([0, 9]))
        for variant in variants
    ]
    expected = {}
    for (text_index, text), (item_index, item) in product(
        enumerate(texts), enumerate(items)
    ):
        distance = min_substring_edit_distance(item, text)
        if distance <= min(len(item) // 10, len(item) // 8 - 1):
            expected[text_index, item_index] = 1 - distance / len(item)
    matches = qgrams.WindowIndex(items, 100, 30, 8, 0.1).search(texts)
    sorted_matches = sorted(matches, key=lambda match: match.similarity)
    assert {
        (match.text, match.item): match.similarity for match in sorted_matches
    } == expected


@pytest.mark.parametrize("block_chars", [2**21, 300])
def test_detects_exact_fuzzy_and_partial_contamination(spark, rng, block_chars):
    items = [random_text(rng, 45) for _ in range(3)]
    texts = [
        f"😀…  {items[0]}. {random_text(rng, 50)} {items[0]}",
        items[1].upper().replace(" ", ",\n "),
        random_text(rng, 30) + apply_random_edits(rng, items[2], 15),
        f"{edge_case_texts()[-1]} {items[1][100:260]}",
        items[0][:60],
        items[0][60:120],
        *edge_case_texts(),
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    detector = ContaminationDetector(block_chars=block_chars)
    report = sorted(detector.report(docs_df, benchmark_df).collect())
    assert [row.item_ids for row in report] == [[0], [1], [2], [1]] + [[]] * (
        len(texts) - 4
    )
    assert [row.contaminated for row in report] == [
        bool(row.item_ids) for row in report
    ]
    spans = detector.spans(docs_df, benchmark_df).where("doc_id = 0").collect()
    assert [texts[0][span.start : span.end].strip(" .…") for span in spans] == [
        items[0]
    ] * 2
    assert all(span.similarity == span.coverage == 1 for span in spans)


@pytest.mark.usefixtures("no_broadcast")
def test_filters_rows_with_duplicate_or_null_ids_independently(spark, rng):
    item = random_text(rng, 20)
    benchmark_df = benchmark(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "clean")]
    )
    docs_df = documents(
        spark, [(1, item), (1, item), (1, "clean"), (None, item), (None, None)]
    )
    clean_df = ContaminationDetector().clean(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert clean_df.orderBy("doc_id").select("doc_id", "text").collect() == [
        (None, None),
        (1, "clean"),
    ]


def test_empty_tables(spark, rng):
    rows = [(1, random_text(rng, 20))]
    assert (
        ContaminationDetector()
        .clean(documents(spark, rows), benchmark(spark, []))
        .count()
        == 1
    )
    assert (
        ContaminationDetector()
        .report(documents(spark, []), benchmark(spark, rows))
        .collect()
        == []
    )
