import re

import pytest

from cellframe.llm.license_notices import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from cellframe.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import documents, edge_case_texts, random_text

MIT_GRANT = next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit")


def words_of(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def collect_spans(scan):
    columns = ["document.doc_id", "label", "first_word", "last_word", "similarity"]
    return sorted(scan.spans.select(*columns).collect())


def test_finds_all_exact_phrase_occurrences(spark, rng):
    fragments = (
        "cc by nc|CC-BY|nc|under the|MIT license|Apache_License, version|2|é".split("|")
    )
    texts = [" ".join(rng.choices(fragments, k=40)) for _ in range(60)]
    texts += [
        "cc by nc",
        "cc by nc cc by nc",
        "ha ha ha ha ha",
        "under the mit\u00a0license",
    ]
    texts += [text for text in edge_case_texts() if "ha ha" not in (text or "")]
    templates = [*PHRASE_TEMPLATES, LicenseTemplate("overlapping", "ha ha ha ha", 1.0)]
    expected = [
        (doc_id, template.label, start, start + len(phrase) - 1, 1.0)
        for doc_id, doc_words in enumerate(map(words_of, texts))
        for template in templates
        for phrase in [words_of(template.text)]
        for start in range(len(doc_words))
        if doc_words[start : start + len(phrase)] == phrase
    ]
    scan = scan_licenses(documents(spark, enumerate(texts)), templates)
    assert collect_spans(scan) == sorted(expected)
    word_counts = scan.documents.select("document.doc_id", "n_words").collect()
    assert sorted(word_counts) == [
        (doc_id, len(words_of(text))) for doc_id, text in enumerate(texts)
    ]


def test_fuzzy_matches_are_merged_across_diagonals_and_verified(spark, rng):
    grant_words = words_of(MIT_GRANT)
    num_words = len(grant_words)
    word_lists = [
        [*words_of(random_text(rng, 7)), *grant_words, "and", "more"],
        [*grant_words[:9], "two", "extra", *grant_words[9:20], *grant_words[21:]],
        ["intro", grant_words[0], "was", *grant_words[2:]],
        [
            *grant_words[:9],
            *words_of(random_text(rng, num_words - 15)),
            *grant_words[-6:],
        ],
        grant_words[14:] + grant_words[:14],
    ]
    scan = scan_licenses(documents(spark, enumerate(map(" ".join, word_lists))))
    assert collect_spans(scan) == [
        (0, "mit", 7, 7 + num_words - 1, 1.0),
        (1, "mit", 0, num_words, 1 - 3 / num_words),
        (2, "mit", 1, num_words, 1 - 1 / num_words),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_scans_rows_with_duplicate_or_null_ids_independently(spark):
    rows = [
        (1, "under the MIT"),
        (1, "x the MIT license"),
        (None, "CC BY-NC"),
        (None, "CC BY-NC"),
    ]
    scan = scan_licenses(documents(spark, rows))
    assert scan.documents.count() == 4 and collect_spans(scan) == [
        (None, "cc-by-nc", 0, 2, 1.0)
    ]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert collect_spans(scan_licenses(documents(spark, []))) == []
    with pytest.raises(Exception, match="a template needs"):
        scan_licenses(documents(spark, []), [LicenseTemplate("short", "two words")])
