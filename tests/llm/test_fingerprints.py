import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cellframe.llm.fingerprints import Fingerprinter
from tests.llm.corpus import documents, edge_case_texts, random_text, words
from tests.support import create_df, get_executed_plan


def compute_similarities(spark, fingerprinter, pairs):
    pairs_df = create_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(fingerprinter.fingerprint(col(name)).alias(name) for name in "ab")
    )
    return np.array(
        fingerprints_df.select(
            fingerprinter.likeness(fingerprints_df.a, fingerprints_df.b)
        ).collect()
    ).ravel()


def jaccard(a, b):
    a, b = ({*zip(*(text.split()[offset:] for offset in range(5)))} for text in (a, b))
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (512, 1), (128, 16)])
def test_jaccard_estimate_is_unbiased(spark, rng, bins, bits):
    pairs = []
    for length in [12, 30, 200, 2000] * 40:
        base_words = words(rng, length)
        prefix_length = rng.randint(length * 6 // 10, length)
        pairs.append(
            (
                " ".join(base_words),
                " ".join(
                    base_words[:prefix_length] + words(rng, length - prefix_length)
                ),
            )
        )
    expected = [jaccard(*pair) for pair in pairs]
    errors = compute_similarities(spark, Fingerprinter(bins, bits), pairs) - expected
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.06


def test_unrelated_texts_have_low_similarity_even_with_one_shingle(spark, rng):
    pairs = [
        (random_text(rng, length), random_text(rng, length))
        for length in [2, 5, 400] * 50
    ]
    similarities = compute_similarities(
        spark, Fingerprinter(), [*pairs, (None, "text")]
    )
    assert similarities.min() == 0 and similarities.max() < 0.08


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [
        *enumerate(edge_case_texts()),
        *((None, text) for text in edge_case_texts()),
    ]
    result_df = Fingerprinter().with_fingerprints(documents(spark, rows))
    fingerprint_by_text = {}
    for row in result_df.collect():
        assert len(row.fingerprint) == 256
        assert (
            fingerprint_by_text.setdefault((row.text or "").strip(), row.fingerprint)
            == row.fingerprint
        )
    assert len(set(fingerprint_by_text.values())) == len(fingerprint_by_text)
    assert "Python" not in get_executed_plan(result_df)


def test_empty_input_and_null_fingerprint(spark):
    fingerprinter = Fingerprinter()
    null_fingerprint = lit(None).cast("string")
    assert fingerprinter.with_fingerprints(documents(spark, [])).collect() == []
    assert spark.range(1).select(
        fingerprinter.likeness(null_fingerprint, null_fingerprint)
    ).collect() == [(None,)]
