"""The abusive texts in these tests are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from cellframe.llm.boosting import BoostedTrees, Calibration
from cellframe.llm.toxicity import fit_toxicity
from cellframe.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    extract_dense_features,
)
from tests.llm.corpus import documents, edge_case_texts, random_text, words
from tests.support import create_df


def labels(spark, rows):
    return create_df(spark, list(rows), "doc_id bigint, toxic int")


def scores(model, docs):
    return [
        row[0] for row in docs.orderBy("doc_id").select(model.score("text")).collect()
    ]


def abusive(rng):
    """Generate text with known insults, or inflected ones that must be learned from the labels."""
    stems = rng.choice([["idiot ", "m0r0n ", "LOSER "], ["grux", "vorth"]])
    tokens = words(rng, rng.randint(10, 150))
    tokens += [
        rng.choice(stems) + suffix for suffix in words(rng, 2 + len(tokens) // 40)
    ]
    return " ".join(rng.sample(tokens, len(tokens)))


def test_dense_features_match_hand_computed_values():
    texts = pa.array(["You STUP1D gruxel!! a b c d e f vorth", None, "idiot", "you"])
    rows = extract_dense_features(texts, Lexicon(strong=["grux"], weak=["vorth "]))
    first, empty, insult, _ = (dict(zip(FEATURE_NAMES, row)) for row in rows)
    assert first == pytest.approx(
        {
            "words": 10,
            "word_length": 3.7,
            "abusive": 2,
            "abusive_density": 0.2,
            "suspect": 3,
            "suspect_density": 0.3,
            "aimed": 2,
            "aimed_density": 0.2,
            "burst": 2,
            "insult_density": 0.1,
            "strong_density": 0.1,
            "weak_density": 0.1,
            "second_person_density": 0.1,
            "obfuscated_density": 0.1,
            "obfuscated_abuse_density": 0.1,
            "capitals": 6 / 37,
            "punctuation": 2 / 37,
            "exclamations": 2 / 37,
        }
    )
    assert not any(empty.values())
    assert (insult["abusive"], insult["aimed"]) == (1, 0)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(features[:2000], targets[:2000].astype(float))
    assert np.mean((trees.margins(features[2000:]) > 0) == targets[2000:]) > 0.96


def test_calibration_pools_adjacent_violators():
    calibration = Calibration.fit(
        np.array([1, 2, 3, 4, 4, 5.0]), np.array([0, 1, 0, 1, 1, 1.0])
    )
    assert calibration.chances(np.array([-9, 1, 2.5, 9])).tolist() == [0, 0, 0.5, 1]


def test_classifies_held_out_documents(spark, rng):
    toxic = np.arange(900) % 6 == 0
    texts = [
        abusive(rng) if flag else random_text(rng, rng.randint(1, 150))
        for flag in toxic
    ]
    docs = documents(spark, enumerate(texts))
    label_rows = [
        *enumerate(toxic[:600].astype(int).tolist()),
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    model = fit_toxicity(
        docs.union(docs.limit(50)), labels(spark, label_rows), max_examples=500
    )
    assert np.mean((np.array(scores(model, docs)) >= 0.3)[600:] == toxic[600:]) > 0.98
    assert model.clean(docs, 0.3).columns == docs.columns

    edge_scores = scores(model, documents(spark, enumerate(edge_case_texts())))
    assert edge_scores[0] == edge_scores[1] and all(
        0 <= score < 0.3 for score in edge_scores
    )


def test_benign_words_sharing_a_prefix_with_insults_are_not_flagged(spark, rng):
    def make_text(vocabulary):
        tokens = words(rng, 60) + rng.choices(vocabulary, k=4)
        return " ".join(rng.sample(tokens, len(tokens)))

    toxic = [int(n % 5 == 0) for n in range(400)]
    insults = ["trash", "moron", "disgusting"]
    benign = ["travel", "more", "distance"]
    texts = [make_text(insults) if flag else random_text(rng, 64) for flag in toxic]
    model = fit_toxicity(
        documents(spark, enumerate(texts)), labels(spark, enumerate(toxic))
    )
    toxic_score, benign_score = scores(
        model, documents(spark, enumerate(map(make_text, (insults, benign))))
    )
    assert benign_score < 0.3 <= toxic_score


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, known):
    docs = documents(spark, enumerate([None, "you idiot"]))
    model = fit_toxicity(docs, labels(spark, known))
    assert scores(model, docs) == [0, 0]
    assert model.clean(documents(spark, []), 0.3).collect() == []
