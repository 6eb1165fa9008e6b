from itertools import combinations

import numpy as np
import pytest

from cellframe.llm import near_duplicates, shingle_sets
from cellframe.llm.components import connected_components
from cellframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import documents, edge_case_texts, random_text, perturb_words
from tests.support import create_df


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(rows, shingle_size, threshold_percent):
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    def is_near_duplicate(a, b):
        intersection_size = len(a & b)
        return intersection_size and 100 * intersection_size >= threshold_percent * (
            len(a) + len(b) - intersection_size
        )

    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_near_duplicate(shingles[a], shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    )


def with_shuffled_ids(rng, texts):
    return list(zip(rng.sample(range(-500, 10**6), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, rng, width, percent):
    texts = [*edge_case_texts(), None, "", "ONE", "two\twords", "ha ha ha ha ha ha"]
    for length in (8, 40, 120, 600):
        base_text = random_text(rng, length)
        texts += [
            base_text,
            base_text.upper(),
            *(perturb_words(rng, base_text, n % 7) for n in range(14)),
        ]
    for _ in range(25):
        texts.append(perturb_words(rng, texts[-1], 9))
    rows = with_shuffled_ids(rng, texts)
    docs_df = documents(spark, rows)
    groups_df = near_duplicate_groups(
        docs_df, shingle_words=width, threshold=percent / 100
    )
    assert sorted(groups_df.collect()) == brute_force_deduplicate(rows, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    def numbered_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [
        numbered_words("a", 102),
        numbered_words("a", 87),
        numbered_words("b", 102),
        numbered_words("b", 86),
    ]
    docs_df = documents(spark, enumerate(texts))
    groups_df = near_duplicate_groups(docs_df, shingle_words=3, threshold=0.85)
    assert [row.component_id for row in sorted(groups_df.collect())] == [0, 0, 2, 3]


@pytest.mark.usefixtures("no_broadcast")
def test_splits_skewed_buckets_without_losing_matches(spark, rng, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 100)
    texts = [perturb_words(rng, base_text, rng.randint(1, 4)) for _ in range(90)]
    texts += [perturb_words(rng, text, 2) for text in texts[:40]] + [texts[0]] * 30
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(8, 30))}" for _ in range(60)
    ]
    rows = with_shuffled_ids(rng, texts)
    groups_df = near_duplicate_groups(
        documents(spark, rows), shingle_words=3, threshold=0.85
    )
    assert sorted(groups_df.collect()) == brute_force_deduplicate(rows, 3, 85)


def test_prunes_dissimilar_variants_without_cross_block_comparison(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    monkeypatch.setattr(
        near_duplicates, "_across_blocks", lambda *_: pytest.fail("paired")
    )
    base_words = [f"w{n}" for n in range(100)]
    texts = [
        " ".join(
            f"{word}-{variant}" if n % 25 == 10 else word
            for n, word in enumerate(base_words)
        )
        for variant in range(60)
    ]
    docs_df = documents(spark, enumerate(texts))
    assert (
        near_duplicate_groups(docs_df, shingle_words=3, threshold=0.85)
        .where("kept")
        .count()
        == 60
    )


def test_keeps_one_row_per_group(spark, rng):
    a = random_text(rng, 200)
    b = random_text(rng, 200)
    rows = [
        (3, a),
        (3, a),
        (4, perturb_words(rng, a, 1)),
        (None, a),
        (5, b),
        (6, None),
        (7, None),
    ]
    rows += [(8, None), (8, "x"), (9, "")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, a), (3, a), (5, b), (6, None), (7, None), (8, "x"), (9, "")]
    assert (
        deduplicated_df.orderBy("doc_id").select("doc_id", "text").collect() == expected
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_are_dense_unbiased_and_low_variance(size):
    hashes = (
        np.random.default_rng(size).integers(2**63, size=(60, size)).astype(np.uint64)
    )
    left = shingle_sets.compute_similarity_sketches(list(hashes[:, : 3 * size // 4]))
    right = shingle_sets.compute_similarity_sketches(list(hashes[:, size // 4 :]))
    assert (left != shingle_sets.EMPTY_BIN).all()
    jaccard_estimates = (left == right).mean(axis=1)
    binomial_std = 0.5 / np.sqrt(shingle_sets.SKETCH_SIZE)
    assert (
        abs(jaccard_estimates.mean() - 0.5) < 0.015
        and jaccard_estimates.std() < 1.2 * binomial_std
    )


def test_connected_components_on_paths_stars_and_cycles(spark, rng):
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 400)), (500, 500)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, edges, "doc_id bigint, other bigint")
    ).table
    assert sorted(components_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
