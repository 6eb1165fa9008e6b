"""The hosts and pages in these tests are synthetic."""

import numpy as np
import pytest

from cellframe.llm.jobs import URL_RULES
from cellframe.llm.url_filter import (
    UrlRule,
    build_host_edges,
    classify_urls,
    compute_host_reputation,
)
from tests.support import create_df, get_executed_plan


def pages(spark, rows):
    df = create_df(spark, rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS host", "2 AS path", "3 AS ruling", "4 AS trust")


def html_with_links(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://Example.COM/en/A?q=/x#y": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://É.net/fr/://b/": ("É.net", "/fr/://b/", "net/fr/", "block"),
        "http://b.com?x=/en/": ("b.com", "", None, "allow"),
        "http://b.net:80/es/": ("b.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = classify_urls(
        pages(spark, [(n, url, None) for n, url in enumerate(cases)]), URL_RULES
    )
    actual = classified.orderBy("page_id").select("host", "path", "rule", "verdict")
    assert actual.collect() == list(cases.values())
    assert "Python" not in get_executed_plan(classified)


def test_trust_propagates_forward_and_distrust_backward(spark):
    rows = [
        (0, "http://library.test/", html_with_links("cited.test")),
        (1, "http://cited.test/", html_with_links("best-casino.test")),
        (2, "http://best-casino.test/", html_with_links("victim.test")),
        (3, "http://promoter.test/", html_with_links("best-casino.test") * 5000),
        (None, "http://victim.test/", ""),
        (None, "http://victim.test/", ""),
    ]
    classified = classify_urls(
        pages(spark, rows), [UrlRule("allow", "library.test")]
    ).collect()
    assert len(classified) == len(rows)
    blocked = {row.host for row in classified if row.verdict == "block"}
    assert blocked == {"best-casino.test", "promoter.test"}


def test_edges_connect_linked_hosts_and_subdomains_to_parent_domain(spark):
    html = "<A class=x HREF='//B.test/'><a href=/local><a href=http://c.test><img src='//d.test'>"
    rows = [
        ("a.test", html),
        ("www.shop.co.uk", None),
        ("shop.co.uk", ""),
        ("10.0.0.1", ""),
    ]
    assert sorted(
        build_host_edges(create_df(spark, rows, "host string, html string")).collect()
    ) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
        ("shop.co.uk", "www.shop.co.uk"),
        ("www.shop.co.uk", "shop.co.uk"),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_scores_match_exact_pagerank_solution(spark):
    adjacency = np.random.default_rng(3).random((20, 20)) < 0.15
    edges = create_df(
        spark,
        np.argwhere(adjacency).astype(str).tolist(),
        "source string, target string",
    )
    seeds = create_df(
        spark, [("0", True), ("1", True), ("2", False)], "host string, trusted boolean"
    )
    actual = np.zeros((20, 2))
    for host, *scores in compute_host_reputation(
        edges, seeds, damping=0.3, tolerance=1e-3
    ).collect():
        actual[int(host)] = scores
    for scores, links, seed_ids in zip(
        actual.T, (adjacency, adjacency.T), ([0, 1], [2])
    ):
        transitions = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(20) - 0.3 * transitions.T, 0.7 * np.isin(range(20), seed_ids)
        )
        assert np.abs(scores - expected).sum() <= 1e-3 * len(seed_ids)


def test_handles_empty_pages_and_rules(spark):
    assert classify_urls(pages(spark, []), []).collect() == []
