"""URL filtering with allow/block rules and reputation propagated over the host link graph.

Good sites rarely link to bad ones, so personalised PageRank propagates trust along links from
trusted seeds, and distrust along reversed links from blocked seeds to penalise linking to spam. A
host whose distrust exceeds its trust by a threshold is blocked, unless a rule matches the URL.
"""

from collections.abc import Sequence
from math import ceil, log
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from cellframe.llm.columns import ascii_lower, null_to_empty
from cellframe.operators.frames import union_all
from cellframe.operators.skew import MeasuredLookup, join_broadcast_or_salted
from cellframe.sources.storage import checkpoint

# A host becomes a blocked seed if one of these words is a component of its name.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# The registered domain: two labels, or three under a country-code suffix such as co.uk.
REGISTERED_DOMAIN_PATTERN = (
    r"\.([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z]+))(?::\d+)?$"
)
COUNTRY_SUFFIX_PATTERN = r"^(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"


class UrlRule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    seeds: DataFrame | None = None,
    threshold: float = 0.02,
    damping: float = 0.5,
) -> DataFrame:
    """Compute ``host, path, rule, verdict, trust, distrust`` for each ``page_id, url, html`` row.

    The longest matching rule applies, with ties going to the first. If none matches, the host's
    reputation is used. ``seeds`` has the columns ``host, trusted``. By default a host is a seed if
    the rules allow or block most of its pages, and a blocked seed if its name has a spam word.

    A URL that is NULL or has no ``://`` has an empty host and path. It is allowed, as is any host
    unreachable from the seeds. NULL html has no links, and duplicate links count once. Every row
    gets a verdict regardless of its id, and other columns are ignored.
    """
    parsed = pages.select(
        "page_id",
        ascii_lower(regexp_extract(null_to_empty("url"), "://([^/?#]*)", 1)).alias(
            "host"
        ),
        regexp_extract(null_to_empty("url"), "://[^/?#]*([^?#]*)", 1).alias("path"),
        "html",
    ).withColumn("ruling", _match_rule(rules))
    pages_with_host = parsed.where("host != ''")
    seeds = _default_seeds(pages_with_host) if seeds is None else seeds
    scores = compute_host_reputation(
        build_host_edges(pages_with_host), seeds, damping=damping
    )

    scored = join_broadcast_or_salted(
        parsed.drop("html"), scores, ["host"], ["page_id", "path"], "left"
    )
    is_distrusted = col("distrust") - col("trust") >= threshold
    verdict = coalesce(
        "ruling.verdict", when(is_distrusted, "block").otherwise("allow")
    )
    return scored.fillna(0.0, ["trust", "distrust"]).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build the distinct ``source, target`` edges between hosts from ``host, html`` rows.

    In addition to its hyperlinks, a subdomain has edges to and from its registered domain, so
    hosts with the same owner share some of their reputation.
    """
    host = col("host")
    domain = regexp_extract("host", REGISTERED_DOMAIN_PATTERN, 1)
    domain = when(~domain.rlike(COUNTRY_SUFFIX_PATTERN), domain)

    def make_edge(source: Column, target: Column) -> Column:
        return struct(source.alias("source"), target.alias("target"))

    linked_hosts = array_distinct(
        regexp_extract_all(null_to_empty("html"), lit(LINK_HOST_PATTERN), 1)
    )
    links = transform(linked_hosts, lambda target: make_edge(host, ascii_lower(target)))
    edges = pages.select(
        inline(concat(links, array(make_edge(host, domain), make_edge(domain, host))))
    )
    return edges.where("source != target AND source != '' AND target != ''").distinct()


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, *, damping: float = 0.5, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed.

    Each seed starts with a mass of 1, so scores do not shrink as the graph grows. In each
    iteration a host retains ``1 - damping`` of its incoming mass and splits the rest among its
    neighbours. Both scores propagate in the same join, until the residual fraction of the mass
    is at most ``tolerance``.
    """
    forward = edges.select(lit(True).alias("trusted"), "source", "target")
    backward = edges.select(lit(False), "target", "source")
    adjacency = checkpoint(forward.union(backward).toDF("trusted", "host", "neighbour"))
    join_keys = ["trusted", "host"]
    adjacency = checkpoint(
        join_broadcast_or_salted(
            adjacency, adjacency.groupBy(*join_keys).count(), join_keys, ["neighbour"]
        )
    )

    frontiers = [
        MeasuredLookup.of(
            seeds.select(*join_keys).dropna().distinct().withColumn("mass", lit(1.0))
        )
    ]
    while frontiers[-1].rows and len(frontiers) < ceil(log(tolerance, damping)):
        contributions = frontiers[-1].joined_to(adjacency, join_keys, ["neighbour"])
        by_neighbour = contributions.groupBy("trusted", col("neighbour").alias("host"))
        mass = F.sum(damping * col("mass") / col("count"))
        frontiers.append(MeasuredLookup.of(by_neighbour.agg(mass.alias("mass"))))

    def sum_retained_mass(condition: Column) -> Column:
        return (1 - damping) * F.sum(when(condition, col("mass")).otherwise(0.0))

    by_host = union_all([frontier.table for frontier in frontiers]).groupBy("host")
    trusted = col("trusted")
    return by_host.agg(
        sum_retained_mass(trusted).alias("trust"),
        sum_retained_mass(~trusted).alias("distrust"),
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule, verdict`` struct of the longest match on host and path, or NULL."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _default_seeds(pages: DataFrame) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling.verdict") == verdict) > count("*")

    has_spam_word = col("host").rlike(f"(^|[.-])({'|'.join(SPAM_WORDS)})([.-]|$)")
    trusted = when(has_spam_word | has_majority("block"), False).when(
        has_majority("allow"), True
    )
    return pages.groupBy("host").agg(trusted.alias("trusted"))
