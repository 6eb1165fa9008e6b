"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from tests.support import create_df

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ré zü".split()

# Column names the operators use internally, added to the input to test for name collisions.
CONFLICTING_COLUMNS = (
    "key score shard start words digest component_id count kept text_hash".split()
)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def perturb_words(rng: random.Random, text: str, num_changes: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\n",
        "one",
        "Two WORDS",
        "ÉÀ İ ß 漢字 😀 a\u00a0b \u2003c\u3000 d\x00e\x1f \x85 f",
        "it's  we'll\n\n they've!? 12.5% <|endoftext|> end \n",
        "a" * 20_000,
        "\x00" * 30,
        "ha " * 5_000,
        random_text(random.Random(0), 160_000),
    ]


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows with conflicting extra columns."""
    docs_df = create_df(spark, list(rows), "doc_id bigint, text string")
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    ).repartition(3)
