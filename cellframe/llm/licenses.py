"""Detect exact and fuzzy matches of license notices using diagonal voting.

Each word trigram in a document is hashed and joined to its occurrences in the templates. Each hit
votes for a *diagonal*: its position in the document minus its position in the template. An exact
copy puts all its votes on one diagonal. Each inserted or deleted word shifts the remaining hits to
an adjacent diagonal, so nearby diagonals are merged. Each merged span is then verified by its
word-level edit distance from the template.

Document text is scanned once and never shuffled: each hit includes a few words of context, from
which the spans are reconstructed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    levenshtein,
    lit,
    raise_error,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cellframe.llm.columns import ascii_lower, bind_once, row_key, select_doc_texts
from cellframe.llm.license_notices import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from cellframe.operators.frames import evaluate_once
from cellframe.operators.skew import MeasuredLookup, join_broadcast_or_salted
from cellframe.sources.storage import checkpoint

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Maximum distance between diagonals that are merged.
MAX_DIAGONAL_DRIFT = 6
# Context words kept on each side of a hit. Words outside every hit's context count as mismatches.
CONTEXT_WORDS = 4

# For edit distance, each word is encoded as one CJK character based on its first template position.
FIRST_LETTER, MAX_TEMPLATE_WORDS = 0x4E00, 20_000


class LicenseScanResult(NamedTuple):
    """The output of a license scan. ``document`` is a struct of ``doc_id`` and the text hash.

    ``documents`` contains ``document, n_words`` for each input row. ``spans`` contains
    ``document, template, label, first_word, last_word, similarity`` for each matched notice, where
    ``template`` is an index into the template list and word positions are zero-based.
    """

    documents: DataFrame
    spans: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASE_TEMPLATES + NOTICE_TEMPLATES,
) -> LicenseScanResult:
    """Search the full text of documents (``doc_id, text``) for templates of at least three words.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each
    exact match produces its own span, even if it overlaps another. NULL or empty text has no words.
    Each row is evaluated on its own text, even if its id is NULL or duplicated, and identical rows
    share their spans. Extra columns are ignored, and empty input produces empty output.
    """
    catalog = MeasuredLookup.of(_build_template_catalog(docs.sparkSession, templates))
    hits = checkpoint(_find_ngram_hits(select_doc_texts(docs), catalog.table))
    documents = hits.where("place = -1").select("document", "n_words")
    max_template_length = min(
        max((len(template.text) for template in templates), default=0),
        MAX_TEMPLATE_WORDS,
    )
    candidates = _merge_diagonals(hits.where("template IS NOT NULL"))
    return LicenseScanResult(
        documents, _verify_candidates(candidates, catalog, max_template_length)
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(ascii_lower(col(text_col)), lit(WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame, start_pos: int) -> DataFrame:
    """Emit one row per position (``place``) from ``start_pos``, with its n-gram hash (``gram``)."""
    last_pos = greatest(size("words") - NGRAM_SIZE, lit(start_pos))
    exploded = df.withColumn("place", explode(sequence(lit(start_pos), last_pos)))
    ngram_words = (get("words", col("place") + offset) for offset in range(NGRAM_SIZE))
    return exploded.withColumn("gram", xxhash64(*ngram_words))


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    schema = "template int, label string, text string, min_similarity double"
    templates_df = spark.createDataFrame(
        [(i, *template) for i, template in enumerate(templates)], schema
    )
    has_valid_length = size(_words("text")).between(NGRAM_SIZE, MAX_TEMPLATE_WORDS)
    length_error = raise_error(
        f"a template needs {NGRAM_SIZE} to {MAX_TEMPLATE_WORDS} words"
    )
    words = when(has_valid_length, _words("text")).otherwise(length_error)
    return templates_df.coalesce(1).withColumn("words", words).drop("text")


def _find_ngram_hits(texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the n-grams that match a template, plus a sentinel row per document at position -1."""
    n_words = size("words")
    max_edits = floor(n_words * (1 - col("min_similarity")) + 1e-9)
    template_ngrams = _explode_ngrams(catalog, 0).select(
        "gram",
        "template",
        col("place").alias("template_place"),
        (n_words - (NGRAM_SIZE - 1)).alias("all_votes"),
        # Each edit invalidates at most NGRAM_SIZE n-grams.
        (n_words + 1 - NGRAM_SIZE * (max_edits + 1)).alias("needed_votes"),
    )
    tokenized = evaluate_once(texts, document=row_key(), words=_words("text"))
    joined = join_broadcast_or_salted(
        _explode_ngrams(tokenized, -1),
        template_ngrams,
        ["gram"],
        ["document", "place"],
        "left",
    )
    context_offsets = range(-CONTEXT_WORDS, NGRAM_SIZE + CONTEXT_WORDS)
    return joined.where("template IS NOT NULL OR place = -1").select(
        "document",
        n_words.cast("bigint").alias("n_words"),
        "place",
        (col("place") - col("template_place")).alias("diagonal"),
        "template",
        "all_votes",
        "needed_votes",
        when(
            col("place") >= 0,
            array(*(get("words", col("place") + offset) for offset in context_offsets)),
        ).alias("context"),
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals and return the sorted ``hits`` of each group with enough votes."""
    group_keys = ["document", "template", "all_votes", "needed_votes"]
    hit = struct("place", "diagonal", "context")
    diagonals = hits.groupBy(*group_keys, "diagonal").agg(
        collect_set(hit).alias("hits")
    )
    diagonals = diagonals.withColumn("is_full", size("hits") == col("all_votes"))

    diagonal_window = Window.partitionBy(*group_keys, "is_full").orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    starts_run = when(~col("is_full") & (drift <= MAX_DIAGONAL_DRIFT), 0).otherwise(1)
    runs = diagonals.withColumn("starts_run", starts_run)
    runs = runs.withColumn("run", F.sum("starts_run").over(diagonal_window))
    sorted_hits = sort_array(flatten(collect_list("hits"))).alias("hits")
    merged = runs.groupBy(*group_keys, "is_full", "run").agg(sorted_hits)
    return merged.where("size(hits) >= needed_votes")


def _verify_candidates(
    candidates: DataFrame, catalog: MeasuredLookup, max_template_length: int
) -> DataFrame:
    hits = col("hits")
    template_length = size("words")
    first_hit = hits[0]
    last_hit = element_at(hits, -1)
    start = first_hit.diagonal
    end = last_hit.diagonal + template_length

    def take_context_until_next_hit(hit: Column, hit_index: Column) -> Column:
        n_words = coalesce(
            get(hits, hit_index + 1).place - hit.place, size(hit.context)
        )
        return transform(
            array_repeat(lit(0), n_words), lambda _, i: get(hit.context, i)
        )

    def slice_span(context_words: Column) -> Column:
        offset = start - (first_hit.place - CONTEXT_WORDS)
        placeholders = array_repeat(lit(0), end - start)
        return transform(placeholders, lambda _, i: get(context_words, offset + i))

    def encode_as_chars(words: Column) -> Column:
        alphabet = split(
            lit(
                " ".join(chr(FIRST_LETTER + i) for i in range(max_template_length + 1))
            ),
            " ",
        )
        word_ids = transform(
            words, lambda word: array_position("words", word).cast("int")
        )
        return array_join(
            transform(word_ids, lambda word_id: alphabet[coalesce(word_id, lit(0))]), ""
        )

    span_words = bind_once(
        flatten(transform(hits, take_context_until_next_hit)), slice_span
    )
    edit_distance = levenshtein(
        encode_as_chars(span_words), encode_as_chars(col("words"))
    )
    with_templates = catalog.joined_to(candidates, ["template"], ["document"])
    scored = evaluate_once(
        with_templates, similarity=1 - edit_distance / template_length
    )
    return scored.where("similarity >= min_similarity - 1e-9").select(
        "document",
        "template",
        "label",
        greatest(start, lit(0)).cast("bigint").alias("first_word"),
        (last_hit.place + (NGRAM_SIZE - 1)).cast("bigint").alias("last_word"),
        "similarity",
    )
