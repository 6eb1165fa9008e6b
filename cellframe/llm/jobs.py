"""Jobs that apply the corpus operators to full tables. Each takes ``(spark, tables_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    expr,
    length,
    sha1,
    sort_array,
    when,
)

from cellframe.llm.decontamination import ContaminationDetector
from cellframe.llm.license_notices import NOTICE_TEMPLATES, PHRASE_TEMPLATES
from cellframe.llm.licenses import scan_licenses
from cellframe.llm.near_duplicates import near_duplicate_groups
from cellframe.llm.packing import pack_documents
from cellframe.llm.tables import read_table
from cellframe.llm.token_store import write_token_store
from cellframe.llm.tokens import default_tokenizer_path
from cellframe.llm.toxicity import ToxicityModel, fit_toxicity
from cellframe.llm.url_filter import UrlRule, classify_urls
from cellframe.llm.warc import read_archives, write_archives
from cellframe.operators.skew import join_broadcast_or_salted

TOXIC_SCORE = 0.3

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    report = ContaminationDetector().report(docs, benchmark)
    return report.withColumn(
        "item_ids", concat_ws(",", col("item_ids").cast("array<string>"))
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the 25% whose labels are held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    score = train_toxicity_model(docs, tables_dir).score("text")
    scored_docs = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= TOXIC_SCORE).cast("int")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page using the crawl's URL rules, falling back to host reputation."""
    return classify_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each chunk."""
    return pack_with_checksums(read_table(spark, tables_dir, "documents"))


def archived_pages(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    manifest = write_archives(
        read_table(spark, tables_dir, "pages"), output_dir=output_dir
    )
    return read_archives(manifest).select(
        "page_id",
        coalesce(length("payload").cast("bigint"), "stated_bytes").alias(
            "payload_bytes"
        ),
        coalesce(sha1("payload"), "stated_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes.

    The ``base`` columns cover only exact matches of the short license phrases. ``labels`` also
    includes matches of the longer notices, and ``score`` is the highest span similarity.
    """
    scan = scan_licenses(
        read_table(spark, tables_dir, "documents"), PHRASE_TEMPLATES + NOTICE_TEMPLATES
    )

    def when_phrase_match(column: str) -> Column:
        return when(col("template") < len(PHRASE_TEMPLATES), col(column))

    def concat_distinct(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    match_stats = scan.spans.groupBy("document").agg(
        count(when_phrase_match("label")).alias("n_base"),
        F.min(when_phrase_match("first_word")).alias("first_word"),
        F.max(when_phrase_match("first_word")).alias("last_word"),
        concat_distinct(when_phrase_match("label")).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    labelled_docs = join_broadcast_or_salted(
        scan.documents, match_stats, ["document"], ["document"], "left"
    )
    with_defaults = labelled_docs.fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )
    return with_defaults.select("document.doc_id", "n_words", *match_stats.columns[1:])


def stored_tokens(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read each back by key, and checksum its token ids."""
    docs = read_table(spark, tables_dir, "documents")
    store = write_token_store(
        docs, default_tokenizer_path(), end_id=2, output_dir=output_dir
    )
    return store.read(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def train_toxicity_model(docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the stored labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, tables_dir, "labels")
    return fit_toxicity(docs, labels.where(~_is_held_out()))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences and replace each chunk's token ids with a checksum."""
    chunks = pack_documents(docs, default_tokenizer_path(), end_id=0, window=1024)
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")
