"""Schemas and reader for the corpus tables, stored at ``<tables_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cellframe.sources.tables import table_path

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
