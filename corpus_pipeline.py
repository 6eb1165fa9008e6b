"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs_df, sf_dir)``, where ``sf_dir`` is the directory of the corpus
tables, and processes the full output of the previous stage. Each result is written to Parquet and
read back, so executor loss only recomputes part of one stage and intermediate outputs can be
inspected.

All stages process texts without truncation and return empty output for empty input. The three
filter stages pass all columns through unchanged, regardless of their names. Duplicate rows are kept
or dropped together, except in near-duplicate removal, which keeps only one.
"""

from pyspark.sql import DataFrame, SparkSession

from cellframe.llm.decontamination import ContaminationDetector
from cellframe.llm.jobs import TOXIC_SCORE, pack_with_checksums, train_toxicity_model
from cellframe.llm.near_duplicates import drop_near_duplicates
from cellframe.llm.tables import read_table
from cellframe.sources.storage import JobOutput


def remove_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on ``labels``. NULL text is treated as empty."""
    return train_toxicity_model(docs_df, sf_dir).clean(docs_df, TOXIC_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_duplicates(docs_df, shingle_words=5, threshold=0.8)


def remove_leaks(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from ``benchmark``. Rows with NULL text are kept."""
    return ContaminationDetector().clean(
        docs_df, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the segments. NULL text yields only the EOS token."""
    return pack_with_checksums(docs_df)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_leaks),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing one table per stage, and return the final table."""
    output = JobOutput(spark, "corpus_pipeline", output_dir)
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = output.write(name, stage(spark, docs_df, sf_dir))
    return docs_df
