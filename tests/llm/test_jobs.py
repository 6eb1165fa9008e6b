"""Test the jobs and pipeline on the sample tables against Python and SQL references."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from cellframe import cli
from cellframe.llm import equivalent_sql, jobs
from cellframe.llm.tables import SCHEMAS
from cellframe.plans.catalog import discover_jobs
from cellframe.sources.tables import table_path
from tests.llm.corpus import documents, edge_case_texts
from tests.llm.test_licenses import words_of
from tests.llm.test_near_duplicates import brute_force_deduplicate
from tests.support import assert_matches_sql, create_df, read_rows


@pytest.fixture(scope="module")
def texts(sample_tables):
    rows = read_rows(sample_tables, "documents")
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


@pytest.fixture(scope="module")
def leaked(sample_tables, texts):
    items = [row["text"] for row in read_rows(sample_tables, "benchmark")]
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.fixture(scope="module")
def toxic(sample_tables):
    return {row["doc_id"]: row["toxic"] for row in read_rows(sample_tables, "labels")}


def test_benchmark_leaks(spark, sample_tables, texts, leaked):
    rows = jobs.benchmark_leaks(spark, sample_tables).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.contaminated} == leaked
    )


def test_toxicity_scores_on_held_out_labels(spark, sample_tables, toxic):
    rows = jobs.toxicity_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in toxic]
    is_correct = [row.predicted == toxic[row.doc_id] for row in held_out_rows]
    assert np.mean(is_correct) > 0.94


def test_archived_pages(spark, sample_tables):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_rows(sample_tables, "pages")
    }
    expected = [
        (page_id, len(data), hashlib.sha1(data).hexdigest())
        for page_id, data in payloads.items()
    ]
    rows = jobs.archived_pages(spark, sample_tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)


def test_license_labels(spark, sample_tables, texts):
    phrase_labels = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    rows = jobs.license_labels(spark, sample_tables).collect()
    assert len(rows) == len(texts) and any("gpl-3" in row.labels for row in rows)
    for row in rows:
        words = words_of(texts[row.doc_id])
        matches = [
            (start, phrase_labels[phrase])
            for start in range(len(words))
            for phrase in {" ".join(words[start : start + n]) for n in (3, 4)}
            & phrase_labels.keys()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_stored_tokens(spark, sample_tables, texts, plain_ids):
    token_ids = [np.array([*plain_ids(text), 2], "<u4") for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert sorted(jobs.stored_tokens(spark, sample_tables).collect()) == list(expected)


def test_near_duplicate_components(spark, sample_tables, texts):
    rows = jobs.near_duplicate_components(spark, sample_tables).collect()
    assert sorted(rows) == brute_force_deduplicate(texts.items(), 3, 85)


@pytest.mark.parametrize("name", ["archived_pages", "near_duplicate_components"])
def test_job_matches_reference_sql(spark, sample_tables, name):
    job = getattr(jobs, name)
    sql = getattr(equivalent_sql, name.upper())
    assert_matches_sql(job(spark, sample_tables), sample_tables, sql)


@pytest.mark.parametrize("job", [jobs.packed_pieces, jobs.stored_tokens])
def test_result_is_recomputed_after_shuffle_output_loss(spark, sample_tables, job):
    result_df = job(spark, sample_tables)
    expected = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_cli_runs_job(spark, sample_tables, tmp_path):
    argv = [
        "run",
        "archived_pages",
        "--tables",
        sample_tables,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(argv, discover_jobs(jobs)) == 0
    assert {path.name for path in tmp_path.iterdir()} == {
        "archives",
        "manifest",
        "result",
    }


def test_each_stage_consumes_previous_stage_output(
    spark, sample_tables, texts, toxic, leaked, tmp_path
):
    pieces_df = corpus_pipeline.run(spark, sample_tables, output_dir=str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    non_toxic_ids, deduplicated_ids, decontaminated_ids = (
        {row.doc_id for row in df.collect()} for df in stage_dfs
    )
    assert (
        np.mean([(doc_id in non_toxic_ids) != label for doc_id, label in toxic.items()])
        > 0.96
    )
    groups = brute_force_deduplicate(
        [(doc_id, texts[doc_id]) for doc_id in non_toxic_ids], 5, 80
    )
    assert deduplicated_ids == {doc_id for doc_id, *_, is_kept in groups if is_kept}
    assert (
        decontaminated_ids
        == deduplicated_ids - leaked
        == {piece.doc_id for piece in pieces_df.collect()}
    )


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(edge_case_texts()), (None, "x"), (3, "one")]]
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    for name in ("labels", "benchmark"):
        create_df(spark, [], SCHEMAS[name]).write.parquet(table_path(tmp_path, name))
    docs_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
    packed_doc_ids = [piece.doc_id for piece in docs_df.where("start = 0").collect()]
    assert sorted(packed_doc_ids, key=str) == sorted(dict(rows), key=str)
