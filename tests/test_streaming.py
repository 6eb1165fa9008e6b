"""Streaming results must match batch results regardless of arrival order, batching or restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest

from cellframe.plans.catalog import load_reference_sql, jobs
from cellframe.sources.tables import FILES_PER_BATCH_SETTING, table_path
from cellframe.streaming.state import NumberedListStore
from cellframe.streaming.store import KeyedTable
from tests.awkward import TABLE_ROWS, build_arrow_table, at
from tests.support import assert_matches_sql, create_df

STREAM_SOURCE_TABLES = {
    "stream_study_totals": "study_log",
    "stream_order_state": "order_log",
    "stream_kelvin_daily": "temperatures",
    "stream_polygon_latest": "polygon_frames",
    "stream_roster_seats": "enrolments",
    "stream_cell_updates": "cell_updates",
}


class FileStreamSource:
    """A copy of the input tables with one replaced by a directory that receives new files."""

    def __init__(self, tables_dir, table, target_dir):
        shutil.copytree(
            tables_dir, target_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        (target_dir / f"{table}.parquet").mkdir()
        self.tables_dir = str(target_dir)
        self.table = table
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        path = f"{table_path(self.tables_dir, self.table)}/part-{self.files}.parquet"
        pq.write_table(build_arrow_table(self.table, rows), path)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_resumes_after_stop_and_crash(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    source = FileStreamSource(
        awkward_tables, STREAM_SOURCE_TABLES[name], tmp_path / "tables"
    )
    rows = random.Random(1).sample(
        TABLE_ROWS[source.table], len(TABLE_ROWS[source.table])
    )

    def run_and_check():
        result_df = jobs()[name](
            spark, source.tables_dir, output_dir=str(tmp_path / "output")
        )
        assert_matches_sql(result_df, source.tables_dir, load_reference_sql()[name])

    source.deliver(rows[0::3])
    run_and_check()

    original_upsert = KeyedTable.upsert

    def crash_after_writing(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        raise OSError("lost before the batch was acknowledged")

    source.deliver(rows[1::3] + rows[:1])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost before"):
        patch.setattr(KeyedTable, "upsert", crash_after_writing)
        run_and_check()

    source.deliver(rows)
    run_and_check()
    run_and_check()


def test_late_enrolments_renumber_seats(spark, awkward_tables, tmp_path):
    source = FileStreamSource(awkward_tables, "enrolments", tmp_path / "tables")
    for hours in ([5, 9], [12], [7, 5], [0]):
        source.deliver(
            [(hour, "A", None, f"name {hour}", None, None, at(hour)) for hour in hours]
        )
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH_SETTING, "1")
    seats_df = jobs()["stream_roster_seats"](
        session, source.tables_dir, output_dir=str(tmp_path)
    )
    assert [row.enrolment_id for row in seats_df.orderBy("seat").collect()] == [
        0,
        5,
        7,
        9,
        12,
    ]
    assert len(list((tmp_path / "seats").glob("changes_*"))) == 4


def test_batch_reads_only_affected_buckets(spark, tmp_path):
    def create_enrolments_df(*rows):
        return create_df(spark, rows, "course string, at int")

    store = NumberedListStore(
        create_enrolments_df(), str(tmp_path / "seats"), ["course"], ["at"], "seat"
    )
    store.insert(create_enrolments_df(("A", 1), ("A", 5), ("B", 2), ("C", 3)), 0)
    (bucket,) = create_enrolments_df(("A", 0)).select(store.rows.bucket()).first()
    other_bucket_files = [
        f for f in tmp_path.rglob("*.parquet") if f.parent.name != f"_bucket={bucket}"
    ]
    assert len(other_bucket_files) == 4
    for file in other_bucket_files:
        file.write_bytes(b"made unreadable for the test")

    store.insert(create_enrolments_df(("A", 4)), 1)
    store.insert(create_enrolments_df(("A", 9)), 2)
    seats_df = store.rows.read(only=f"_bucket = {bucket}").select("at", "seat")
    assert sorted(seats_df.collect()) == [(1, 0), (4, 1), (5, 2), (9, 3)]


def test_compaction_deletes_only_parts_written_by_same_instance(spark, tmp_path):
    batch_dfs = [
        create_df(spark, [(batch_id, batch_id)], "key int, value int")
        for batch_id in range(4)
    ]
    previous_table, table = (
        KeyedTable(spark, str(tmp_path), batch_dfs[0].schema, ["key"], compact_every=2)
        for _ in range(2)
    )
    previous_table.upsert(batch_dfs[0], 0)
    for batch_id in (1, 2, 3):
        table.upsert(batch_dfs[batch_id], batch_id)
    parts = {part_dir.name.rpartition("_")[0] for part_dir in tmp_path.glob("[cm]*")}
    assert parts == {"changes_0", "merged_1", "changes_2", "changes_3", "merged_3"}
    assert (table.read().count(), table.read(before=3).count()) == (4, 3)


def test_rejected_updates_are_quarantined_once(spark, awkward_tables, tmp_path):
    jobs()["stream_cell_updates"](spark, awkward_tables, output_dir=str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine" / "changes_*"))
    assert sorted(row.update_id for row in rejected_df.collect()) == [5, 6, 7, 8, 9, 10]


def test_keyed_table_upserts_compacts_and_ignores_uncommitted_writes(spark, tmp_path):
    def create_key_value_df(*pairs):
        return create_df(spark, pairs, "key int, value string")

    table = KeyedTable(
        spark, str(tmp_path), create_key_value_df().schema, ["key"], compact_every=2
    )
    assert table.is_empty() and table.read().count() == 0
    table.initialize(create_key_value_df((1, "start"), (2, "start")))
    table.initialize(create_key_value_df((1, "too late")))
    for batch_id in (0, 1, 1, 2):
        table.upsert(
            create_key_value_df((2, f"batch {batch_id}"), (3 + batch_id, "new")),
            batch_id,
        )
    create_key_value_df((1, "half written")).write.parquet(
        str(tmp_path / "changes_3_unfinished")
    )

    assert dict(table.read().collect()) == {
        1: "start",
        2: "batch 2",
        3: "new",
        4: "new",
        5: "new",
    }
    assert dict(table.read(before=1).collect()) == {1: "start", 2: "batch 0", 3: "new"}
    scanned_parts = {
        path.split("/")[-2].rpartition("_")[0] for path in table.read().inputFiles()
    }
    assert scanned_parts == {"base_-1", "merged_1", "changes_2"}
