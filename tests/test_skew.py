"""Test data skew handling with a hot key that holds a third of the rows.

Results must stay exact, and the hot key's rows must not end up in a single partition.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    size,
    spark_partition_id,
    struct,
    to_json,
)

from cellframe import Tensor
from cellframe.operators import ordered, records, skew, smoothing
from cellframe.operators.alignment import broadcast_align
from cellframe.operators.pairs import OperandPairs

NUM_ROWS = 600_000
NUM_TASKS = 32


@pytest.fixture
def fixed_tasks(spark):
    """Mimic a large cluster shuffle: disable AQE to prevent runtime broadcasts and partition coalescing."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def assert_balanced(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.17 * sum(partition_sizes)


def assert_same_digest(actual_df, expected_df):
    def compute_digest(df):
        return df.agg(
            count("*"), F.sum(F.hash(to_json(struct(*actual_df.columns))))
        ).first()

    assert tuple(compute_digest(actual_df)) == tuple(compute_digest(expected_df))


@pytest.fixture
def events(spark):
    """Return skewed events. The hot key is NULL, and all of its events have the same timestamp."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, string(id % 5000)) AS key",
        "timestamp_ntz'2026-01-01 00:00:00.000007' + make_dt_interval(id % 3 * id % 11) AS at",
        "nullif(id % 7 - 2, 0) AS amount",
        "if(id % 90001 = 3, id, NULL) AS rare",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(events, fixed_tasks, keys):
    order_cols = ["at", "id"]
    result = ordered.with_running_aggregates(
        events,
        keys,
        order_cols,
        sums={"total": col("amount")},
        latest={"seen": col("rare")},
    )
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    running_total = coalesce(F.sum("amount").over(window), lit(0))
    last_non_null = last("rare", True).over(window)
    assert_same_digest(
        result, events.withColumns({"total": running_total, "seen": last_non_null})
    )
    assert_balanced(result.where("total IS NOT NULL"))


def test_plan_scales_to_thousands_of_split_points(events, monkeypatch):
    monkeypatch.setattr(ordered, "DRAW_EVERY", 4)
    monkeypatch.setattr(ordered, "DRAWS_PER_TASK", 10_000)
    assert ordered.sample_split_points(events, ["key"], ["id"]).length > 4096
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    assert_same_digest(
        ordered.with_row_number(events, ["key"], ["id"], "n"),
        events.withColumn("n", row_number),
    )


def test_take_until_first_error_truncates_hot_key(events):
    events_with_errors = events.withColumn(
        "error", expr("if(id IN (450000, 450003, 1), 'bad', NULL)")
    )
    result = ordered.take_until_first_error(events_with_errors, ["key"], ["id"])
    expected = events_with_errors.where(
        "if(key IS NULL, id <= 450000, key != '1' OR id = 1)"
    ).withColumn(
        "step", F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    assert_same_digest(result, expected)


def test_pages_concatenate_in_order(events):
    pages = ordered.collect_pages(events, ["key"], ["id"], col("id"), page_size=1000)
    assert pages.agg(F.max(size("items"))).first()[0] == 1000
    hot_key_row = ordered.concat_pages(pages, ["key"]).where("key IS NULL").first()
    assert hot_key_row["items"] == list(range(0, NUM_ROWS, 3))


def test_match_records_spreads_hot_key_across_partitions(events, fixed_tasks):
    matched_df = records.match_records(events, "id", events, "id", ["key"])
    window = Window.partitionBy("key")
    expected_cols = {
        "matches": count("*").over(window),
        "first_id": F.min("id").over(window),
    }
    assert_same_digest(matched_df, events.withColumns(expected_cols))
    assert_balanced(matched_df.where("matches > 0"))


def test_salted_left_join_keeps_unmatched_rows(spark, events, fixed_tasks):
    lookup_df = spark.range(100).selectExpr("string(id) AS key", "id AS found")
    joined_df = skew.join_salted(events, lookup_df, ["key"], ["id"], "left")
    assert_same_digest(joined_df, events.join(lookup_df, "key", "left"))
    assert_balanced(joined_df)


@pytest.mark.parametrize(("words", "most"), [(skew.SIEVE_WORDS, 0.11), (2, 1)])
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    keys_df = spark.range(0, NUM_ROWS, 10).selectExpr("int(id) AS id")
    filtered_df = skew.prefilter_by_bitmap(
        spark.range(NUM_ROWS), keys_df.union(keys_df), ["id"]
    )
    assert (
        filtered_df.where("id % 10 = 0").count() == NUM_ROWS // 10
        and filtered_df.count() <= most * NUM_ROWS
    )


def test_expand_range_spreads_single_row_across_partitions(spark, fixed_tasks):
    counts_df = spark.range(1).selectExpr(f"explode(array(-1, 0, 1, {NUM_ROWS})) AS n")
    expanded_df = skew.expand_range(counts_df, "n", "k")
    assert_same_digest(
        expanded_df,
        counts_df.where("n > 0").selectExpr("n", "explode(sequence(0, n - 1)) AS k"),
    )
    assert_balanced(expanded_df)


def make_skewed_matrices(spark, width):
    """Build a tensor where matrix -1 has the given width and a third of the cells; all others are 1x1."""
    cells = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, -1, id) AS matrix_id",
        f"if(id % 3 = 0, id div 3 div {width}, 0) AS i0",
        f"if(id % 3 = 0, id div 3 % {width}, 0) AS i1",
        "double(id) AS v",
    )
    return Tensor.from_cells(cells, ["matrix_id"], 2)


@pytest.mark.parametrize("width", [1, 500, NUM_ROWS])
def test_shape_join_spreads_hot_matrix_across_partitions(spark, fixed_tasks, width):
    matrices = make_skewed_matrices(spark, width)
    assert_same_digest(
        matrices.shaped().rows, matrices.rows.join(matrices.shapes, "matrix_id")
    )
    assert_balanced(matrices.shaped().rows)


@pytest.mark.parametrize("width", [1, 500])
def test_smoothing_spreads_hot_matrix_across_partitions(spark, fixed_tasks, width):
    cells = smoothing.neighbourhood_means(make_skewed_matrices(spark, width)).cells
    assert cells.where("NOT v.filled").count() == NUM_ROWS
    assert_balanced(cells)


def test_scalar_broadcasting_spreads_hot_matrix_across_partitions(spark, fixed_tasks):
    pair_ids_df = spark.range(1).selectExpr("id", "-1L AS a", "1L AS b")
    pairs = OperandPairs.listed(
        make_skewed_matrices(spark, 4), pair_ids_df, "id", "a", "b"
    )
    cells = broadcast_align(pairs.checkpointed()).cells
    assert cells.where("v.right = 1").count() == NUM_ROWS // 3
    assert_balanced(cells)


def test_operand_shared_by_many_pairs_is_spread_across_partitions(spark, fixed_tasks):
    pair_ids_df = spark.range(NUM_ROWS // 3).selectExpr(
        "id", "id * 3 + 2 AS a", "1L AS b"
    )
    pairs = OperandPairs.listed(
        make_skewed_matrices(spark, 4), pair_ids_df, "id", "a", "b"
    )
    _, right_df = pairs.checkpointed().operands()
    assert_same_digest(
        right_df.select("id", "v"), pair_ids_df.selectExpr("id", "1D AS v")
    )
    assert_balanced(right_df)
