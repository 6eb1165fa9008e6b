"""Operators on packed vectors of small integers, such as flattened images.

Sums and inner products of such vectors are exact in double precision, so the results do not
depend on row order, batching or partitioning.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from cellframe.operators.kernels import (
    VALUES_PER_BATCH,
    to_arrow_column,
    to_numpy_matrix,
)
from cellframe.operators.ordered import collect_ordered_list
from cellframe.operators.skew import expand_range
from cellframe.sources.storage import checkpoint_and_measure

SIGN_ROWS = 16384
# Approximate sizes of the row block and the label page that each task compares.
ROWS_PER_BLOCK, LABELS_PER_PAGE = 8192, 512


def sum_vectors(df: DataFrame, group_cols: Sequence[str], vector_col: str) -> DataFrame:
    """Return the vector count (``members``) and element-wise ``sums`` for each group.

    Each position is partially aggregated before the shuffle, so large groups do not cause skew.
    """
    elements = df.select(*group_cols, posexplode(vector_col).alias("_place", "_item"))
    sums = elements.groupBy(*group_cols, "_place").agg(
        F.sum("_item").alias("_sum"), count("*").alias("_n")
    )
    return sums.groupBy(*group_cols).agg(
        F.max("_n").alias("members"),
        collect_ordered_list(col("_sum"), ["_place"]).alias("sums"),
    )


def random_projection(
    df: DataFrame, key: str, vector_col: str, length: int, seed: int
) -> DataFrame:
    """Project each vector to a ``sketch`` of ``length`` values, approximately preserving distances.

    The projection matrix holds random signs (Achlioptas, 2003). Each task generates it from the
    seed in bounded chunks of rows, so it is neither stored nor broadcast. A chunk is generated once
    per batch, and vectors of equal length are multiplied by it together.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def generate_signs(offset: int) -> np.ndarray:
            return np.random.default_rng([seed, offset]).choice(
                [-1.0, 1.0], (SIGN_ROWS, length)
            )

        for batch in batches:
            values = batch[vector_col].flatten().to_numpy()
            sizes = batch[vector_col].value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            sketches = np.zeros((len(sizes), length))
            for offset in range(0, sizes.max(), SIGN_ROWS):
                widths = np.minimum(sizes - offset, SIGN_ROWS)
                for width in np.unique(widths[widths > 0]):
                    windows = np.lib.stride_tricks.sliding_window_view(values, width)
                    row_indices = np.flatnonzero(widths == width)
                    step = VALUES_PER_BATCH // width
                    for rows in np.split(
                        row_indices, range(step, len(row_indices), step)
                    ):
                        sketches[rows] += (
                            windows[starts[rows] + offset]
                            @ generate_signs(offset)[:width]
                        )
            yield pa.record_batch(
                {key: batch[key], "sketch": to_arrow_column(sketches / length**0.5)}
            )

    schema = df.select(key, array(lit(None).cast("double")).alias("sketch")).schema
    return df.select(key, vector_col).mapInArrow(project, schema)


def nearest_mean_label(
    df: DataFrame,
    key: str,
    vector_col: str,
    label: str,
    labels_per_page: int = LABELS_PER_PAGE,
) -> DataFrame:
    """Return each ``key`` and ``label`` with the leave-one-out nearest-centroid ``predicted`` label.

    Each row's vector is subtracted from the sums for its label, so a single aggregation gives every
    row a model without label leakage. Ties resolve to the smallest label. The centroids stay
    distributed: every page of centroids is cogrouped with every block of rows in a single pass.
    """
    rows, (n_rows,) = checkpoint_and_measure(
        df.select(key, vector_col, label), "count(*)"
    )
    labelled = rows.select(col(label).alias("predicted"), vector_col).dropna()
    label_sums = sum_vectors(labelled, ["predicted"], vector_col)
    label_sums, (n_labels,) = checkpoint_and_measure(label_sums, "count(*)")
    n_blocks = n_rows // ROWS_PER_BLOCK + 1
    n_pages = n_labels // labels_per_page + 1
    rows = rows.withColumn("_block", pmod(xxhash64(key), lit(n_blocks)))
    rows = rows.withColumn("_page", expr(f"explode(sequence(0L, {n_pages - 1}))"))
    paged_sums = label_sums.withColumn(
        "_page", pmod(xxhash64("predicted"), lit(n_pages))
    )

    schema = df.select(key, label).schema
    schema.add("predicted", df.schema[label].dataType).add("_score", "double")

    def predict_block(block: pa.Table, page: pa.Table) -> pa.Table:
        page = page.sort_by("predicted")
        label_indices = (
            pc.index_in(block[label], page["predicted"]).fill_null(-1).to_numpy()
        )
        scores = _score_leave_one_out_means(
            block[vector_col].combine_chunks(), label_indices, page
        )
        min_scores = scores.min(axis=1)
        nearest_labels = page["predicted"].take(
            pa.array(scores.argmin(axis=1), mask=np.isinf(min_scores))
        )
        return pa.table(
            [block[key], block[label], nearest_labels, min_scores], schema.names
        )

    cogrouped = rows.groupBy("_block", "_page").cogroup(
        expand_range(paged_sums, str(n_blocks), "_block").groupBy("_block", "_page")
    )
    candidates = cogrouped.applyInArrow(predict_block, schema)
    if n_pages == 1:
        return candidates.drop("_score")
    best_label = F.min(struct("_score", "predicted"))["predicted"]
    return candidates.groupBy(key, label).agg(best_label.alias("predicted"))


def _score_leave_one_out_means(
    rows: pa.ListArray, label_indices: np.ndarray, page: pa.Table
) -> np.ndarray:
    """Return each row's squared distance to each leave-one-out centroid, minus its squared norm."""
    if not (len(rows) and len(page)):
        return np.full((len(rows), 1), np.inf)
    x = to_numpy_matrix(rows)
    sums = to_numpy_matrix(page["sums"].combine_chunks())
    counts = page["members"].to_numpy().astype(float)
    is_own_label = label_indices[:, None] == np.arange(len(counts))
    dots = x @ sums.T
    row_sq_norms = (x * x).sum(axis=1, keepdims=True)
    sum_sq_norms = (sums * sums).sum(axis=1) + is_own_label * (row_sq_norms - 2 * dots)
    other_counts = np.maximum(counts - is_own_label, 1)
    scores = (
        sum_sq_norms - 2 * other_counts * (dots - is_own_label * row_sq_norms)
    ) / other_counts**2
    return np.where(counts == is_own_label, np.inf, scores)
