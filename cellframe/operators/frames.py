"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, collect_set, inline, struct


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that they are evaluated only once.

    The optimizer pushes a filter below a projection by inlining the projection's expressions, once
    per reference. It does not push a filter below a generator whose output the filter references.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def collect_distinct(
    df: DataFrame, group_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Collect each group's distinct values into an unordered array.

    ``group_by`` must bound the number of distinct values per group. Values are deduplicated before
    the shuffle, so duplicates cannot inflate a group.
    """
    # Project the value first: inside the aggregate it would be interpreted instead of using codegen.
    projected = df.select(*group_by, value.alias(output_col))
    return projected.groupBy(*projected.columns[:-1]).agg(
        collect_set(output_col).alias(output_col)
    )
