"""Joins and row generators that stay balanced under data skew.

* :func:`join_sharded` shards each key by position. It suits cells, whose indices already indicate
  the size of their array, and needs no extra pass.
* :func:`join_salted` detects skewed keys in a sample and salts only those. It suits records.
* :func:`with_group_aggregates` and :func:`join_broadcast_or_salted` materialize the smaller side,
  broadcast it if its measured size allows, and otherwise fall back to the two joins above.
* :func:`prefilter_by_bitmap` drops most non-matching rows before a join shuffles them.
* :func:`expand_range` explodes rows, distributing large expansions across tasks.

Adaptive query execution (AQE) alone is not enough: it does not split a skewed join whose other
side is an aggregate on the join key, the usual case when joining aggregates back to their rows.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from cellframe.session import get_target_parallelism
from cellframe.sources.storage import checkpoint_and_measure

BROADCAST_SETTING = "spark.cellframe.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32_000_000
# Estimated broadcast size of a row with a few numeric columns.
NUMERIC_ROW_BYTES = 64

SHARD_WIDTH = 64
# A prime, so that positions with a regular stride still reach every shard.
MAX_SHARDS = 16381

SAMPLE_EVERY = 64
ROWS_PER_SALT = 4096
MAX_SALTED_KEYS = 10_000

RANGE_CHUNK = 8192

# Maximum number of 64-bit words (one per row) in a prefilter bitmap, regardless of key count.
SIEVE_WORDS = 2**18


def broadcast_size_sql(df: DataFrame) -> str:
    """Return a SQL aggregate estimating broadcast bytes, including strings and nested values."""
    variable_sizes = [
        f"octet_length(to_json(array(`{field.name}`)))"
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    return f"sum({' + '.join([f'{max(NUMERIC_ROW_BYTES, 16 * len(df.columns))}L', *variable_sizes])})"


def fits_broadcast(df: DataFrame, size: int) -> bool:
    """Return whether ``df``, measured at ``size`` bytes, is within the broadcast threshold."""
    return size <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def shard_sql(position: str, width: int) -> str:
    """Return SQL for the shard of a non-negative position. Shards wrap around at ``MAX_SHARDS``."""
    return f"(({position}) div {width} % {MAX_SHARDS})"


def shards_sql(last_position: str, width: int) -> str:
    """Return SQL for the array of shards covering positions 0 through ``last_position``."""
    return f"sequence(0L, least(greatest({last_position}, 0) div {width}, {MAX_SHARDS - 1}))"


def shard_column(position: str, width: int = SHARD_WIDTH) -> Column:
    """Return :func:`shard_sql` as a column."""
    return expr(shard_sql(position, width))


def explode_shards(last_position: str, width: int = SHARD_WIDTH) -> Column:
    """Explode :func:`shards_sql` into one row per shard."""
    return expr(f"explode({shards_sql(last_position, width)})")


def join_sharded(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    position: str,
    last_position: str,
    width: int = SHARD_WIDTH,
) -> DataFrame:
    """Inner join ``rows`` to ``lookup``, splitting each key into shards of ``width`` positions.

    ``position`` is a SQL expression over ``rows``, and ``last_position`` is one over ``lookup``
    giving an upper bound on that key's positions. A lookup row is replicated once per shard of its
    key, so small keys need no replication and a hot key spreads over up to ``MAX_SHARDS`` tasks.
    """
    sharded = rows.withColumn("_shard", shard_column(position, width))
    replicated = lookup.withColumn("_shard", explode_shards(last_position, width))
    return sharded.join(replicated, [*on, "_shard"]).drop("_shard")


def with_group_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    position: str,
    aggregates: Mapping[str, Column],
    width: int = SHARD_WIDTH,
) -> DataFrame:
    """Add each group's numeric aggregates to its rows, without moving a whole group to one task.

    The aggregates are computed eagerly and measured. They are broadcast if small, and otherwise
    joined in shards of ``position``, a SQL expression.
    """
    summary = rows.groupBy(*group_by).agg(
        expr(f"max({position})").alias("_last"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    summary = MeasuredLookup.of(summary)
    if group_by and summary.is_small:
        return rows.join(broadcast(summary.table.drop("_last")), list(group_by))
    return join_sharded(rows, summary.table, group_by, position, "_last", width).drop(
        "_last"
    )


def find_skewed_keys(
    rows: DataFrame, on: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return the most frequent keys as a ``_key`` struct, with the number of ``_salts`` for each.

    At most ``MAX_SALTED_KEYS`` are returned, so an omitted key holds no more than about 0.01% of
    the rows. The result is deterministic: sampling is hash-based and ties are broken by key.
    """
    sample = rows.where(pmod(xxhash64(*id_cols), lit(SAMPLE_EVERY)) == 0)
    num_salts = expr(
        f"least(count(*) div {ROWS_PER_SALT // SAMPLE_EVERY}, {MAX_SHARDS})"
    )
    salt_counts = sample.groupBy(*on).agg(num_salts.alias("_salts")).where("_salts > 1")
    skewed_keys = salt_counts.orderBy(desc("_salts"), *on).limit(MAX_SALTED_KEYS)
    return skewed_keys.select(struct(*on).alias("_key"), "_salts")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the keys that are skewed in ``rows``.

    Rows with a skewed key are salted by a hash of ``id_cols``, and that key's lookup rows are
    replicated for every salt. All other keys use the single salt 0.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join repeats lookup rows, so it cannot be {how!r}")
    skewed_keys = broadcast(find_skewed_keys(rows, on, id_cols))
    num_salts = expr("coalesce(_salts, 1)")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Struct comparison is null-safe. A NULL key joins nothing, but it can still cause skew.
        joined = df.join(skewed_keys, struct(*on) == col("_key"), "left")
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    salted = with_salt(rows, pmod(F.hash(*id_cols), num_salts))
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


class MeasuredLookup(NamedTuple):
    """A checkpointed lookup table, with its row count and size in bytes."""

    table: DataFrame
    rows: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Eagerly checkpoint ``df`` and measure its row count and size."""
        table, metrics = checkpoint_and_measure(df, "count(*)", broadcast_size_sql(df))
        return cls(table, *metrics)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return fits_broadcast(self.table, self.size)

    def renamed(self, *names: str) -> Self:
        """Return a copy with the columns renamed to ``names``."""
        return self._replace(table=self.table.toDF(*names))

    def joined_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        id_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to this table, using a broadcast join if it is small, else a salted join."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        return join_salted(rows, self.table, on, id_cols, how)


def join_broadcast_or_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Materialize ``lookup``, then use a broadcast join if it is small, else a salted join."""
    return MeasuredLookup.of(lookup).joined_to(rows, on, id_cols, how)


def prefilter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, plus false positives from hash collisions.

    This is a single-hash Bloom filter. Only a bitmap of bounded size is broadcast, so ``keys_df``
    can be any size and ``rows`` is not shuffled. Beyond about ten million keys the bitmap
    saturates and most rows pass.
    """
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in on))
    word_index = shiftright(key_hash, 6).bitwiseAND(SIEVE_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def expand_range(df: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row ``count`` times (a SQL expression), with a zero-based index in ``name``.

    The range is split into chunks, which are repartitioned across the cluster before they are
    exploded. Only the chunks are shuffled, never the expanded rows.
    """
    section_size = RANGE_CHUNK**2

    def explode_range(start: str, span: int, step: int) -> Column:
        return expr(
            f"explode(sequence({start}, least({start} + {span}, _count) - 1, {step}))"
        )

    chunks = (
        df.withColumn("_count", expr(f"bigint({count})"))
        .where("_count > 0")
        .withColumn(
            "_section", expr(f"explode(sequence(0L, _count - 1, {section_size}))")
        )
        .withColumn("_chunk", explode_range("_section", section_size, RANGE_CHUNK))
    )
    # Set the partition count explicitly, or AQE would coalesce these tiny partitions again.
    repartitioned = chunks.repartition(get_target_parallelism(df.sparkSession))
    expanded = repartitioned.withColumn(name, explode_range("_chunk", RANGE_CHUNK, 1))
    return expanded.drop("_count", "_section", "_chunk")
