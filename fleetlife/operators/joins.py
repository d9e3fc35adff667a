"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from fleetlife.schema import get_unit_keys
from fleetlife.storage import materialize

# A unit has one reading per cycle, so a block of its history has at most this many rows.
CYCLES_PER_BLOCK = 2**12

# A unit's blocks are hashed into this many buckets, however dense or sparse its cycles are.
NUM_CYCLE_BUCKETS = 2**14

MAX_BROADCAST_BYTES = 64 * 2**20
NUM_STREAM_SALTS = 32

# A key is hot if it holds more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 100_000


def cycle_block_id(width: int = CYCLES_PER_BLOCK) -> Column:
    """Return the index of the ``width``-cycle block that contains a reading."""
    return F.expr(f"cycle div {width}")


def lane() -> Column:
    """Return a reading's cycle bucket: its block id hashed into ``NUM_CYCLE_BUCKETS`` buckets."""
    return F.pmod(F.hash(cycle_block_id()), F.lit(NUM_CYCLE_BUCKETS))


def get_unit_buckets(readings: DataFrame) -> DataFrame:
    """Return one row per unit and non-empty bucket (``lane``), with the bucket's ``last_cycle``."""
    return readings.groupBy(*get_unit_keys(readings), lane().alias("lane")).agg(
        F.max("cycle").alias("last_cycle")
    )


def join_on_unit_bucket(
    readings: DataFrame, per_bucket: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to a table with one row per unit and cycle bucket (``lane``).

    This spreads a long history over many tasks, using the partitioning that trailing windows need.
    """
    keys = {name: F.col(name) for name in get_unit_keys(readings)} | {"lane": lane()}
    aliases = {name: f"_lane_{name}" for name in keys}
    conditions = [key == F.col(aliases[name]) for name, key in keys.items()]
    return readings.join(per_bucket.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_on_unit(
    readings: DataFrame, per_unit: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to a table with one row per unit, using cycle buckets to avoid skew."""
    buckets = get_unit_buckets(readings).drop("last_cycle")
    return join_on_unit_bucket(
        readings, buckets.join(per_unit, get_unit_keys(readings)), how
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a stored table with one row per key; ``how`` is inner, left, semi or anti.

    ``lookup`` is broadcast if it is small. Its size is computed with ``measure_table_bytes`` unless
    ``lookup_bytes`` is given. Otherwise both sides are shuffled with skew handling, so that no task
    receives more than a small share of ``facts``.
    """
    keys = list(keys)
    if (
        measure_table_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), keys, how)
    join_fn = _join_salted if facts.isStreaming else _join_skewed_keys
    return join_fn(facts, lookup, keys, how)


def measure_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes by scanning its rows."""
    row_size = F.lit(_size_in_bytes(F.struct(*df.columns), df.schema))
    return df.agg(F.zeroifnull(F.sum(row_size))).first()[0]


def _join_skewed_keys(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Use a broadcast join for the few hot keys and a sort-merge join for the remaining facts.

    Keys are counted as structs, so that a hot null key is also excluded from the shuffle.
    """
    materialized = materialize(facts)
    key = F.struct(*keys)
    counts = materialized.groupBy(key.alias("_hot_key")).count()
    frequent = counts.filter(
        F.col("count") > materialized.count() / MAX_HOT_KEYS
    ).select("_hot_key")
    hot_keys = F.broadcast(materialize(frequent))
    is_hot = key == F.col("_hot_key")
    hot_lookup = F.broadcast(lookup.join(hot_keys, is_hot, "semi"))
    hot_joined = materialized.join(hot_keys, is_hot, "semi").join(hot_lookup, keys, how)
    cold_joined = materialized.join(hot_keys, is_hot, "anti").join(
        lookup.hint("merge"), keys, how
    )
    return hot_joined.unionByName(cold_joined)


def _join_salted(
    stream: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Salt the join, replicating every lookup row since a stream's hot keys are unknown upfront."""
    salted = stream.withColumn(
        "_salt", F.pmod(F.hash(*stream.columns), F.lit(NUM_STREAM_SALTS))
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_STREAM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _size_in_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size of a value composed of numbers, strings, structs and numeric arrays."""
    if isinstance(data_type, StructType):
        return 8 + sum(
            _size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return 24 + 8 * F.zeroifnull(F.array_size(value))
    if isinstance(data_type, StringType):
        return 16 + F.zeroifnull(F.octet_length(value))
    return 8


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``small`` to the groups of at most ``max_rows`` rows and ``large`` to all others."""
    group_sizes = df.groupBy(*keys).count()
    oversized_keys = materialize(
        group_sizes.filter(F.col("count") > max_rows).select(*keys)
    )
    if oversized_keys.isEmpty():
        return small(df)
    return small(lookup_join(df, oversized_keys, keys, "anti")).unionByName(
        large(lookup_join(df, oversized_keys, keys, "semi"))
    )
