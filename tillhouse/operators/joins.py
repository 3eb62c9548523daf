"""Join utilities for nullable and skewed join keys."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillhouse.functions.ordering import is_orderable
from tillhouse.sources.scratch import materialize, materialize_measured

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_TASK = 2_000_000
MAX_SALTED_KEYS = 1_000_000


def anti_join(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Return the rows with no matching key in ``other_df``, using null-safe equality.

    Keys listed in ``never_null`` use plain equality, which Spark requires in order to push a
    filter on the result down to ``other_df`` as well.
    """

    def build_condition(key: str) -> Column:
        left, right = col(key), col(f"other_{key}")
        return left == right if key in never_null else left.eqNullSafe(right)

    other_df = other_df.select([col(key).alias(f"other_{key}") for key in keys])
    return rows.join(other_df, [build_condition(key) for key in keys], "left_anti")


class Lookup:
    """A lookup table with few rows per key, for joining to fact tables of any size and skew.

    The table is materialized once and broadcast if its estimated size fits in ``BROADCAST_BYTES``.
    Otherwise both sides are shuffled and the fact table's hot keys are salted. Additional
    aggregates in ``metrics`` are computed during materialization and stored in ``measured``.
    """

    def __init__(self, lookup_df: DataFrame, *keys: str, **metrics: Column):
        self.keys = keys
        size_bytes = F.sum(_estimate_bytes(struct("*"), lookup_df.schema))
        self.table, self.measured = materialize_measured(
            lookup_df, "lookup", rows=count("*"), size=size_bytes, **metrics
        )
        self.rows = self.measured["rows"]
        self.is_small = (self.measured["size"] or 0) <= BROADCAST_BYTES

    def keyed_by(self, *keys: str) -> "Lookup":
        """Return a copy that shares the materialized table but uses different join keys."""
        lookup = copy(self)
        lookup.keys = keys
        return lookup

    def join(self, fact_df: DataFrame, how: str = "inner", **renames: str) -> DataFrame:
        """Apply the column ``renames`` to the lookup table and join it to ``fact_df`` by key."""
        lookup_df = self.table.toDF(
            *(renames.get(name, name) for name in self.table.columns)
        )
        keys = [renames.get(key, key) for key in self.keys]
        if self.is_small:
            return fact_df.join(broadcast(lookup_df), keys, how)
        return salted_join(fact_df, lookup_df, keys, how)


def materialize_if_reused(fact_df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Materialize an expensive ``fact_df`` if any of the lookup joins would scan it twice."""
    return (
        fact_df
        if all(lookup.is_small for lookup in lookups)
        else materialize(fact_df, "facts")
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run an inner or left-sided join, limiting each key to about ``ROWS_PER_TASK`` rows per task.

    ``fact_df`` is scanned twice, first to count the rows per key. Fact rows with a hot key are
    salted by hashing their values and input partition ID, which also spreads out duplicate rows
    and is deterministic across task retries. Only lookup rows with a hot key are replicated.
    """
    hot_keys_df = _find_hot_keys(fact_df, keys)
    schema = fact_df.schema.toNullable()
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        key_hash = xxhash64(*(col(key).try_cast(schema[key].dataType) for key in keys))
        joined_df = df.join(hot_keys_df, key_hash == col("hot_key"), "left")
        return joined_df.select(*df.columns, salt.alias("salt"))

    hash_columns = [
        field.name for field in fact_df.schema if is_orderable(field.dataType)
    ]
    salted_df = add_salt(
        fact_df, pmod(F.hash(spark_partition_id(), *hash_columns), num_salts)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def _find_hot_keys(fact_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash and number of ``salts`` for each key that needs multiple tasks.

    The result is broadcast. If it would exceed ``MAX_SALTED_KEYS``, which takes trillions of fact
    rows, keys with less than ``1 / MAX_SALTED_KEYS`` of the total salt count are excluded.
    """
    salt_counts_df = fact_df.groupBy(xxhash64(*keys).alias("hot_key")).agg(
        ceil(count("*") / ROWS_PER_TASK).cast("int").alias("salts")
    )
    hot_df, metrics = materialize_measured(
        salt_counts_df.filter(col("salts") > 1), "hot-keys", tasks=F.sum("salts")
    )
    return broadcast(
        hot_df.filter(col("salts") >= (metrics["tasks"] or 0) / MAX_SALTED_KEYS)
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes in a Spark row: an 8-byte slot plus its contents."""
    slot = lit(8).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind), slot
        )
    if isinstance(kind, ArrayType):
        size = aggregate(
            value, slot, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return coalesce(size, slot)
    if isinstance(kind, StringType | BinaryType):
        return slot + coalesce(octet_length(value), lit(0))
    return slot
