"""Stratified sharding that preserves the corpus's source proportions in every shard.

Rows are shuffled within their source by a seeded hash. The i-th of a source's n rows gets the
fractional rank ``(i + phase) / n``, which spaces every source evenly from 0 to 1. Sorting by that
rank interleaves the sources, so any contiguous range, and thus any shard, matches the mixture.
The phase is a seeded offset per source; without it, very small sources would cluster in the middle.

Both rankings run on evenly sized partitions and use only the keys, so neither a source nor a shard
has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.errors import ConfigError
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialize

_PHASES = 2**20


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    seed: int = 0,
    source_col: str = "source",
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``(row, shard, slot)`` for every row, with the input columns in the ``row`` struct.

    Shard row counts differ by at most one, and slots are contiguous from 0. The result depends on
    the seed and the values of ``source_col`` and ``key``, not on partitioning or row order. Null is
    a valid source or key value. Rows with the same source and key get consecutive ranks within
    their source, in input order. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ConfigError("there must be at least one shard")
    rows_with_ids = materialize(
        rows.select(
            struct("*").alias("row"),
            col(source_col).alias("stratum"),
            xxhash64(lit(seed), *key).alias("shuffled"),
            monotonically_increasing_id().alias("number"),
        ),
        "unsharded",
    )
    source_ranks = with_running_totals(
        rows_with_ids.drop("row"), ["stratum"], ["shuffled", "number"], n=lit(1)
    )
    phase = pmod(xxhash64(lit(seed), "stratum"), lit(_PHASES)) / _PHASES
    fractional_rank = (col("n_before") + phase) / col("n_total")
    ranked = source_ranks.select("number", "stratum", fractional_rank.alias("fraction"))
    assignments = (
        with_running_totals(ranked, [], ["fraction", "stratum"], n=lit(1))
        .withColumn("shard", expr(f"int(n_before * {n_shards} div n_total)"))
        .withColumn("first", expr(f"(shard * n_total + {n_shards - 1}) div {n_shards}"))
        .select("number", "shard", (col("n_before") - col("first")).alias("slot"))
    )
    return rows_with_ids.join(assignments, "number").select("row", "shard", "slot")


def write_shards(assignments: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to ``<path>/shard=<n>``. The path must not exist.

    A large shard is written by several tasks; slots ascend across its files in part number order.
    Input columns named ``shard`` or ``slot`` are overwritten.
    """
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    (
        assignments.select(inline(array(output_row)))
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
