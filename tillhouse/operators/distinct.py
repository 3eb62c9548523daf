"""Exact distinct counts for high-cardinality keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, spark_partition_id, xxhash64

KEYS_PER_TASK = 500_000


def estimate_task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed if every row has a distinct key."""
    return math.ceil(rows.count() / KEYS_PER_TASK)


def count_distinct_keys(
    rows: DataFrame, group_cols: Sequence[str], key: Column, tasks: int
) -> DataFrame:
    """Return the ``count`` of distinct non-null keys per group, omitting groups with none.

    A plain distinct count holds all keys of an input split in memory, then all keys of a shuffle
    partition. Here keys are repartitioned across ``tasks`` before any aggregation. The first
    shuffle is salted with the input partition ID, so a hot key cannot overload a single task.
    """
    keys = rows.select(*group_cols, key.alias("key")).filter(isnotnull("key"))
    for salt in (spark_partition_id(), lit(0)):
        partition_id = pmod(xxhash64(*group_cols, "key", salt), lit(tasks)).cast("int")
        keys = (
            keys.withColumn("task", partition_id)
            .repartitionById(tasks, "task")
            .distinct()
        )
    return keys.groupBy(*group_cols).count()
