"""Distributed window calculations (prefix scans) for groups too large for one task.

A regular window sends each group to a single task. These operators instead range-partition rows
by (group, order) into evenly sized slices, scan each slice independently, and adjust the results
with aggregates from the other slices. Only a slice's first and last group can cross its
boundaries, so the adjustments are at most two rows per slice and are broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.sources.scratch import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_SLICE_KEYS = ["scan_group", "scan_slice"]


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **weights: Column,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each named weight.

    These sum the weight over the group's preceding rows and over the whole group. A weight of 1
    gives the zero-based rank and the group size. ``order_by`` must be unique within each group.
    """
    sliced_df = _assign_slices(rows, group_by, order_by)
    group_window = Window.partitionBy("scan_group")
    prior_slices_window = group_window.orderBy("scan_slice").rowsBetween(
        *_PRECEDING_ROWS
    )
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*order_by)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    adjustment_cols, output_cols = [], []
    for name, weight in weights.items():
        adjustment_cols.append(
            F.sum(name).over(prior_slices_window).alias(f"carried_{name}")
        )
        adjustment_cols.append(F.sum(name).over(group_window).alias(f"group_{name}"))
        slice_prefix_sum = F.sum(weight).over(
            slice_window.rowsBetween(*_PRECEDING_ROWS)
        )
        prefix_sum = coalesce(slice_prefix_sum, lit(0)) + coalesce(
            f"carried_{name}", lit(0)
        )
        total = coalesce(f"group_{name}", F.sum(weight).over(full_slice_window))
        output_cols += [
            prefix_sum.alias(f"{name}_before"),
            total.alias(f"{name}_total"),
        ]

    adjustments_df = (
        sliced_df.groupBy(_SLICE_KEYS)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            *_SLICE_KEYS,
            *adjustment_cols,
            count("*").over(group_window).alias("slices"),
        )
        .filter(col("slices") > 1)
    )
    return sliced_df.join(broadcast(adjustments_df), _SLICE_KEYS, "left").select(
        *rows.columns, *output_cols
    )


def with_previous_value(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows as ``output_col``.

    This acts as a lag, or as an as-of join when only one row type has a value. ``value`` must
    increase with ``order_by``, for example a struct whose leading fields are the sort columns.
    """
    sliced_df = _assign_slices(rows, group_by, order_by)
    value_with_group = when(
        value.isNotNull(), struct("scan_group", value.alias("carried"))
    )
    prior_slices_window = Window.partitionBy("scan_all").orderBy("scan_slice")
    carry_forward_df = (
        sliced_df.groupBy("scan_all", "scan_slice")
        .agg(F.max(value_with_group).alias("last"))
        .withColumn(
            "last",
            F.max("last").over(prior_slices_window.rowsBetween(*_PRECEDING_ROWS)),
        )
        .select("scan_slice", "last.*")
    )
    slice_window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    previous_value = coalesce(
        last(value, ignorenulls=True).over(slice_window), "carried"
    )
    return sliced_df.join(broadcast(carry_forward_df), _SLICE_KEYS, "left").select(
        *rows.columns, previous_value.alias(output_col)
    )


def compute_lower_medians(
    histogram_df: DataFrame, group_by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return the exact lower ``median`` and number of ``observations`` per histogram group."""
    cumulative_df = with_running_totals(
        histogram_df, group_by, [value_col], seen=col(count_col)
    )
    median_rank = shiftright(col("seen_total") + 1, 1)
    contains_median = median_rank.between(
        col("seen_before") + 1, col("seen_before") + col(count_col)
    )
    return cumulative_df.filter(contains_median).select(
        *group_by,
        col(value_col).alias("median"),
        col("seen_total").alias("observations"),
    )


def _assign_slices(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign slice IDs. Range bounds are sampled, so materialize the result to keep IDs stable."""
    slice_cols = {
        "scan_all": lit(0),
        "scan_group": struct(*group_by) if group_by else lit(0),
        "scan_slice": spark_partition_id(),
    }
    return materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumns(slice_cols), "slices"
    )
