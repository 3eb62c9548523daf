"""Collapse daily values into validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number


def collapse_consecutive_days(
    daily_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive daily rows with the same value into one period.

    ``daily_df`` has at most one row per key and ``day``, so window size is bounded by the number
    of days. ``valid_to`` is the start of the next period, or null for the latest period.
    """
    day_window = Window.partitionBy(key_col).orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = daily_df.withColumns(
        {
            "day_no": row_number().over(day_window),
            "days": count("*").over(full_window),
            "unchanged": col(value_col).eqNullSafe(lag(value_col).over(day_window)),
        }
    ).filter(~col("unchanged"))
    next_change_day_no = coalesce(lead("day_no").over(day_window), col("days") + 1)
    return changes_df.select(
        key_col,
        col("day").alias("valid_from"),
        lead("day").over(day_window).alias("valid_to"),
        value_col,
        (next_change_day_no - col("day_no")).alias("sale_days"),
    )
