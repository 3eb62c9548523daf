"""Short-term forecasts for many time series at once.

A single series is too noisy to estimate seasonality, so all series share a seasonal index computed
from their sum. A series' level is the median of its recent deseasonalized amounts. The median is
robust to peak days and bulk orders, and minimizes absolute error.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tillhouse.functions.dates import sale_day
from tillhouse.functions.money import revenue
from tillhouse.operators.sales import sales
from tillhouse.sources.scratch import materialize


def country_revenue(
    silver: DataFrame,
    cutoff: date,
    days: int = 28,
    level_weeks: int = 6,
    profile_weeks: int = 12,
) -> DataFrame:
    """Forecast revenue per country for ``days`` from the cutoff as level times weekday index."""
    daily = sales(silver).groupBy("country", _days_after(cutoff).alias("step"))
    series = materialize(daily.agg(revenue().alias("amount")), "country-days")
    totals = _collect_recent_totals(series, 7 * profile_weeks)
    past_days = range(min([*totals, -7]), 0)
    weekday_index = [
        median(totals.get(day, 0.0) for day in past_days if day % 7 == n)
        for n in range(7)
    ]
    past_index = {day: weekday_index[day % 7] for day in past_days[-7 * level_weeks :]}
    future_index = [weekday_index[day % 7] for day in range(days)]
    return _extrapolate(
        series, "country", past_index, future_index, min_steps=14
    ).select(
        "country",
        date_add(lit(cutoff), col("step")).alias("date"),
        F.round("forecast", 2).alias("forecast"),
        col("actual").alias("actual_revenue"),
    )


def product_demand(
    silver: DataFrame,
    cutoff: date,
    weeks: int = 4,
    share_weeks: int = 12,
    volume_weeks: int = 4,
) -> DataFrame:
    """Forecast product units for ``weeks`` from the cutoff as median share times recent volume."""
    week = floor(_days_after(cutoff) / 7).cast("int")
    weekly = sales(silver).groupBy("stock_code", week.alias("step"))
    series = materialize(weekly.agg(F.sum("quantity").alias("amount")), "product-weeks")
    totals = _collect_recent_totals(series, share_weeks)
    volume = median([totals[step] for step in sorted(totals)[-volume_weeks:]] or [0.0])
    return _extrapolate(
        series, "stock_code", totals, [volume] * weeks, min_steps=4
    ).select(
        "stock_code",
        date_add(lit(cutoff), col("step") * 7).alias("week_start"),
        F.round("forecast", 3).alias("forecast"),
        col("actual").alias("actual_units"),
    )


def _extrapolate(
    series: DataFrame,
    key: str,
    past_index: Mapping[int, float],
    future_index: Sequence[float],
    min_steps: int,
) -> DataFrame:
    """Return ``(key, step, forecast, actual)`` for each future step of each series with history.

    Steps are relative to the cutoff, so ``past_index`` has negative keys. The level estimate skips
    steps before a series' first sale, but its lookback window is always at least ``min_steps``.
    """
    step = col("step")
    window_entry = when(
        step.between(min(past_index, default=0), len(future_index) - 1),
        struct(step, "amount"),
    )
    histories = series.groupBy(key).agg(
        F.min(step).alias("first_step"),
        map_from_entries(collect_list(window_entry)).alias("amounts"),
    )

    def get_amount(offset: Column) -> Column:
        return coalesce(try_element_at("amounts", offset), lit(0))

    positive_index = {
        offset: float(index) for offset, index in past_index.items() if index > 0
    }
    lookback_start = least("first_step", lit(-min_steps))
    deseasonalized = zip_with(
        lit(list(positive_index)).cast("array<int>"),
        lit(list(positive_index.values())).cast("array<double>"),
        lambda offset, index: when(
            offset >= lookback_start, get_amount(offset) / index
        ),
    )
    return (
        histories.filter(col("first_step") < 0)
        .withColumn("relative", sort_array(array_compact(deseasonalized)))
        .withColumn("level", coalesce(_median_of_sorted(col("relative")), lit(0.0)))
        .select(
            "*",
            posexplode(lit([float(index) for index in future_index])).alias(
                "step", "index"
            ),
        )
        .withColumns(
            {"forecast": col("level") * col("index"), "actual": get_amount(step)}
        )
    )


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def _collect_recent_totals(series: DataFrame, lookback_steps: int) -> dict[int, float]:
    recent = series.filter(col("step").between(-lookback_steps, -1))
    return dict(recent.groupBy("step").agg(F.round(F.sum("amount"), 2)).collect())


def _days_after(cutoff: date) -> Column:
    return datediff(sale_day(), lit(cutoff))
