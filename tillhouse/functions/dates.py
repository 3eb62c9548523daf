"""Date expressions. Invoice timestamps are timezone-naive, so the session zone has no effect."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    months_between,
    trunc,
    when,
    year,
)


def sale_day() -> Column:
    return col("invoice_date").cast("date")


def sale_month() -> Column:
    """Return the first day of the invoice month."""
    return trunc(sale_day(), "month")


def month_key() -> Column:
    """Return the invoice month as a non-null partition value: yyyyMM, or 0 for a null date."""
    return coalesce(year(sale_day()) * 100 + month(sale_day()), lit(0))


def day_key() -> Column:
    """Return the invoice date as yyyyMMdd, or 0 for a null date."""
    return month_key() * 100 + coalesce(dayofmonth(sale_day()), lit(0))


def matches_day_keys(day_keys: Sequence[int]) -> Column:
    """Build a filter on the day keys that also prunes ``sale_month=<yyyyMM>`` partitions."""
    month_keys = sorted({key // 100 for key in day_keys})
    return col("sale_month").isin(month_keys) & day_key().isin(day_keys)


def calendar_months_between(
    end_month: Column | str, start_month: Column | str
) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return months_between(end_month, start_month).cast("int")


def parse_strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
