"""Date Column expressions for the booking export's split date parts."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names as exported, in calendar order (January is month 1).
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

# Bookings arriving before this date train models; the rest test them.
SPLIT_DATE = dt.date(2017, 1, 1)


def _month_map() -> Column:
    pairs = itertools.chain.from_iterable(
        (F.lit(name), F.lit(i + 1)) for i, name in enumerate(MONTH_NAMES)
    )
    return F.create_map(*pairs)


def month_number(month_name: Column | str) -> Column:
    """Month name to 1..12, exact match only; anything else is null."""
    c = F.col(month_name) if isinstance(month_name, str) else month_name
    return F.try_element_at(_month_map(), c)


def arrival_date(
    year: str = "arrival_date_year",
    month_name: str = "arrival_date_month",
    day: str = "arrival_date_day_of_month",
) -> Column:
    """Date from year, English month name and day; null when impossible.

    Days such as 30 February are impossible, and the month must be spelled
    exactly as in ``MONTH_NAMES``.
    """
    y, zero = F.col(year), F.lit(0)
    midnight = F.try_make_timestamp_ntz(y, month_number(month_name), F.col(day), zero, zero, zero)
    return F.when(y.between(1, 9999), midnight.cast("date"))


def is_train(date_col: Column | str = "arrival_date", split_date: dt.date = SPLIT_DATE) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c < F.lit(split_date)


def is_test(date_col: Column | str = "arrival_date", split_date: dt.date = SPLIT_DATE) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c >= F.lit(split_date)


def year_prefilter(split: str, split_date: dt.date = SPLIT_DATE) -> Column:
    """A predicate on the stored year column that Parquet can push down.

    For a valid arrival date its year equals ``arrival_date_year``, so this
    filter is implied by the split and only lets the scan skip row groups.
    """
    y = F.col("arrival_date_year")
    if split == "train":
        starts_year = split_date.month == 1 and split_date.day == 1
        return y < F.lit(split_date.year) if starts_year else y <= F.lit(split_date.year)
    return y >= F.lit(split_date.year)
