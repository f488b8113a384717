"""Row selection with a key-ordered preview, and display labels for codes.

Both are narrow: a filter and a projection that Spark pushes into the
Parquet scan, and a map lookup evaluated inside whole-stage code
generation.  The preview is a distributed top-k on the key, so only ``n``
rows per partition ever leave a task.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREVIEW_COLUMNS = ["booking_id", "hotel", "arrival_date_year", "arrival_date_month", "lead_time", "adr", "country"]


def filter_bookings(
    bookings: DataFrame,
    equals: Mapping[str, object],
    columns: list[str] = PREVIEW_COLUMNS,
    n: int = 20,
    key: str = "booking_id",
) -> DataFrame:
    """Rows where every column in ``equals`` equals its value (null never matches).

    Returns the ``n`` matching rows with the smallest ``key``, ascending,
    restricted to ``columns``.
    """
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return bookings.filter(cond).select(*columns).orderBy(F.col(key).asc()).limit(n)


def label_column(code: Column, labels: Mapping[str, str]) -> Column:
    """The label of ``code`` when it is a key of ``labels``, else the code itself."""
    if not labels:
        return code
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.coalesce(F.try_element_at(table, code), code)


def decode_display_labels(
    bookings: DataFrame,
    meal_labels: Mapping[str, str] | None = None,
    segment_labels: Mapping[str, str] | None = None,
    country_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Display labels for meal, market segment and country codes, one row per booking."""
    return bookings.select(
        "booking_id",
        label_column(F.col("meal"), meal_labels or {}).alias("meal_label"),
        label_column(F.col("market_segment"), segment_labels or {}).alias("segment_label"),
        label_column(F.col("country"), country_labels or {}).alias("country_label"),
    )


def _sql_text(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(value)


def filter_bookings_sql(equals: Mapping[str, object], n: int = 20) -> str:
    """Reference SQL (DuckDB) for :func:`filter_bookings` with the default columns."""
    where = " AND ".join(f"{c} = {_sql_text(v)}" for c, v in equals.items()) or "TRUE"
    return f"""
SELECT {', '.join(PREVIEW_COLUMNS)}
FROM hotel_bookings
WHERE {where}
ORDER BY booking_id
LIMIT {n}
"""


def _label_sql(column: str, labels: Mapping[str, str]) -> str:
    if not labels:
        return column
    cases = " ".join(f"WHEN {_sql_text(k)} THEN {_sql_text(v)}" for k, v in labels.items())
    return f"CASE {column} {cases} ELSE {column} END"


def decode_display_labels_sql(
    meal_labels: Mapping[str, str] | None = None,
    segment_labels: Mapping[str, str] | None = None,
    country_labels: Mapping[str, str] | None = None,
) -> str:
    """Reference SQL (DuckDB) for :func:`decode_display_labels`."""
    return f"""
SELECT booking_id,
       {_label_sql('meal', meal_labels or {})} AS meal_label,
       {_label_sql('market_segment', segment_labels or {})} AS segment_label,
       {_label_sql('country', country_labels or {})} AS country_label
FROM hotel_bookings
"""


# Default preview: cancelled City Hotel bookings arriving in 2016.
DEFAULT_FILTER = {"hotel": "City Hotel", "arrival_date_year": 2016, "is_canceled": 1}
FILTER_BOOKINGS_SQL = filter_bookings_sql(DEFAULT_FILTER)
DECODE_DISPLAY_LABELS_SQL = decode_display_labels_sql()
