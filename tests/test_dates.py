"""Arrival dates: impossible ones are null, and no text is formatted or parsed on the way."""

from __future__ import annotations

import datetime as dt

from cancelscope.functions import dates

PARTS = {
    (2016, "February", 29): dt.date(2016, 2, 29), (2015, "February", 29): None, (2016, "february", 1): None, (2016, None, 1): None, (None, "May", 1): None,
    (2016, "May", None): None, (2016, "May", 0): None, (2016, "May", 32): None, (0, "May", 1): None, (9999, "December", 31): dt.date(9999, 12, 31), (10000, "May", 1): None,
}


def test_arrival_date(spark):
    rows = spark.createDataFrame(list(PARTS), "arrival_date_year int, arrival_date_month string, arrival_date_day_of_month int")
    found = rows.select("*", dates.arrival_date().alias("date"))
    assert {tuple(r)[:3]: r.date for r in found.collect()} == PARTS
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "format_string" not in plan and "yyyy-MM-dd" not in plan
