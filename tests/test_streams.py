"""Streams: request completion and scoring, and the merge of scoring runs."""

from __future__ import annotations

import contextlib
import datetime
import io

import pyarrow.parquet as pq
import pytest

from cancelscope.operators import scores
from cancelscope.plans import enrichment
from cancelscope.streaming import requests


def test_restart_neither_loses_nor_repeats_requests(spark, odd_dir, tmp_path):
    """Files arrive over two runs sharing one checkpoint; the second repeats rows of the first."""
    table = pq.read_table(f"{odd_dir}/booking_requests.parquet")
    n = table.num_rows
    source = tmp_path / "incoming"
    source.mkdir()
    pq.write_table(table.slice(0, n // 3), source / "part-0.parquet")
    pq.write_table(table.slice(n // 3, n // 3), source / "part-1.parquet")
    seasonal = enrichment.seasonal_weather(spark, odd_dir)
    target, checkpoint = str(tmp_path / "completed"), str(tmp_path / "checkpoint")
    first = requests.complete_booking_requests(spark, str(source), seasonal, target, checkpoint).count()
    # Later file: the remaining rows plus resubmissions of rows already stored.
    pq.write_table(table.slice(2 * (n // 3) - 50), source / "part-2.parquet")
    done = requests.complete_booking_requests(spark, str(source), seasonal, target, checkpoint)
    # Running again with nothing new changes nothing.
    again = requests.complete_booking_requests(spark, str(source), seasonal, target, checkpoint)
    ids = table.column("request_id").to_pylist()
    assert first <= done.count() == again.count() == len(set(ids))
    assert done.select("request_id").distinct().count() == len(set(ids))
    batch = requests.complete_requests(
        spark.read.parquet(f"{odd_dir}/booking_requests.parquet").dropDuplicates(["request_id"]), seasonal
    )
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, batch.select(*requests.COMPLETED_COLUMNS).collect()))


def test_stored_requests_are_read_for_the_days_of_the_batch_only(spark, tmp_path):
    target = str(tmp_path / "completed")
    days = [datetime.date(2017, 1, 1), datetime.date(2017, 1, 2), None]
    rows = [(i, 0, day) for i, day in enumerate(days)]
    spark.createDataFrame(rows, "request_id long, batch_id long, received_date date").write.partitionBy("batch_id", "received_date").parquet(target)
    keys = requests.stored_keys(spark, target, 1, days[1:])
    assert sorted(r["request_id"] for r in keys.collect()) == [1, 2]
    assert requests.stored_keys(spark, target, 0, days).count() == 0
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        keys.explain("formatted")
    filters = [line for line in plan.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert filters and all("received_date" in line for line in filters)
