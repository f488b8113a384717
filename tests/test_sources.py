"""Sinks and sources: exact round trips, optional lookups and streaming reads."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from cancelscope.sources import sinks
from cancelscope.sources.tables import read_stream

SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("hotel", T.StringType()),
        T.StructField("adr", T.DoubleType()),
        T.StructField("nights", T.IntegerType()),
        T.StructField("arrival_date", T.DateType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

# Rows made up for the test, with nulls, quotes, separators, line breaks and non-ASCII text.
ROWS = [
    (1, "City Hotel", 95.5, 2, dt.date(2017, 1, 1), dt.datetime(2017, 1, 1, 12, 0, 0, 123456)),
    (2, None, None, None, None, None),
    (3, 'say "hi", then leave', -0.0001, 0, dt.date(2016, 2, 29), dt.datetime(2016, 2, 29, 23, 59, 59, 1)),
    (4, "Hôtel Zürich\nsecond line", 1e12, 99, dt.date(2015, 7, 1), dt.datetime(2015, 7, 1)),
    (5, "", 0.0, -1, dt.date(2017, 8, 31), dt.datetime(2017, 8, 31, 0, 0, 0, 999999)),
]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_json_lines_round_trip(spark, table, tmp_path):
    back = sinks.write_jsonl(table, str(tmp_path / "out"))
    assert back.schema == table.schema
    assert _rows(back) == _rows(table)
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "out").glob("part-*"))
    # Null fields are written, not left out.
    assert '"hotel":null' in text


def test_json_lines_read_fails_on_bad_line(spark, tmp_path):
    path = tmp_path / "bad.jsonl"
    # A truncated line, made up for the test.
    path.write_text('{"booking_id": 1}\n\n{"booking_id": \n', encoding="utf-8")
    with pytest.raises(Exception):
        sinks.read_jsonl(spark, str(path), T.StructType([T.StructField("booking_id", T.LongType())])).collect()


def test_csv_round_trip_keeps_values(spark, table, tmp_path):
    back = sinks.write_csv(table, str(tmp_path / "out"))
    # An empty field means missing in a headed CSV, so empty text reads back as null.
    expected = [r if r[0] != 5 else (5, None, *r[2:]) for r in _rows(table)]
    assert _rows(back) == expected


def test_parquet_round_trip_with_partitions(spark, table, tmp_path):
    back = sinks.write_parquet(table, str(tmp_path / "out"), ["nights"])
    assert back.columns == table.columns
    assert _rows(back) == _rows(table)


def test_missing_optional_lookup_reads_empty(spark, tmp_path):
    df = sinks.read_optional(spark, str(tmp_path / "absent"), SCHEMA)
    assert df.count() == 0 and df.schema == SCHEMA


def test_report_round_trip(spark, tmp_path):
    report = {"stored": 10, "quarantined": 0, "rate": 0.25}
    sinks.write_report(spark, report, str(tmp_path / "report"))
    assert sinks.read_report(spark, str(tmp_path / "report")) == report


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_reads_a_table_stored_as_file_or_folder(spark, tmp_path, layout):
    data = pa.table({"booking_id": pa.array([1, 2, 3], pa.int64())})
    if layout == "file":
        path = tmp_path / "t.parquet"
        pq.write_table(data, path)
        # A neighbouring table in the same folder must not be read.
        pq.write_table(pa.table({"booking_id": pa.array([99], pa.int64())}), tmp_path / "other.parquet")
    else:
        path = tmp_path / "t.parquet"
        path.mkdir()
        pq.write_table(data.slice(0, 2), path / "part-0.parquet")
        pq.write_table(data.slice(2), path / "part-1.parquet")
    schema = T.StructType([T.StructField("booking_id", T.LongType())])
    stream = read_stream(spark, str(path), schema)
    out = tmp_path / f"sink-{layout}"
    query = (
        stream.writeStream.format("parquet")
        .option("path", str(out))
        .option("checkpointLocation", str(tmp_path / f"cp-{layout}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(str(out)).collect()) == [1, 2, 3]
