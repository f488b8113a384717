"""Fixed schemas of the input tables and the column groups used across jobs.

Reading with an explicit schema avoids inference passes over the data and
makes a changed export fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampType()
_TS_NTZ = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw booking export: the key followed by the 32 exported columns, in file order.
BOOKING_FIELDS: list[tuple[str, T.DataType]] = [
    ("booking_id", _L),
    ("hotel", _S),
    ("is_canceled", _I),
    ("lead_time", _I),
    ("arrival_date_year", _I),
    ("arrival_date_month", _S),
    ("arrival_date_week_number", _I),
    ("arrival_date_day_of_month", _I),
    ("stays_in_weekend_nights", _I),
    ("stays_in_week_nights", _I),
    ("adults", _I),
    ("children", _I),
    ("babies", _I),
    ("meal", _S),
    ("country", _S),
    ("market_segment", _S),
    ("distribution_channel", _S),
    ("is_repeated_guest", _I),
    ("previous_cancellations", _I),
    ("previous_bookings_not_canceled", _I),
    ("reserved_room_type", _S),
    ("assigned_room_type", _S),
    ("booking_changes", _I),
    ("deposit_type", _S),
    ("agent", _I),
    ("company", _I),
    ("days_in_waiting_list", _I),
    ("customer_type", _S),
    ("adr", _D),
    ("required_car_parking_spaces", _I),
    ("total_of_special_requests", _I),
    ("reservation_status", _S),
    ("reservation_status_date", _DATE),
]
HOTEL_BOOKINGS = _struct(BOOKING_FIELDS)
BOOKING_COLUMNS = [n for n, _ in BOOKING_FIELDS]

RISK_SCORES = _struct(
    [("booking_id", _L), ("model_name", _S), ("scored_at", _TS), ("cancel_prob", _D)]
)

GUEST_REPLIES = _struct(
    [
        ("reply_id", _L),
        ("booking_id", _L),
        ("run_id", _S),
        ("logged_at", _TS),
        ("cancel_prob", _S),
        ("adr", _S),
        ("discount", _S),
        ("raw_text", _S),
    ]
)

BOOKING_REQUESTS = _struct(
    [
        ("request_id", _L),
        ("received_at", _TS),
        ("hotel", _S),
        ("arrival_date", _DATE),
        ("lead_time", _I),
        ("stays_in_weekend_nights", _I),
        ("stays_in_week_nights", _I),
        ("adults", _I),
        ("children", _I),
        ("meal", _S),
        ("market_segment", _S),
        ("country", _S),
        ("adr", _D),
        ("reserved_room_type", _S),
        ("customer_type", _S),
        ("required_car_parking_spaces", _I),
        ("total_of_special_requests", _I),
    ]
)

# The ten daily weather measures, in table order.
WEATHER_MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "wind_speed_10m_mean",
    "relative_humidity_2m_mean",
    "cloud_cover_mean",
]
DAILY_WEATHER = _struct([("hotel", _S), ("weather_date", _DATE)] + [(m, _D) for m in WEATHER_MEASURES])

HOURLY_WEATHER = _struct(
    [
        ("hotel", _S),
        ("observed_at", _TS_NTZ),
        ("relative_humidity_2m", _D),
        ("cloud_cover", _D),
    ]
)

# The seven weather measures kept as model features, in lookup-table order.
KEPT_WEATHER = [
    "precipitation_sum",
    "temperature_2m_max",
    "temperature_2m_min",
    "wind_speed_10m_max",
    "precipitation_hours",
    "relative_humidity_2m_mean",
    "cloud_cover_mean",
]
# Weather measures dropped as redundant with a kept one.
DROPPED_WEATHER = ["temperature_2m_mean", "wind_speed_10m_mean", "rain_sum"]

# Columns that reveal the outcome or are unsafe at prediction time.
LEAKAGE_COLUMNS = [
    "previous_bookings_not_canceled",
    "assigned_room_type",
    "days_in_waiting_list",
    "reservation_status",
    "reservation_status_date",
]

# Exported CSV files as lines of text; line 1 of a file is its header.
BOOKING_EXPORT = _struct([("line_id", _L), ("file_name", _S), ("line_no", _I), ("line", _S)])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "hotel_bookings": HOTEL_BOOKINGS,
    "risk_scores": RISK_SCORES,
    "guest_replies": GUEST_REPLIES,
    "booking_requests": BOOKING_REQUESTS,
    "booking_export": BOOKING_EXPORT,
    "daily_weather": DAILY_WEATHER,
    "hourly_weather": HOURLY_WEATHER,
}
