"""The guest-reply log: decode free text and build the response table.

The log is raw: numbers arrive as text ('95,00', 'n/a', 'NaN', empty) and
some lines are delivered twice.  Unusable lines are dropped and counted by
cause; every remaining reply is decoded and joined to its booking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cancelscope.functions.pricing import total_nights
from cancelscope.functions.replies import with_decoded_reply
from cancelscope.operators.ingest import INGESTED_BOOKINGS_CTE

NUMERIC_FIELDS = ["cancel_prob", "adr", "discount"]

RESPONSE_COLUMNS = [
    "reply_id",
    "booking_id",
    "logged_at",
    "cancel_prob",
    "adr",
    "discount",
    "decision",
    "reason",
    "hotel",
    "arrival_date",
    "market_segment",
    "distribution_channel",
    "country",
    "lead_time",
    "total_nights",
    "is_canceled",
]


def unique_replies(replies: DataFrame) -> DataFrame:
    """One row per reply.

    Lines with the same id are identical copies, so removing repeated rows
    is the same as keeping one line per id; grouping on whole rows keeps the
    aggregate hash-based (no per-column ``first`` buffers).
    """
    return replies.distinct()


def parse_reply_text(replies: DataFrame) -> DataFrame:
    return with_decoded_reply(unique_replies(replies).select("reply_id", "raw_text"), "raw_text").select(
        "reply_id", "decision", "reason"
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _drop_cause(text: Column) -> Column:
    x = text.try_cast("double")
    return (
        F.when(text.isNull() | (F.trim(text) == F.lit("")), F.lit("missing"))
        .when(x.isNull(), F.lit("unparsable"))
        .when(~_finite(x), F.lit("not_finite"))
    )


def coerce_numbers(replies: DataFrame) -> DataFrame:
    """Replies with the three numbers as doubles and the first reason to drop the line, if any."""
    causes = [_drop_cause(F.col(c)) for c in NUMERIC_FIELDS]
    return replies.withColumns(
        {
            "_drop": F.coalesce(*causes),
            **{c: F.col(c).try_cast("double") for c in NUMERIC_FIELDS},
        }
    )


def responses(replies: DataFrame, ingested: DataFrame) -> DataFrame:
    """Decoded replies with usable numbers, joined to their bookings."""
    clean = coerce_numbers(unique_replies(replies)).filter(F.col("_drop").isNull())
    decoded = with_decoded_reply(
        clean.select("reply_id", "booking_id", "logged_at", *NUMERIC_FIELDS, "raw_text"), "raw_text"
    ).drop("raw_text")
    booking = ingested.select(
        "booking_id",
        "hotel",
        "arrival_date",
        "market_segment",
        "distribution_channel",
        "country",
        "lead_time",
        total_nights().alias("total_nights"),
        "is_canceled",
    )
    return decoded.join(booking, "booking_id", "inner").select(*RESPONSE_COLUMNS)


def drop_report(replies: DataFrame, ingested: DataFrame) -> DataFrame:
    """Counts of reply lines by outcome: kept, each drop cause, repeats and unknown bookings."""
    unique = coerce_numbers(unique_replies(replies))
    known = ingested.select("booking_id").withColumn("_known", F.lit(True))
    tagged = unique.join(known, "booking_id", "left").select(
        F.coalesce(
            F.col("_drop"), F.when(F.col("_known").isNull(), F.lit("no_booking")), F.lit("kept")
        ).alias("outcome")
    )
    repeats = replies.agg(
        F.lit("repeated_line").alias("outcome"), (F.count(F.lit(1)) - F.count_distinct("reply_id")).alias("n")
    )
    return tagged.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).unionByName(repeats)


# Reference SQL (DuckDB) for decoding replies.
def _value_text(path: str) -> str:
    return (
        f"CASE json_type(jspan, '{path}') WHEN 'VARCHAR' THEN json_extract_string(jspan, '{path}') "
        f"WHEN 'NULL' THEN 'None' "
        f"WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(jspan, '{path}') = 'true' THEN 'True' ELSE 'False' END "
        f"ELSE CAST(json_extract(jspan, '{path}') AS VARCHAR) END"
    )


PARSED_REPLIES_CTE = rf"""
replies_unique AS (SELECT DISTINCT ON (reply_id) * FROM guest_replies),
spans AS (
  SELECT *, coalesce(raw_text, '') AS t,
         regexp_extract(coalesce(raw_text, ''), '\{{[^{{}}]+\}}', 0) AS span
  FROM replies_unique
),
flags AS (
  SELECT *, span <> '' AND json_valid(span) AS is_json,
         CASE WHEN span <> '' AND json_valid(span) THEN span ELSE '{{}}' END AS jspan
  FROM spans
),
parsed AS (
  SELECT *,
    CASE WHEN is_json THEN
      CASE WHEN list_contains(json_keys(jspan), 'decision')
                AND regexp_replace(upper({_value_text('$.decision')}), '^\s+|\s+$', '', 'g')
                    IN ('ACCEPT_FLEXI', 'DECLINE_FLEXI', 'CANCEL')
           THEN regexp_replace(upper({_value_text('$.decision')}), '^\s+|\s+$', '', 'g')
           ELSE 'DECLINE_FLEXI' END
    ELSE CASE WHEN contains(upper(t), 'ACCEPT_FLEXI') THEN 'ACCEPT_FLEXI'
              WHEN contains(upper(t), 'CANCEL') AND NOT contains(upper(t), 'DECLINE') THEN 'CANCEL'
              ELSE 'DECLINE_FLEXI' END
    END AS decision,
    CASE WHEN is_json THEN substring(
           CASE WHEN list_contains(json_keys(jspan), 'reasoning') THEN {_value_text('$.reasoning')}
                WHEN list_contains(json_keys(jspan), 'reason') THEN {_value_text('$.reason')}
                ELSE '' END, 1, 300)
    ELSE CASE WHEN contains(upper(t), 'ACCEPT_FLEXI') THEN 'keyword-parsed'
              WHEN contains(upper(t), 'CANCEL') AND NOT contains(upper(t), 'DECLINE') THEN 'keyword-parsed'
              ELSE 'fallback' END
    END AS reason
  FROM flags
)
"""

PARSE_REPLY_TEXT_SQL = f"WITH {PARSED_REPLIES_CTE} SELECT reply_id, decision, reason FROM parsed"

RESPONSES_CTE = f"""
{INGESTED_BOOKINGS_CTE},
{PARSED_REPLIES_CTE},
numbers AS (
  SELECT *, TRY_CAST(cancel_prob AS DOUBLE) AS p_num, TRY_CAST(adr AS DOUBLE) AS adr_num,
         TRY_CAST(discount AS DOUBLE) AS disc_num
  FROM parsed
),
responses AS (
  SELECT r.reply_id, r.booking_id, r.logged_at, r.p_num AS cancel_prob, r.adr_num AS adr, r.disc_num AS discount,
         r.decision, r.reason, b.hotel, b.arrival_date, b.market_segment, b.distribution_channel, b.country,
         b.lead_time, b.stays_in_weekend_nights + b.stays_in_week_nights AS total_nights, b.is_canceled
  FROM numbers r JOIN ingested b ON r.booking_id = b.booking_id
  WHERE isfinite(r.p_num) AND isfinite(r.adr_num) AND isfinite(r.disc_num)
)
"""

INGEST_GUEST_REPLIES_SQL = f"WITH {RESPONSES_CTE} SELECT * FROM responses"
