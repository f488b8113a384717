"""Decode free-text guest replies into a decision and a reason, JVM-side.

A reply is decoded in three steps:

1. The first ``{...}`` span holding at least one character and no inner
   brace is taken.  If it is strict JSON, its ``decision`` (upper-cased,
   stripped) must be one of the three known decisions, else the reply is a
   decline.  The reason is ``reasoning``, else ``reason``, else empty, cut
   to 300 characters.
2. Otherwise the upper-cased text is searched: ``ACCEPT_FLEXI`` accepts;
   ``CANCEL`` without ``DECLINE`` cancels (so "cancellation" counts).
3. Anything else is a decline with the reason ``fallback``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three stored decisions.
ACCEPT = "ACCEPT_FLEXI"
DECLINE = "DECLINE_FLEXI"
CANCEL = "CANCEL"
DECISIONS = [ACCEPT, DECLINE, CANCEL]

REASON_MAX_CHARS = 300
_SPAN = r"\{[^{}]+\}"
_EDGE_SPACE = r"^\s+|\s+$"


def _json_text(variant: Column) -> Column:
    """A JSON value rendered as text: strings as-is, null as 'None', others as JSON."""
    as_string = F.try_variant_get(variant, "$", "string")
    type_name = F.schema_of_variant(variant)
    return (
        F.when(type_name == F.lit("STRING"), as_string)
        .when(type_name == F.lit("VOID"), F.lit("None"))
        .when(type_name == F.lit("BOOLEAN"), F.when(as_string == F.lit("true"), F.lit("True")).otherwise(F.lit("False")))
        .otherwise(F.to_json(variant))
    )


def with_decoded_reply(df: DataFrame, text: str, decision: str = "decision", reason: str = "reason") -> DataFrame:
    """``df`` with the reply in column ``text`` decoded into ``decision`` and ``reason``.

    The steps are separate projections, so the brace span is found once,
    parsed once and its keys listed once per row; a single nested
    expression would re-run them inside every conditional branch.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    helpers = ["_span", "_upper", "_parsed", "_keys", "_decision_v", "_reasoning_v", "_reason_v"]
    spans = df.withColumns({"_span": F.regexp_extract(t, _SPAN, 0), "_upper": F.upper(t)})
    parsed = spans.withColumn("_parsed", F.when(F.col("_span") != F.lit(""), F.try_parse_json(F.col("_span"))))
    v = F.col("_parsed")
    fields = parsed.withColumns(
        {
            "_keys": F.coalesce(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")), F.array().cast("array<string>")),
            "_decision_v": F.try_variant_get(v, "$.decision", "variant"),
            "_reasoning_v": F.try_variant_get(v, "$.reasoning", "variant"),
            "_reason_v": F.try_variant_get(v, "$.reason", "variant"),
        }
    )
    is_json = F.col("_parsed").isNotNull()
    keys = F.col("_keys")
    decision_clean = F.regexp_replace(F.upper(F.coalesce(_json_text(F.col("_decision_v")), F.lit(""))), _EDGE_SPACE, "")
    json_decision = F.when(
        F.array_contains(keys, F.lit("decision")) & decision_clean.isin(*DECISIONS), decision_clean
    ).otherwise(F.lit(DECLINE))
    reason_raw = (
        F.when(F.array_contains(keys, F.lit("reasoning")), _json_text(F.col("_reasoning_v")))
        .when(F.array_contains(keys, F.lit("reason")), _json_text(F.col("_reason_v")))
        .otherwise(F.lit(""))
    )
    json_reason = F.substring(reason_raw, 1, REASON_MAX_CHARS)
    upper = F.col("_upper")
    keyword_decision = (
        F.when(upper.contains(ACCEPT), F.lit(ACCEPT))
        .when(upper.contains("CANCEL") & ~upper.contains("DECLINE"), F.lit(CANCEL))
        .otherwise(F.lit(DECLINE))
    )
    keyword_reason = F.when(keyword_decision == F.lit(DECLINE), F.lit("fallback")).otherwise(
        F.lit("keyword-parsed")
    )
    decoded = fields.withColumns(
        {
            decision: F.when(is_json, json_decision).otherwise(keyword_decision),
            reason: F.when(is_json, json_reason).otherwise(keyword_reason),
        }
    )
    return decoded.drop(*helpers)
