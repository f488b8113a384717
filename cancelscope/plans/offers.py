"""Jobs over the guest-reply log: decoding, the response table and offer-policy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cancelscope.operators import ingest, offer_lists, policy, replies
from cancelscope.sources.sinks import read_jsonl, write_csv, write_jsonl, write_parquet
from cancelscope.sources.storage import job_dir
from cancelscope.sources.tables import read_table
from cancelscope.sources.versions import current_version, new_version, publish


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guest_replies")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response table, computed and not stored."""
    ingested = ingest.ingest_bookings(read_table(spark, data_dir, "hotel_bookings"))
    return replies.responses(_replies(spark, data_dir), ingested)


def parse_reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.parse_reply_text(_replies(spark, data_dir))


def ingest_guest_replies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the response table as JSON Lines and the count of dropped lines by cause."""
    out = out_dir or job_dir(spark, "ingest_guest_replies")
    ingested = ingest.ingest_bookings(read_table(spark, data_dir, "hotel_bookings"))
    write_parquet(replies.drop_report(_replies(spark, data_dir), ingested), f"{out}/drop_report")
    return write_jsonl(replies.responses(_replies(spark, data_dir), ingested), f"{out}/responses")


def threshold_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None, thresholds: list[float] | None = None) -> DataFrame:
    """Write the sweep as a headed CSV and return it."""
    out = out_dir or job_dir(spark, "threshold_sweep")
    return write_csv(policy.threshold_sweep(responses(spark, data_dir), thresholds), f"{out}/sweep")


def optimal_threshold(spark: SparkSession, data_dir: str, max_walk: float = 2.0, thresholds: list[float] | None = None) -> DataFrame:
    sweep = policy.threshold_sweep(responses(spark, data_dir), thresholds, with_position=True)
    return policy.optimal_threshold(sweep, max_walk)


def walk_risk_by_hotel_day(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    return policy.walk_risk_by_hotel_day(responses(spark, data_dir), threshold)


def decision_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.decision_mix_by_segment(responses(spark, data_dir))


def decision_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.decision_mix_by_country(responses(spark, data_dir))


def decision_mix_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.decision_mix_by_risk(responses(spark, data_dir))


def response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.response_summary(responses(spark, data_dir))


def realized_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.realized_revenue(responses(spark, data_dir))


def segment_acceptance(spark: SparkSession, data_dir: str, min_n: int = 30) -> DataFrame:
    return policy.segment_acceptance(responses(spark, data_dir), min_n)


def policy_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.policy_sensitivity(responses(spark, data_dir))


def walk_risk_by_hotel_week(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    return policy.walk_risk_by_hotel_week(responses(spark, data_dir), _ingested(spark, data_dir), threshold)


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_bookings(read_table(spark, data_dir, "hotel_bookings"))


def write_response_log(responses: DataFrame, log: str) -> str:
    """Replace the response log below ``log`` and return the folder that holds its JSON Lines."""
    spark, version = responses.sparkSession, new_version(log)
    write_jsonl(responses, version)
    publish(spark, version)
    return version


def export_response_log(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Write the response table as JSON Lines, in place of an earlier log, and return what reading the log gives."""
    log = log or f"{job_dir(spark, 'export_response_log')}/log"
    table = responses(spark, data_dir)
    write_response_log(table, log)
    return read_jsonl(spark, current_version(spark, log), table.schema)


# What policy evaluation needs of a logged response; numbers may be logged as text.
LOGGED_NUMBERS = ["cancel_prob", "adr", "discount"]
LOGGED_RESPONSE = T.StructType([T.StructField(c, T.StringType()) for c in [*LOGGED_NUMBERS, "decision", "market_segment", "country"]])


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    """The usable responses of a JSON Lines log.

    Blank lines are skipped and a line that is not JSON fails the job.  Rows
    where a number is missing or is none are dropped.
    """
    rows = read_jsonl(spark, path, LOGGED_RESPONSE).withColumns({c: F.col(c).try_cast("double") for c in LOGGED_NUMBERS})
    usable = F.lit(True)
    for c in LOGGED_NUMBERS:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return rows.where(usable)


def evaluate_offer_policy(spark: SparkSession, data_dir: str, log_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Evaluate the offer policy from a response log: the threshold sweep, with the recommended threshold marked.

    Without ``log_path``, the responses of ``data_dir`` are logged first.  The
    log is read once.  The sweep is stored as a headed CSV, beside the decision
    shares by segment, country and probability band and the response summary.
    """
    out = out_dir or job_dir(spark, "evaluate_offer_policy")
    path = log_path or write_response_log(responses(spark, data_dir), f"{out}/log")
    log = write_parquet(read_response_log(spark, path), f"{out}/responses")
    write_csv(policy.decision_mix_by_segment(log), f"{out}/by_segment")
    write_csv(policy.decision_mix_by_country(log), f"{out}/by_country")
    write_csv(policy.decision_mix_by_risk(log), f"{out}/by_probability")
    write_csv(policy.response_summary(log), f"{out}/summary")
    return write_csv(policy.with_recommended(policy.threshold_sweep(log)), f"{out}/sweep")


def daily_offer_lists(spark: SparkSession, data_dir: str, threshold: float = 0.6, out_dir: str | None = None) -> DataFrame:
    """Store one offer list per offer date and return all of them."""
    out = out_dir or job_dir(spark, "daily_offer_lists")
    lists = offer_lists.daily_offer_lists(_ingested(spark, data_dir), read_table(spark, data_dir, "risk_scores"), threshold)
    # A day's list goes to few files; a day too large for one task is split.
    return write_parquet(lists.hint("rebalance", "offer_date"), f"{out}/lists", ["offer_date"])


def routing_changes(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    return offer_lists.routing_changes(read_table(spark, data_dir, "risk_scores"), threshold)
