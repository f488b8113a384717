"""Model inputs: time split, leakage drops, cleaning, rare-country grouping, encoding.

Fitted state is small and learned on training rows only: the ten commonest
countries and, per categorical column, the levels seen in training.  It is
kept in a ``FeatureSpec`` that is stored beside the model, so scoring new
bookings reuses it instead of re-reading the training data.
"""

from __future__ import annotations

import dataclasses
import itertools
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cancelscope.functions.dates import is_train, month_number
from cancelscope.operators.common import top_k
from cancelscope.operators.ingest import INGESTED_BOOKINGS_CTE, month_case_sql
from cancelscope.operators.weather import ENRICH_BOOKINGS_WEATHER_CTE
from cancelscope.schemas import KEPT_WEATHER

TOP_COUNTRIES = 10
OTHER = "Other"

PREPARED_COLUMNS = [
    "booking_id",
    "split",
    "arrival_date",
    "hotel",
    "is_canceled",
    "lead_time",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "meal",
    "country_grouped",
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
    "previous_cancellations",
    "reserved_room_type",
    "booking_changes",
    "agent",
    "company",
    "customer_type",
    "adr",
    "required_car_parking_spaces",
    "total_of_special_requests",
] + KEPT_WEATHER

# Numeric model features, in input order: 18 booking columns and the 7 kept weather measures.
NUMERIC_FEATURES = [
    "lead_time",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "is_repeated_guest",
    "previous_cancellations",
    "booking_changes",
    "agent",
    "company",
    "adr",
    "required_car_parking_spaces",
    "total_of_special_requests",
] + KEPT_WEATHER

# Categorical model features, one indicator per training level, in this order.
CATEGORICAL_FEATURES = [
    "hotel",
    "meal",
    "country_grouped",
    "market_segment",
    "distribution_channel",
    "reserved_room_type",
    "customer_type",
]


def top_countries(train: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` commonest non-null countries among training bookings, ties by code."""
    counts = train.filter(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("country").asc()], k).select(
        F.col("rank").cast("int"), "country", "n"
    )


def learned_countries(train: DataFrame, k: int = TOP_COUNTRIES) -> list[str]:
    """The learned country list, brought to the driver (at most ``k`` codes)."""
    return [r["country"] for r in top_countries(train, k).orderBy("rank").collect()]


def prepare_model_inputs(enriched: DataFrame, countries: list[str]) -> DataFrame:
    """Split, drop leaking and unsafe columns, clean values and group rare countries.

    ``agent`` and ``company`` become presence flags, missing ``children``
    become 0, meal 'Undefined' becomes 'SC', the month becomes 1..12 and
    countries outside ``countries`` (null included) become 'Other'.
    """
    country = F.col("country")
    grouped = F.when(country.isin(*countries), country).otherwise(F.lit(OTHER)) if countries else F.lit(OTHER)
    derived = {
        "split": F.when(is_train(), F.lit("train")).otherwise(F.lit("test")),
        "agent": F.col("agent").isNotNull().cast("int"),
        "company": F.col("company").isNotNull().cast("int"),
        "children": F.coalesce(F.col("children"), F.lit(0)),
        "meal": F.when(F.col("meal") == F.lit("Undefined"), F.lit("SC")).otherwise(F.col("meal")),
        "arrival_date_month": month_number("arrival_date_month").cast("int"),
        "country_grouped": grouped,
    }
    return enriched.withColumns(derived).select(*PREPARED_COLUMNS)


@dataclasses.dataclass
class FeatureSpec:
    """Fitted encoding: learned countries and the training levels of each categorical column."""

    countries: list[str]
    levels: dict[str, list[str]]

    @property
    def feature_names(self) -> list[str]:
        names = list(NUMERIC_FEATURES)
        for c in CATEGORICAL_FEATURES:
            names += [f"{c}={v}" for v in self.levels.get(c, [])]
        return names

    def to_json(self) -> str:
        return json.dumps({"countries": self.countries, "levels": self.levels, "features": self.feature_names})

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        data = json.loads(text)
        return cls(countries=list(data["countries"]), levels={k: list(v) for k, v in data["levels"].items()})


def fit_feature_spec(prepared_train: DataFrame, countries: list[str]) -> FeatureSpec:
    """Learn the training levels of each categorical column in one aggregate.

    Each level set is bounded by its column's vocabulary, so only a few
    dozen short strings reach the driver.
    """
    row = prepared_train.agg(*[F.collect_set(c).alias(c) for c in CATEGORICAL_FEATURES]).first()
    levels = {c: sorted(row[c] or []) for c in CATEGORICAL_FEATURES}
    return FeatureSpec(countries=countries, levels=levels)


def feature_vector(spec: FeatureSpec) -> Column:
    """The ordered feature array: numerics (null as 0.0), then 0/1 indicators per training level.

    A category's indicators are looked up as one array.  An expression per
    indicator makes the generated code too long for the JVM to compile.
    """
    parts = [F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES])]
    for c in CATEGORICAL_FEATURES:
        levels = spec.levels.get(c, [])
        if levels:
            indicators = [[float(i == j) for j in range(len(levels))] for i in range(len(levels))]
            by_level = F.create_map(*itertools.chain.from_iterable((F.lit(v), F.lit(row)) for v, row in zip(levels, indicators)))
            parts.append(F.coalesce(F.try_element_at(by_level, F.col(c)), F.lit([0.0] * len(levels))))
    return F.concat(*parts)


def encode_features(prepared: DataFrame, spec: FeatureSpec) -> DataFrame:
    return prepared.select(
        "booking_id", "split", F.col("is_canceled").alias("label"), feature_vector(spec).alias("features")
    )


# Reference SQL (DuckDB).
TOP_COUNTRIES_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
counts AS (
  SELECT country, count(*) AS n FROM ingested
  WHERE arrival_date < DATE '2017-01-01' AND country IS NOT NULL GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, country) AS INTEGER) AS rank, country, n
FROM counts ORDER BY n DESC, country LIMIT 10
"""

PREPARE_MODEL_INPUTS_SQL = f"""
WITH {ENRICH_BOOKINGS_WEATHER_CTE},
top AS (
  SELECT country FROM (
    SELECT country, count(*) AS n FROM enriched
    WHERE arrival_date < DATE '2017-01-01' AND country IS NOT NULL GROUP BY country
    ORDER BY n DESC, country LIMIT 10)
)
SELECT booking_id, CASE WHEN arrival_date < DATE '2017-01-01' THEN 'train' ELSE 'test' END AS split,
       arrival_date, hotel, is_canceled, lead_time, arrival_date_year,
       CAST({month_case_sql('arrival_date_month')} AS INTEGER) AS arrival_date_month,
       arrival_date_week_number, arrival_date_day_of_month, stays_in_weekend_nights, stays_in_week_nights,
       adults, coalesce(children, 0) AS children, babies,
       CASE WHEN meal = 'Undefined' THEN 'SC' ELSE meal END AS meal,
       CASE WHEN country IN (SELECT country FROM top) THEN country ELSE 'Other' END AS country_grouped,
       market_segment, distribution_channel, is_repeated_guest, previous_cancellations, reserved_room_type,
       booking_changes, CAST(agent IS NOT NULL AS INTEGER) AS agent, CAST(company IS NOT NULL AS INTEGER) AS company,
       customer_type, adr, required_car_parking_spaces, total_of_special_requests,
       {', '.join(KEPT_WEATHER)}
FROM enriched
"""
