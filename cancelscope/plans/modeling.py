"""Jobs that prepare model inputs, train and store classifiers, score and explain bookings."""

from __future__ import annotations

import datetime
import functools
import hashlib
import os
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cancelscope.functions.dates import is_train
from cancelscope.operators import explain, ingest, metrics, models, prepare, scores
from cancelscope.operators.boosting import BoostedTrees
from cancelscope.operators.prepare import FeatureSpec
from cancelscope.plans.enrichment import enriched, pre_arrival_weather, stay_weather
from cancelscope.schemas import KEPT_WEATHER
from cancelscope.sources.sinks import is_missing_path, read_report, write_parquet, write_report
from cancelscope.sources.storage import job_dir, store_dir, stored
from cancelscope.sources.tables import read_table
from cancelscope.sources.versions import current_version, new_version, publish

CHOSEN_KIND = "boosted_trees"
# How many models' data is prepared or scored side by side in experiments.
MODELS_AT_ONCE = 5


def _countries(spark: SparkSession, data_dir: str) -> list[str]:
    train = ingest.split_bookings(read_table(spark, data_dir, "hotel_bookings"), "train")
    return prepare.learned_countries(train)


def prepared(spark: SparkSession, data_dir: str, countries: list[str] | None = None) -> DataFrame:
    return prepare.prepare_model_inputs(enriched(spark, data_dir), countries or _countries(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    train = ingest.split_bookings(read_table(spark, data_dir, "hotel_bookings"), "train")
    return prepare.top_countries(train)


def prepare_model_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store train and test feature tables (partitioned by split) and the learned country list."""
    out = out_dir or job_dir(spark, "prepare_model_inputs")
    countries = _countries(spark, data_dir)
    spark.createDataFrame([(c,) for c in countries], "country string").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/countries"
    )
    return write_parquet(prepared(spark, data_dir, countries), f"{out}/inputs", ["split"])


def feature_spec(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureSpec]:
    countries = _countries(spark, data_dir)
    prep = prepared(spark, data_dir, countries)
    return prep, prepare.fit_feature_spec(prep.filter(F.col("split") == "train"), countries)


def encode_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every prepared booking; the ordered feature names are stored with the run."""
    out = out_dir or job_dir(spark, "encode_features")
    prep, spec = feature_spec(spark, data_dir)
    write_report(spark, {"features": spec.feature_names, "countries": spec.countries, "levels": spec.levels}, f"{out}/spec")
    return prepare.encode_features(prep, spec)


def model_path(spark: SparkSession, data_dir: str, kind: str = CHOSEN_KIND) -> str:
    """Where the model trained on ``data_dir`` is stored.

    The folder name depends on the data folder and on the estimator's
    settings, so a change of settings never loads a model fitted with others.
    """
    key = hashlib.sha1(f"{data_dir if ":/" in data_dir else os.path.abspath(data_dir)}|{models.describe(kind)}".encode()).hexdigest()[:16]
    return store_dir(spark, f"models/{kind}-{key}")


def _stored_features(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, FeatureSpec]:
    """Encode every prepared booking once and keep the stored copy for the rest of the job.

    Fitting, scoring and measuring all read this table, so the weather join,
    cleaning and encoding run once, and a lost executor costs a re-read of
    the stored files rather than a re-run of the whole preparation.
    """
    prep, spec = feature_spec(spark, data_dir)
    encoded = write_parquet(prepare.encode_features(prep, spec), f"{out}/encoded", ["split"])
    return encoded, spec


def _fit_and_store(
    spark: SparkSession, kind: str, path: str, stored: tuple[DataFrame, FeatureSpec]
) -> tuple[PipelineModel | BoostedTrees, FeatureSpec, DataFrame]:
    encoded, spec = stored
    model = models.fit(encoded, kind)
    models.save(spark, model, spec, path)
    return model, spec, encoded


def stored_model(spark: SparkSession, data_dir: str, kind: str = CHOSEN_KIND) -> tuple[PipelineModel | BoostedTrees, FeatureSpec, str]:
    """Load the stored model for ``data_dir``, training and storing it first if absent."""
    path = model_path(spark, data_dir, kind)
    try:
        model, spec = models.load(spark, path)
        read_report(spark, f"{path}/fit")  # written last, so the model is complete
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        _fit_and_store(spark, kind, path, _stored_features(spark, data_dir, job_dir(spark, f"fit_{kind}")))
        model, spec = models.load(spark, path)
    return model, spec, path


def _test_quality(scored_test: DataFrame, encoded: DataFrame) -> dict:
    rows = scored_test.join(encoded.select("booking_id", "label"), "booking_id").select(
        F.lit("m").alias("model_name"), F.col("cancel_prob").alias("score"), "label"
    )
    ap = metrics.average_precision(rows, ["model_name"]).first()
    f1 = metrics.f1_at_threshold(rows, ["model_name"]).first()
    return {"average_precision": ap["average_precision"], "f1": f1["f1"], "n": ap["n"], "positives": ap["positives"]}


def train_cancellation_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the chosen model on training rows, store it with its encoding, reload and score the test split."""
    out = out_dir or job_dir(spark, "train_cancellation_model")
    path = model_path(spark, data_dir, CHOSEN_KIND)
    stored = _stored_features(spark, data_dir, out)
    _, _, encoded = _fit_and_store(spark, CHOSEN_KIND, path, stored)
    model, _ = models.load(spark, path)
    test = encoded.filter(F.col("split") == "test")
    scored = write_parquet(models.score(model, test).select("booking_id", "cancel_prob"), f"{out}/test_scores")
    write_report(spark, {"model_path": path, **_test_quality(scored, encoded)}, f"{out}/quality")
    return scored


def _train_other(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    out = out_dir or job_dir(spark, f"train_{kind}")
    encoded, spec = _stored_features(spark, data_dir, out)
    model = models.fit(encoded, kind)
    models.save(spark, model, spec, f"{out}/model")
    scored = write_parquet(
        models.score(model, encoded.filter(F.col("split") == "test")).select("booking_id", "cancel_prob"),
        f"{out}/test_scores",
    )
    write_report(spark, _test_quality(scored, encoded), f"{out}/quality")
    return scored


def train_logistic_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _train_other(spark, data_dir, "logistic", out_dir)


def train_forest_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _train_other(spark, data_dir, "random_forest", out_dir)


def train_boosted_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _train_other(spark, data_dir, "gbt_deep", out_dir)


def score_and_append(spark: SparkSession, model: PipelineModel | BoostedTrees, encoded: DataFrame, table: str) -> DataFrame:
    """Score encoded bookings, append the run to a score table and return the stored ``booking_id`` and ``cancel_prob``.

    Each run is stamped once and stored in its own ``run_id`` folder, so
    reading the run back prunes to that folder however many runs the table
    already holds.
    """
    scored_at = datetime.datetime.now(datetime.timezone.utc)
    run_id = scored_at.strftime("%Y%m%dT%H%M%S%fZ")
    run = models.score(model, encoded).select(
        "booking_id",
        F.lit("cancelscope_" + CHOSEN_KIND).alias("model_name"),
        F.lit(scored_at).cast("timestamp").alias("scored_at"),
        "cancel_prob",
        F.lit(run_id).alias("run_id"),
    )
    run.write.mode("append").partitionBy("run_id").parquet(table)
    stored = spark.read.parquet(table)
    return stored.filter(F.col("run_id") == F.lit(run_id)).select("booking_id", "cancel_prob")


def score_bookings(spark: SparkSession, data_dir: str, score_table: str | None = None) -> DataFrame:
    """Score every prepared booking with the stored model and append the run to a score table."""
    model, spec, _ = stored_model(spark, data_dir)
    encoded = prepare.encode_features(prepared(spark, data_dir, spec.countries), spec)
    return score_and_append(spark, model, encoded, score_table or f"{job_dir(spark, 'score_bookings')}/risk_scores")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.majority_baseline(ingest.ingest_bookings(read_table(spark, data_dir, "hotel_bookings")))


# Feature groups left out in turn by the ablation study.
ABLATION_GROUPS = {
    "weather": list(prepare.KEPT_WEATHER),
    "history": ["is_repeated_guest", "previous_cancellations", "booking_changes"],
    "stay": ["lead_time", "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies", "adr"],
    "requests": ["required_car_parking_spaces", "total_of_special_requests"],
    "calendar": ["arrival_date_year", "arrival_date_month", "arrival_date_week_number", "arrival_date_day_of_month"],
    "channel": ["agent", "company", "market_segment", "distribution_channel", "customer_type"],
    "origin": ["country_grouped"],
    "product": ["hotel", "meal", "reserved_room_type"],
}


def _precisions(encoded: DataFrame, variants: dict[str, Column], kind: str = CHOSEN_KIND) -> dict[str, Row]:
    """Test average precision of one fit per named feature array, with equal settings and seed.

    ``encoded`` should be stored, since every fit reads it.
    """
    frames = [encoded.select("booking_id", "split", "label", features.alias("features")) for features in variants.values()]

    def measure(fitted: tuple[DataFrame, PipelineModel | BoostedTrees]) -> Row:
        frame, model = fitted
        scored = models.score(model, frame.filter(F.col("split") == "test"))
        rows = scored.join(encoded.select("booking_id", "label"), "booking_id").select(
            F.lit("m").alias("model_name"), F.col("cancel_prob").alias("score"), "label"
        )
        return metrics.average_precision(rows, ["model_name"]).first()

    with ThreadPool(MODELS_AT_ONCE) as pool:
        return dict(zip(variants, pool.map(inheritable_thread_target(measure), zip(frames, models.fit_all(frames, kind)))))


def feature_ablation(spark: SparkSession, data_dir: str, kind: str = CHOSEN_KIND) -> DataFrame:
    """Test average precision with each feature group left out and the chosen model refitted.

    Leaving a group out sets its features to 0 in every row, which removes
    them from tree splits and from the fitted linear weights alike.
    """
    encoded, spec = _stored_features(spark, data_dir, job_dir(spark, "feature_ablation"))
    left_out = {group: [i for i, n in enumerate(spec.feature_names) if n.split("=")[0] in columns] for group, columns in ABLATION_GROUPS.items()}
    variants = {"none": F.col("features")}
    for group, places in left_out.items():
        mask = F.array(*[F.lit(0.0 if i in places else 1.0) for i in range(len(spec.feature_names))])
        variants[group] = F.zip_with("features", mask, lambda v, m: v * m)
    found = {group: row["average_precision"] for group, row in _precisions(encoded, variants, kind).items()}
    full = found["none"]
    return spark.createDataFrame(
        [(g, len(left_out.get(g, [])), ap, full, None if ap is None or full is None else ap - full) for g, ap in found.items()],
        "left_out string, n_features int, average_precision double, full_average_precision double, delta double",
    )


def weather_window_experiment(spark: SparkSession, data_dir: str, n_days: int = 7) -> DataFrame:
    """Does weather over the stay, or before arrival, predict cancellations better than that of the arrival day?

    The chosen model is fitted once per window on one stored table that holds
    every window's features; only these differ between the fits.
    """
    prep, spec = feature_spec(spark, data_dir)
    encoded = prepare.encode_features(prep, spec)
    windows = {"stay": stay_weather(spark, data_dir), "pre_arrival": pre_arrival_weather(spark, data_dir, n_days)}
    for name, table in windows.items():
        values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in table.columns if c != "booking_id"])
        encoded = encoded.join(table.select("booking_id", values.alias(name)), "booking_id", "left")
    encoded = stored(encoded, "weather_window_experiment")
    first = prepare.NUMERIC_FEATURES.index(KEPT_WEATHER[0]) + 1
    after = F.slice("features", first + len(KEPT_WEATHER), len(spec.feature_names))
    found = _precisions(encoded, {"arrival_day": F.col("features"), **{name: F.concat(F.slice("features", 1, first - 1), name, after) for name in windows}})
    base = found["arrival_day"]["average_precision"]
    rows = [(name, r["n"], r["positives"], r["average_precision"], None if base is None else r["average_precision"] - base) for name, r in found.items() if r]
    return spark.createDataFrame(rows, "weather_window string, n_test long, positives long, average_precision double, delta double")


def retraining_backtest(spark: SparkSession, data_dir: str, kind: str = CHOSEN_KIND) -> DataFrame:
    """Does a model refitted every month predict better than one fitted once?

    Each test month's bookings are scored by a model fitted on all bookings
    that arrive before that month, and by the one fitted before the first test
    month.  Countries, category levels and trees come from a fit's own
    bookings.  One row per test month with bookings.
    """
    bookings = stored(enriched(spark, data_dir), "retraining_backtest")
    month = F.trunc("arrival_date", "month")
    test = bookings.where(~is_train())
    months = [r[0] for r in test.select(month.alias("month")).distinct().orderBy("month").collect()]

    def before(start: datetime.date) -> tuple[DataFrame, FeatureSpec]:
        """All bookings as model inputs, and the encoding, by what those that arrive before ``start`` teach."""
        earlier = F.col("arrival_date") < F.lit(start)
        countries = prepare.learned_countries(bookings.where(earlier))
        rows = prepare.prepare_model_inputs(bookings, countries).withColumn("split", F.when(earlier, "train").otherwise("test"))
        return rows, prepare.fit_feature_spec(rows.where(earlier), countries)

    def judge(fitted: tuple) -> DataFrame:
        """Scores by the model fitted before ``start``: of its month, and of all months for the first."""
        start, (rows, spec), model = fitted
        judged = rows.where(F.col("split") == "test" if start == months[0] else month == F.lit(start))
        scored = models.score(model, prepare.encode_features(judged, spec)).select("booking_id", F.col("cancel_prob").alias("score"))
        return stored(scored.withColumn("fitted_before", F.lit(start)), "retraining_backtest")

    columns = "arrival_year int, arrival_month int, n long, positives long, static_ap double, retrained_ap double, gain double"
    if not months:
        return spark.createDataFrame([], columns)
    with ThreadPool(MODELS_AT_ONCE) as pool:
        inputs = pool.map(inheritable_thread_target(before), months)
        fitted = models.fit_all([prepare.encode_features(rows, spec) for rows, spec in inputs], kind)
        scores = functools.reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(judge), zip(months, inputs, fitted)))
    labels = test.select("booking_id", month.alias("month"), F.col("is_canceled").alias("label"))
    precision = metrics.average_precision(scores.join(labels, "booking_id"), ["fitted_before", "month"])
    of = lambda cond: F.max(F.when(cond, F.col("average_precision")))
    return (
        precision.groupBy("month")
        .agg(
            F.first("n").alias("n"),
            F.first("positives").alias("positives"),
            of(F.col("fitted_before") == F.lit(months[0])).alias("static_ap"),
            of(F.col("fitted_before") == F.col("month")).alias("retrained_ap"),
        )
        .select(
            F.year("month").alias("arrival_year"),
            F.month("month").alias("arrival_month"),
            "n",
            "positives",
            "static_ap",
            "retrained_ap",
            (F.col("retrained_ap") - F.col("static_ap")).alias("gain"),
        )
    )


def _contents(table: DataFrame) -> str:
    """A short text that changes with any value of any row, whatever the order and files of the rows."""
    values = [*table.columns, *[F.col(c).isNull() for c in table.columns]]
    row = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(1), *values))).first()
    return "/".join(map(str, row))


def _explained_state(spark: SparkSession, data_dir: str, model: str) -> dict:
    """What a run of explanations depends on: the fit of the model and the contents of the tables."""
    tables = {name: _contents(read_table(spark, data_dir, name)) for name in ("hotel_bookings", "daily_weather")}
    return {"fit": read_report(spark, f"{model}/fit")["id"], **tables}


def _last_explained(spark: SparkSession, model: str) -> dict | None:
    """The report of the last complete run of explanations for a model's folder."""
    version = current_version(spark, f"{model}/explained")
    return read_report(spark, f"{version}/run") if version else None


def explain_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the attribution table for every prepared booking and return it.

    Bookings whose features are those of the last run with the same fitted
    model keep their stored attributions; only the others are worked out.
    """
    out = out_dir or job_dir(spark, "explain_bookings")
    _, spec, model = stored_model(spark, data_dir)
    state, last = _explained_state(spark, data_dir, model), _last_explained(spark, model)
    encode = lambda rows: prepare.encode_features(rows, spec)
    rows = prepared(spark, data_dir, spec.countries)
    ensemble = explain.load_ensemble(spark, model, len(spec.feature_names))
    if last and last["state"]["fit"] == state["fit"]:
        before = spark.read.schema(explain.ATTRIBUTION_SCHEMA).parquet(f"{last['path']}/attributions")
        now = encode(rows).select("booking_id", F.col("features").alias("_now"))
        kept = stored(before.join(now, "booking_id").where(F.col("features") == F.col("_now")).drop("_now"), "explain_bookings")
        rows = rows.join(kept.select("booking_id"), "booking_id", "left_anti")
        table = kept.unionByName(explain.explain(encode(explain.spread(rows)), ensemble))
    else:
        table = explain.explain(encode(explain.spread(rows)), ensemble)
    attributions = write_parquet(table, f"{out}/attributions")
    write_report(spark, {"features": spec.feature_names}, f"{out}/feature_names")
    version = new_version(f"{model}/explained")
    write_report(spark, {"path": out, "state": state}, f"{version}/run")
    publish(spark, version)
    return attributions


def attribution_table(spark: SparkSession, data_dir: str, attributions_path: str | None = None) -> tuple[DataFrame, list[str]]:
    """Attributions of the current bookings by the current model, and the names of their features.

    The last run of ``explain_bookings`` is read if it belongs to this model and
    these tables; otherwise the bookings are explained first.  With
    ``attributions_path``, the run stored in that folder is read as it is.
    """
    path = attributions_path
    if path is None:
        _, _, model = stored_model(spark, data_dir)
        last = _last_explained(spark, model)
        if last is None or last["state"] != _explained_state(spark, data_dir, model):
            explain_bookings(spark, data_dir)
            last = _last_explained(spark, model)
        path = last["path"]
    names = read_report(spark, f"{path}/feature_names")["features"]
    return spark.read.schema(explain.ATTRIBUTION_SCHEMA).parquet(f"{path}/attributions"), names


def refresh_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored attributions up to date and return each booking's score with the sum of its contributions."""
    attr, _ = attribution_table(spark, data_dir)
    total = F.aggregate("contributions", F.lit(0.0), lambda acc, v: acc + v)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw_score")))
    return attr.select("booking_id", "base_value", total.alias("contribution_sum"), "raw_score", probability.alias("cancel_prob"))


def top_drivers(spark: SparkSession, data_dir: str, k: int = 5, attributions_path: str | None = None) -> DataFrame:
    attr, names = attribution_table(spark, data_dir, attributions_path)
    return explain.top_drivers(attr, names, k)


def attribution_waterfall(
    spark: SparkSession, data_dir: str, max_steps: int = 10, attributions_path: str | None = None
) -> DataFrame:
    attr, names = attribution_table(spark, data_dir, attributions_path)
    return explain.attribution_waterfall(attr, names, max_steps)


def global_importance(spark: SparkSession, data_dir: str, attributions_path: str | None = None) -> DataFrame:
    attr, names = attribution_table(spark, data_dir, attributions_path)
    return explain.global_importance(attr, names)


def attribution_dependence(
    spark: SparkSession,
    data_dir: str,
    feature: str = "precipitation_sum",
    by: str = "lead_time",
    attributions_path: str | None = None,
) -> DataFrame:
    attr, names = attribution_table(spark, data_dir, attributions_path)
    return explain.attribution_dependence(attr, names, feature, by)


def explanation_lookup(
    spark: SparkSession, data_dir: str, list_size: int = 500, attributions_path: str | None = None
) -> DataFrame:
    """Stored attributions of the risk priority list, or a flag that a booking has none."""
    from cancelscope.operators import risk

    scored = scores.scored_table(read_table(spark, data_dir, "hotel_bookings"), read_table(spark, data_dir, "risk_scores"))
    listed = stored(risk.risk_priority_list(scored, n=list_size).select("rank", "booking_id", "cancel_prob"), "explanation_lookup")
    attr, names = attribution_table(spark, data_dir, attributions_path)
    # Only listed bookings are ranked, not the whole table.
    found = explain.with_drivers(attr.join(listed, "booking_id", "left_semi"), names).select(
        "booking_id",
        F.lit(True).alias("has_explanation"),
        "base_value",
        F.expr("1 / (1 + exp(-raw_score))").alias("model_prob"),
        "top_drivers",
    )
    return listed.join(found, "booking_id", "left").select(
        "rank",
        "booking_id",
        "cancel_prob",
        F.coalesce(F.col("has_explanation"), F.lit(False)).alias("has_explanation"),
        "base_value",
        "model_prob",
        "top_drivers",
    )
