"""URL filter: listed rules first, then gradient-boosted trees on lexical features.

The trees learn from URLs that people judged: from their length, depth, digits,
entropy and parameters, and from how often URLs of other hosts with the same
suffix or words were blocked.
"""

from __future__ import annotations

import json
from functools import reduce
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.columns import let
from cancelscope.sources.storage import stored
from cancelscope.sources.tables import read_table


class Rule(NamedTuple):
    """Covers a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


PAGE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
FIT_URLS = 50_000
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "host_parts", "digit_ratio", "host_digits", "entropy",
    "parameters", "hyphens", "suffix_blocked", "words_blocked", "worst_word",
)
# Block rates are kept for so many words, those on the most hosts, and drawn to the overall rate as by so many more hosts.
WORDS = 2000
PRIOR_HOSTS = 3
FOLDS = 5


class UrlTrees(NamedTuple):
    """Fitted trees and the block rate of each word and suffix, with the overall one under ''."""

    model: PipelineModel
    rates: dict[str, float]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path; both empty for a null URL or one without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(found(1), upper, upper.lower()), found(2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``rule`` (host and path) and ``verdict`` of the longest rule that covers a URL, else nulls."""
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))

    def choose(rest: Column, rule: Rule) -> Column:
        covers = (F.concat(F.lit("."), host).endswith("." + rule.host)) & path.startswith(rule.path)
        return F.when(covers, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(rest)

    return reduce(choose, sorted(rules, key=lambda r: len(r.host + r.path)), none)


def _entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits."""
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    share = lambda all_, c: F.size(F.filter(all_, lambda x: x == c)) / F.size(all_)
    return let(characters, lambda a: F.aggregate(F.array_distinct(a), F.lit(0.0), lambda total, c: total - share(a, c) * F.log2(share(a, c))))


def _words(host: Column, path: Column) -> Column:
    """The distinct words of a URL, and its host's suffix with a dot before it."""
    letters = F.filter(F.split(F.lower(F.concat_ws("/", host, path)), "[^a-z]+"), lambda w: w != "")
    return F.array_distinct(F.concat(letters, F.array(F.concat(F.lit("."), F.substring_index(host, ".", -1)))))


def lexical_features(urls: DataFrame, rates: Column) -> DataFrame:
    """Adds the features of ``url`` with ``host`` and ``path``; ``rates`` maps words to block rates."""
    url = F.coalesce("url", F.lit(""))
    count = lambda pattern, text: F.size(F.split(text, pattern, -1)) - 1
    digits = lambda text: F.length(F.regexp_replace(text, "[^0-9]", ""))
    rate = lambda word: F.coalesce(F.try_element_at(rates, word), F.try_element_at(rates, F.lit("")))
    known = F.transform(_words(F.col("host"), F.col("path")), rate)
    values = {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "depth": count("/", F.col("path")),
        "host_parts": count(r"\.", F.col("host")) + 1,
        "digit_ratio": digits(url) / F.greatest(F.length(url), F.lit(1)),
        "host_digits": digits(F.col("host")),
        "entropy": _entropy(F.concat("host", "path")),
        "parameters": F.when(F.instr(url, "?") > 0, count("&", F.regexp_extract(url, r"(?s)\?([^#]*)", 1)) + 1).otherwise(0),
        "hyphens": count("-", url),
        "suffix_blocked": rate(F.concat(F.lit("."), F.substring_index("host", ".", -1))),
        "words_blocked": let(known, lambda k: F.aggregate(k, F.lit(0.0), lambda total, r: total + r) / F.size(k)),
        "worst_word": F.array_max(known),
    }
    return urls.withColumns({name: value.cast("double") for name, value in values.items()})


def _constant(rates: dict[str, float]) -> Column:
    return F.from_json(F.lit(json.dumps(rates)), "map<string,double>")


def _block_rates(examples: DataFrame) -> dict[str, float]:
    """How often URLs with a word were blocked; each host counts once, however many URLs it has."""
    overall = examples.agg(F.avg("label")).first()[0] or 0.0
    words = examples.select("host", "label", F.explode(_words(F.col("host"), F.col("path"))).alias("word"))
    hosts = words.groupBy("word", "host").agg(F.avg("label").alias("rate")).groupBy("word").agg(F.count("*").alias("n"), F.sum("rate").alias("blocked"))
    rows = hosts.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    return {r.word: (r.blocked + PRIOR_HOSTS * overall) / (r.n + PRIOR_HOSTS) for r in rows} | {"": overall}


def _with_parts(urls: DataFrame) -> DataFrame:
    host, path = url_parts(F.col("url"))
    return urls.withColumns({"host": host, "path": path})


def fit_url_trees(labelled: DataFrame, fit_urls: int = FIT_URLS) -> UrlTrees | None:
    """Trees fitted on ``url`` and ``verdict`` (allow or block) of at most ``fit_urls`` judged URLs.

    The choice is random by URL and repeatable.  Rows with a null URL or
    another verdict are ignored.  Without examples of both verdicts there is
    nothing to learn, and the result is None.
    """
    rows = labelled.where(F.col("verdict").isin("allow", "block") & F.col("url").isNotNull()).select("url", (F.col("verdict") == "block").cast("double").alias("label"))
    examples = _with_parts(rows).withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(FOLDS)))
    examples = stored(examples.orderBy(F.xxhash64("url"), "url", "label").limit(fit_urls), "url-filter")
    if examples.select("label").distinct().count() < 2:
        return None
    # A host's own labels must not show in its block rates, or the trees would trust these too much.
    folds = [lexical_features(examples.where(F.col("fold") == n), _constant(_block_rates(examples.where(F.col("fold") != n)))) for n in range(FOLDS)]
    features = reduce(DataFrame.unionByName, folds).select(*FEATURES, "label")
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.1, minInstancesPerNode=10, seed=6)
    # One sorted part, so that the same rows give the same trees whatever their order.
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(features.coalesce(1).sortWithinPartitions(*FEATURES, "label"))
    return UrlTrees(model, _block_rates(examples))


def judge_urls(pages: DataFrame, trees: UrlTrees | None = None, rules: tuple[Rule, ...] = PAGE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``judgement`` (allow or block) and ``blocked``, the trees' probability.

    A covered URL gets its longest rule's verdict.  All others are blocked when
    the trees give at least 0.5; without trees they are allowed.  Null URLs and
    URLs without ``://`` have an empty host and path and are judged like any
    other, and so are URLs of any length.  Columns with the names of results
    or features are replaced; all rows stay, repeated ones too.
    """
    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "judgement", "blocked", "listed", "features", "rawPrediction", "probability", "prediction", *FEATURES}]
    parts = _with_parts(pages.select(*kept)).withColumn("listed", longest_rule(F.col("host"), F.col("path"), rules))
    probability = F.lit(0.0)
    if trees is not None:
        parts = trees.model.transform(lexical_features(parts, _constant(trees.rates)))
        probability = vector_to_array("probability")[1]
    judged = parts.withColumn("blocked", probability)
    by_trees = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    return judged.select(*kept, "host", "path", "listed.rule", F.coalesce("listed.verdict", by_trees).alias("judgement"), "blocked")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages, by trees that learned from all judged URLs."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), fit_url_trees(read_table(spark, data_dir, "labelled_urls")))
    return judged.select("page_id", "host", "path", "rule", F.col("judgement").alias("verdict"), "blocked")


def measure_url_filter(labelled: DataFrame, rules: tuple[Rule, ...] = PAGE_RULES) -> DataFrame:
    """How often the filter is right when it blocks, and how much it finds, over judged URLs of hosts that it has not seen.

    Hosts are dealt into folds; each fold is judged by trees that learned from
    the others.  One row; a ratio without a divisor is null.
    """
    rows = stored(_with_parts(labelled.select("url", "verdict")).withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(FOLDS))), "url-filter")
    others = lambda n: rows.where(F.col("fold") != n)
    with ThreadPool(FOLDS) as pool:
        trees = pool.map(inheritable_thread_target(lambda n: fit_url_trees(others(n))), range(FOLDS))
    judged = [judge_urls(rows.where(F.col("fold") == n), trees[n], rules).select("verdict", "judgement") for n in range(FOLDS)]
    bad, blocked = F.col("verdict") == "block", F.col("judgement") == "block"
    counts = reduce(DataFrame.unionByName, judged).agg(F.count("*").alias("n_labelled"), F.count_if(bad).alias("n_block"), F.count_if(blocked).alias("n_blocked"), F.count_if(bad & blocked).alias("n_right"))
    ratio = lambda c: F.try_divide(F.col("n_right").cast("double"), F.col(c))
    return counts.select("*", ratio("n_blocked").alias("precision"), ratio("n_block").alias("recall"))


def url_filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the URL filter over all judged URLs."""
    return measure_url_filter(read_table(spark, data_dir, "labelled_urls"))
