"""Quality rules by robust multivariate outliers, in DataFrame functions only.

Text statistics of each document are transformed towards a normal shape.  Per
language and source, the minimum covariance determinant gives a centre and a
covariance that outliers cannot shift; documents too far from the centre by
Mahalanobis distance are rejected.  The fewer documents a source has, the more
it is judged by its whole language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.columns import let
from cancelscope.sources.storage import stored
from cancelscope.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SPACES = r"[\x20\x09-\x0D]+"
CORE_SHARE = 0.75
# The nearest three quarters of normal data in five dimensions vary less than all of it, by this factor.
CORE_CONSISTENCY = 1.41
STEPS = 3
# A document is rejected beyond this Mahalanobis distance: the root of the 99.9% quantile of chi-square for five statistics.
MAX_DISTANCE = 4.53
# A source's moments weigh as much as those of its language when its core has this many documents.
LANGUAGE_WEIGHT = 50
KEYS = ["_lang", "_source"]
FEATURES = ("f_length", "f_word", "f_symbols", "f_lines", "f_repeats")


def _repeat_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda x, j: (F.get(s, j - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, j + 1)["h"].eqNullSafe(x["h"]))
            at = F.array_sort(F.transform(F.filter(s, same), lambda x: x["i"]))
            # Each window adds the words that the one before it does not reach.
            start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n"))
            step = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(i - acc["last"], F.lit(WINDOW_WORDS))).alias("n"))
            return F.aggregate(at, start, step, lambda acc: acc["n"])

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(placed, repeated))

    return F.when(F.size(words) < WINDOW_WORDS + 1, F.lit(0)).otherwise(let(windows, covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and counts of each whole text.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``, words in repeated windows of eight.  A null text
    has none of any.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, SPACES, -1), lambda word: word != "")
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeat_words(w).alias("n_repeat_words"))

    read = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        let(words, counts).alias("c"),
        symbols.alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return read.select("doc_id", "lang", "source", *[(F.col(f"c.{n}") if n in ("n_words", "word_chars", "n_repeat_words") else F.col(n)).cast("long").alias(n) for n in names])


def _transformed(stats: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    shares = {
        "f_length": F.log1p("n_words"),
        "f_word": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "f_symbols": F.sqrt(F.col("n_symbols") / words),
        "f_lines": F.sqrt(F.col("n_dup_lines") / words),
        "f_repeats": F.sqrt(F.col("n_repeat_words") / words),
    }
    return stats.withColumns(shares)


def _cholesky(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``l_i_j`` of each group's covariance ``v_i_j``."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"v_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments


# Rounding must not let a feature that hardly varies decide alone: each has at least this spread.
LEAST_SPREAD = (0.3, 0.05, 0.15, 0.05, 0.15)


def _moments(rows: DataFrame) -> DataFrame:
    """Mean ``m_i``, covariance factor ``l_i_j`` and ``log_det`` of each language and source, from its core rows."""
    places = range(len(FEATURES))
    pairs = [(i, j) for i in places for j in range(i + 1)]
    own = rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)],
        *[F.coalesce(F.covar_pop(FEATURES[i], FEATURES[j]), F.lit(0.0)).alias(f"v_{i}_{j}") for i, j in pairs],
    )
    own = stored(own, "outliers")
    mean = lambda value: F.sum(F.col("n") * value) / F.sum("n")
    language = own.groupBy("_lang").agg(
        *[mean(F.col(f"m_{i}")).alias(f"lang_m_{i}") for i in places],
        *[mean(F.col(f"v_{i}_{j}") + F.col(f"m_{i}") * F.col(f"m_{j}")).alias(f"lang_s_{i}_{j}") for i, j in pairs],
    )
    share = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    blend = lambda mine, theirs: share * mine + (1 - share) * theirs
    spread = lambda i, j: blend(F.col(f"v_{i}_{j}"), F.col(f"lang_s_{i}_{j}") - F.col(f"lang_m_{i}") * F.col(f"lang_m_{j}"))
    blended = own.join(language, "_lang").select(
        *KEYS,
        *[blend(F.col(f"m_{i}"), F.col(f"lang_m_{i}")).alias(f"m_{i}") for i in places],
        *[(CORE_CONSISTENCY * spread(i, j) + F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)).alias(f"v_{i}_{j}") for i, j in pairs],
    )
    log_det = sum((F.log(f"l_{i}_{i}") for i in places), F.lit(0.0))
    return _cholesky(blended).drop(*[f"v_{i}_{j}" for i, j in pairs]).withColumn("log_det", log_det)


def _distance(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Adds ``distance``, each row's squared Mahalanobis distance from its group's centre."""
    joined = rows.join(moments, KEYS)
    for i, feature in enumerate(FEATURES):
        rest = F.col(feature) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(FEATURES))), F.col("z_0") * F.col("z_0"))
    return joined.select(*rows.columns, total.alias("distance"))


def _concentrated(rows: DataFrame, moments: DataFrame, steps: int) -> DataFrame:
    """Moments after concentration steps: the three quarters of a group nearest to its centre give the next ones."""
    moments = stored(moments, "outliers")
    for _ in range(steps):
        far = _distance(rows, moments)
        edge = stored(far.groupBy(*KEYS).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge")), "outliers")
        moments = stored(_moments(far.join(edge, KEYS).where("distance <= edge")), "outliers")
    return moments


def robust_distances(stats: DataFrame, steps: int = STEPS) -> DataFrame:
    """Adds ``distance``, the Mahalanobis distance from the robust centre of a row's language and source.

    The search for the core with the least determinant starts twice: from
    medians and quartiles of each statistic, and from the moments of all rows.
    Each group takes the better end.
    """
    rows = _transformed(stats.withColumn("_lang", F.coalesce("lang", F.lit("\0"))).withColumn("_source", F.coalesce("source", F.lit("\0"))))
    quantile = lambda f, q: F.percentile_approx(f, q, 1000)
    medians = rows.groupBy(*KEYS).agg(
        *[quantile(f, 0.5).alias(f"m_{i}") for i, f in enumerate(FEATURES)],
        *[(F.lit(LEAST_SPREAD[i]) + (quantile(f, 0.75) - quantile(f, 0.25)) / 1.35).alias(f"l_{i}_{i}") for i, f in enumerate(FEATURES)],
        *[F.lit(0.0).alias(f"l_{i}_{j}") for i in range(len(FEATURES)) for j in range(i)],
    )
    ends = _concentrated(rows, medians, steps).unionByName(_concentrated(rows, _moments(rows), steps))
    values = [c for c in ends.columns if c not in KEYS]
    best = ends.groupBy(*KEYS).agg(F.min(F.struct("log_det", *[c for c in values if c != "log_det"])).alias("best")).select(*KEYS, "best.*")
    return _distance(rows, stored(best, "outliers")).withColumn("distance", F.sqrt("distance")).drop(*KEYS, *FEATURES)


def quality_rules(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Statistics and verdict of each document, one row per row of ``docs``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30% of
    their words in repeated windows; ``kept`` is false for these and for
    outliers of their language and source.  Null and empty texts fail.
    """
    stats = stored(text_statistics(docs), "outliers")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = robust_distances(stats).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)).drop("lang", "source")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return quality_rules(read_table(spark, data_dir, "documents"))
