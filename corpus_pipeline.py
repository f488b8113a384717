"""Prepares the stored documents for model training, stage by stage.

Every stage takes all documents that the one before it kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm import mixing, near_duplicates, personal_data, pieces, toxicity
from cancelscope.llm.labels import fitting_sample
from cancelscope.llm.stage_report import stage_report
from cancelscope.sources.storage import stored
from cancelscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; all of them if no labelled one is toxic.

    Null and empty texts are scored like any other, and equal texts are kept
    or rejected together.
    """
    examples = fitting_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", toxicity.FIT_DOCUMENTS)
    if not examples.where("label = 1").take(1):
        return docs
    model = toxicity.fit_toxicity(examples)
    return toxicity.with_toxicity(docs, model, "_toxic").where(F.col("_toxic") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; null and blank texts are like no other and stay."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date; null texts stay null."""
    masked = personal_data.mask_personal_data(docs, personal_data.fit_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for; those without a word once, if their source is taken about once or more."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as SentencePiece ids; a null or empty text has none."""
    return pieces.encode_texts(docs, pieces.default_model()).select("doc_id", "lang", "source", "piece_ids", "decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def stage_results(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """The stored documents, then what each stage makes of them, written to the shared folder and read again."""
    tables = [read_table(spark, sf_dir, "documents")]
    for name, stage in STAGES:
        tables.append(stored(stage(spark, tables[-1], sf_dir), f"corpus-{name}"))
    return tables


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    return stage_results(spark, sf_dir)[-1]


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each stage of one run keeps, drops and repeats, by language and source.

    The words of the encoded documents are those that their pieces spell.
    """
    *texts, encoded = stage_results(spark, sf_dir)
    spelled = pieces.decode_pieces(encoded, pieces.default_model(), text="text")
    return stage_report([*texts, spelled], [name for name, _ in STAGES])
