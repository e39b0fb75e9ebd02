"""From raw documents to token ids: the steps that clean a training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)`` and works on everything that the stage before it kept.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.byte_bpe import encode_texts, vocabulary
from tidewell.llm.decontamination import find_passages
from tidewell.llm.language_id import UNKNOWN, fit_languages, predict_languages
from tidewell.llm.near_duplicates import near_duplicates
from tidewell.llm.quality_rules import judge_quality
from tidewell.llm.storage import documents, sized, stored
from tidewell.session import job_folder

#: A document stays if one language has at least this share of it.
MAIN_LANGUAGE = 0.5


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is listed."""
    listed = stored(ids.select("doc_id").distinct(), job_folder(docs.sparkSession, name), "removed")
    return docs.join(sized(listed), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a main language, and fill it in where ``lang`` is null."""
    found = predict_languages(docs, fit_languages(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents within the limits of their language and source."""
    return judge_quality(docs).where("kept").select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"), "near-duplicates-removed")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark passage."""
    passages = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, find_passages(docs, passages), "leaks-removed")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left: ``doc_id, n_tokens, ids`` and the text decoded again."""
    return encode_texts(docs, vocabulary(), decode=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is a table that the next one reads."""
    docs, folder = documents(spark, sf_dir), job_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return docs
