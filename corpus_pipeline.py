"""Prepare a document corpus for training: one stage after another, each stored before the next begins.

Every stage takes ``(spark, docs, data_dir)`` and works on all that its
predecessor kept. All but the last return the columns of ``docs``.

NULL texts count as empty. Rows with a NULL ``doc_id`` can't be told apart by
it, so they are judged by their text alone and stay where a stage compares
documents. Repeated rows stay together. Columns beyond ``doc_id`` and ``text``
pass through unchanged, except that ``n_chars`` follows the text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import byte_pairs
from transitlens.llm.contamination import find_contamination
from transitlens.llm.language import UNDETERMINED, fit_language_model, predict_language
from transitlens.llm.near_duplicates import near_duplicates
from transitlens.llm.personal_data import find_personal_data
from transitlens.llm.queries import ranks_path
from transitlens.llm.spans import masked


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``ids``."""
    dropped = ids.select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped_id"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language: those that are empty or hold no letter.

    ``lang`` becomes the predicted language where it was NULL. Without labelled
    text to learn from, ``lang`` stays as it is.
    """
    labelled = docs.where("lang IS NOT NULL AND length(text) > 0")
    if labelled.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The always-true partition test keeps the filter below from running the network a second time.
    found = F.when(F.spark_partition_id() >= 0, predict_language(fit_language_model(labelled), F.col("text"))["lang"])
    return (
        docs.withColumn("_found_lang", found)
        .where(F.col("_found_lang") != UNDETERMINED)
        .withColumn("lang", F.coalesce("lang", "_found_lang"))
        .drop("_found_lang")
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, find_contamination(docs, benchmark))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    text = masked(find_personal_data, F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and check that the ids decode to the text: ``round_trip``."""
    ranks = byte_pairs.ship_ranks(spark, ranks_path())
    return (
        docs.withColumn("_coded", byte_pairs.encode_verified(ranks, F.col("text")))
        .withColumns({"token_ids": F.col("_coded.ids"), "round_trip": F.col("_coded.round_trip")})
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .drop("_coded")
    )


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored under ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = f"{folder}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
