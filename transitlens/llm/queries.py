"""Runnable jobs of this package: each takes a session and a data folder and reads its tables whole."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import byte_pairs, personal_data, secrets
from transitlens.llm.chat_format import ChatTemplate, format_turns
from transitlens.llm.contamination import find_contamination
from transitlens.llm.embeddings import near_duplicate_vectors
from transitlens.llm.language import fit_language_model, predict_language
from transitlens.llm.lexical_search import search
from transitlens.llm.near_duplicates import near_duplicates
from transitlens.llm.quality_score import score_documents
from transitlens.llm.repeated_passages import remove_repeated_passages
from transitlens.llm.spans import find_spans, listed, of_kinds
from transitlens.llm.web_pages import extract_main_text

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, n_shared, n_item``."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors of equal label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def _span_report(spark: SparkSession, data_dir: str, module, counted: tuple[str, ...]) -> DataFrame:
    finder = {personal_data: personal_data.find_personal_data, secrets: secrets.find_secrets}[module]
    docs = _table(spark, data_dir, "documents").select("doc_id", find_spans(finder, F.col("text")).alias("found"))
    found = F.col("found")
    return docs.select(
        "doc_id",
        *(F.size(of_kinds(found, (kind,))).cast("long").alias(f"n_{kind}") for kind in counted),
        F.sha2(listed(of_kinds(found, module.BASE_KINDS)), 256).alias("base_sha256"),
        listed(found).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the basic kinds, and all spans."""
    return _span_report(spark, data_dir, personal_data, personal_data.BASE_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the basic kinds, and all spans."""
    return _span_report(spark, data_dir, secrets, secrets.BASE_KINDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page with its length in code points."""
    pages = extract_main_text(_table(spark, data_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of the ids and of the decoded bytes."""
    ranks = byte_pairs.ship_ranks(spark, ranks_path())
    ids = F.col("ids")
    return (
        _table(spark, data_dir, "documents")
        .select("doc_id", byte_pairs.encode(ranks, F.col("text")).alias("ids"))
        .select(
            "doc_id",
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
            F.sha2(byte_pairs.decode(ranks, ids), 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy difference of every document, with the documents labelled as good for a target."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return score_documents(_table(spark, data_dir, "documents"), good)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 80 % or more of their four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lose passages found earlier in the corpus: what is left, and the spans removed."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is marked as held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _digest_chats(template: ChatTemplate):
    """Read every conversation back from its formatted text, a turn at a time, and digest what it says."""

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict], bool]]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, rows in groupby(turns(batches), itemgetter(0)):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, segments, in_order in rows:
                formatted = "".join(s["text"] for s in segments)
                formatted_chars += len(formatted)
                for role, text in template.read(formatted):
                    n_turns += 1
                    said.update(f"{role}\n{text}\n".encode())
                loss = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                loss_chars += len(loss)
                learned.update(loss.encode())
            values = (conversation, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars, in_order)
            yield pa.RecordBatch.from_pylist([dict(zip(_CHAT_DIGEST.names, values, strict=True))], _CHAT_DIGEST)

    return run


_CHAT_DIGEST = pa.schema(
    [
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_()),
    ]
)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, the text that is learned, and lengths.

    ``in_order`` tells whether every role stands where the template allows it.
    """
    template = ChatTemplate()
    return format_turns(turns.withColumn("conv_id", F.col("conv_id").cast("long")), template).mapInArrow(
        _digest_chats(template),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )
