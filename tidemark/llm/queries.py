"""The corpus operators applied to whole tables, with their production parameters.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    alignment,
    bpe,
    compression,
    exact,
    fingerprints,
    language,
    lines,
    packing,
    suffixes,
    text,
    toxicity,
    urls,
)


def vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(text.documents(spark, root), vocabulary())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = text.documents(spark, root)
    held_out = text.in_share("doc_id", 4, 2)
    model = language.learn(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(text.documents(spark, root), vocabulary())


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared with one another."""
    return fingerprints.compare_with_next(text.documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes found elsewhere."""
    return suffixes.remove_repeats(text.documents(spark, root))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_groups(text.documents(spark, root))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document, learned from four fifths of them."""
    held_out = text.in_share("doc_id", 5, 1)
    scored = compression.score_texts(text.documents(spark, root), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the default rules."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select("page_id", "url")
    return urls.judge_urls(pages, urls.default_rules(spark))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of them."""
    docs = text.documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    scorer = toxicity.learn(toxicity.labelled_texts(docs, labels), distinct=True)
    return toxicity.score_toxicity(docs, scorer).select(
        "doc_id",
        text.in_share("doc_id", 5, 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def aligned_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_vocabularies(text.documents(spark, root), *files)


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one holds."""
    return lines.drop_shared_lines(text.documents(spark, root))
