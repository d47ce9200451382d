"""From raw documents to packed training sequences, stage by stage.

Each stage takes (session, documents, folder of the tables) and returns what
it keeps; all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact, packing, queries, similarity, suffixes, text, toxicity
from tidemark.sources.workspace import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, doesn't reject."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    scorer = toxicity.learn(toxicity.labelled_texts(docs, labels), distinct=True)
    # A column of the documents that is called score must come through as it was.
    scored = toxicity.score_toxicity(docs.withColumnRenamed("score", "given_score"), scorer).where("score < 0.5")
    return scored.drop("score").withColumnRenamed("given_score", "score").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    kept = exact.exact_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of similar texts."""
    kept = similarity.similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages that they repeat or share."""
    found = suffixes.remove_repeats(docs.select("doc_id", "text"), with_text=True).where("n_removed > 0")
    kept = found.select("doc_id", F.col("kept").alias("text_left"))
    changed = F.col("text_left").isNotNull()
    return docs.join(kept, "doc_id", "left").select(
        *[c for c in docs.columns if c not in ("text", "n_chars")],
        F.when(changed, F.col("text_left")).otherwise(F.col("text")).alias("text"),
        F.when(changed, F.char_length("text_left")).otherwise(F.col("n_chars")).cast("long").alias("n_chars"),
    ).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each is written before the next reads it."""
    folder = fresh_dir(spark, "corpus")
    docs = text.documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
