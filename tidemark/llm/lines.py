"""Removes lines that several documents share, such as menus, footers and licences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text
from tidemark.sources.workspace import fresh_dir

MIN_CHARS = 10
MIN_DOCUMENTS = 2
#: A line key with more than this share of all repeated lines is joined by broadcast, so there are fewer than 10,000.
COMMON_SHARE = 1e-4


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, content (a hash of the text), place and a 128-bit hash of every line that is long enough to judge."""
    key = F.translate(F.btrim("line", F.lit(text.WHITE_SPACE.decode())), ascii_uppercase, ascii_lowercase)
    return (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .select("doc_id", "content", "place", key.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "content", "place", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"))
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                      with_text: bool = False) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents hold.

    Lines are compared without white space at their ends and with A-Z in lower
    case; keys of fewer than ``min_chars`` characters are never dropped.  The
    document with the smallest id keeps its lines.

    Returns one row per input row: doc_id, n_lines, n_dropped and kept_sha256
    (of the remaining lines joined by line feeds), and ``kept``, that text, if
    asked for.  A null or empty text is one empty line.  Rows that repeat an id
    count as one document, and a row without an id keeps all its lines.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "lines")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keys = _written(line_keys(docs, min_chars), f"{folder}/keys")
    shared = _written(
        keys.groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("documents") >= min_documents)
        .select("high", "low", "keeper", "lines"),
        f"{folder}/shared",
    )
    # A very common line would gather in one task, so its documents learn of it by broadcast.
    total = shared.agg(F.sum("lines")).first()[0] or 0
    is_common = F.col("lines") > F.lit(total * COMMON_SHARE)
    common = F.broadcast(shared.where(is_common).drop("lines"))
    rare = shared.where(~is_common).drop("lines")
    found = keys.join(common, ["high", "low"]).unionByName(
        keys.join(common, ["high", "low"], "left_anti").join(rare, ["high", "low"])
    )
    dropped = found.where("doc_id > keeper").groupBy("doc_id", "content").agg(F.collect_set("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text.slices(batches):
            rows = {"doc_id": block.column("doc_id"), "n_lines": [], "n_dropped": [], "kept_sha256": [], "kept": []}
            texts = block.column("text").cast(pa.binary()).to_pylist()
            for body, places in zip(texts, block.column("places").to_pylist()):
                n_lines = body.count(b"\n") + 1
                if places:
                    gone = set(places)
                    body = b"\n".join([line for place, line in enumerate(body.split(b"\n")) if place not in gone])
                rows["n_lines"].append(n_lines)
                rows["n_dropped"].append(len(places or ()))
                rows["kept_sha256"].append(hashlib.sha256(body).hexdigest())
                rows["kept"].append(body.decode() if with_text else None)
            yield pa.RecordBatch.from_pydict(
                {**rows, "n_lines": pa.array(rows["n_lines"], pa.int64()), "n_dropped": pa.array(rows["n_dropped"], pa.int64()),
                 "kept": pa.array(rows["kept"], pa.string())}
            )

    result = (
        docs.withColumn("content", F.xxhash64("text"))
        .join(dropped, ["doc_id", "content"], "left")
        .select("doc_id", "text", "places")
        .mapInArrow(run, "doc_id long, n_lines long, n_dropped long, kept_sha256 string, kept string")
    )
    return result if with_text else result.drop("kept")
