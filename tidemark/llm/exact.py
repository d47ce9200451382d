"""Exact de-duplication by naming blocks of text with integers.

Texts are cut into blocks of fixed size.  All blocks are sorted, and equal
blocks get one integer as their name.  Pairs of neighbouring names are then
named the same way, until each document has a single name; documents share
it if and only if their texts are equal, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.workspace import fresh_dir

#: Characters in a block.
BLOCK_CHARS = 1024
#: Groups with more than this share of all rows are joined by broadcast; there are at most 10,000 of them.
COMMON_SHARE = 1 / 10_000

_IDS = ["doc_id", "content", "place"]
_NAMED = "doc_id long, content long, place long, name long, edge string"


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def key_hash(key: Column) -> Column:
    """What keys are dealt by; unequal keys may share it."""
    return F.xxhash64(key)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names for keys sorted by (hash, key): the partition's number and a running count of distinct keys.

    Keys with the partition's first or last hash are repeated in rows of their
    own, since only these can also be in a neighbouring partition.
    """
    offset = TaskContext.get().partitionId() << 36
    last, count = None, 0
    opening, closing = None, None
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, hashes = batch.column("key"), batch.column("hash").to_numpy()
        fresh = np.ones(batch.num_rows, bool)
        fresh[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        fresh[0] = last is None or last != keys[0].as_py()
        names = offset + count + np.cumsum(fresh)
        count += int(fresh.sum())
        last = keys[-1].as_py()
        none = pa.nulls(batch.num_rows, keys.type)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _IDS), pa.array(names), none], [*_IDS, "name", "edge"])
        if opening is None:
            opening = hashes[0]
        yield _edges(names, keys, fresh & (hashes == opening))
        if hashes[-1] != closing:
            closing, held = hashes[-1], []
        held.append(_edges(names, keys, fresh & (hashes == closing)))
    if closing != opening:
        yield from held


def _edges(names: np.ndarray, keys: pa.Array, chosen: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(chosen)
    none = pa.nulls(len(at), pa.int64())
    return pa.RecordBatch.from_arrays([none, none, none, pa.array(names[at]), keys.take(pa.array(at))], [*_IDS, "name", "edge"])


def named(keys: DataFrame, folder: str) -> DataFrame:
    """Replace each key by an integer that only equal keys share.

    ``keys`` has doc_id, content, place and key (text).  Rows are dealt by the
    key's hash, then by id, so a very frequent key is spread over several
    partitions; where a key crosses from one partition to the next, its names
    are made one.  Keys are compared in full, so equal hashes do no harm.
    """
    spark = keys.sparkSession
    (
        keys.select(*_IDS, "key", key_hash(F.col("key")).alias("hash"))
        .repartitionByRange("hash", "doc_id", "place")
        .sortWithinPartitions("hash", "key")
        .mapInArrow(_numbered, _NAMED)
        .write.parquet(folder)
    )
    rows = spark.read.schema(_NAMED).parquet(folder)
    # About two rows for each partition, so this stays small.
    first: dict[str, int] = {}
    same = []
    for row in rows.where("edge is not null").select("name", "edge").orderBy("name").collect():
        earlier = first.setdefault(row["edge"], row["name"])
        if earlier != row["name"]:
            same.append((row["name"], earlier))
    rows = rows.where("edge is null").drop("edge")
    if not same:
        return rows
    shared = spark.createDataFrame(same, "name long, earlier long")
    return rows.join(F.broadcast(shared), "name", "left").select(*_IDS, F.coalesce("earlier", "name").alias("name"))


def text_names(texts: DataFrame) -> DataFrame:
    """(doc_id, content, level, name) for each text: equal level and name mean equal texts.

    ``texts`` has doc_id, content (a hash that tells apart rows with one id)
    and body (text), none of them null.  Rows that agree in doc_id and content
    give one row.  Level is the number of times that pairs were named, which
    follows from the text's length.
    """
    folder = fresh_dir(texts.sparkSession, "names")
    row = ["doc_id", "content"]
    # One pass over the text, however many blocks it has; an empty text is one empty block.
    blocks = F.regexp_extract_all("body", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    cut = texts.select(*row, F.posexplode_outer(blocks).alias("place", "key")).select(
        *row, F.coalesce("place", F.lit(0)).cast("long").alias("place"), F.coalesce("key", F.lit("")).alias("key")
    )
    names, level, whole = named(cut, f"{folder}/0"), 0, []
    while True:
        sizes = names.groupBy(*row).agg((F.max("place") + 1).alias("blocks"), F.first("name").alias("name"))
        whole.append(sizes.where("blocks = 1").select(*row, F.lit(level).alias("level"), "name"))
        longer = names.join(sizes.where("blocks > 1").select(*row), row, "left_semi")
        if longer.isEmpty():
            break
        level += 1
        side = F.col("place") % 2
        pairs = longer.groupBy(*row, F.floor(F.col("place") / 2).alias("place")).agg(
            F.concat_ws(",", F.max(F.when(side == 0, F.col("name"))), F.max(F.when(side == 1, F.col("name")))).alias("key")
        )
        names = named(pairs, f"{folder}/{level}")
    found = whole[0]
    for part in whole[1:]:
        found = found.unionByName(part)
    return found


def exact_groups(docs: DataFrame) -> DataFrame:
    """The document that stays for each group of equal texts.

    Texts are equal when identical without ASCII white space; null counts as
    empty.  The row with the most characters in the original text stays,
    then the smallest doc_id.  Returns one row per input row: doc_id,
    keep_id, group_size, kept and text_sha256 (of the text without white
    space).  Rows may repeat an id: each counts in its group, and those equal
    to the row that stays in id and group are kept with it.  A row without an
    id stays only if its whole group has none.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "exact")
    body = docs.select(
        F.col("doc_id").alias("given_id"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
        without_space(F.col("text")).alias("body"),
    ).withColumn("content", F.xxhash64("body"))
    facts = body.select("given_id", "doc_id", "content", "chars", F.sha2("body", 256).alias("text_sha256"))
    (
        text_names(body.select("doc_id", "content", "body"))
        .join(facts, ["doc_id", "content"])
        .select(F.col("given_id").alias("doc_id"), "chars", "text_sha256", "level", "name")
        .write.parquet(f"{folder}/texts")
    )
    texts = spark.read.parquet(f"{folder}/texts")
    group = ["level", "name"]
    (
        texts.groupBy(*group)
        .agg(F.max_by("doc_id", F.struct("chars", -F.col("doc_id"))).alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .write.parquet(f"{folder}/groups")
    )
    groups = spark.read.parquet(f"{folder}/groups")
    # A very large group would gather in one task, so its rows learn of it by broadcast.
    is_common = F.col("group_size") > F.lit(texts.count() * COMMON_SHARE)
    common, rare = F.broadcast(groups.where(is_common)), groups.where(~is_common)
    found = texts.join(common, group).unionByName(
        texts.join(common.select(*group), group, "left_anti")
        .join(rare, group, "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)))
    )
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
