"""Packing documents into training sequences of fixed length.

Best-fit decreasing packs each partition on its own.  Dual feasible functions
give a number of sequences that no packing of the partition can beat; where
the packing needs more, the partition's loose sequences are opened, their
pieces dealt anew among such partitions, and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import encoded_blocks, encoder, read_vocabulary
from tidemark.sources.workspace import fresh_dir

#: Pieces that one task packs together, on average.
PARTITION_PIECES = 100_000
#: Times that loose sequences are opened and their pieces exchanged.
EXCHANGES = 2


def token_pieces(docs: DataFrame, vocabulary_path: str, length: int, end_id: int = 0) -> DataFrame:
    """Each text's ids and a closing ``end_id``, cut into pieces of at most ``length``.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit integers).  A null or empty text gives one piece
    that holds only ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end, step = end_id.to_bytes(4, "little"), 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in encoded_blocks(batches, encoder(shared.value)):
            doc_ids = block.column("doc_id").to_pylist()
            rows = [
                (doc_id, at // step, at // 4, len(part) // 4, zlib.crc32(part))
                for doc_id, ids in zip(doc_ids, (x + end for x in found))
                for at in range(0, len(ids), step)
                for part in (ids[at : at + step],)
            ]
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"piece": "int32"}),
                preserve_index=False,
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``sizes`` can go below.

    Each dual feasible function replaces sizes by values whose sum in one
    bin never exceeds 1; the rounded-up total over all items is a bound.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    for least in range(1, capacity // 2 + 1):  # large items fill a bin, items below `least` count nothing
        value = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, -(-int(counts @ value) // capacity))
    for k in range(1, 21):  # sizes rounded to multiples of 1/k, exact multiples of 1/(k+1) kept
        exact = (k + 1) * size % capacity == 0
        value = np.where(exact, size * k, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item when, largest first, each goes where it leaves the least room."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, made = 0, 0  # bit r of open_rooms: some bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, own, made = capacity, made, made + 1
        bins[item] = own
        if room > size:
            by_room[room - size].append(own)
            open_rooms |= 1 << (room - size)
    return bins


def _packer(capacity: int, turn: int):
    """Packs one group; `loose` marks sequences to open again, none if the group meets its bound."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        sizes = group["length"].to_numpy()
        bins = best_fit(sizes, capacity)
        filled = np.bincount(bins, weights=sizes).astype(np.int64)
        gap = len(filled) > fewest_bins(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.r_[True, np.diff(bins[order]) != 0]
        offset = np.empty(len(bins), np.int64)
        offset[order] = before - before[first][np.cumsum(first) - 1]
        number = ((turn << 24 | int(key[0])) << 36) + bins
        return group.drop(columns="part").assign(sequence_id=number, offset=offset, loose=gap & (filled[bins] < capacity))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces into as few sequences of ``capacity`` tokens as best fit finds.

    ``pieces`` has doc_id, piece, start, length (1 to ``capacity``) and
    ids_crc32.  Adds sequence_id and offset; the pieces of a sequence lie
    end to end from offset 0.  Repeated rows are packed as separate pieces.
    """
    spark = pieces.sparkSession
    folder = fresh_dir(spark, "packing")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces.select(*columns).write.parquet(f"{folder}/pieces")
    rest, packed = spark.read.parquet(f"{folder}/pieces"), []
    kinds = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", sequence_id long, offset long, loose boolean"
    for turn in range(EXCHANGES + 1):
        groups = rest.count() // PARTITION_PIECES + 1
        dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).cast("int")
        rest.withColumn("part", dealt).groupBy("part").applyInPandas(_packer(capacity, turn), schema).write.parquet(
            f"{folder}/turn-{turn}"
        )
        done = spark.read.parquet(f"{folder}/turn-{turn}")
        last = turn == EXCHANGES
        packed.append(done if last else done.where(~F.col("loose")))
        rest = done.where("loose").select(*columns)
        if last or rest.isEmpty():
            break
    whole = packed[0]
    for part in packed[1:]:
        whole = whole.unionByName(part)
    return whole.drop("loose")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode all texts and pack them; see ``token_pieces`` and ``pack_pieces`` for the columns."""
    return pack_pieces(token_pieces(docs, vocabulary_path, capacity, end_id), capacity)
