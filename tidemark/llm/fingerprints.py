"""Document fingerprints from closed syncmers.

A k-mer is an anchor if the least of its inner substrings lies at one of its
edges.  That depends on the k-mer alone, so an edit moves or removes only
the anchors it touches.  A fingerprint holds all anchors of a text and where
they stand, and two fingerprints are compared by the anchors that follow one
another in the same order in both texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as texts

#: Bytes of an anchor and of its inner substrings.
ANCHOR, INNER = 24, 8
#: An anchor as written: its hash and the bytes since the anchor before it, never more than `ANCHOR`.
WRITTEN = np.dtype([("hash", ">u4"), ("gap", "u1")])
#: Texts that one task handles together, about.
PART_TEXTS = 4_000
#: Parts at most, so that the table of their first ids can always be broadcast.
MOST_PARTS = 10_000


def anchors(column: pa.Array) -> list[np.ndarray]:
    """For each text its anchors as (hash, position) rows in the order of the text.

    A text too short for an anchor has one made of all of it; an empty text has none.
    """
    data, starts = texts.joined(column)
    found: list[np.ndarray] = [np.empty((0, 2), np.int64)] * len(column)
    places = len(data) - ANCHOR + 1
    hashes = texts.Hashes(data)
    if places > 0:
        inner = hashes.every(INNER)
        least = texts.window_minima(inner, ANCHOR - INNER + 1)
        closed = (least == inner[:places]) | (least == inner[ANCHOR - INNER :])
        for start in starts[1:-1]:
            closed[max(0, start - ANCHOR + 1) : start] = False
        place = np.flatnonzero(closed)
        value = hashes.of(place, place + ANCHOR) >> np.uint64(32)
        cuts = np.searchsorted(place, starts)
        for row, (a, b) in enumerate(zip(cuts, cuts[1:])):
            found[row] = np.stack([value[a:b].astype(np.int64), place[a:b] - starts[row]], 1)
    for row, (a, b) in enumerate(zip(starts, starts[1:])):
        if b > a and not len(found[row]):
            whole = hashes.of(np.array([a]), np.array([b])) >> np.uint64(32)
            found[row] = np.array([[int(whole[0]), 0]])
    return found


def longest_rise(places: list[int]) -> int:
    """Length of the longest strictly increasing chain within the places."""
    ends: list[int] = []
    for place in places:
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def _alike_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of both arrays are equal."""
    short = min(len(a), len(b))
    other = a[:short] != b[:short]
    return int(other.argmax()) if other.any() else short


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two arrays."""
    head = _alike_until(a, b)
    a, b = a[head:], b[head:]
    tail = _alike_until(a[::-1], b[::-1])
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    order = np.argsort(b, kind="stable")
    first, end = (np.searchsorted(b[order], a, side) for side in ("left", "right"))
    counts = end - first
    pairs = int(counts.sum())
    if pairs <= 8 * (len(a) + len(b)):
        # The places of one value run backwards, so that a chain takes at most one of them.
        at = np.repeat(end - 1 + np.cumsum(counts) - counts, counts) - np.arange(pairs)
        return head + tail + longest_rise(order[at].tolist())

    # Many repeated values: one bit for each place in b, cleared where a longer subsequence ends.
    @lru_cache(maxsize=1000)
    def places(start: int, stop: int) -> int:
        bits = np.zeros(len(b), bool)
        bits[order[start:stop]] = True
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    every = open_places = (1 << len(b)) - 1
    for start, stop in zip(first.tolist(), end.tolist()):
        hit = open_places & places(start, stop)
        open_places = ((open_places + hit) | (open_places - hit)) & every
    return head + tail + len(b) - open_places.bit_count()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the anchors of both texts together that both have, in the same order; 1 for two empty texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, which = np.unique(np.concatenate([a[:, 0], b[:, 0]]), return_inverse=True)
    x, y = which[: len(a)], which[len(a) :]
    size = int(which.max()) + 1
    together = np.maximum(np.bincount(x, minlength=size), np.bincount(y, minlength=size)).sum()
    return float(common_in_order(x, y) / together)


def written(found: np.ndarray) -> str:
    """A fingerprint as text: for each anchor 8 hexadecimal digits of hash and 2 of the bytes since the one before."""
    rows = np.empty(len(found), WRITTEN)
    rows["hash"], rows["gap"] = found[:, 0], np.diff(found[:, 1], prepend=0)
    return rows.tobytes().hex()


def _edited(own: str, following: str) -> str:
    half = len(own) // 2
    return own[: len(own) - half] + following[:half]


def _compared(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    """Results for all rows but the last, each of which is followed by its next document."""
    edited = [_edited(a[1], b[1]) for a, b in zip(rows, rows[1:])]
    own = anchors(pa.array([t for _, t in rows], pa.string()))
    other = anchors(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([i for i, _ in rows[:-1]], pa.int64()),
        "n_chars": pa.array([len(t) for _, t in rows[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [written(x) for x in own[:-1]],
        "edited_fingerprint": [written(x) for x in other],
        "near_edited": [likeness(x, y) for x, y in zip(own, other)],
        "near_next": [likeness(x, y) for x, y in zip(own, own[1:])],
    })


SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both with it and its successor.

    The successor is the document with the next greater doc_id, and the
    first follows the last; among rows with one id, the text decides.  The
    edited copy has the last half of the text (rounded down) replaced by the
    successor's first characters.  Null texts count as empty; an empty table
    gives an empty result.  Ids must not be null.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = docs.count()
    if not size:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    parts = min(MOST_PARTS, size // PART_TEXTS + 1)
    cuts = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts) if parts > 1 else []
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="at", outputCol="part").transform(
        docs.withColumn("at", F.col("doc_id").cast("double"))
    ).drop("at")
    # The first id of each part also closes the part before it, and the very first the last.
    firsts = sorted(map(tuple, placed.groupBy("part").agg(F.min("doc_id")).collect()))
    closes = docs.sparkSession.createDataFrame(
        [(first, part) for (_, first), (part, _) in zip(firsts, [firsts[-1], *firsts[:-1]])], "doc_id long, earlier double"
    )
    own, closing = (F.struct(F.col(c).alias("part"), F.lit(k).alias("closing")) for k, c in enumerate(("part", "earlier")))
    return (
        placed.join(F.broadcast(closes), "doc_id", "left")
        .withColumn("place", F.explode(F.when(F.col("earlier").isNull(), F.array(own)).otherwise(F.array(own, closing))))
        .select("place.part", "place.closing", "doc_id", "text")
        .repartition(len(firsts), "part")
        .sortWithinPartitions("part", "closing", "doc_id", "text")
        .mapInArrow(_streamed, SCHEMA)
    )


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks the sorted parts; a part ends with the first row marked as closing."""
    rows: list[tuple[int, str]] = []
    part, closed = None, False
    for block in texts.slices(batches):
        for now, closing, doc_id, text in zip(*(c.to_pylist() for c in block.columns)):
            if now != part:
                if len(rows) > 1:
                    yield _compared(rows)
                rows, part, closed = [], now, False
            if not closed:
                rows.append((doc_id, text))
                closed = closing == 1
        if len(rows) > 1:
            yield _compared(rows)
            rows = rows[-1:]
