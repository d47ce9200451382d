"""Whole texts as arrays of bytes, for tasks that work on many documents at once.

Arrow keeps the texts of a batch end to end in one buffer.  The helpers here
view that buffer as a numpy array and find words, window minima and hashes
for all of its documents in a few passes, so no Python loop runs per word.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20

#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table under ``root``.

    Workers on this machine find the package even if Python was started in another folder.
    """
    package_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", package_root)
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def in_share(doc_id: str, modulus: int, remainder: int) -> Column:
    """Whether crc32 of the id, written as text, leaves ``remainder``: a fixed share of the documents."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus == remainder


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``limit`` bytes; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            yield batch.slice(first, end - first)


_kept: dict[object, object] = {}


def kept(key: object, make: Callable[[], object]) -> object:
    """The one large helper that this worker keeps between tasks, made when another or none is there."""
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Free what earlier jobs keep in this worker, before a task that needs the memory itself."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts end to end, start of each text plus the total length); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end, words before each text plus the total) of every word; words never cross texts."""
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    space = _IS_SPACE[data]
    after = edge.copy()
    after[1:-1] |= space[:-1]
    before = edge[1:]
    before[:-1] |= space[1:]
    first = np.flatnonzero(~space & after[:-1])
    end = np.flatnonzero(~space & before) + 1
    return first, end, np.searchsorted(first, starts)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values in which every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Hashes:
    """64-bit hashes of any substrings of one array, from one running sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data) + 1).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[first]) * self.down[first])

    def every(self, width: int) -> np.ndarray:
        """The hash of each ``width`` neighbouring bytes."""
        count = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:count]) * self.down[:count])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values
