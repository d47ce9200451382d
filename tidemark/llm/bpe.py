"""Byte-pair encoding and decoding of whole texts.

A vocabulary whose tokens never cross white space turns each unbroken run of
characters into the same tokens wherever it stands, so a task encodes each
distinct run once.  Very long runs are encoded as a tree: the halves
separately, then windows around each join until both sides agree.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm import text

#: Runs of more characters than this are encoded in halves.
LEAF_CHARS = 2048
#: A task forgets the runs it has seen when it holds more than this.
MEMORY_RUNS = 700_000

#: Marks that are encoded apart from a word before them, as one group.
ENDS = b",.;:!?*%#"


def read_vocabulary(path: str) -> str:
    """The vocabulary file as text; its size is fixed, so jobs send it along with their tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _agreement(left: list[tuple[int, int, int]], right: list[tuple[int, int, int]]) -> int | None:
    """Index in ``right`` of its first token that ``left`` has at the same place, if any."""
    known = set(left)
    return next((k for k, token in enumerate(right) if token in known), None)


class Encoder:
    """Encodes texts exactly as the tokenizers library does for the same vocabulary."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Plain Latin words need neither normalising nor splitting.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        size = self.tokenizer.get_vocab_size()
        self.tokens = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        self.runs: dict[bytes, bytes] = {}

    def _spans(self, run: str, at: int = 0) -> list[tuple[int, int, int]]:
        found = self.tokenizer.encode(run, add_special_tokens=False)
        return [(i, at + a, at + b) for i, (a, b) in zip(found.ids, found.offsets)]

    def _joined(self, run: str, left: list, right: list, cut: int, first: int, end: int) -> list:
        """The tokens of run[first:end] from those of its halves.

        The window around the cut doubles until its encoding shares a whole
        token with each side.  Every pair of neighbours in the result then
        stands together in one of the three encodings, which makes the
        sequence the one that the merge rules give.
        """
        width = 64
        while True:
            low, high = max(first, cut - width), min(end, cut + width)
            window = self._spans(run[low:high], low)
            # A window's outermost token may be cut short, so it can't serve as agreement.
            inner = window[(low > first) : len(window) - (high < end)]
            start = 0 if low == first else _agreement(left[:-1], inner)
            stop = 0 if high == end else _agreement(right[1:], inner[::-1])
            if start is not None and stop is not None and start < len(inner) - stop:
                middle = inner[start : len(inner) - stop]
                head = [] if low == first else left[: left.index(middle[0])]
                tail = [] if high == end else right[right.index(middle[-1]) + 1 :]
                return head + middle + tail
            if low == first and high == end:
                return window
            width *= 2

    def tree(self, run: str) -> list[int]:
        """Ids of one long run: leaves first, then joins level by level."""
        bounds = list(range(0, len(run), LEAF_CHARS)) + [len(run)]
        leaves = self.tokenizer.encode_batch([run[a:b] for a, b in zip(bounds, bounds[1:])], add_special_tokens=False)
        parts = [
            (a, b, [(i, a + x, a + y) for i, (x, y) in zip(leaf.ids, leaf.offsets)])
            for a, b, leaf in zip(bounds, bounds[1:], leaves)
        ]
        while len(parts) > 1:
            paired = [
                (x[0], y[1], self._joined(run, x[2], y[2], x[1], x[0], y[1]))
                for x, y in zip(parts[::2], parts[1::2])
            ]
            parts = paired + parts[len(paired) * 2 :]
        return [token[0] for token in parts[0][2]]

    def _learn(self, runs: set[bytes]) -> None:
        plain, other = [], []
        for run in runs:
            word = run.decode()
            if len(word) > LEAF_CHARS:
                self.runs[run] = np.array(self.tree(word), "<u4").tobytes()
            elif word.isalpha() and max(word) < "\u0130":
                plain.append((run, word.lower()))
            else:
                other.append((run, word))
        for tokenizer, words in ((self.plain, plain), (self.tokenizer, other)):
            found = tokenizer.encode_batch_fast([word for _, word in words], add_special_tokens=False)
            for (run, _), encoding in zip(words, found):
                ids = encoding.ids
                self.runs[run] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.runs) > MEMORY_RUNS:
            self.runs = {}
        known = self.runs
        # The vocabulary ignores case, but the spelling of its special tokens is exact.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        new = set(chain.from_iterable(split)).difference(known)
        ended = {}
        for run in new:
            word = run.rstrip(ENDS)
            if len(word) < len(run) and word.decode().isalpha():
                ended[run] = word, run[len(word) :]
        self._learn((new - ended.keys()).union(chain.from_iterable(ended.values())).difference(known))
        for run, (word, marks) in ended.items():
            known[run] = known[word] + known[marks]
        for words in split:
            yield b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The text of the ids in UTF-8: this vocabulary's tokens, a space between them."""
        return b" ".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder for this vocabulary, kept between tasks."""
    return text.kept(("encoder", hash(vocabulary)), lambda: Encoder(vocabulary))


def encoded_blocks(batches: Iterator[pa.RecordBatch], own: Encoder) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each slice of rows with the ids of its texts; a null text counts as empty."""
    for block in text.slices(batches):
        texts = [t or b"" for t in block.column("text").cast(pa.binary()).to_pylist()]
        yield block, list(own.encode(texts))


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8), one row per
    input row, repeated rows included.  A null or blank text has no tokens
    and decodes to the empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for block, found in encoded_blocks(batches, own):
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"),
                "n_tokens": pa.array([len(ids) // 4 for ids in found], pa.int64()),
                "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in found],
                "decoded_sha256": [hashlib.sha256(own.decode(ids)).hexdigest() for ids in found],
            })

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
