"""Aligns the tokens that two vocabularies give the same texts.

Both sequences of tokens cut a text's bytes, so merging the tokens' ends shows
which tokens overlap.  The merge of many texts is one path through both
sequences; diagonals cut it into pieces of equal work that need nothing from
one another, and bytes where both vocabularies end a token close a group.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import text
from tidemark.sources.workspace import fresh_dir

#: Texts are aligned together up to this many bytes, and share one list of linked pairs.
BLOCK_BYTES = 2 << 20
#: Ends that one piece of the merge covers.
PIECE_ENDS = 1 << 16
#: A task forgets the runs it has encoded when there are more than this.
MEMORY_RUNS = 200_000

#: White space and what follows it: no token reaches from another character into these kinds of white space.
RUNS = re.compile(rb"[ \t\n]*[^ \t\n]+|[ \t\n]+")
#: Texts with other white space, which tokens may combine with their neighbours, are encoded whole.
RARE_SPACE = re.compile("[\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens with their bytes; encodes texts that start with white space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def ids(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def encoded(self, runs: list[bytes]) -> list[bytes | None]:
        """The ids of each run, or None if the tokens' bytes aren't those of the run."""
        found = self.ids([run.decode() for run in runs])
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        ids = np.fromiter(chain.from_iterable(found), "<u4", ends[-1] if len(ends) else 0)
        covered = np.append(0, np.cumsum(self.sizes[ids]))[ends]
        as_bytes = ids.tobytes()
        cut = [as_bytes[4 * x : 4 * y] for x, y in zip([0, *ends.tolist()], ends.tolist())]
        same_ends = (covered == np.cumsum(list(map(len, runs)))).all()
        if same_ends and b"".join(map(self.tokens.__getitem__, ids.tolist())) == b"".join(runs):
            return cut
        return [c if b"".join(map(self.tokens.__getitem__, f)) == run else None for run, f, c in zip(runs, found, cut)]


class ByteVocabulary(Vocabulary):
    """A byte-level vocabulary of the tokenizers library."""

    def __init__(self, file: bytes):
        self.tokenizer = Tokenizer.from_buffer(file)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        of = _byte_characters()
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        super().__init__([bytes(of[c] for c in name) if of.keys() >= set(name) else name.encode() for name in names])

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceVocabulary(Vocabulary):
    """A sentencepiece vocabulary that puts a space before every text."""

    def __init__(self, file: bytes):
        self.processor = SentencePieceProcessor(model_proto=file)
        self.space = self.processor.piece_to_id("▁")
        pieces = range(self.processor.get_piece_size())
        names = map(self.processor.id_to_piece, pieces)
        super().__init__([
            bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in zip(pieces, names)
        ])

    def ids(self, texts: list[str]) -> list[list[int]]:
        # The processor adds the first space itself; before other white space that space is a token of its own.
        found = self.processor.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        return [[self.space] if t == " " else ids if t[0] == " " else ids[1:] for t, ids in zip(texts, found)]


class Encoder:
    """Encodes texts with two vocabularies; remembers the tokens of each run of characters."""

    def __init__(self, *vocabularies: Vocabulary):
        self.vocabularies = vocabularies
        self.runs: dict[bytes, tuple[bytes | None, ...]] = {}

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, ...]]:
        """The ids of each text in every vocabulary, or none at all if one of them can't restore the text."""
        nothing = (b"",) * len(self.vocabularies)
        if len(self.runs) > MEMORY_RUNS:
            self.runs = {}
        split = [[t] if RARE_SPACE.search(t.decode()) else RUNS.findall(t) for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.runs))
        self.runs.update(zip(new, zip(*[v.encoded(new) for v in self.vocabularies])))
        encoded = []
        for runs in split:
            sides = list(zip(*map(self.runs.__getitem__, runs))) or [(b"",)] * len(nothing)
            encoded.append(nothing if any(None in side for side in sides) else tuple(map(b"".join, sides)))
        return encoded


@lru_cache(maxsize=1)
def vocabularies(byte_file: bytes, piece_file: bytes) -> tuple[Vocabulary, Vocabulary]:
    """Both vocabularies, kept between a worker's tasks because loading them takes much memory."""
    # A task has one core; more threads would only hold more memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteVocabulary(byte_file), PieceVocabulary(piece_file)


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Where pieces of ``size`` steps begin and end in the merge of two sorted arrays, equal values of ``a`` first."""
    steps = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # On its diagonal, the path passes after a[middle] if that comes before the last value taken of b.
        after = a[np.where(open_, middle, 0)] <= b[np.where(open_, steps - middle - 1, 0)]
        low = np.where(open_ & after, middle + 1, low)
        high = np.where(open_ & ~after, middle, high)
    return list(zip(low.tolist(), (steps - low).tolist()))


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(token of a, token of b) of every overlap, and the last token of each group on both sides.

    ``a`` and ``b`` hold the ends of tokens that cover the same bytes.
    """
    bounds = merge_pieces(a, b, size)
    parts = []
    for (i, j), (next_i, next_j) in zip(bounds, bounds[1:]):
        own_a, own_b = a[i:next_i], b[j:next_j]
        # The byte before an end lies in the other side's first token that doesn't end earlier.
        over_a = j + np.searchsorted(own_b, own_a)
        at_b = np.searchsorted(own_a, own_b)
        common = np.append(own_a, -1)[at_b] == own_b
        if i and len(own_b):
            # The piece before may have taken the other half of a common end.
            common[0] |= a[i - 1] == own_b[0]
            at_b[0] -= a[i - 1] == own_b[0]
        alone = np.flatnonzero(~common)
        parts.append((
            np.append(np.arange(i, next_i), i + at_b[alone]), np.append(over_a, j + alone),
            i + at_b[common], j + np.flatnonzero(common),
        ))
    if not parts:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*parts))


class _Decimals:
    """Ids written as decimal numbers, many at once."""

    def __init__(self, count: int):
        names = np.array([str(i) for i in range(count)], "S")
        self.digits = names.view(np.uint8).reshape(count, -1)
        self.sizes = np.char.str_len(names)

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text of all groups as ``a1,a2|b1;``, bytes up to each group's end)."""
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        before_b = np.repeat(last_b - sizes_b + 1, sizes_a)
        before_a = np.repeat(last_a + 1, sizes_b)
        place_a, place_b = np.arange(len(a)) + before_b, np.arange(len(b)) + before_a
        width = self.digits.shape[1]
        out = np.empty((len(a) + len(b), width + 1), np.uint8)
        out[:, width] = ord(",")
        out[place_a, :width] = self.digits[a]
        out[place_b, :width] = self.digits[b]
        out[place_a[last_a], width] = ord("|")
        out[place_b[last_b], width] = ord(";")
        sizes = np.empty(len(out), np.int64)
        sizes[place_a], sizes[place_b] = self.sizes[a], self.sizes[b]
        flat = out.ravel()
        return flat[flat != 0], np.cumsum(sizes + 1)[place_b[last_b]]


def _group_digests(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray,
                   decimals: _Decimals) -> list[str]:
    """The digest of each text's groups; ``groups`` counts those up to the text's end."""
    written, group_ends = decimals.groups(a, b, last_a, last_b)
    ends = np.append(0, group_ends)[groups].tolist()
    return [hashlib.sha256(written[x : y - 1]).hexdigest() if y > x else "" for x, y in zip([0, *ends], ends)]


def _linked_pairs(pairs: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, list[bytes], list[bytes]]:
    """(distinct pairs, texts that hold each, each text's pairs as places among them, how often it links each)."""
    linked, place = np.unique(pairs, return_inverse=True)
    size = max(len(linked), 1)
    held, times = np.unique(owner * size + place, return_counts=True)
    cuts = np.searchsorted(held, np.arange(texts + 1) * size).tolist()
    held %= size
    sides = [[side[x:y].astype("<u4").tobytes() for x, y in zip(cuts, cuts[1:])] for side in (held, times)]
    return linked, np.bincount(held, minlength=len(linked)), *sides


def _align(batches: Iterator[pa.RecordBatch], first: Vocabulary, second: Vocabulary) -> Iterator[dict]:
    """For each block of texts, what is known of each text and which pairs of ids its texts link."""
    encoder = Encoder(first, second)
    decimals = _Decimals(max(len(first.tokens), len(second.tokens)))
    for block in text.slices(batches, limit=BLOCK_BYTES):
        texts = [b" " + t if t else b"" for t in block.column("text").cast(pa.binary()).to_pylist()]
        sides = list(zip(*encoder.encode(texts)))
        a, b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in sides)
        text_a, text_b = (np.cumsum([len(ids) // 4 for ids in side]) for side in sides)
        left, right, last_a, last_b = overlaps(np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b]))
        # Every text ends with a group, so no group or overlap spans two texts.
        groups = np.searchsorted(last_a, text_a)
        owner = np.searchsorted(text_a, left, "right")
        linked, documents, pairs, times = _linked_pairs(a[left] * len(second.tokens) + b[right], owner, len(texts))
        yield {
            "doc_id": block.column("doc_id"),
            "n_a": np.diff(text_a, prepend=0),
            "n_b": np.diff(text_b, prepend=0),
            "n_groups": np.diff(groups, prepend=0),
            "n_links": np.bincount(owner, minlength=len(texts)),
            "groups_sha256": _group_digests(a, b, last_a, last_b, groups, decimals),
            "pairs": pairs,
            "times": times,
            "linked": (linked // len(second.tokens), linked % len(second.tokens), documents),
        }


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
TEXT_FIELDS = [("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string()),
               ("pairs", pa.binary()), ("times", pa.binary())]
PAIR_FIELDS = [("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("documents", pa.list_(pa.int64()))]
BLOCK_SCHEMA = (
    f"block long, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, pairs binary, times binary, "
    "a array<int>, b array<int>, documents array<long>"
)


def align_vocabularies(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Compare how a byte-level and a sentencepiece vocabulary cut every text.

    Each text is encoded with a space before it and without special tokens.
    Bytes where tokens of both end cut the tokens into groups; two tokens with
    bytes in common are linked.  Texts that either vocabulary can't restore,
    null and empty ones have no tokens.

    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links whose pair of ids is found in more documents than, or as many as,
    any other pair of the same first id), count_sum (the documents of each link's pair, added up) and
    groups_sha256 (of the groups, written ``a1,a2|b1;a3|b2``; '' without
    tokens).  Rows that repeat an id count as documents of their own; other columns are ignored.

    Texts are aligned in blocks.  A block keeps each text's linked pairs as
    places in its own list of pairs, and only that list is exchanged to count
    documents.
    """
    spark = docs.sparkSession
    # Vocabulary files have a fixed size; executors need not find them on their own disks.
    files = spark.sparkContext.broadcast([Path(path).read_bytes() for path in (byte_path, piece_path)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), *TEXT_FIELDS, *PAIR_FIELDS])
        first, second = vocabularies(*files.value)
        number = TaskContext.get().partitionId() << 32
        for found in _align(batches, first, second):
            linked, size = found.pop("linked"), len(found["doc_id"])
            columns = [pa.array([number] * size, pa.int64())]
            columns += [pa.array(found[name], kind) if name != "doc_id" else found[name] for name, kind in TEXT_FIELDS]
            yield pa.RecordBatch.from_arrays(columns + [pa.nulls(size, kind) for _, kind in PAIR_FIELDS], schema=schema)
            columns = [pa.array([number], pa.int64())] + [pa.nulls(1, kind) for _, kind in TEXT_FIELDS]
            columns += [pa.array([values], kind) for values, (_, kind) in zip(linked, PAIR_FIELDS)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
            number += 1

    folder = f"{fresh_dir(spark, 'alignment')}/blocks"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, BLOCK_SCHEMA).write.parquet(folder)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)

    listed = blocks.where("a IS NOT NULL").select("block", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "p"))
    listed = listed.select("block", "place", "p.a", "p.b", "p.documents")
    counts = listed.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    # One row for each id of the first vocabulary, so its size is bounded.
    best = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("best")))
    known = listed.join(counts, ["a", "b"]).join(best, "a").select(
        F.col("block").alias("pairs_of"), "place", "count", (F.col("count") == F.col("best")).alias("is_best")
    )
    texts = blocks.where("a IS NULL").drop("a", "b", "documents")

    def weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("place").to_numpy()
        count, is_best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], is_best[place] = pairs.column("count").to_numpy(), pairs.column("is_best").to_numpy()
        sums = []
        for held, times in zip(texts.column("pairs").to_pylist(), texts.column("times").to_pylist()):
            held, times = np.frombuffer(held, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(times @ is_best[held]), int(times @ count[held])))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        return pa.table({
            **{c: texts.column(c) for c in ("doc_id", *COUNTS)},
            "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64()),
            "groups_sha256": texts.column("groups_sha256"),
        })

    return texts.groupBy("block").cogroup(known.groupBy("pairs_of")).applyInArrow(
        weigh, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups_sha256 string"
    )
