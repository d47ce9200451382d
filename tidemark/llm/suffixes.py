"""Removing passages that occur more than once, found with suffix arrays.

Every stretch of `MATCH` bytes holds one anchor, the substring with the least
hash in it, and equal stretches hold equal anchors.  So only texts around
anchors that occur more than once can hold repeats.  Those surroundings are
brought together by anchor, equal ones once, and a suffix array of them shows
which stretches have an equal neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import text as texts
from tidemark.sources.workspace import fresh_dir

#: Bytes that must repeat, and bytes of an anchor.
MATCH, ANCHOR = 200, 32
#: Bytes of text that are handled together, about.
PART_BYTES = 16 << 20
SLICE_BYTES = 2 << 20
#: Bytes in one suffix array, about.
SORTED_BYTES = 2 << 20
#: Closes each piece in a suffix array; no UTF-8 text has this byte.
PIECE_END = 0xFF
#: Surroundings of one anchor with more bytes than this are compared stretch by stretch across tasks.
GROUP_BYTES = 8 << 20


class Surroundings:
    """Where stretches of some texts begin, by the anchor they hold.

    Stretches that begin from ``first`` up to ``end`` share an anchor; ``key``
    is its hash.  ``name`` and ``check`` are equal for equal surroundings.
    """

    def __init__(self, column: pa.Array):
        self.data, self.starts = texts.joined(column)
        count = len(self.data) - MATCH + 1
        if count <= 0:
            self.first = self.end = np.empty(0, np.int64)
            self.key = self.name = self.check = np.empty(0, np.int64)
            return
        hashes = texts.Hashes(self.data)
        anchors = hashes.every(ANCHOR)
        ranked = anchors & np.uint64(0xFFFFFFFF00000000) | np.arange(len(anchors), dtype=np.uint64)
        chosen = (texts.window_minima(ranked, MATCH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.ones(count + 1, bool)
        whole[count] = False
        for start in self.starts[1:-1].tolist():  # stretches that would reach into the next text
            whole[max(0, start - MATCH + 1) : min(start, count)] = False
        new = np.ones(count + 1, bool)
        new[1:count] = (chosen[1:] != chosen[:-1]) | (whole[1:count] != whole[: count - 1])
        new[self.starts[:-1][self.starts[:-1] < count]] = True
        cuts = np.flatnonzero(new)
        own = whole[cuts[:-1]]
        self.first, self.end = cuts[:-1][own], cuts[1:][own]
        last, middle = self.end + MATCH - 1, self.first + MATCH // 2
        self.key = anchors[chosen[self.first]].view(np.int64)
        self.name = hashes.of(self.first, last).view(np.int64)
        halves = hashes.of(self.first, middle) * np.uint64(0x9E3779B97F4A7C15) + hashes.of(middle, last)
        self.check = texts.mixed(halves).view(np.int64)


def _words(data: np.ndarray) -> np.ndarray:
    """Each eight neighbouring bytes as one number that sorts like them."""
    words = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] << np.uint64(8 * size) | words[size:]
    return words


def suffix_order(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Suffixes in order of their first `MATCH` bytes or those up to the end of their piece, in two stages.

    Suffixes smaller than their successors are sorted directly.  Any other
    suffix follows from where its successor stands, so one scan over the
    buckets of first bytes puts the rest in place.
    """
    size = len(data)
    ends = np.where(data == PIECE_END, np.arange(size), size)
    left = np.minimum.accumulate(ends[::-1])[::-1] - np.arange(size)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    change = np.minimum.accumulate(np.where(step != 0, np.arange(size), size)[::-1])[::-1]
    smaller = step[change] > 0

    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(words[direct])]
    value = words[direct]
    tied = np.flatnonzero(np.r_[False, value[1:] == value[:-1]] | np.r_[value[1:] == value[:-1], False])
    group = np.cumsum(np.r_[True, value[1:] != value[:-1]])[tied] if len(value) else tied
    for offset in range(8, MATCH, 8):
        # What follows a piece's end doesn't matter, so suffixes equal up to there stay as they are.
        open_ended = left[direct[tied]] >= offset
        tied, group = tied[open_ended], group[open_ended]
        if not len(tied):
            break
        rows = direct[tied]
        value = words[rows + offset]
        order = np.argsort(value)
        value = value[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.r_[False, value[1:] != value[:-1]])
        group = group * len(order) + rank
        order = np.argsort(group)
        direct[tied], group = rows[order], group[order]
        fresh = np.r_[True, group[1:] != group[:-1]]
        group = np.cumsum(fresh)
        still = ~(fresh & np.r_[fresh[1:], True])
        tied, group = tied[still], group[still]

    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if size:
        waiting[data[-1]].append(np.array([size - 1]))
    placed = []

    def induce(found: np.ndarray, own: int) -> np.ndarray:
        """Hands the larger predecessors of placed suffixes to their buckets; returns those of this bucket."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, cuts = before[order], np.flatnonzero(np.diff(first[order])) + 1
        here = before[:0]
        for part in np.split(before, cuts):
            if len(part) and data[part[0]] != own:
                waiting[data[part[0]]].append(part)
            elif len(part):
                here = part
        return here

    for byte in range(256):
        queue = waiting[byte]
        found = np.concatenate(queue) if queue else direct[:0]
        while len(found):
            placed.append(found)
            found = induce(found, byte)
        own = direct[bounds[byte] : bounds[byte + 1]]
        if len(own):
            placed.append(own)
            induce(own, byte)
    return np.concatenate(placed) if placed else direct


def repeated_starts(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece whether the stretch from each place is found at another place of any piece."""
    lengths = np.array([len(p) - MATCH + 1 for p in pieces])
    data = np.frombuffer(bytes([PIECE_END]).join([*pieces, b""]), np.uint8)
    words = np.r_[_words(data), np.zeros(MATCH, np.uint64)]
    begins = np.cumsum(np.r_[0, lengths + MATCH])[:-1]
    valid = np.zeros(len(data) + 1, np.int8)
    valid[begins] += 1
    valid[begins + lengths] -= 1
    valid = np.cumsum(valid[:-1]).astype(bool)
    order = suffix_order(data, words)
    order = order[valid[order]]
    # Common prefixes of neighbours, followed only as far as they can still reach MATCH bytes.
    pairs = np.arange(len(order) - 1)
    for offset in range(0, MATCH, 8):
        at = min(offset, MATCH - 8)
        pairs = pairs[words[order[pairs] + at] == words[order[pairs + 1] + at]]
    repeated = np.zeros(len(data), bool)
    repeated[order[pairs]] = repeated[order[pairs + 1]] = True
    return [repeated[a : a + n] for a, n in zip(begins, lengths)]


PIECES = "part int, key long, name long, check long, copies long, piece binary"
FOUND = "name long, check long, repeated binary, piece binary"


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in texts.slices(batches, limit=SLICE_BYTES):
        around = Surroundings(block.column("text"))
        row = np.searchsorted(around.starts, around.first, "right") - 1
        parts = block.column("part").to_numpy()[np.minimum(row, block.num_rows - 1)]
        order = np.lexsort((parts, around.key))
        keys, parts = around.key[order], parts[order]
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])][: len(keys)])
        counts = np.diff(np.r_[first, len(keys)])
        yield pa.RecordBatch.from_pydict({"part": parts[first], "key": keys[first], "times": pa.array(counts, pa.int64())})


def _pieces(key: tuple, docs: pa.Table, keys: pa.Table) -> pa.Table:
    """The distinct surroundings of repeated anchors in one part of the texts."""
    known = np.sort(keys["key"].to_numpy())
    found: dict[tuple[int, int], list] = {}
    for block in texts.slices(docs.combine_chunks().to_batches(), limit=SLICE_BYTES) if len(known) else ():
        around = Surroundings(block.column("text"))
        at = np.minimum(np.searchsorted(known, around.key), len(known) - 1)
        hit = np.flatnonzero(known[at] == around.key)
        names = zip(*(x[hit].tolist() for x in (around.name, around.check, around.key, around.first, around.end)))
        for name, check, anchor, first, end in names:
            row = found.get((name, check))
            if row:
                row[1] += 1
            else:
                found[name, check] = [anchor, 1, around.data[first : end + MATCH - 1].tobytes()]
    return pa.table({
        "part": pa.array([key[0].as_py()] * len(found), pa.int32()),
        "key": pa.array([r[0] for r in found.values()], pa.int64()),
        "name": pa.array([n for n, _ in found], pa.int64()),
        "check": pa.array([c for _, c in found], pa.int64()),
        "copies": pa.array([r[1] for r in found.values()], pa.int64()),
        "piece": pa.array([r[2] for r in found.values()], pa.binary()),
    })


def _judged(held: list[list]) -> pa.RecordBatch:
    """Suffix-sorts the held groups; groups of one piece need none."""
    alone = {k for k, g in enumerate(held) if len(g) == 1}
    sortable = [row for k, g in enumerate(held) if k not in alone for row in g]
    flags = repeated_starts([r[3] for r in sortable]) if sortable else []
    rows = [(*r[:2], f | (r[2] > 1)) for r, f in zip(sortable, flags)]
    rows += [(*r[:2], np.full(len(r[3]) - MATCH + 1, r[2] > 1)) for k in alone for r in held[k]]
    rows = [r for r in rows if r[2].any()]
    return _found([(n, c, np.packbits(f).tobytes(), None) for n, c, f in rows])


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["name", "check", "repeated", "piece"])


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by anchor, to which of their stretches repeat.

    If an anchor has too many pieces for one suffix array, they are all passed on as they are.
    """
    held: list[list] = []
    group: list[list] = []
    held_bytes = group_bytes = 0
    key = None

    def passed() -> pa.RecordBatch:
        return _found([(r[0], r[1], b"1" if r[2] > 1 else b"", r[3]) for r in group])

    for batch in batches:
        for anchor, name, check, copies, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != key:
                if group_bytes > GROUP_BYTES:
                    yield passed()
                elif group:
                    held.append(group)
                    held_bytes += group_bytes
                if held_bytes > SORTED_BYTES:
                    yield _judged(held)
                    held, held_bytes = [], 0
                key, group, group_bytes = anchor, [], 0
            if group and group[-1][:2] == [name, check]:
                group[-1][2] += copies
                continue
            if group_bytes > GROUP_BYTES and len(group) > 1000:
                yield passed()
                group = []
            group.append([name, check, copies, piece])
            group_bytes += len(piece)
    if group_bytes > GROUP_BYTES:
        yield passed()
    elif group:
        held.append(group)
    if held:
        yield _judged(held)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch of passed-on pieces, by two hashes of its bytes."""
    for batch in batches:
        for name, check, repeated, piece in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = texts.Hashes(np.frombuffer(piece, np.uint8))
            whole, half = hashes.every(MATCH), hashes.every(MATCH // 2)
            count = len(whole)
            other = texts.mixed(half[:count] * np.uint64(0x9E3779B97F4A7C15) + half[MATCH // 2 :][:count])
            yield pa.RecordBatch.from_pydict({
                "name": np.full(count, name), "check": np.full(count, check), "place": np.arange(count),
                "size": np.full(count, count), "copies": np.full(count, 1 + len(repeated)),
                "one": whole.view(np.int64), "two": other.view(np.int64),
            })


def _flags(places: list[int], size: int) -> bytes:
    flags = np.zeros(size, bool)
    flags[places] = True
    return np.packbits(flags).tobytes()


def _shared_stretches(passed: DataFrame) -> DataFrame:
    """Which stretches of passed-on pieces repeat, by counting them."""
    schema = "name long, check long, place long, size long, copies long, one long, two long"
    every = passed.mapInArrow(_stretches, schema)
    shared = every.groupBy("one", "two").agg(F.sum("copies").alias("times")).where("times > 1")
    pack = F.udf(_flags, "binary")
    return (
        every.join(shared, ["one", "two"], "left_semi")
        .groupBy("name", "check")
        .agg(pack(F.collect_set("place"), F.first("size")).alias("repeated"))
    )


def _cleaner(with_text: bool):
    def clean(key: tuple, docs: pa.Table, found: pa.Table) -> pa.Table:
        known = {n: (c, r) for n, c, r in zip(*(found[x].to_pylist() for x in ("name", "check", "repeated")))}
        names = np.sort(np.array(list(known), np.int64))
        out = []
        for block in texts.slices(docs.combine_chunks().to_batches(), limit=SLICE_BYTES):
            around = Surroundings(block.column("text"))
            data, starts = around.data, around.starts
            flags = np.zeros(len(data) + MATCH, bool)
            if len(names):
                at = np.minimum(np.searchsorted(names, around.name), len(names) - 1)
                hit = np.flatnonzero(names[at] == around.name)
                for name, check, first, end in zip(*(x[hit].tolist() for x in (around.name, around.check, around.first, around.end))):
                    own, repeated = known[name]
                    if own == check:
                        flags[first:end] = np.unpackbits(np.frombuffer(repeated, np.uint8), count=end - first)
            sums = np.cumsum(flags, dtype=np.int64)
            covered = sums[: len(data)] > np.r_[np.zeros(MATCH, np.int64), sums][: len(data)]
            opens = covered & ~np.r_[False, covered[:-1]]
            opens[starts[:-1][starts[:-1] < len(data)]] |= covered[starts[:-1][starts[:-1] < len(data)]]
            removed, spans = (np.diff(np.r_[0, np.cumsum(x)][starts]) for x in (covered, opens))
            kept = [
                (data[a:b][~covered[a:b]] if n else data[a:b]).tobytes() for a, b, n in zip(starts, starts[1:], removed)
            ]
            row = {
                "doc_id": block.column("doc_id"), "n_bytes": np.diff(starts), "n_removed": removed, "n_spans": spans,
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            }
            if with_text:  # a repeated stretch can begin or end inside a character, whose rest goes too
                row["kept"] = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())
            out.append(pa.table(row))
        kinds = [("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")), ("kept_sha256", pa.string())]
        return pa.concat_tables(out) if out else pa.schema(kinds + [("kept", pa.string())] * with_text).empty_table()

    return clean


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove every byte that a stretch of `MATCH` bytes found elsewhere covers.

    Texts are read as UTF-8.  A stretch may repeat in its own text, also
    overlapping itself, and never crosses texts; all its occurrences go.
    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked
    for, kept (the text that is left).  One row per input row; null counts
    as empty.  Ids must not be null.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "repeats")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id"), F.lit(size // PART_BYTES + 1)).cast("int")
    dealt = docs.select("doc_id", "text", part.alias("part"))

    anchors = dealt.select("text", "part").mapInArrow(_anchor_rows, "part int, key long, times long")
    repeated = anchors.withColumn("all", F.sum("times").over(Window.partitionBy("key"))).where(F.col("all") > 1)
    keys = repeated.select("part", "key").distinct()
    dealt.groupBy("part").cogroup(keys.groupBy("part")).applyInArrow(_pieces, PIECES).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(PIECES).parquet(f"{folder}/pieces")
    (
        pieces.select("key", "name", "check", "copies", "piece")
        .repartition("key")
        .sortWithinPartitions("key", "name", "check")
        .mapInArrow(_sorted_groups, FOUND)
        .write.parquet(f"{folder}/found")
    )
    found = spark.read.schema(FOUND).parquet(f"{folder}/found")
    flags = found.where("piece is null").drop("piece").unionByName(_shared_stretches(found.where("piece is not null")))
    answers = pieces.select("part", "name", "check").join(flags, ["name", "check"])
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_cleaner(with_text), schema)
