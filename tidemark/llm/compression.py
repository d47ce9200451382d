"""Scoring texts by a context-tree model of bytes.

Each byte is eight binary decisions, each made in the context of the bytes
before it.  At every depth a Krichevsky-Trofimov estimate predicts the next
bit from the counts seen there, and context-tree weighting mixes all depths by
how well they explained the training texts.  The result is a code length, or
log probability, for every text.

Counts come from all training texts.  No table of them is held whole: each
block of texts receives only the probabilities of the byte strings in it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as texts
from tidemark.sources.workspace import fresh_dir

#: Bytes of context.
DEPTH = 5
#: Bytes of text that share one exchange of counts, about.
PART_BYTES = 26 << 20
#: Bytes of text that are turned into numbers at a time.
SLICE_BYTES = 1 << 20
#: Tables of counts, two for each slice, that wait to be merged.
MERGED_TABLES = 8
#: Bytes of text that are scored at a time.
SCORED_BYTES = 1 << 19
#: Stands for the end of a text; no UTF-8 text has this byte.
END = 0xFF

_LOG_HALF = np.log(0.5)
_LOG10 = np.log(10.0)


class Block:
    """Words and byte strings of some texts, with A-Z in lower case and one space after each word.

    ``words`` and ``codes`` are 63-bit values; those of text k lie from
    ``word_starts[k]`` and ``code_starts[k]`` on.
    """

    def __init__(self, column: pa.Array):
        data, starts = texts.joined(column)
        data = texts.lowered(data)
        first, end, self.word_starts = texts.word_bounds(data, starts)
        self.words = texts.Hashes(data).of(first, end) >> np.uint64(1)
        size = len(column)
        # Each text is written after DEPTH ends, which are its first context, and closed by one more.
        row = np.repeat(np.arange(size), np.diff(self.word_starts))
        after = np.r_[0, np.cumsum(end - first + 1)]
        closing = after[self.word_starts[1:]] + (DEPTH + 1) * np.arange(1, size + 1) - 1
        plain = np.full(after[-1] + (DEPTH + 1) * size, ord(" "), np.uint8)
        for back in range(DEPTH + 1):
            plain[np.r_[-1, closing[:-1]] + back + 1 if back < DEPTH else closing] = END
        step = np.zeros(len(data) + 1, np.int8)
        step[first] += 1
        step[end] -= 1
        inside = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
        plain[np.flatnonzero(inside) + np.repeat(after[:-1] + (DEPTH + 1) * row + DEPTH - first, end - first)] = data[inside]
        codes = np.zeros(len(plain) - DEPTH if size else 0, np.uint64)
        for k in range(DEPTH + 1):
            codes <<= np.uint64(8)
            codes |= plain[k : k + len(codes)]
        kept = np.ones(len(codes), bool)
        for back in range(DEPTH):
            kept[closing[:-1] + 1 + back - DEPTH] = False
        self.codes = codes[kept]
        self.code_starts = np.r_[0, closing - DEPTH * np.arange(1, size + 1) + 1]


def tally(values: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct values in order, how many of each are marked as learned)."""
    both = np.sort(values << np.uint64(1) | learned.astype(np.uint64))
    keys = both >> np.uint64(1)
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[cuts], np.diff(np.r_[np.cumsum(both & np.uint64(1), dtype=np.int64)[cuts - 1] * (cuts > 0), int((both & np.uint64(1)).sum())])


class Lookup:
    """Finds values in a sorted table, most of them by one probe."""

    def __init__(self, known: np.ndarray):
        self.known = known
        self.shift = np.uint64(64 - max(10, int(len(known)).bit_length() + 1))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self._slot(known)] = np.arange(len(known))

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def of(self, values: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(values)]
        missed = np.flatnonzero(self.known[at] != values) if len(values) else at
        at[missed] = np.searchsorted(self.known, values[missed])
        return at


def _log_gamma_ratio(count: np.ndarray) -> np.ndarray:
    """log(gamma(count + 1/2) / gamma(1/2)), exact below 64 and by Stirling's series above."""
    small = np.r_[0.0, np.cumsum(np.log(np.arange(64) + 0.5))]
    x = np.maximum(count, 1) + 0.5
    large = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - 0.5 * np.log(np.pi)
    return np.where(count < 64, small[np.minimum(count, 63).astype(int)], large)


def _log_factorial(count: np.ndarray) -> np.ndarray:
    small = np.r_[0.0, np.cumsum(np.log(np.arange(1, 64)))]
    x = np.maximum(count, 1) + 1.0
    large = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(count < 64, small[np.minimum(count, 63).astype(int)], large)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky-Trofimov estimates gave to so many zeros and ones in a row."""
    return _log_gamma_ratio(zeros) + _log_gamma_ratio(ones) - _log_factorial(zeros + ones)


class _Level:
    """The nodes at one depth that some codes pass, for one bit of their last byte after the other.

    A node is a context of ``depth`` bytes with the bits of the next byte so far.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, depth: int):
        keys = codes & np.uint64((1 << (8 * depth + 8)) - 1)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys, self.counts = keys[self.order], counts[self.order].astype(np.float64)

    def split(self, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(each code's node, zeros and ones counted at each node, a code that passes it)."""
        nodes = self.keys >> np.uint64(8 - bit)
        fresh = np.ones(len(nodes), bool)
        fresh[1:] = nodes[1:] != nodes[:-1]
        first = np.flatnonzero(fresh)
        at = np.empty(len(nodes), np.int32)
        at[self.order] = np.cumsum(fresh, dtype=np.int32) - 1
        one = (self.keys >> np.uint64(7 - bit)) & np.uint64(1)
        total, ones = np.add.reduceat(self.counts, first), np.add.reduceat(self.counts * one, first)
        return at, total - ones, ones, self.order[first]


def _mixed(own: np.ndarray, further: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log probability of a node's bits, share of stopping at it) from its own estimate and its subtree's."""
    mixed = np.logaddexp(_LOG_HALF + own, _LOG_HALF + further)
    return mixed, np.exp(_LOG_HALF + own - mixed)


class Top:
    """Counts and shares of stopping at depths 0 and 1, where all codes come together.

    ``nodes`` has what `subtree_weights` found, summed over the contexts that
    end in the same byte: last, node, zeros, ones and weight.
    """

    def __init__(self, nodes: pd.DataFrame):
        self.zeros, self.ones, self.stop = (np.zeros((2, 256, 256)) for _ in range(3))
        at = nodes["last"].to_numpy(), nodes["node"].to_numpy()
        mixed = np.zeros((256, 256))
        self.zeros[1][at], self.ones[1][at] = nodes["zeros"], nodes["ones"]
        own = _estimate(nodes["zeros"].to_numpy(np.float64), nodes["ones"].to_numpy(np.float64))
        mixed[at], self.stop[1][at] = _mixed(own, nodes["weight"].to_numpy())
        # Every context of no bytes is the same one.
        self.zeros[0], self.ones[0] = self.zeros[1].sum(0), self.ones[1].sum(0)
        self.stop[0] = _mixed(_estimate(self.zeros[0, 0], self.ones[0, 0]), mixed.sum(0))[1]


def _upward(levels: list[_Level], bit: int) -> tuple[list[tuple], list[np.ndarray], np.ndarray]:
    """(nodes of each level, shares of stopping there, log probabilities at the highest level)."""
    nodes = [level.split(bit) for level in levels]
    _, zeros, ones, _ = nodes[-1]
    below, stops = _estimate(zeros, ones), [np.ones(len(zeros))]
    # From the deepest contexts up: weigh stopping here against looking further back.
    for (at, zeros, ones, _), (_, _, _, child) in zip(nodes[-2::-1], nodes[:0:-1]):
        further = np.bincount(at[child], weights=below, minlength=len(zeros))
        below, stop = _mixed(_estimate(zeros, ones), further)
        stops.append(stop)
    return nodes, stops[::-1], below


def _node(codes: np.ndarray, bit: int) -> np.ndarray:
    """The bits of each code's last byte before ``bit``, after a leading one."""
    return (1 << bit) | ((codes & np.uint64(255)) >> np.uint64(8 - bit)).astype(np.int64)


def subtree_weights(codes: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Counts and log probabilities at depth 2, for codes whose last two bytes of context are the same."""
    levels = [_Level(codes, counts, depth) for depth in range(2, DEPTH + 1)]
    found = []
    for bit in range(8):
        nodes, _, weight = _upward(levels, bit)
        _, zeros, ones, passing = nodes[0]
        last = ((codes[passing] >> np.uint64(8)) & np.uint64(255)).astype(np.int64)
        found.append(pd.DataFrame({"last": last, "node": _node(codes[passing], bit), "zeros": zeros, "ones": ones, "weight": weight}))
    return pd.concat(found)


def byte_costs(codes: np.ndarray, counts: np.ndarray, top: Top) -> np.ndarray:
    """Natural log probability of the last byte of each code after the bytes before it.

    ``codes`` are distinct and hold every string with the same last two bytes
    of context, so their whole subtree of contexts is here; ``counts`` may be
    0.  ``top`` has the depths above it.
    """
    total = np.zeros(len(codes))
    last = ((codes >> np.uint64(8)) & np.uint64(255)).astype(np.int64)
    levels = [_Level(codes, counts, depth) for depth in range(2, DEPTH + 1)]
    for bit in range(8):
        one = ((codes >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
        chance, left = np.zeros(len(codes)), np.ones(len(codes))

        def add(zeros: np.ndarray, ones: np.ndarray, stop: np.ndarray, at) -> None:
            nonlocal chance, left
            both = zeros + ones + 1
            chance += left * np.where(one, (stop * (ones + 0.5) / both)[at], (stop * (zeros + 0.5) / both)[at])
            left *= (1 - stop)[at]

        for depth in (0, 1):
            add(top.zeros[depth], top.ones[depth], top.stop[depth], (last, _node(codes, bit)))
        nodes, stops, _ = _upward(levels, bit)
        for (at, zeros, ones, _), stop in zip(nodes, stops):
            add(zeros, ones, stop, at)
        total += np.log(chance)
    return total


def _weighed(table: pa.Table) -> pa.Table:
    codes = table["value"].to_numpy().view(np.uint64)
    return pa.Table.from_pandas(subtree_weights(codes, table["learned"].to_numpy()), preserve_index=False)


def _string_costs(strings: DataFrame) -> DataFrame:
    """(kind, value, learned, cost) of every byte string in ``strings``."""
    # All contexts that end in the same two bytes form a subtree.
    subtree = F.shiftright("value", 8).bitwiseAND(F.lit(0xFFFF)).alias("subtree")
    nodes = (
        strings.groupBy(subtree)
        .applyInArrow(_weighed, "last long, node long, zeros double, ones double, weight double")
        .groupBy("last", "node")
        .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weight")])
    )
    # At most 255 nodes for each of 256 bytes.
    top = Top(nodes.toPandas())

    def costs(table: pa.Table) -> pa.Table:
        found = byte_costs(table["value"].to_numpy().view(np.uint64), table["learned"].to_numpy(), top)
        return table.select(["kind", "value", "learned"]).append_column("cost", pa.array(found / _LOG10))

    return strings.groupBy(subtree).applyInArrow(costs, "kind int, value long, learned long, cost double")


def _added(tables: list[pa.Table]) -> pa.Table:
    """One table of counts with every kind and value once."""
    whole = pa.concat_tables(tables).group_by(["kind", "value"], use_threads=False).aggregate([("learned", "sum")])
    return whole.select(["kind", "value", "learned_sum"]).rename_columns(["kind", "value", "learned"])


def _counted(key: tuple, table: pa.Table) -> pa.Table:
    """How often each word (kind 1) and byte string (kind 0) of a part occurs in texts to learn from."""
    found = []
    for batch in texts.slices(table.combine_chunks().to_batches(), limit=SLICE_BYTES):
        learned = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        block = Block(batch.column("text"))
        for kind, values, starts in ((0, block.codes, block.code_starts), (1, block.words, block.word_starts)):
            keys, counts = tally(values, np.repeat(learned, np.diff(starts)))
            found.append(pa.table({"kind": pa.array(np.full(len(keys), kind, np.int32)), "value": keys.view(np.int64), "learned": counts}))
        # Merging now and then keeps the counts of a few slices in memory, not those of all.
        if len(found) > MERGED_TABLES:
            found = [_added(found)]
            pa.default_memory_pool().release_unused()
    whole = _added(found)
    del found
    # Workers wait for their next task with what they hold, so give back what the merging took.
    pa.default_memory_pool().release_unused()
    part = pa.array(np.full(len(whole), key[0].as_py(), np.int32))
    return pa.table({"part": part, "kind": whole["kind"], "value": whole["value"], "learned": whole["learned"]})


def _scored(key: tuple, docs: pa.Table, costs: pa.Table) -> pa.Table:
    """Adds up the costs of each text's words and byte strings."""
    kinds, values, prices, is_known = (costs[c].to_numpy() for c in ("kind", "value", "cost", "known"))
    del costs
    tables = []
    for kind in (0, 1):
        at = np.flatnonzero(kinds == kind).astype(np.int32)
        at = at[np.argsort(values[at].view(np.uint64))]
        tables.append((Lookup(values[at].view(np.uint64)), prices[at], is_known[at] if kind else None))
    del kinds, values, prices, is_known, at
    (codes, code_costs, _), (words, word_costs, known) = tables
    out = []
    for batch in texts.slices(docs.combine_chunks().to_batches(), limit=SCORED_BYTES):
        block = Block(batch.column("text"))
        at = words.of(block.words)
        sums = lambda x, starts: np.diff(np.r_[0, np.cumsum(x)][starts])
        out.append(pa.table({
            "doc_id": batch.column("doc_id"),
            "words": pa.array(np.diff(block.word_starts), pa.int64()),
            "known": pa.array(sums(known[at], block.word_starts), pa.int64()),
            "base": pa.array(sums(word_costs[at], block.word_starts), pa.float64()),
            "score": pa.array(sums(code_costs[codes.of(block.codes)], block.code_starts), pa.float64()),
        }))
    return pa.concat_tables(out) if out else pa.table({n: pa.array([], k) for n, k in (
        ("doc_id", pa.int64()), ("words", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()))})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every whole text, learned from those not held out.

    A text is its words (runs of anything but ASCII white space, A-Z in lower
    case) and one end.  ``score`` is the context-tree model's probability of
    these bytes; ``base_score`` that of the tokens by their smoothed shares.
    Returns doc_id, n_tokens, n_known, train_tokens, base_score and
    score, one row per input row.  Null and blank texts consist of the end
    alone.  ``held_out`` must not be null.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "scores")
    size, learned_texts = docs.agg(F.sum(F.octet_length("text")), F.count_if(~held_out)).first()
    part = F.pmod(F.xxhash64("doc_id"), F.lit((size or 0) // PART_BYTES + 1)).cast("int")
    dealt = docs.select("doc_id", "text", held_out.alias("held_out"), part.alias("part"))

    schema = "part int, kind int, value long, learned long"
    dealt.select("part", "text", "held_out").groupBy("part").applyInArrow(_counted, schema).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(schema).parquet(f"{folder}/counts")
    counts.groupBy("kind", "value").agg(F.sum("learned").alias("learned")).write.parquet(f"{folder}/sums")
    sums = spark.read.schema("kind int, value long, learned long").parquet(f"{folder}/sums")
    words, distinct = sums.where("kind = 1").agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    tokens, distinct = words + learned_texts, distinct + (learned_texts > 0)

    def share(count: Column) -> Column:
        return F.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))

    costs = (
        _string_costs(sums.where("kind = 0"))
        .unionByName(sums.where("kind = 1").withColumn("cost", share(F.col("learned"))))
        .select("kind", "value", "cost", (F.col("learned") > 0).alias("known"))
    )
    given = counts.select("part", "kind", "value").join(costs, ["kind", "value"])
    scored = (
        dealt.select("part", "doc_id", "text").groupBy("part")
        .cogroup(given.select("part", "kind", "value", "cost", "known").groupBy("part"))
        .applyInArrow(_scored, "doc_id long, words long, known long, base double, score double")
    )
    end = F.lit(learned_texts)
    return scored.select(
        "doc_id",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.lit(int(learned_texts > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + share(end)).alias("base_score"),
        "score",
    )
