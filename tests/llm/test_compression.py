"""The context-tree scorer against a plain model and against its own definition."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa

from tidemark.llm import compression, text

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def tokens(value):
    return [*(w for w in SPACE.split("".join(c.lower() if c < "\x80" else c for c in value or "")) if w), None]


def test_scores_of_odd_documents(odd_docs, odd_texts):
    rows = {r["doc_id"]: r for r in compression.score_texts(odd_docs, text.in_share("doc_id", 5, 1)).collect()}
    held = {d for d in odd_texts if crc32(str(d).encode()) % 5 == 1}
    counts = Counter(t for d, v in odd_texts.items() if d not in held for t in tokens(v))
    total, kinds = sum(counts.values()), len(counts)
    assert rows.keys() == odd_texts.keys()
    for doc_id, row in rows.items():
        own = tokens(odd_texts[doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["score"] < 0
    # So few texts hardly teach spelling; the model is still close to the word counts, which needn't spell.
    assert sum(rows[d]["score"] for d in held) > 1.03 * sum(rows[d]["base_score"] for d in held)


def test_byte_strings_follow_the_texts():
    block = compression.Block(pa.array(["Ab  c", None, "", "é"]))
    written = [b"ab c \xff", b"\xff", b"\xff", "é ".encode() + b"\xff"]
    for k, own in enumerate(written):
        found = block.codes[block.code_starts[k] : block.code_starts[k + 1]]
        padded = b"\xff" * compression.DEPTH + own
        size = compression.DEPTH + 1
        assert [int(c) for c in found] == [int.from_bytes(padded[i : i + size], "big") for i in range(len(own))]


def plain_costs(counted):
    """Context-tree weighting by its definition: a plain recursion over all depths, one bit after the other."""

    def kt(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - 2 * math.lgamma(0.5) - math.lgamma(zeros + ones + 1)

    def bits(code, size):
        return code % 256 >> (8 - size)

    def node(context, code, bit):
        """(chance of the code's next bit, log probability of all bits) in the subtree of a context."""
        depth = len(context)
        inside = {
            c: n for c, n in counted.items()
            if c.to_bytes(compression.DEPTH + 1, "big")[compression.DEPTH - depth : -1] == context and bits(c, bit) == bits(code, bit)
        }
        ones = sum(n for c, n in inside.items() if bits(c, bit + 1) % 2)
        zeros = sum(inside.values()) - ones
        own, same = kt(zeros, ones), ones if bits(code, bit + 1) % 2 else zeros
        chance = (same + 0.5) / (zeros + ones + 1)
        if depth == compression.DEPTH:
            return chance, own
        before = {c.to_bytes(compression.DEPTH + 1, "big")[compression.DEPTH - depth - 1 : -1] for c in inside}
        found = {b: node(b, code, bit) for b in before}
        further = sum(weight for _, weight in found.values())
        mixed = np.logaddexp(own, further) - math.log(2)
        stop = math.exp(own - math.log(2) - mixed)
        nearer = code.to_bytes(compression.DEPTH + 1, "big")[compression.DEPTH - depth - 1 : -1]
        return stop * chance + (1 - stop) * found.get(nearer, (0, 0))[0], mixed

    return {code: sum(math.log(node(b"", code, bit)[0]) for bit in range(8)) for code in counted}


def test_costs_follow_the_definition(spark):
    """Byte strings of made-up words, some of them never learned."""
    column = pa.array(["banana bandana", "an ananas", "a cab"])
    codes, counts = np.unique(compression.Block(column).codes, return_counts=True)
    counts[::5] = 0
    rows = [(0, int(c), int(n)) for c, n in zip(codes, counts)]
    found = compression._string_costs(spark.createDataFrame(rows, "kind int, value long, learned long")).collect()
    expected = plain_costs({value: learned for _, value, learned in rows})
    assert len(found) == len(expected)
    for row in found:
        assert math.isclose(row["cost"] * math.log(10), expected[row["value"]], rel_tol=1e-9)


def test_chances_of_all_next_bytes_add_up_to_one():
    rng = np.random.default_rng(2)
    context = int.from_bytes(b"abcde"[-compression.DEPTH :], "big")
    codes = np.array([context << 8 | b for b in range(256)], np.uint64)
    counts = rng.integers(0, 50, 256) * (rng.random(256) < 0.2)
    top = compression.Top(compression.subtree_weights(codes, counts))
    assert np.isclose(np.exp(compression.byte_costs(codes, counts, top)).sum(), 1)


def test_an_empty_table(make_docs):
    empty = make_docs(["x"]).limit(0)
    assert compression.score_texts(empty, text.in_share("doc_id", 5, 1)).count() == 0
