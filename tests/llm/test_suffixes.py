"""Removal of repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import suffixes


def expected(texts, match=200):
    data = {d: t.encode() for d, t in texts.items()}
    seen = Counter(b[i : i + match] for b in data.values() for i in range(len(b) - match + 1))
    out = {}
    for doc_id, b in data.items():
        covered = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - match + 1):
            if seen[b[i : i + match]] > 1:
                covered[i : i + match] = True
        spans = int(np.count_nonzero(np.diff(np.r_[False, covered].astype(int)) == 1))
        kept = np.frombuffer(b, np.uint8)[~covered[:-1]].tobytes()
        out[doc_id] = (len(b), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def found(docs):
    rows = suffixes.remove_repeats(docs).collect()
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}


def test_a_thousand_documents(odd_docs, odd_texts, monkeypatch):
    assert found(odd_docs) == expected(odd_texts)


@pytest.mark.parametrize("group_bytes", [8 << 20, 500])
def test_odd_texts(make_docs, monkeypatch, group_bytes):
    random.seed(4)
    word = lambda n: "".join(random.choice("abcdé ") for _ in range(n))
    passage = word(260)
    # Made-up texts that share a passage, repeat themselves, touch at their ends, or are just too short.
    texts = [None, "", passage[:199], passage[:200], passage, "x" * 1000, "ab" * 300, word(300) + passage, passage + word(90)]
    texts += [word(50) + passage + word(k) for k in range(40)] + ["é" * 150, "é" * 150 + "a", passage[100:] + passage[:100]]
    # Groups this small are counted stretch by stretch instead of suffix-sorted.
    monkeypatch.setattr(suffixes, "GROUP_BYTES", group_bytes)
    assert found(make_docs(texts)) == expected({3 * k + 1: t or "" for k, t in enumerate(texts)})
    assert found(make_docs(texts).limit(0)) == {}


def test_suffix_order():
    random.seed(5)
    for letters in ("ab", "abcdefgh", "a"):
        data = "".join(random.choice(letters) for _ in range(150)).encode()
        array = np.frombuffer(data, np.uint8)
        words = np.r_[suffixes._words(array), np.zeros(suffixes.MATCH, np.uint64)]
        assert suffixes.suffix_order(array, words).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_kept_text(make_docs):
    shared = "".join(chr(97 + k * k % 23) for k in range(230))
    rows = {r["doc_id"]: r["kept"] for r in suffixes.remove_repeats(make_docs(["one " + shared, shared + " two", "three"]), True).collect()}
    assert rows == {1: "one ", 4: " two", 7: "three"}
