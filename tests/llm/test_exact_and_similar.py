"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def expected_exact(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[SPACE.sub("", text)].append((-len(text), doc_id))
    return {
        doc_id: (min(rows)[1], len(rows), hashlib.sha256(body.encode()).hexdigest())
        for body, rows in groups.items()
        for _, doc_id in rows
    }


def found_exact(docs):
    rows = exact.exact_groups(docs).collect()
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in rows)
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows}


def test_exact_groups_match_brute_force(odd_docs, odd_texts):
    assert found_exact(odd_docs) == expected_exact(odd_texts)


def test_exact_groups_of_long_and_odd_texts(make_docs, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK_CHARS", 4)
    # Made-up texts that differ late, early, in length only or in white space only.
    texts = ["abcdefgh" * 9, "abcdefgh" * 9 + "x", "x" + "abcdefgh" * 9, " abcd efgh" * 9, None, "", " \n\t", "é" * 9,
             "é" * 8, " ", "abcd", "abcdabcd", "abcd" * 3, "abcd" * 3, "abcd" * 4]
    docs = make_docs(texts)
    assert found_exact(docs) == expected_exact({3 * k + 1: t or "" for k, t in enumerate(texts)})
    assert exact.exact_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shared_hash", [False, True])
def test_keys_that_cross_partitions_get_one_name(spark, tmp_path, monkeypatch, shared_hash):
    if shared_hash:
        monkeypatch.setattr(exact, "key_hash", lambda key: F.char_length(key).cast("long"))
    key = "case when id % 10 = 0 then 'b' || id when id % 2 = 0 then 'same' else 'else' end as key"
    keys = spark.range(2000).selectExpr("id as doc_id", "0L as content", "0L as place", key)
    names = {r["doc_id"]: r["name"] for r in exact.named(keys, f"{tmp_path}/names").collect()}
    assert len(names) == 2000
    assert len({names[k] for k in names if k % 10 and k % 2}) == 1
    assert len({names[k] for k in names if k % 10 and not k % 2}) == 1
    assert len(set(names.values())) == 202


def test_exact_groups_of_repeated_and_missing_ids(spark, monkeypatch):
    """Made-up rows that repeat an id with equal and with other texts, or have none."""
    monkeypatch.setattr(exact, "BLOCK_CHARS", 4)
    rows = [(1, "some words"), (1, "some words"), (2, "somewords"), (2, "other"), (None, "other"), (None, "alone"), (3, None), (4, " ")]
    docs = spark.createDataFrame([(*row, "x", "y", 5) for row in rows], "doc_id long, text string, name string, content string, level int")
    found = sorted(((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in exact.exact_groups(docs).collect()))
    assert found == sorted([(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False), (2, 2, 2, True), (0, 2, 2, False), (0, 0, 1, True),
                            (3, 4, 2, False), (4, 4, 2, True)])


def test_long_texts_are_cut_in_one_pass(make_docs):
    """Two made-up texts of three million characters that differ in the last."""
    texts = ["abc" * 1_000_000, "abc" * 999_999 + "abd"]
    assert found_exact(make_docs(texts)) == expected_exact({1: texts[0], 4: texts[1]})


def shingle_set(text):
    words = [w for w in SPACE.split("".join(c.lower() if c < "\x80" else c for c in text)) if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def expected_components(texts):
    sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    holders = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sorted(sets):
        for b in {b for shingle in sets[a] for b in holders[shingle] if b > a}:
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in sets}
