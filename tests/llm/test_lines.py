"""Shared lines against a plain count in Python. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidemark.llm import lines

SPACE = " \t\n\v\f\r"
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def key(line):
    return line.strip(SPACE).translate(UPPER)


def expected(docs, min_documents=2):
    """docs: (id, text) pairs with unique ids."""
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(doc_id)
    result = {}
    for doc_id, text in docs:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(holders[key(x)]) < min_documents or doc_id == min(holders[key(x)])]
        result[doc_id] = (len(all_lines), len(all_lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return result


def found(rows):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in rows.collect()}


def test_made_up_lines(make_docs):
    pick = random.Random(5)
    stock = ["Cookie settings", " COOKIE settings\r", "ÄRGER und Ärger", "ärger und Ärger", "short", "", "x" * 10, "1234567890 ", "123456789"]
    texts = ["\n".join(pick.choice([*stock, f"own line {k} {n}"]) for n in range(pick.randrange(6))) for k in range(80)]
    texts += [None, "", "\n", "\n\n", "Cookie settings\n" * 3, " \t" * 9, *["long text\n" + "a line of this text\n" * 50_000] * 2]
    docs = make_docs(texts)
    pairs = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert found(lines.drop_shared_lines(docs)) == expected(pairs)
    assert found(lines.drop_shared_lines(docs, min_documents=4)) == expected(pairs, 4)


def test_odd_documents(odd_docs, odd_texts):
    assert found(lines.drop_shared_lines(odd_docs)) == expected(list(odd_texts.items()))


def test_common_lines_take_the_same_way_out(make_docs, monkeypatch):
    docs = make_docs(["shared by many\nshared by two", "Shared by many\nshared by two", *["own\nshared by many"] * 20])
    pairs = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for share in (0, 0.5, 1):
        monkeypatch.setattr(lines, "COMMON_SHARE", share)
        assert found(lines.drop_shared_lines(docs)) == expected(pairs)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(1, "the same line\na", 0), (1, "b\nthe same line", 0), (2, "the same line\nc", 0), (2, "the same line\nc", 0), (None, "the same line", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = sorted(((r["doc_id"] or 0, r["n_dropped"], r["kept"]) for r in lines.drop_shared_lines(docs, with_text=True).collect()))
    assert got == [(0, 0, "the same line"), (1, 0, "b\nthe same line"), (1, 0, "the same line\na"), (2, 1, "c"), (2, 1, "c")]
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0
