"""Encoding, packing and fingerprints."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe, fingerprints, packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(vocabulary):
    return Tokenizer.from_file(vocabulary)


def ids_of(plain, text):
    return np.array(plain.encode(text, add_special_tokens=False).ids, "<u4")


#: Made-up texts with special tokens, odd white space, long unbroken runs and marks.
ODD = ["", "  ", "<|endoftext|> x", "<|ENDOFTEXT|>", "a\x1cb \x85 c", "İ K ́x é", "a.. b. c., it's I'LL 'S", "x" * 9000,
       "日本語" * 3000, "aB<|startoftext|>c" * 500, "\x00 \x0b\x0c q", "'" * 5000, "the" * 4000, "é." * 3000]


def test_round_trip_equals_the_library(odd_docs, odd_texts, make_docs, vocabulary, plain):
    random.seed(3)
    texts = [*ODD, "".join(random.choice("abcdefgh1.,é") for _ in range(30_000)), None]
    for docs, expected in ((odd_docs, odd_texts), (make_docs(texts), {3 * k + 1: t or "" for k, t in enumerate(texts)})):
        rows = bpe.round_trip(docs, vocabulary).collect()
        assert len(rows) == len(expected)
        for row in rows:
            ids = ids_of(plain, expected[row["doc_id"]])
            decoded = plain.decode(ids.tolist(), skip_special_tokens=False)
            assert row["n_tokens"] == len(ids)
            assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
            assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_keeps_every_token_once(odd_docs, odd_texts, vocabulary, plain, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 300)
    rows = packing.pack_documents(odd_docs, vocabulary, 512).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.r_[ids_of(plain, odd_texts[doc_id]), np.uint32(0)].astype("<u4")
        assert pieces["start"].tolist() == list(range(0, len(ids), 512))
        assert pieces["piece"].tolist() == list(range(len(pieces)))
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(ids[a : a + 512].tobytes()) for a in range(0, len(ids), 512)]
    assert rows["doc_id"].nunique() == len(odd_texts)
    filled = 0
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() <= 512
        filled += 1
    assert filled <= 1.02 * rows["length"].sum() / 512 + 3


def test_no_packing_beats_the_bound():
    rng = np.random.default_rng(1)
    for _ in range(30):
        sizes = rng.integers(1, 21, 12)
        bins = packing.best_fit(sizes, 20)
        assert np.bincount(bins, weights=sizes).max() <= 20
        assert packing.fewest_bins(sizes, 20) <= bins.max() + 1
    assert packing.fewest_bins(np.array([11] * 7), 20) == 7
    assert packing.fewest_bins(np.array([7] * 8), 20) == 4


def test_fingerprints(make_docs, odd_docs, odd_texts):
    for docs, texts in (
        (odd_docs, odd_texts),
        (make_docs(["abc", None, "", "abc", "x" * 500, "é" * 41]), dict(zip(range(1, 19, 3), ["abc", "", "", "abc", "x" * 500, "é" * 41]))),
        (make_docs(["one text alone"]), {1: "one text alone"}),
    ):
        rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
        order = sorted(texts)
        assert sorted(rows) == order
        prints = {}
        for doc_id, following in zip(order, [*order[1:], order[0]]):
            own, half, row = texts[doc_id], len(texts[doc_id]) // 2, rows[doc_id]
            edited = own[: len(own) - half] + texts[following][:half]
            assert row["n_chars"] == len(own)
            assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert prints.setdefault(own, row["fingerprint"]) == row["fingerprint"]
            assert prints.setdefault(edited, row["edited_fingerprint"]) == row["edited_fingerprint"]
            assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1
            if own == texts[following]:
                assert row["near_next"] == 1
    assert fingerprints.compare_with_next(odd_docs.limit(0)).count() == 0


def test_edited_texts_are_nearer_than_other_texts(odd_docs, odd_texts):
    rows = fingerprints.compare_with_next(odd_docs).where("n_chars > 1000").toPandas()
    assert 0.2 < rows["near_edited"].median() < 0.6
    assert rows["near_next"].median() < 0.05
    assert (rows["near_edited"] > rows["near_next"]).mean() > 0.95


def numbered_words(first, end):
    return [f"word{k * k}" for k in range(first, end)]


def test_inserted_words_leave_texts_alike():
    words = numbered_words(0, 2000)
    inserted = [w + " more" * (k % 400 == 200) for k, w in enumerate(words)]
    own, other = fingerprints.anchors(pa.array([" ".join(words), " ".join(inserted)]))
    assert fingerprints.likeness(own, other) > 0.9
    turned = " ".join(words[1000:] + words[:1000])
    assert 0.3 < fingerprints.likeness(own, fingerprints.anchors(pa.array([turned]))[0]) < 0.7


def test_a_passage_shared_by_long_texts_is_found():
    passage = " ".join(f"shared{k * k}" for k in range(30))
    own, other = (" ".join([*(f"{name}{k * k}" for k in range(10_000)), passage, name * 50]) for name in ("left", "right"))
    a, b = fingerprints.anchors(pa.array([own, other]))
    assert fingerprints.likeness(a, b) > 0
    assert len(fingerprints.written(a)) > len(own) / 2
    gaps = [int(fingerprints.written(a)[k + 8 : k + 10], 16) for k in range(0, 10 * len(a), 10)]
    assert np.cumsum(gaps).tolist() == a[:, 1].tolist()


def test_common_subsequences():
    rng = np.random.default_rng(2)
    for kinds in (2, 5, 40, 1000):
        for _ in range(20):
            a, b = (rng.integers(0, kinds, rng.integers(0, 80)) for _ in range(2))
            best = np.zeros((len(a) + 1, len(b) + 1), int)
            for i, x in enumerate(a):
                for j, y in enumerate(b):
                    best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
            assert fingerprints.common_in_order(a, b) == best[-1, -1]
