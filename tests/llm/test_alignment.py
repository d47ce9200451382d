"""Aligned tokens against every pair of tokens compared, with both libraries' own encodings.

The texts are made up for the test; many are deliberately odd.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ends(pieces):
    return np.cumsum([len(p) for p in pieces], dtype=int).tolist()


def expected(texts):
    """One row per text by comparing all its tokens with one another."""
    own = Tokenizer.from_file(FILES[0])
    own.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=FILES[1])
    letters = alignment._byte_characters()
    rows, documents = [], Counter()
    for text in texts:
        a = own.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in own.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            rows.append(([], [], [], ""))
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        links = [
            (a[i], b[j]) for i in range(len(a)) for j in range(len(b))
            if max(([0] + ends_a)[i], ([0] + ends_b)[j]) < min(ends_a[i], ends_b[j])
        ]
        both, groups, start = sorted(set(ends_a) & set(ends_b)), [], 0
        for end in both:
            sides = [[str(i) for i, e in zip(ids, at) if start < e <= end] for ids, at in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(map(",".join, sides)))
            start = end
        documents.update(set(links))
        rows.append((a, b, links, ";".join(groups)))
    most = Counter()
    for (a, _), count in documents.items():
        most[a] = max(most[a], count)
    return [
        (len(a), len(b), groups.count(";") + bool(groups), len(links), sum(documents[p] == most[p[0]] for p in links),
         sum(documents[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, links, groups in rows
    ]


def found(rows):
    return [tuple(r)[1:] for r in sorted(rows.collect(), key=lambda r: r["doc_id"])]


def test_every_pair_of_tokens(make_docs):
    pick = random.Random(8)
    alphabet = ["the", "Über", "straße", "12345", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\u3000", " \n ", "'s", "▁", "日本語", "🙂", "\x00", "é", "<|endoftext|>", "</s>", ".", "!!"]
    texts = ["".join(pick.choice(alphabet) for _ in range(pick.randrange(25))) for _ in range(150)]
    texts += [None, "", " ", "\n", "   ", "a", "<|endoftext|>", "<s>", "▁", "x" * 300, " \xa0\n the"]
    assert found(alignment.align_vocabularies(make_docs(texts), *FILES)) == expected(texts)


@pytest.mark.parametrize("size", [1, 2, 7, 10**6])
def test_pieces_of_any_size_give_the_same_overlaps(size):
    pick = np.random.default_rng(size)
    for _ in range(50):
        total = int(pick.integers(1, 60))
        a, b = (np.append(np.flatnonzero(pick.random(total - 1) < share) + 1, total) for share in pick.random(2))
        left, right, last_a, last_b = alignment.overlaps(a, b, size)
        starts_a, starts_b = np.append(0, a), np.append(0, b)
        assert sorted(zip(left.tolist(), right.tolist())) == [
            (i, j) for i in range(len(a)) for j in range(len(b)) if max(starts_a[i], starts_b[j]) < min(a[i], b[j])
        ]
        common = sorted(set(a.tolist()) & set(b.tolist()))
        assert a[last_a].tolist() == b[last_b].tolist() == common


def test_known_documents(odd_docs, odd_texts):
    some = [(i, t) for i, t in sorted(odd_texts.items()) if len(t) < 400]
    docs = odd_docs.where("char_length(coalesce(text, '')) < 400").dropDuplicates(["doc_id"])
    assert found(alignment.align_vocabularies(docs, *FILES)) == expected([t for _, t in some])


def test_empty_table(make_docs):
    assert alignment.align_vocabularies(make_docs(["a"]).limit(0), *FILES).count() == 0
