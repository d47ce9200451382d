"""Documents for the corpus operators, with odd rows among them."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts; ids count from 1 in steps of 3."""

    def make(texts, langs=None):
        rows = [
            (3 * k + 1, t, langs[k] if langs else None, None, None if t is None else len(t)) for k, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, odd):
    """A thousand documents with nulls, repeated texts, near copies and shared passages."""
    return spark.read.parquet(f"{odd}/documents.parquet").cache()


@pytest.fixture(scope="session")
def odd_texts(odd_docs):
    return {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
