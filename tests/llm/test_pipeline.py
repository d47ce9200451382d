"""The corpus pipeline end to end."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_what_they_should(spark, odd, odd_docs):
    columns, docs, sizes = odd_docs.columns, odd_docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert 1000 > sizes[0] > 800
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 600
    assert docs.where("n_chars <> char_length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == sizes[3]


def test_run(spark, odd):
    assert "sequence_id" in corpus_pipeline.run(spark, odd).columns
