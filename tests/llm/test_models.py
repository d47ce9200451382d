"""Language identification, toxicity and URL rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, text, toxicity, urls


def test_languages_of_held_out_documents(odd_docs):
    held_out = text.in_share("doc_id", 4, 2)
    model = language.learn(odd_docs.where(~held_out))
    rows = language.identify(odd_docs, model).join(odd_docs.select("doc_id", "lang", "text"), "doc_id").where(held_out).toPandas()
    known = rows[rows["lang"].notna() & rows["text"].notna()]
    assert (known["lang"] == known["lang_pred"]).mean() > 0.95
    assert rows["score"].between(0, 1).all()


def test_languages_of_odd_texts(make_docs):
    texts = ["el la de que y en los", "the of and to in is"] * 10 + [None, "", "123 !?", "ab", "ñ"]
    docs = make_docs(texts, ["es", "en"] * 10 + ["es"] * 5)
    model = language.learn(docs)
    found = [r["lang_pred"] for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert found[:20] == ["es", "en"] * 10
    assert found[20:23] == ["und"] * 3
    assert set(found[23:]) <= {"es", "en"}
    nothing = language.learn(docs.limit(0))
    assert language.identify(docs, nothing).count() == len(texts)


def test_toxicity_of_held_out_documents(spark, sf001):
    docs = text.documents(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scorer = toxicity.learn(toxicity.labelled_texts(docs, labels))
    held_out = docs.where(text.in_share("doc_id", 5, 0))
    rows = toxicity.score_toxicity(held_out, scorer).join(labels, "doc_id").toPandas()
    assert ((rows["score"] >= 0.5) == (rows["toxic"] == 1)).mean() > 0.95


@pytest.fixture(scope="module")
def scorer(make_docs):
    # Made-up texts in which one mild insult stands for a toxic label.
    plain = ["the day was long and mild number", "a stone lies in the river bed", "they read the report again"]
    texts = [f"{k} {plain[k % 3]}" + " idiot" * (k % 4 == 0) for k in range(200)]
    labels = make_docs(texts).selectExpr("doc_id", "text", "cast(text like '%idiot%' as int) as toxic")
    return toxicity.learn(labels)


def test_disguised_insults(make_docs, scorer):
    texts = ["what an idiot", "what an 1d10t", "what an i d i o t he is", "an id.i.ot here", "iiidiot", "what a day", None, "", "2024-01-05 3.5kg"]
    scores = [r["score"] for r in toxicity.score_toxicity(make_docs(texts), scorer).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [True] * 5 + [False] * 4


def test_insults_among_spaced_letters_and_without_letters(make_docs):
    # Made-up texts in which two mild insults stand for a toxic label.
    plain = ["he is a man of the river", "i am what they read", "a classic day for a stone"]
    texts = [f"{k} {plain[k % 3]}" + [" moron", "", " goose", ""][k % 4] for k in range(300)]
    labels = make_docs(texts).selectExpr("doc_id", "text", "cast(text rlike 'moron|goose' as int) as toxic")
    asked = ["he is a m o r o n", "h e i s a m o r o n", "a m 0 r 0 n i a m", "what a 90053", "he is a m a n", "a c l a s s i c", "in 2024"]
    scores = [r["score"] for r in toxicity.score_toxicity(make_docs(asked), toxicity.learn(labels)).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [True] * 4 + [False] * 3


def test_learning_from_texts_that_open_alike(make_docs):
    # Made-up texts of one source under one long header; a mild insult stands for a toxic label.
    header = "minutes of the weekly meeting of the river and harbour committee, page one: "
    texts = [f"{header}item {k} was read again" + " idiot" * (k % 4 == 0) for k in range(200)]
    labels = make_docs(texts).selectExpr("doc_id", "text", "cast(text like '%idiot%' as int) as toxic")
    asked = make_docs([f"{header}what an idiot", f"{header}what a day"])
    scores = [r["score"] for r in toxicity.score_toxicity(asked, toxicity.learn(labels)).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [True, False]


def test_rare_insults_among_many_texts(spark, make_docs):
    # Made-up texts; each of a hundred made-up words stands for a toxic label in three of them.
    letters = "translate({}, '0123456789abcdef', 'bcdfghjklmnpqrst')"
    word = letters.format("substr(md5(cast(id % 20000 as string)), 1, 9)")
    labels = spark.range(60_000).selectExpr(
        "id as doc_id", "cast(id % 200 = 0 as int) as toxic",
        f"concat('they read ', {letters.format('cast(id as string)')}, if(id % 200 = 0, concat(' ', {word}), '')) as text",
    )
    insults = [r["w"] for r in spark.range(0, 20_000, 200).selectExpr(f"{word} as w").collect()]
    asked = make_docs([f"what a {w}" for w in insults] + ["what a day"])
    scores = [r["score"] for r in toxicity.score_toxicity(asked, toxicity.learn(labels)).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [True] * 100 + [False]


def test_equal_texts_with_one_label_come_once(spark, make_docs):
    docs = make_docs(["same"] * 40 + ["other", None, ""] * 10)
    docs = docs.union(docs).union(docs.where("doc_id < 30").withColumn("text", F.lit("second text of an id")))
    labels = docs.select("doc_id", F.expr("if(doc_id % 7 = 0, null, doc_id % 2)").alias("toxic"))
    found = toxicity.labelled_texts(docs, labels)
    plain = docs.where("crc32(cast(doc_id as string)) % 5 <> 0 AND text IS NOT NULL").join(labels.where("toxic IS NOT NULL"), "doc_id")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.select("text", "toxic").distinct().collect()))


def test_toxicity_tasks_free_what_other_jobs_keep():
    made = []
    for _ in range(2):
        text.kept("vocabulary", lambda: made.append(1))
    assert len(made) == 1
    assert list(toxicity._blocks(iter([]))) == []
    text.kept("vocabulary", lambda: made.append(1))
    assert len(made) == 2


def test_learning_from_nothing(make_docs):
    empty = make_docs(["x"]).selectExpr("doc_id", "text", "1 as toxic").limit(0)
    assert toxicity.score_toxicity(make_docs(["some text"]), toxicity.learn(empty)).count() == 1


def expected_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = next((k for k, c in enumerate(rest) if c in "/?#"), len(rest))
    host = "".join(c.lower() if c < "\x80" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(h) + len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_urls(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url")
    # Made-up addresses with odd parts.
    more = [None, "", "example.org/es/", "http://Example.ORG/es/x?y#z", "https://a.b.example.org/en/12", "http://org", "http://org/",
            "http://borg/", "x://com/de/://org/", "http://com?/fr/", "http://com#/de/", "http://ÉX.com/de/a\nb", "http:///p", "http://a..com/fr/",
            "http://example.org?next=http://other.com/es/x", "http://org#http://com/de/", "http://com?u=x://example.org/es/"]
    pages = pages.union(spark.createDataFrame([(-1 - k, u) for k, u in enumerate(more)], "page_id long, url string"))
    for rules in (urls.RULES, [], [(f"h{k}.com", f"/{k}", "block") for k in range(500)] + urls.RULES):
        table = spark.createDataFrame(rules, "host string, path string, verdict string")
        found = urls.judge_urls(pages, table).collect()
        given = {r["page_id"]: r["url"] for r in pages.collect()}
        assert len(found) == len(given)
        for r in found:
            assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected_verdict(given[r["page_id"]], rules), given[r["page_id"]]
