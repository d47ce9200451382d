"""Configuration readers, the provider-driven collector and the offline pipeline."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import categories, curate
from tidemark.plans.pipeline import ingest_prices, run_pipeline
from tidemark.sources.config import read_category_map, read_event_catalog
from tidemark.sources.provider import FileQuoteProvider


@pytest.fixture(scope="module")
def config_dir():
    d = tempfile.mkdtemp(prefix="config-")
    # A made-up category map: 'BBB' is listed twice, 'ZZZ' never trades.
    with open(os.path.join(d, "categories.json"), "w", encoding="utf-8") as fh:
        json.dump({"tech": ["AAA", "BBB"], "energy": ["CCC", "BBB", "ZZZ"]}, fh)
    with open(os.path.join(d, "events.json"), "w", encoding="utf-8") as fh:
        json.dump([{"name": "Eleição Geral", "anchor_date": "2020-03-11", "window_days": 3},
                   {"name": "Later", "anchor_date": "2020-03-20"}], fh, ensure_ascii=False)
    return d


@pytest.fixture(scope="module")
def quotes_file(spark, config_dir):
    # Made-up recorded quotes for three symbols over March 2020.
    days = [dt.date(2020, 3, 1) + dt.timedelta(days=i) for i in range(31)]
    rows = [(d, 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i, 1.4 + i, 100.0, s)
            for i, d in enumerate(days) for s in ["AAA", "BBB", "CCC"]]
    path = os.path.join(config_dir, "quotes.parquet")
    spark.createDataFrame(rows, "date date, open double, high double, low double, close double, "
                                "adj_close double, volume double, symbol string").toPandas().to_parquet(path)
    return path


def test_category_map_keeps_file_order(spark, config_dir):
    rows = [tuple(r) for r in read_category_map(spark, os.path.join(config_dir, "categories.json")).collect()]
    assert rows == [(0, "tech", "AAA"), (1, "tech", "BBB"), (2, "energy", "CCC"), (3, "energy", "BBB"),
                    (4, "energy", "ZZZ")]


def test_event_catalog_json(spark, config_dir):
    got = read_event_catalog(spark, os.path.join(config_dir, "events.json")).orderBy("name").collect()
    assert [r["name"] for r in got] == ["Eleição Geral", "Later"] and got[1]["window_days"] is None


def test_ingest_labels_with_last_listing(spark, config_dir, quotes_file):
    bars = ingest_prices(spark, os.path.join(config_dir, "categories.json"), FileQuoteProvider(quotes_file),
                         start="2020-03-01", end="2020-03-31", batch_size=2, concurrency=2)
    got = bars.collect()
    assert len(got) == 93
    labels = {r["symbol"]: r["category"] for r in got}
    assert labels == {"AAA": "tech", "BBB": "energy", "CCC": "energy"}
    keys = [(r["symbol"], r["date"]) for r in got]
    assert keys == sorted(keys)


def test_pipeline_runs_offline_and_reruns_identically(spark, config_dir, quotes_file):
    base = tempfile.mkdtemp(prefix="pipeline-")
    args = (spark, base, os.path.join(config_dir, "categories.json"), os.path.join(config_dir, "events.json"))
    first = {(r["slug"], r["phase"]): r["rows"] for r in run_pipeline(
        *args, provider=FileQuoteProvider(quotes_file), taken_at=dt.datetime(2020, 4, 1, tzinfo=dt.timezone.utc),
        start="2020-03-01", end="2020-03-31").collect()}
    assert first[("elei--o-geral", "pre")] == 9 and first[("elei--o-geral", "during")] == 3
    assert first[("later", "post")] == 3 * 11
    again = {(r["slug"], r["phase"]): r["rows"] for r in run_pipeline(*args).collect()}
    assert again == first
    # The recorded quotes are all clean, so the quarantine table is empty but present.
    from tidemark.sources.raw import read_quarantine

    assert read_quarantine(spark, os.path.join(base, "curated", "quarantine")).count() == 0


def test_wide_quotes_unpivot(spark):
    wide = spark.createDataFrame(
        [(dt.date(2020, 3, 2), 1.0, 2.0, None, None), (dt.date(2020, 3, 3), None, None, 5.0, 6.0)],
        "date date, `AAA11.SA__open` double, `AAA11.SA__close` double, `EURUSD=X__open` double, `EURUSD=X__close` double",
    )
    got = sorted((r["symbol"], r["date"].day, r["open"], r["close"]) for r in
                 categories.unpivot_wide_quotes(wide, ["AAA11.SA", "EURUSD=X", "MISSING"]).collect())
    assert got == [("AAA11.SA", 2, 1.0, 2.0), ("AAA11.SA", 3, None, None),
                   ("EURUSD=X", 2, None, None), ("EURUSD=X", 3, 5.0, 6.0)]


def test_category_fallbacks(spark):
    df = spark.createDataFrame([("AAA", 1.0)], "symbol string, close double")
    assert curate.ensure_category(df).first()["category"] == "uncategorized"
    with pytest.warns(UserWarning):
        out = curate.ensure_category_from_file(df, "/nonexistent/categories.json")
    assert out.first()["category"] == "uncategorized"
    renamed = curate.standardize_columns(spark.createDataFrame([(1.0, 2.0)], "`Adj Close` double, Close double"))
    assert renamed.columns == ["adj_close", "close"]
    assert curate.select_price(renamed).first()["price"] == 1.0
    assert curate.select_price(renamed.drop("adj_close")).first()["price"] == 2.0
    assert categories.union_quote_batches([df, df.select("symbol")]).where(F.col("close").isNull()).count() == 1


def test_command_line_runs_a_job(spark, sf001):
    from tidemark.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-") + "/event_index"
    assert main(["run", "event_index", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


class CountingProvider(FileQuoteProvider):
    """Notes every call in a file of its own; answers for a lone symbol as a flat table with provider-style names."""

    def __init__(self, path, log):
        super().__init__(path)
        self.log = log

    def fill(self, wanted):
        import uuid

        with open(f"{self.log}/{uuid.uuid4().hex}", "w", encoding="utf-8") as note:
            json.dump({s: [[str(day) for day in r] for r in ranges] for s, ranges in wanted.items()}, note)
        got = super().fill(wanted)
        if len(wanted) == 1:
            got = got.drop(columns="symbol").rename(columns={"adj_close": "Adj Close", "close": "Close"}).set_index("date")
        return got


def calls(log):
    found = [json.load(open(os.path.join(log, name), encoding="utf-8")) for name in os.listdir(log)]
    return sorted(found, key=lambda call: sorted(call))


def test_the_collect_command_asks_once_per_batch(spark, config_dir, quotes_file, monkeypatch):
    from pyspark import cloudpickle

    from tests import test_pipeline
    from tidemark.__main__ import main

    cloudpickle.register_pickle_by_value(test_pipeline)
    base, log = tempfile.mkdtemp(prefix="collect-"), tempfile.mkdtemp(prefix="calls-")
    monkeypatch.setattr(test_pipeline, "recorded", test_pipeline.CountingProvider(quotes_file, log), raising=False)
    assert main(["collect", "--base", base, "--categories", f"{config_dir}/categories.json", "--events", f"{config_dir}/events.json",
                 "--provider", "tests.test_pipeline:recorded", "--start", "2020-03-01", "--end", "2020-03-31", "--pause", "0"]) == 0
    assert [sorted(c) for c in calls(log)] == [["AAA", "BBB", "CCC", "ZZZ"]]
    assert spark.read.parquet(f"{base}/curated/prices").count() == 93


def test_many_gaps_take_little_memory(spark):
    from tidemark.sources.provider import fetch_missing_bars

    class Meter:
        """Answers each request with the memory, in MB, that its process holds."""

        def fill(self, wanted):
            with open("/proc/self/status") as file:
                used = next(int(line.split()[1]) for line in file if line.startswith("VmRSS")) / 1024
            return pd.DataFrame({"date": ["2020-01-01"], "volume": [used], "symbol": [min(wanted)]})

    missing = spark.range(2_500).selectExpr(
        "id as position", "concat('S', id) as symbol",
        "transform(sequence(1, 1500), k -> struct(date_add(date'2000-01-01', 7 * k) as first, date_add(date'2000-01-01', 7 * k + 1) as last)) as ranges",
    )
    answers = fetch_missing_bars(missing, Meter(), concurrency=1).toPandas()
    assert len(answers) == 500
    assert answers["volume"].max() < 700
