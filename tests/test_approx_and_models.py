"""Approximate statistics stay inside their error bounds; learners beat chance on held-out data."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import functions as F
from tidemark.operators.returns import daily_returns
from tidemark.plans import curation, measures
from tidemark.plans.inputs import curated


def rank_ok(sorted_values, value, p, slack):
    n = len(sorted_values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and any(abs(r - target) <= slack * n + 1 for r in ranks)


def test_return_quantiles_within_rank_error(spark, sf001):
    got = measures.approx_return_quantiles(spark, sf001).collect()
    rets = daily_returns(curated(spark, sf001)).where(F.col("ret").isNotNull()).select(
        "category", F.year("date").alias("year"), "ret").toPandas()
    groups = {k: sorted(g["ret"]) for k, g in rets.groupby(["category", "year"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["category"], r["year"])]
        assert r["n"] == len(vals)
        for p, v in ((0.01, r["q01"]), (0.5, r["q50"]), (0.99, r["q99"])):
            assert rank_ok(vals, v, p, 0.001), (r, p)


def test_volume_percentiles_within_rank_error(spark, sf001):
    got = measures.approx_volume_percentiles(spark, sf001).collect()
    vols = curated(spark, sf001).select("symbol", "volume").toPandas()
    groups = {k: sorted(g["volume"]) for k, g in vols.groupby("symbol")}
    for r in got:
        vals = groups[r["symbol"]]
        assert r["bars"] == len(vals)
        assert rank_ok(vals, r["median_volume"], 0.5, 0.01) and rank_ok(vals, r["p90_volume"], 0.9, 0.01)


def test_distinct_symbols_within_five_percent(spark, odd):
    got = {r["snapshot"]: r for r in curation.approx_distinct_symbols_by_run(spark, odd).collect()}
    exact = spark.read.parquet(f"{odd}/price_bars.parquet").groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")).collect()
    for r in exact:
        assert got[r["snapshot"]]["rows"] == r["rows"]
        assert abs(got[r["snapshot"]]["symbols"] - r["symbols"]) <= 0.05 * r["symbols"]


def test_components_match_union_find(spark, sf001):
    corr = measures.within_category_correlations(spark, sf001).collect()
    got = {r["symbol"]: (r["component"], r["size"]) for r in
           measures.correlation_components(spark, sf001, threshold=-1.0).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in corr:
        if r["corr"] is not None and r["corr"] >= -1.0:
            a, b = find(r["symbol_a"]), find(r["symbol_b"])
            parent[max(a, b)] = min(a, b)
    roots = {n: find(n) for n in parent}
    sizes = pd.Series(list(roots.values())).value_counts().to_dict()
    assert got == {n: (c, sizes[c]) for n, c in roots.items()}
