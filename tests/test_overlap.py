"""Symbols shared between years, estimated from stored summaries. All symbols are made up for the test."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import overlap

SCHEMA = "snapshot string, fetched_at timestamp, symbol string"


def runs(spark, made):
    rows = [(f"s{year}-{part}", dt.datetime(year, 12, 31, 23, 30), s) for (year, part), symbols in made.items() for s in symbols]
    return spark.createDataFrame(rows, SCHEMA)


def test_estimates_stay_close_and_old_runs_are_not_read_again(spark, tmp_path):
    table = str(tmp_path / "summaries")
    made = {
        (2020, 0): [f"A{n}" for n in range(30_000)], (2020, 1): [*[f"A{n}" for n in range(20_000, 40_000)], None],
        (2021, 0): [f"A{n}" for n in range(35_000, 60_000)] * 2, (2022, 0): ["A1", "a1", "A1 "], (2023, 0): [None],
    }
    first = {k: v for k, v in made.items() if k[0] == 2020}
    overlap.add_runs(spark, runs(spark, first), table)
    # Rows of a stored run that changed meanwhile must not count.
    later = {**made, (2020, 0): ["other"]}
    overlap.add_runs(spark, runs(spark, later), table)
    overlap.add_runs(spark, runs(spark, later), table)
    assert overlap.read_summaries(spark, table).count() == 4
    years = {}
    for (year, _), symbols in made.items():
        years.setdefault(year, set()).update(s for s in symbols if s)
    got = {(r["year_a"], r["year_b"]): (r["total"], r["shared"]) for r in overlap.shared_symbols(overlap.read_summaries(spark, table)).collect()}
    assert got.keys() == {(2020, 2021), (2020, 2022), (2021, 2022)}
    for (a, b), (total, shared) in got.items():
        true = len(years[a] | years[b])
        assert abs(total - true) <= 0.05 * true
        assert abs(shared - len(years[a] & years[b])) <= 0.05 * true


def test_no_runs(spark, tmp_path):
    assert overlap.shared_symbols(overlap.read_summaries(spark, str(tmp_path / "none"))).count() == 0
