"""Whole-history operators against plain loops. All returns and events are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from tidemark.operators import history

START = dt.date(2020, 1, 1)
CATALOG = "slug string, name string, anchor_date date, window_days int, end_date date"


def day(n):
    return START + dt.timedelta(days=n)


def make_returns(seed, categories, days, digits=2):
    """Rounded returns with gaps, nulls, zeros and repeated values."""
    pick = random.Random(seed)
    rows = []
    for category in categories:
        for n in range(days):
            if pick.random() < 0.8:
                value = None if pick.random() < 0.05 else round(pick.gauss(0, 0.02 if n < days / 2 else 0.08), digits)
                rows.append((category, day(n), 3, value))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "category string, date date, symbols long, mean_ret double")


def series(rows):
    known = {}
    for category, date, _, value in sorted(rows, key=lambda r: r[:2]):
        if value is not None:
            known.setdefault(category, {})[date] = value
    return known


@pytest.fixture(scope="module")
def events(spark):
    made = [("early", -3, 5), ("edge", -1, 4), ("mid", 40, 7), ("twin", 40, 7), ("over", 43, 10), ("none", 50, 0), ("long", 60, 45), ("late", 99, 30), ("last", 110, 8)]
    return [(s, day(a), w) for s, a, w in made], spark.createDataFrame([(s, s, day(a), w, day(a)) for s, a, w in made], CATALOG)


def test_placebos(spark, events):
    rows = make_returns(1, "xyz", 120)
    expected = {}
    for category, values in series(rows).items():
        first, last = min(values), max(values)

        def move(t, w):
            days = [t + dt.timedelta(days=k) for k in range(1, w + 1)]
            if not days or days[0] < first or days[-1] > last or not set(days) & set(values):
                return None
            return sum(values.get(d, 0) for d in days)

        for slug, a, w in events[0]:
            own = move(a, w)
            if own is None:
                continue
            others = [move(t, w) for t in values if abs((t - a).days) >= w]
            others = [m for m in others if m is not None]
            large = sum(abs(m) >= abs(own) - 1e-9 for m in others)
            expected[slug, category] = (pytest.approx(own), len(others), large, large / len(others) if others else None)
    got = {(r["slug"], r["category"]): (r["move"], r["placebos"], r["as_large"], r["p_value"])
           for r in history.placebo_tests(frame(spark, rows), events[1]).collect()}
    assert got == expected
    assert any(v[1] == 0 for v in got.values()) or len(got) > 10


def test_granger(spark):
    rows = make_returns(2, ["a", "b", "c"], 150, 4) + [("few", day(n), 1, 0.1 * n) for n in range(20)] + [("null", day(1), 1, None)]
    # The made-up category "echo" follows "a" two dates later.
    a = [r for r in rows if r[0] == "a"]
    rows += [("echo", r[1], 1, None if p[3] is None else 2 * p[3] + 0.001 * (n % 7)) for n, (p, r) in enumerate(zip(a, a[2:]))]
    rows += [("copy", d, n, v) for _, d, n, v in a]
    known = series(rows)
    names = {r[0] for r in rows}
    got = {(r["cause"], r["effect"]): (r["n"], r["f_stat"]) for r in history.granger_causality(frame(spark, rows)).collect()}
    assert got.keys() == set(itertools.permutations(names, 2))
    for (cause, effect), (n, f_stat) in got.items():
        dates = sorted(set(known.get(cause, {})) & set(known.get(effect, {})))
        assert n == max(0, len(dates) - 5)
        if n < 30 or {cause, effect} == {"a", "copy"}:
            assert f_stat is None
            continue
        x, y = ([known[c][d] for d in dates] for c in (cause, effect))
        rss = []
        for parts in ((y,), (y, x)):
            z = np.array([[1.0] + [s[i - k] for s in parts for k in range(1, 6)] for i in range(5, len(y))])
            # Normal equations, solved directly.
            beta = np.linalg.solve(z.T @ z, z.T @ np.array(y[5:]))
            rss.append(float(((np.array(y[5:]) - z @ beta) ** 2).sum()))
        assert f_stat == pytest.approx(((rss[0] - rss[1]) / 5) / (rss[1] / (n - 11)), rel=1e-6, abs=1e-9)
    assert got["a", "echo"][1] > 50 > got["b", "c"][1]
    scaled = [(c, d, n, v * -8 if v is not None and c == "a" else v) for c, d, n, v in rows]
    for r in history.granger_causality(frame(spark, scaled)).collect():
        before = got[r["cause"], r["effect"]][1]
        assert r["f_stat"] == (None if before is None else pytest.approx(before, rel=1e-6))


def test_joint_effects(spark, events):
    """Returns that are exactly a constant plus each event's own effect."""
    own = {"early": 0.5, "edge": 0.25, "mid": 0.02, "twin": 0.03, "over": -0.04, "long": 0.01, "late": 0.07, "last": -0.5}
    rows = [
        ("x", day(n), 1, 0.001 + sum(v for s, a, w in events[0] for v in [own.get(s, 0)] if 0 < (day(n) - a).days <= w))
        for n in range(100)
    ] + [("short", day(44), 1, 0.5), ("short", day(45), 1, 0.25)]
    got = {(r["slug"], r["category"]): r for r in history.joint_event_effects(frame(spark, rows), events[1]).collect()}
    assert {s for s, c in got if c == "x"} == {"early", "edge", "mid", "twin", "over", "long"}
    assert {s for s, c in got if c == "short"} == {"mid", "twin", "over"}
    for (slug, category), r in got.items():
        if category == "short" or slug in ("mid", "twin"):
            assert r["effect"] is None
        else:
            assert r["effect"] == pytest.approx(own[slug])
    assert got["over", "short"]["alone"] is None
    inside = [v for _, d, _, v in rows[:100] if 0 < (d - day(43)).days <= 10]
    outside = [v for _, d, _, v in rows[:100] if not 0 < (d - day(43)).days <= 10]
    assert (got["over", "x"]["days"], got["over", "x"]["alone"]) == (10, pytest.approx(np.mean(inside) - np.mean(outside)))


def test_lookalikes(spark, events):
    rows = make_returns(4, "xy", 120, 3)
    # The path after "mid" comes again, twice as strong, from day 10 on; "flat" never moves.
    strong = {n: 0.002 * (n * n % 5) - 0.003 for n in range(1, 8)}
    rows += [("planted", day(n), 1, strong[n - 40] if 0 < n - 40 < 8 else 2 * strong[n - 9] if 0 < n - 9 < 8 else 0.001 * (n % 3)) for n in range(90)]
    rows += [("flat", day(n), 1, 0.0) for n in range(90)]
    expected = {}
    for category, values in series(rows).items():
        dates, levels = sorted(values), np.cumsum([values[d] for d in sorted(values)])
        for slug, a, w in events[0]:
            path = [i for i, d in enumerate(dates) if 0 < (d - a).days <= w]
            if len(path) < 5 or np.ptp(levels[path]) == 0:
                continue
            found = []
            for i in range(len(dates) - len(path) + 1):
                run = list(range(i, i + len(path)))
                if not set(run) & set(path) and np.ptp(levels[run]) > 0:
                    found.append((i, float(np.corrcoef(levels[run], levels[path])[0, 1])))
            if found:
                most = max(s for _, s in found)
                i, similarity = next(f for f in found if f[1] >= most - 1e-9)
                expected[slug, category] = (len(path), dates[i], dates[i + len(path) - 1], pytest.approx(similarity))
    got = {(r["slug"], r["category"]): tuple(r)[2:] for r in history.lookalike_periods(frame(spark, rows), events[1]).collect()}
    assert got == expected
    assert got["mid", "planted"][1:] == (day(10), day(16), pytest.approx(1))


def every_division(n):
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            yield [*cuts, n]


def test_regimes_equal_the_best_of_all_divisions():
    pick = random.Random(6)
    for _ in range(60):
        values = np.array([float(pick.choice([1, 2, 2.5, 9, 10])) for _ in range(pick.randrange(1, 10))])
        penalty = pick.choice([0.0, 1.0, 5.0, values.var() * math.log(len(values))])

        def cost(ends):
            return round(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip([0, *ends], ends)) + penalty * (len(ends) - 1), 9)

        assert history._segments(values, penalty) == min(every_division(len(values)), key=lambda e: (cost(e), len(e), e))


def test_regimes_of_categories(spark):
    pick = random.Random(7)
    rows = [("x", day(n), 1, pick.choice([-1, 1]) * (0.001 if n < 60 else 0.05) * (1 + pick.random())) for n in range(100)]
    rows += [("one", day(3), 1, 0.5), ("none", day(3), 1, None)]
    got = {(r["category"], r["regime"]): tuple(r)[2:] for r in history.volatility_regimes(frame(spark, rows)).collect()}
    assert got == {
        ("x", 1): (day(0), day(59), 60, pytest.approx(np.std([r[3] for r in rows[:60]], ddof=1))),
        ("x", 2): (day(60), day(99), 40, pytest.approx(np.std([r[3] for r in rows[60:100]], ddof=1))),
        ("one", 1): (day(3), day(3), 1, None),
    }
