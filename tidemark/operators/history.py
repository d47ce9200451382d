"""What each category's whole history says about events, about other categories and about itself.

Every operator starts from the daily returns of categories
(``returns.category_daily_returns``).  A category has at most one return a day,
so tasks that work on one category or one pair of them hold a few thousand values
however many bars there are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio
from tidemark.operators.events import phase_days

# Ship this module's code with the tasks so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-9


def _known(category_returns: DataFrame) -> DataFrame:
    return category_returns.where("mean_ret IS NOT NULL").select("category", "date", "mean_ret")


def placebo_tests(category_returns: DataFrame, catalog: DataFrame) -> DataFrame:
    """How unusual each category's move after an event was among equally long moves after other dates.

    A date's move is the sum of the returns on the ``window_days`` calendar days after
    it, within the category's history.  Placebos are the category's dates whose days
    don't overlap with the event's.  Output: slug, category, move, placebos, as_large
    (placebos that moved at least as far, up or down) and p_value.
    """
    known = _known(category_returns)
    by_date = Window.partitionBy("category").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("category")
    # Running totals for every calendar day: a date's total stands until the day before the next.
    levels = known.select(
        "category", "date",
        F.sum("mean_ret").over(so_far).alias("total"),
        F.count(F.lit(1)).over(so_far).alias("dates"),
        F.min("date").over(whole).alias("first_date"),
        F.lead("date").over(by_date).alias("next_date"),
    )
    daily = levels.select(
        "category", "total", "dates", "first_date",
        F.explode(F.sequence("date", F.coalesce(F.date_sub("next_date", 1), "date"))).alias("day"),
    )
    ends = daily.select("category", F.col("day").alias("end_day"), F.col("total").alias("end_total"),
                        F.col("dates").alias("end_dates"), F.col("first_date").alias("begins"))
    lengths = sorted(r[0] for r in catalog.select("window_days").distinct().collect() if r[0] > 0)
    moves = (
        levels.select("category", "date", "total", "dates", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("window_days"))
        .withColumn("end_day", F.expr("date_add(date, window_days)"))
        .join(ends, ["category", "end_day"])
        .where("end_dates > dates")
        .select("category", "window_days", F.col("date").alias("placebo_date"), (F.col("end_total") - F.col("total")).alias("placebo_move"))
    )
    starts = daily.select("category", F.col("day").alias("anchor_date"), "total", "dates")
    own = (
        catalog.select("slug", "anchor_date", "window_days", F.expr("date_add(anchor_date, window_days)").alias("end_day"))
        .join(ends, "end_day")
        .where("window_days > 0 AND anchor_date >= date_sub(begins, 1)")
        .join(starts, ["category", "anchor_date"], "left")
        .where("end_dates > coalesce(dates, 0)")
        .select("slug", "category", "anchor_date", "window_days", (F.col("end_total") - F.coalesce("total", F.lit(0.0))).alias("move"))
    )
    apart = F.abs(F.datediff("placebo_date", "anchor_date")) >= F.col("window_days")
    as_large = apart & (F.abs("placebo_move") >= F.abs("move") - TOLERANCE)
    return (
        own.join(moves, ["category", "window_days"], "left")
        .groupBy("slug", "category", "move")
        .agg(F.count(F.when(apart, 1)).alias("placebos"), F.count(F.when(as_large, 1)).alias("as_large"))
        .withColumn("p_value", ratio("as_large", "placebos"))
    )


def _fit(columns: np.ndarray, target: np.ndarray) -> tuple[float, bool]:
    """(residual sum of squares, whether the solution is unique) of a least-squares fit."""
    size = np.linalg.norm(columns, axis=0)
    scaled = columns / np.where(size > 0, size, 1)
    solution, _, rank, _ = np.linalg.lstsq(scaled, target, rcond=None)
    return float(np.sum((target - scaled @ solution) ** 2)), rank == columns.shape[1]


def _f_stat(cause: np.ndarray, effect: np.ndarray, lags: int, min_dates: int) -> tuple[int, float | None]:
    n = max(0, len(effect) - lags)
    if n < min_dates:
        return n, None
    past = [[series[lags - k : len(series) - k] for k in range(1, lags + 1)] for series in (effect, cause)]
    target, own = effect[lags:], np.column_stack([np.ones(n), *past[0]])
    alone, _ = _fit(own, target)
    joint, unique = _fit(np.column_stack([own, *past[1]]), target)
    free = n - 2 * lags - 1
    # A perfect fit leaves rounding errors only.
    if not unique or free <= 0 or joint <= 1e-24 * np.sum(target**2):
        return n, None
    return n, ((alone - joint) / lags) / (joint / free)


def granger_causality(category_returns: DataFrame, lags: int = 5, min_dates: int = 30) -> DataFrame:
    """Whether a category's past returns help to predict another's: cause, effect, n, f_stat.

    Both categories' common dates are fitted twice by least squares, with the effect's own ``lags``
    earlier returns and with the cause's as well.  ``f_stat`` compares the two
    fits; it is NULL with fewer than ``min_dates`` usable dates (``n``), a perfect fit or no unique one.
    """
    known = _known(category_returns)
    causes = known.select(F.col("category").alias("cause"), "date", F.col("mean_ret").alias("x"))
    effects = known.select(F.col("category").alias("effect"), "date", F.col("mean_ret").alias("y"))

    def fit(key, pdf):
        pdf = pdf.sort_values("date")
        n, f_stat = _f_stat(pdf["x"].to_numpy(), pdf["y"].to_numpy(), lags, min_dates)
        return pd.DataFrame({"cause": [key[0]], "effect": [key[1]], "n": [n], "f_stat": pd.Series([f_stat], dtype="Float64")})

    fitted = causes.join(effects, "date").where("cause <> effect").groupBy("cause", "effect").applyInPandas(
        fit, "cause string, effect string, n long, f_stat double"
    )
    names = category_returns.select(F.col("category").alias("cause")).distinct()
    pairs = names.join(names.select(F.col("cause").alias("effect")), F.col("cause") != F.col("effect"))
    return pairs.join(fitted, ["cause", "effect"], "left").select("cause", "effect", F.coalesce("n", F.lit(0)).alias("n"), "f_stat")


def _with_events(category_returns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each category's known returns with the events whose post range holds their date."""
    events = phase_days(catalog, ["post"]).groupBy("date").agg(F.collect_set("slug").alias("slugs"))
    return _known(category_returns).join(events, "date", "left")


def _memberships(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
    """For each event of a category's rows, which rows belong to it."""
    slugs = [set() if s is None else set(s) for s in pdf["slugs"]]
    return {slug: np.array([slug in s for s in slugs]) for slug in sorted(set().union(*slugs))}


def joint_event_effects(category_returns: DataFrame, catalog: DataFrame) -> DataFrame:
    """The influence of all events on each category's daily returns, estimated together.

    Output: slug, category, days (dates in the event's post range), alone (mean return on
    them minus that on all others) and effect (the event's coefficient in a least-squares fit on a constant and
    every event's range; NULL where the fit doesn't determine it, as for two events with the same dates).
    """

    def fit(key, pdf):
        values, events = pdf["mean_ret"].to_numpy(), _memberships(pdf)
        rows = []
        if events:
            columns = np.column_stack([np.ones(len(values)), *events.values()])
            left, size, right = np.linalg.svd(columns, full_matrices=False)
            used = size > size[0] * max(columns.shape) * np.finfo(float).eps
            solution = right[used].T @ ((left[:, used].T @ values) / size[used])
            # A coefficient is determined if its axis lies in the space that the rows span.
            determined = 1 - np.sum(right[used] ** 2, axis=0) < TOLERANCE
            for k, (slug, inside) in enumerate(events.items(), 1):
                alone = None if inside.all() else values[inside].mean() - values[~inside].mean()
                rows.append((slug, key[0], int(inside.sum()), alone, solution[k] if determined[k] else None))
        found = pd.DataFrame(rows, columns=["slug", "category", "days", "alone", "effect"])
        return found.astype({"days": "int64", "alone": "Float64", "effect": "Float64"})

    return _with_events(category_returns, catalog).groupBy("category").applyInPandas(
        fit, "slug string, category string, days long, alone double, effect double"
    )


def _most_alike(levels: np.ndarray, first: int, days: int) -> tuple[int, float] | None:
    """(start, similarity) of the run of ``days`` levels outside the path that correlates best with it."""
    runs = np.lib.stride_tricks.sliding_window_view(levels, days)
    starts = np.flatnonzero((np.ptp(runs, axis=1) > 0) & (np.abs(np.arange(len(runs)) - first) >= days))
    path = levels[first : first + days]
    if not len(starts) or np.ptp(path) == 0:
        return None
    runs = runs[starts] - runs[starts].mean(axis=1, keepdims=True)
    path = path - path.mean()
    similarity = runs @ path / (np.linalg.norm(runs, axis=1) * np.linalg.norm(path))
    best = int(np.argmax(similarity >= similarity.max() - TOLERANCE))
    return int(starts[best]), float(similarity[best])


def lookalike_periods(category_returns: DataFrame, catalog: DataFrame, min_days: int = 5) -> DataFrame:
    """The period of each category's history that most resembles its path after an event.

    Paths are running sums of returns over the event's post range; they are compared by correlation with
    every other run of as many dates.  Output: slug, category, days, start_date, end_date, similarity.
    Paths with fewer than ``min_days`` dates, constant ones and those without another run are left out.
    """

    def search(key, pdf):
        pdf = pdf.sort_values("date", ignore_index=True)
        levels, dates, rows = pdf["mean_ret"].cumsum().to_numpy(), pdf["date"], []
        for slug, inside in _memberships(pdf).items():
            days = int(inside.sum())
            found = _most_alike(levels, int(inside.argmax()), days) if days >= min_days else None
            if found:
                rows.append((slug, key[0], days, dates[found[0]], dates[found[0] + days - 1], found[1]))
        return pd.DataFrame(rows, columns=["slug", "category", "days", "start_date", "end_date", "similarity"])

    return _with_events(category_returns, catalog).groupBy("category").applyInPandas(
        search, "slug string, category string, days long, start_date date, end_date date, similarity double"
    )


def _segments(values: np.ndarray, penalty: float) -> list[int]:
    """Where each segment of the best segmentation ends.

    The best has the least squared differences from the segments' means plus ``penalty`` per cut;
    of equally good ones it has the fewest, then the earliest cuts.
    """
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(v)) for v in (values, values**2))
    close = TOLERANCE * max(squares[-1], 1e-300)
    total, cuts, following = np.zeros(n + 1), np.full(n + 1, -1), np.zeros(n + 1, int)
    onwards = np.full(n + 1, penalty)
    onwards[n] = 0
    # From the end backwards: the best way to divide what follows each value.
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        cost = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + onwards[ends] + total[ends]
        equal = ends[cost <= cost.min() + close]
        end = equal[np.argmin(cuts[equal])]
        total[i], cuts[i], following[i] = cost[end - i - 1], cuts[end] + 1, end
    found, i = [], 0
    while i < n:
        i = int(following[i])
        found.append(i)
    return found


def volatility_regimes(category_returns: DataFrame) -> DataFrame:
    """Lasting calm and turbulent times of each category: regime, start_date, end_date, days, volatility.

    Days are ranked by the size of their return, and the ranks cut into regimes with the least squared
    differences from each regime's mean rank, at a price of 2 v ln(n) for each cut (v is the variance of the n ranks).
    ``volatility`` is the sample deviation of the regime's returns.
    """

    def divide(key, pdf):
        pdf = pdf.sort_values("date", ignore_index=True)
        ranks = pdf["mean_ret"].abs().rank(method="average").to_numpy()
        ends = _segments(ranks, 2 * ranks.var() * np.log(len(ranks)))
        starts = [0, *ends[:-1]]
        return pd.DataFrame({
            "category": key[0],
            "regime": range(1, len(ends) + 1),
            "start_date": [pdf["date"][i] for i in starts],
            "end_date": [pdf["date"][i - 1] for i in ends],
            "days": [b - a for a, b in zip(starts, ends)],
            "volatility": pd.array([pdf["mean_ret"][a:b].std() if b - a > 1 else None for a, b in zip(starts, ends)], "Float64"),
        })

    return _known(category_returns).groupBy("category").applyInPandas(
        divide, "category string, regime int, start_date date, end_date date, days long, volatility double"
    )
