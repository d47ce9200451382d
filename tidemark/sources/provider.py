"""Collection of daily bars from a market-data provider, run on the executors.

A provider is any picklable callable ``provider(symbols, start, end)`` that
returns a pandas DataFrame of daily bars in the long layout (date, open,
high, low, close, adj_close, volume, symbol).  Symbols are requested in
batches of ``batch_size``, in map order; ``concurrency`` caps how many
batches are in flight at once (it is the number of tasks), and
``pause_seconds`` spaces the calls of one task, for providers that limit
request rates.  A task retried after a lost executor simply asks again.

An answer for a lone symbol may be a flat table without a ``symbol`` column, and
columns may have provider-style names ('Date', 'Adj Close', ...).  A provider that can answer for separate ranges of
days has a method ``fill(wanted)``, where ``wanted`` maps each symbol to its (first day, last day) pairs.
"""

from __future__ import annotations

import sys
import time

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.curate import CANONICAL_NAMES

# Ship this module's code with the tasks so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAR_SCHEMA = (
    "date date, open double, high double, low double, close double, adj_close double, "
    "volume double, symbol string"
)
BAR_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "symbol"]


def long_answer(got: pd.DataFrame | None, symbols: list[str]) -> pd.DataFrame | None:
    """An answer in the long layout; None if it is empty."""
    if got is None or len(got) == 0:
        return None
    got = got.rename(columns=CANONICAL_NAMES)
    if "date" not in got.columns:
        got = got.rename_axis("date").reset_index()
    if "symbol" not in got.columns:
        if len(symbols) != 1:
            raise ValueError("an answer for several symbols needs a symbol column")
        got = got.assign(symbol=symbols[0])
    got = got.reindex(columns=BAR_COLUMNS)
    got["date"] = pd.to_datetime(got["date"]).dt.date
    return got


def _fetch_batches(ask, pause_seconds):
    """Asks once for each row of requests; ``ask`` gets the row's symbols and what is wanted of them.

    A history can have thousands of gaps, so only one request at a time is turned into Python objects.
    """
    kinds = {"date": pa.date32(), "symbol": pa.string()}
    schema = pa.schema([(name, kinds.get(name, pa.float64())) for name in BAR_COLUMNS])

    def run(batches):
        first = True
        for batch in batches:
            for place in range(batch.num_rows):
                wanted = batch.column("wanted").slice(place, 1).to_pandas()[0]
                if not first and pause_seconds:
                    time.sleep(pause_seconds)
                first = False
                symbols = [w["symbol"] for w in wanted]
                got = long_answer(ask(symbols, wanted), symbols)
                if got is not None:
                    yield pa.RecordBatch.from_pandas(got, schema=schema, preserve_index=False)

    return run


def _batched(wanted: DataFrame, batch_size: int, concurrency: int, *columns: str) -> DataFrame:
    """One row for each ``batch_size`` neighbouring positions, with the symbols and ``columns`` wanted."""
    # Positions are unique and follow map order, so consecutive positions
    # form a batch without ranking the whole list in one task.
    return (
        wanted.groupBy(F.floor(F.col("position") / batch_size).alias("batch"))
        .agg(F.array_sort(F.collect_list(F.struct("position", "symbol", *columns))).alias("wanted"))
        .repartition(concurrency)
    )


def fetch_daily_bars(symbols: DataFrame, provider, start: str, end: str, batch_size: int = 5,
                     concurrency: int = 4, pause_seconds: float = 0.0) -> DataFrame:
    """Daily bars of every symbol in ``symbols`` (columns position, symbol).

    A batch holds the symbols of ``batch_size`` consecutive positions (fewer
    where positions have gaps), requested together in position order.
    """
    requests = _batched(symbols, batch_size, concurrency)
    return requests.mapInArrow(_fetch_batches(lambda names, _: provider(names, start, end), pause_seconds), BAR_SCHEMA)


def fetch_missing_bars(missing: DataFrame, provider, batch_size: int = 5, concurrency: int = 4,
                       pause_seconds: float = 0.0) -> DataFrame:
    """Daily bars of the symbols and ranges of days in ``missing`` (columns position, symbol, ranges), and no others."""

    def ask(names, wanted):
        return provider.fill({w["symbol"]: [(r["first"], r["last"]) for r in w["ranges"]] for w in wanted})

    return _batched(missing, batch_size, concurrency, "ranges").mapInArrow(_fetch_batches(ask, pause_seconds), BAR_SCHEMA)


class FileQuoteProvider:
    """Replays recorded daily bars from a Parquet file: an offline provider.

    The file holds bars in the long layout; a call returns the rows of the
    requested symbols between ``start`` and ``end`` inclusive.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, symbols, start, end):
        return self.fill({s: [(start, end)] for s in symbols})

    def fill(self, wanted):
        import pyarrow.parquet as pq

        pdf = pq.read_table(self.path, filters=[("symbol", "in", list(wanted))]).to_pandas()
        days, asked = pd.to_datetime(pdf["date"]), pd.Series(False, pdf.index)
        for symbol, ranges in wanted.items():
            own = pdf.index[pdf["symbol"] == symbol]
            first, last = (pd.to_datetime(pd.Series([r[k] for r in ranges])).to_numpy() for k in (0, 1))
            # The range that starts last before a day is the only one that can hold it.
            place = first.searchsorted(days[own].to_numpy(), side="right") - 1
            asked[own] = (place >= 0) & (days[own].to_numpy() <= last[place])
        return pdf[asked]
