"""tidemark: event studies on daily market prices, as Spark DataFrame jobs.

The library lands raw price snapshots, curates them into one clean daily
table, cuts that table into pre / during / post windows around a catalog of
dated world events, and measures how each category of assets moved around
each event.  Every step is a lazy DataFrame function; one Spark plan covers
all events and phases.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
