"""Command-line entry for running tidemark jobs with spark-submit or python -m.

    python -m tidemark collect --base BASE --events EVENTS.json --categories CATEGORIES.json --provider MODULE:NAME
    python -m tidemark refresh --base BASE --events EVENTS.json
    python -m tidemark run JOB --tables DIR --out OUT [--format parquet]

``collect`` asks a provider for new quotes of every listed symbol, lands them beside
earlier runs and then refreshes everything; ``refresh`` curates the snapshots under BASE/raw and rebuilds the event
windows (see ``plans.pipeline``); ``run`` computes one job over the input
tables in DIR and writes its result to OUT.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from tidemark.plans import curation, history, measures, models, studies
from tidemark.plans.pipeline import HISTORY_START, run_pipeline
from tidemark.sources.provider import FileQuoteProvider

JOB_MODULES = (studies, measures, curation, models, history)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def find_provider(name: str):
    """The provider that ``module:name`` names."""
    module, _, attribute = name.partition(":")
    return getattr(importlib.import_module(module), attribute)


def print_counts(counts) -> None:
    for row in counts.orderBy("slug", "phase").toLocalIterator():
        print(row["slug"], row["phase"], row["rows"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    collect = sub.add_parser("collect", help="collect new quotes, then curate everything and rebuild event windows")
    collect.add_argument("--base", required=True)
    collect.add_argument("--events", required=True, help="event catalog JSON")
    collect.add_argument("--categories", required=True, help="category map JSON: the symbols to collect")
    source = collect.add_mutually_exclusive_group(required=True)
    source.add_argument("--provider", help="module:name of a provider (see sources.provider)")
    source.add_argument("--quotes", help="Parquet file of recorded quotes to replay")
    collect.add_argument("--start", default=HISTORY_START)
    collect.add_argument("--end", help="last day wanted; today by default")
    collect.add_argument("--pause", type=float, default=2.0, help="seconds between calls of one task")
    refresh = sub.add_parser("refresh", help="curate raw snapshots and rebuild event windows under a base path")
    refresh.add_argument("--base", required=True)
    refresh.add_argument("--events", required=True, help="event catalog JSON")
    refresh.add_argument("--categories", help="category map JSON, for files without a category column")
    run = sub.add_parser("run", help="compute one job over the input tables and write the result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding price_bars, symbol_map, world_events, ...")
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    if args.command == "collect":
        provider = FileQuoteProvider(args.quotes) if args.quotes else find_provider(args.provider)
        counts = run_pipeline(spark, args.base, args.categories, args.events, provider,
                              start=args.start, end=args.end, pause_seconds=args.pause)
        print_counts(counts)
    elif args.command == "refresh":
        from tidemark.operators.curate import usable_category_map
        from tidemark.operators.events import event_catalog
        from tidemark.plans.pipeline import refresh as run_refresh
        from tidemark.sources.config import read_event_catalog

        listings = usable_category_map(spark, args.categories) if args.categories else None
        counts = run_refresh(spark, args.base, event_catalog(read_event_catalog(spark, args.events)), listings)
        print_counts(counts)
    else:
        result = find_job(args.job)(spark, args.tables)
        result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
