"""The event catalog, its phase ranges, and the cut of prices into event windows.

An event has an anchor day ``a``, a window length ``w`` (calendar days,
default 60) and an end day ``e`` (default ``a``).  Its three phases are
inclusive calendar ranges:

* pre    ``[a - w, a - 1]``
* during ``[a, e]``
* post   ``[a + 1, a + w]``  (starts after the anchor, so it may overlap during)

A range whose start is after its end is empty.  Events are rows, not loop
iterations: one plan covers every event and phase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import slugify, strict_date, utc_date
from tidemark.operators.curate import CURATED_COLUMNS, clean_bars, fill_missing_category, keep_latest, winner_order

DEFAULT_WINDOW_DAYS = 60
PHASES = ["pre", "during", "post"]

# Above this many (event, phase, day) rows the day table is joined with a
# shuffle instead of being broadcast to every executor.
BROADCAST_DAY_LIMIT = 2_000_000

# Up to this many distinct event days are pushed into the price plan as an
# IN-list: a bar outside every event window is never used by a window job,
# so it is dropped before curation shuffles it.
DAY_FILTER_LIMIT = 20_000


def event_catalog(events: DataFrame) -> DataFrame:
    """Validate and key the catalog: slug, name, anchor_date, window_days, end_date.

    The whole job fails (``raise_error``) if a name is NULL, an anchor or a
    non-empty end date is not a valid YYYY-MM-DD, or two names give the same
    slug.  The check is folded into the ``slug`` column, which every
    consumer keeps, so the optimiser cannot prune it away.
    """
    anchor_text = F.col("anchor_date").cast("string")
    end_text = F.col("end_date").cast("string")
    anchor = strict_date(anchor_text)
    end_given = end_text.isNotNull() & (end_text != "")
    end = F.when(end_given, strict_date(end_text)).otherwise(anchor)
    slug = slugify("name")
    same_slug = F.count(F.lit(1)).over(Window.partitionBy(slug))
    problem = (
        F.when(F.col("name").isNull(), F.lit("an event has no name"))
        .when(anchor.isNull(), F.concat(F.lit("invalid anchor_date for event "), F.col("name")))
        .when(end_given & strict_date(end_text).isNull(),
              F.concat(F.lit("invalid end_date for event "), F.col("name")))
        .when(same_slug > 1, F.concat(F.lit("two events share the slug "), slug))
    )
    return events.select(
        F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(slug).alias("slug"),
        F.col("name"),
        anchor.alias("anchor_date"),
        F.coalesce(F.col("window_days").cast("int"), F.lit(DEFAULT_WINDOW_DAYS)).alias("window_days"),
        end.alias("end_date"),
    )


def validate_catalog(catalog: DataFrame) -> int:
    """Run the catalog checks now (fail early) and return the number of events."""
    # The checks sit in the slug's value, so that value and not just its column must be read.
    return catalog.agg(F.count(F.lit(1)), F.max("slug")).first()[0]


def _phase_struct(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("phase"), start.alias("start_date"), end.alias("end_date"))


def phase_bounds(catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Three rows per event: slug, phase, start_date, end_date, empty (+ ``keep``)."""
    a, w, e = F.col("anchor_date"), F.col("window_days"), F.col("end_date")
    phases = F.array(
        _phase_struct("pre", F.date_sub(a, w), F.date_sub(a, 1)),
        _phase_struct("during", a, e),
        _phase_struct("post", F.date_add(a, 1), F.date_add(a, w)),
    )
    return (
        catalog.select("slug", *keep, F.inline(phases))
        .withColumn("empty", F.col("start_date") > F.col("end_date"))
    )


def report_ranges(catalog: DataFrame) -> DataFrame:
    """Month-aligned chart range of each event: slug, range_start, range_end.

    Starts on day 1 of the month before the anchor's (two months before when
    the anchor is a 1st); ends on the last day of the month after the end
    date's (two after when the end date is a month end).
    """
    a, e = F.col("anchor_date"), F.col("end_date")
    back = F.when(F.dayofmonth(a) == 1, F.lit(-2)).otherwise(F.lit(-1))
    ahead = F.when(e == F.last_day(e), F.lit(2)).otherwise(F.lit(1))
    return catalog.select(
        "slug",
        F.add_months(F.trunc(a, "month"), back).alias("range_start"),
        F.last_day(F.add_months(e, ahead)).alias("range_end"),
    )


def phase_days(catalog: DataFrame, phases: list[str] | None = None) -> DataFrame:
    """One row per (slug, phase, date) inside a non-empty phase range, with the anchor."""
    bounds = phase_bounds(catalog, keep=("anchor_date", "window_days")).where(~F.col("empty"))
    if phases is not None:
        bounds = bounds.where(F.col("phase").isin(phases))
    return bounds.select(
        "slug", "phase", "anchor_date", "window_days",
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
    )


def day_table_size(catalog: DataFrame, phases: list[str] | None = None) -> int:
    """How many (slug, phase, date) rows ``phase_days`` yields, from the catalog alone."""
    bounds = phase_bounds(catalog).where(~F.col("empty"))
    if phases is not None:
        bounds = bounds.where(F.col("phase").isin(phases))
    n = bounds.agg(F.sum(F.datediff("end_date", "start_date") + 1)).first()[0]
    return int(n or 0)


def event_day_list(days: DataFrame, size: int) -> list | None:
    """The distinct dates of a day table, when its checked size allows listing them."""
    if size > BROADCAST_DAY_LIMIT:
        return None
    dates = days.agg(F.array_sort(F.collect_set("date")).alias("d")).first()["d"] or []
    return dates if len(dates) <= DAY_FILTER_LIMIT else None


def restrict_to_days(prices: DataFrame, days: DataFrame, size: int) -> DataFrame:
    """Keep only rows dated on a day of ``days`` (a no-op when the list would be too long).

    The predicate is on ``date`` alone, so Spark pushes it below the
    de-duplication window of curation (date is one of its partition keys) and
    unused history is filtered before any shuffle; it stops, correctly,
    under windows that order by date, such as returns.
    """
    dates = event_day_list(days, size)
    if dates is None:
        return prices
    if not dates:
        return prices.where(F.lit(False))
    # One SQL expression instead of one literal per date keeps plan building cheap.
    listed = ", ".join(f"DATE'{d.isoformat()}'" for d in dates)
    return prices.where(F.expr(f"`date` IN ({listed})"))


def catalog_size(catalog: DataFrame) -> int:
    """Number of events in the catalog (one small action)."""
    return catalog.select("anchor_date").count()


def join_on_days(prices: DataFrame, days: DataFrame, size: int) -> DataFrame:
    """Equi-join prices to an expanded day table on ``date``.

    The day table is broadcast when its checked row count is small, so the
    price side is never shuffled; beyond the limit both sides shuffle on date.
    """
    side = F.broadcast(days) if size <= BROADCAST_DAY_LIMIT else days
    return prices.join(side, "date")


def window_rows(curated: DataFrame, catalog: DataFrame, phases: list[str] | None = None) -> DataFrame:
    """Curated bars assigned to every (event, phase) whose range holds their date.

    A range join expressed as an equi-join: each phase range is expanded to
    its days (events x window length rows), then joined on date.  Keeps
    ``anchor_date`` and ``window_days`` for the index operators.
    """
    days = phase_days(catalog, phases)
    size = day_table_size(catalog, phases)
    return join_on_days(restrict_to_days(curated, days, size), days, size)


def event_windows(curated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event window rows: slug, phase and the curated columns."""
    return window_rows(curated, catalog).select("slug", "phase", *CURATED_COLUMNS)


def bars_as_known(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each event's pre-phase bars, curated from what had been fetched before its anchor day (UTC).

    Forecasts and backtests can use them without seeing later revisions.
    ``revised`` tells whether curation of all rows gives the bar another
    close, adjusted close or volume.
    """
    days = phase_days(catalog, ["pre"])
    size = day_table_size(catalog, ["pre"])
    rows = join_on_days(restrict_to_days(clean_bars(raw), days, size), days, size)
    keys = ("slug", "symbol", "date")
    values = F.struct("close", "adj_close", "volume")
    final = F.first(values).over(Window.partitionBy(*keys).orderBy(*winner_order()))
    known = rows.withColumn("final", final).where(utc_date("fetched_at") < F.col("anchor_date"))
    return fill_missing_category(keep_latest(known, keys)).select(
        *keys, "snapshot", "open", "high", "low", "close", "adj_close", "volume", "category",
        (~values.eqNullSafe(F.col("final"))).alias("revised"),
    )


def event_dates(catalog: DataFrame, phases: list[str] | None = None) -> DataFrame:
    """(slug, date) pairs inside any of the chosen phases, each pair once."""
    return phase_days(catalog, phases).select("slug", "anchor_date", "window_days", "date").distinct()


def overlapping_events(catalog: DataFrame) -> DataFrame:
    """Pairs of events whose spans share days: slug_a < slug_b, shared range, days.

    A span runs from the earliest start to the latest end of an event's
    non-empty phases.  Spans are matched with an equi-join on month buckets
    (each span lists the months it touches) and every pair is emitted once,
    from the month in which the shared range starts.
    """
    spans = (
        phase_bounds(catalog).where(~F.col("empty"))
        .groupBy("slug").agg(F.min("start_date").alias("s"), F.max("end_date").alias("e"))
    )
    months = spans.select(
        "slug", "s", "e",
        F.explode(F.sequence(F.trunc("s", "month"), F.trunc("e", "month"), F.expr("interval 1 month"))).alias("m"),
    )
    a = months.select(*[F.col(c).alias(f"{c}_a") for c in ["slug", "s", "e"]], "m")
    b = months.select(*[F.col(c).alias(f"{c}_b") for c in ["slug", "s", "e"]], "m")
    start = F.greatest("s_a", "s_b")
    end = F.least("e_a", "e_b")
    return (
        a.join(b, "m")
        .where((F.col("slug_a") < F.col("slug_b")) & (start <= end) & (F.trunc(start, "month") == F.col("m")))
        .select(
            "slug_a", "slug_b",
            start.alias("overlap_start"), end.alias("overlap_end"),
            (F.datediff(end, start) + 1).alias("days"),
        )
    )
