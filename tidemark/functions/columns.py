"""Column-level building blocks.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and work under ANSI mode (no expression here can raise on
dirty input).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trading date is written as YYYY-MM-DD at the start of the text; anything
# after the tenth character (a time, an offset) is ignored.
LEADING_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
FULL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Characters kept by the event slug; every other character becomes one '-'.
SLUG_REJECT_PATTERN = r"[^a-z0-9_-]"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_date(c: Column | str) -> Column:
    """Calendar date written as YYYY-MM-DD at the start of ``c``; NULL otherwise.

    Impossible dates ('2019-02-30'), day-first dates and junk give NULL.  The
    time and UTC offset after the date are ignored, so
    '2020-03-11 00:00:00+09:00' is 2020-03-11 whatever the session zone.
    """
    c = _col(c)
    return F.when(
        c.rlike(LEADING_DATE_PATTERN),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def strict_date(c: Column | str) -> Column:
    """Date for text that is exactly YYYY-MM-DD and a real day; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(FULL_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def whole_number(c: Column | str) -> Column:
    """A float volume as a whole number (BIGINT); NULL for NULL or NaN."""
    return nan_to_null(c).try_cast("bigint")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either side is NULL or ``den`` is 0."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num / den)


def slugify(c: Column | str) -> Column:
    """Event key: lower-case, then every character outside a-z 0-9 _ - becomes '-'.

    No trimming, collapsing or accent folding: 'Eleição Geral' gives
    'elei--o-geral'.
    """
    return F.regexp_replace(F.lower(_col(c)), SLUG_REJECT_PATTERN, "-")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def stamp_to_timestamp(c: Column | str) -> Column:
    """UTC instant of a 'YYYYMMDD_HHMMSS' stamp embedded in a snapshot name."""
    stamp = F.regexp_extract(_col(c), r"([0-9]{8}_[0-9]{6})", 1)
    return F.when(
        stamp != "",
        F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyyyMMdd_HHmmssXX")),
    )


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` is 0 for Monday)."""
    return F.weekday(_col(c)) >= 5
