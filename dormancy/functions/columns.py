"""Built-in column expressions used across the operators.

All of them stay inside the JVM (no Python UDFs), so they take part in
whole-stage code generation and constant folding.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal; independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    """A DATE literal."""
    return F.lit(value.isoformat()).cast("date")


def fold(col: Column | str, ignore_case: bool) -> Column:
    """Case-fold a string column when comparisons ignore case.

    Only letter case is folded: spaces, accents and Unicode form stay
    significant, so ``'testaccepted '`` never equals ``'testaccepted'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c) if ignore_case else c


def folded_eq(col: Column | str, value: str, ignore_case: bool) -> Column:
    """``col = value`` under the case rule; NULL never matches."""
    return fold(col, ignore_case) == fold(F.lit(value), ignore_case)


def folded_in(col: Column | str, values: Iterable[str], ignore_case: bool) -> Column:
    """``col IN values`` under the case rule."""
    vals = [v.lower() for v in values] if ignore_case else list(values)
    return fold(col, ignore_case).isin(vals)


def has_value(col: Column | str) -> Column:
    """True when the value is not NULL; an empty string counts as a value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull()


def is_blank(col: Column | str) -> Column:
    """True when the value is exactly ``''``; false (never NULL) for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(""), F.lit(False))


def is_filled(col: Column | str) -> Column:
    """True when the value is neither NULL nor ``''``; spaces count as filled."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c != F.lit(""), F.lit(False))


def cutoff(as_of: datetime, days: int) -> Column:
    """``as_of`` minus whole days, keeping the time of day, as a literal."""
    return ts_lit(as_of - timedelta(days=days))


def deadline(as_of: datetime, days: int) -> Column:
    """The calendar day ``days`` after the day of ``as_of``, as a literal."""
    return date_lit(as_of.date() + timedelta(days=days))


# Text form of a ledger deadline: two-digit day, two-digit month, four-digit year.
LEDGER_DATE_PATTERN = "dd-MM-yyyy"
LEDGER_DATE_REGEX = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def parse_ledger_date(col: Column | str) -> Column:
    """Read ``dd-mm-yyyy`` strictly: exact digit counts and a real calendar day.

    Anything else (ISO dates, ``''``, ``31-02-2026``) gives NULL instead of an
    error, which matters under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(LEDGER_DATE_REGEX), F.try_to_date(c, LEDGER_DATE_PATTERN)
    )


def ledger_date_text(col: Column | str) -> Column:
    """Write a date in the ledger's ``dd-mm-yyyy`` text form."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, LEDGER_DATE_PATTERN)
