"""Date and time expressions.

Timestamps are naive wall-clock values; sessions run in UTC so that a
``TIMESTAMP`` shows the same wall clock as the text it came from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import strip

# Date layouts accepted in the prison register, tried in this order.
REGISTER_DATE_FORMATS = ("yyyy-MM-dd", "yyyy.MM.dd", "dd.MM.yyyy", "d.M.yyyy")

# Layout of climate observation times.
CLIMATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Layout of forecast hours.
FORECAST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Layouts that Spark's own string-to-timestamp cast reads exactly, with the
# pattern a value must match first (the cast alone also accepts other forms).
_CAST_LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "yyyy-MM-dd'T'HH:mm": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$",
}


def parse_timestamp(c, fmt: str) -> Column:
    """Strict parse with one layout; impossible or malformed text gives NULL.

    For the ISO layouts above, a pattern check followed by the cast is used:
    it gives the same values as the formatter-based parse and is cheaper.
    """
    c = _col(c)
    if fmt in _CAST_LAYOUTS:
        return F.when(c.rlike(_CAST_LAYOUTS[fmt]), c.try_cast("timestamp"))
    return F.try_to_timestamp(c, F.lit(fmt))


def _iso_date(y: Column, m: Column, d: Column) -> Column:
    """A date from year, month and day text; impossible dates give NULL."""
    return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")).try_cast("date")


# Each register layout as (shape pattern with year, month and day groups, group order).
_DATE_SHAPES = {
    "yyyy-MM-dd": (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", (1, 2, 3)),
    "yyyy.MM.dd": (r"^([0-9]{4})\.([0-9]{2})\.([0-9]{2})$", (1, 2, 3)),
    "dd.MM.yyyy": (r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$", (3, 2, 1)),
    "d.M.yyyy": (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", (3, 2, 1)),
}


def parse_date_lenient(c, formats=REGISTER_DATE_FORMATS) -> Column:
    """Trim, then try each layout in turn; the first that parses wins, else NULL.

    Independent of row order: every value is tried against the same list.
    Known layouts are matched by shape and assembled into an ISO date that is
    cast (an impossible date such as 30 February gives NULL); this gives the
    same dates as the formatter-based parse without its cost on the many
    values that fail a layout. Other layouts use the formatter.
    """
    t = strip(c)
    tries = []
    for f in formats:
        if f in _DATE_SHAPES:
            pattern, (yi, mi, di) = _DATE_SHAPES[f]
            parts = [F.regexp_extract(t, pattern, i) for i in (yi, mi, di)]
            tries.append(F.when(t.rlike(pattern), _iso_date(*parts)))
        else:
            tries.append(F.to_date(F.try_to_timestamp(t, F.lit(f))))
    return F.coalesce(*tries)


def parse_date_with_formatter(c, formats=REGISTER_DATE_FORMATS) -> Column:
    """Formatter-based form of ``parse_date_lenient``: Spark's datetime formatter for every layout."""
    t = strip(c)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(f))) for f in formats])


def from_epoch_ms(c) -> Column:
    """Epoch milliseconds as a naive UTC wall-clock timestamp (``TIMESTAMP_NTZ``).

    Built from the naive epoch so the result does not depend on the session zone.
    """
    return F.timestamp_add("MILLISECOND", _col(c), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def format_date(c) -> Column:
    """ISO date text ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start))


def age_in_years(birth, as_of) -> Column:
    """Days from birth to ``as_of`` floor-divided by 365 (negative ages floor down)."""
    if isinstance(as_of, (dt.date, dt.datetime, str)):
        as_of = F.lit(as_of).cast("date")
    return F.floor(days_between(birth, as_of) / F.lit(365)).cast("int")


def week_ending_sunday(ts) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``ts``."""
    return F.next_day(F.date_sub(F.to_date(_col(ts)), 1), "Sun")
