"""Date and time expressions.

All stamps and dates are UTC; jobs pin ``spark.sql.session.timeZone`` to UTC
(see :func:`pricelake.session.use_utc`) so ``to_date`` and ``date_format``
mean the same thing on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import reads

# Casts read these forms without a formatter. They also know a year 0, which isn't a real one.
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# yyyy-MM-ddTHH:mm:ss with up to six fraction digits and a trailing Z.
_TICK_INSTANT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z"
# The two forms a quote slot time arrives in.
_QUOTE_ZULU = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_QUOTE_OFFSET = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00"

# Length of a UTC stamp such as 20240105_180000.
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """A real calendar date written ``yyyy-MM-dd``; NULL otherwise (``2024-02-30`` too)."""
    return F.when(reads(c, _ISO_DATE), _col(c).try_cast("date"))


def parse_tick_instant(c: Column | str) -> Column:
    """An ISO-8601 instant ending in ``Z`` with up to microseconds, as a timestamp."""
    return F.when(reads(c, _TICK_INSTANT), _col(c).try_cast("timestamp"))


def parse_quote_instant(c: Column | str) -> Column:
    """A quote slot time, ``yyyy-MM-ddTHH:mm:ssZ`` or ``yyyy-MM-dd HH:mm:ss+00:00``."""
    return F.when(reads(c, f"{_QUOTE_ZULU}|{_QUOTE_OFFSET}"), _col(c).try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def ingest_stamp(ts: Column | str) -> Column:
    """UTC stamp ``yyyyMMdd_HHmmss`` of an instant; the fraction is dropped."""
    return F.date_format(_col(ts), STAMP_FORMAT)


def landing_path(symbol: Column | str, ts: Column | str, root: str = "stocks") -> Column:
    """``<root>/ingest_date=<yyyy-MM-dd>/<symbol>_<yyyyMMdd_HHmmss>.json``."""
    return F.format_string(
        f"{root}/ingest_date=%s/%s_%s.json",
        F.date_format(_col(ts), "yyyy-MM-dd"),
        _col(symbol),
        ingest_stamp(ts),
    )


def period_start(d: Column | str, period: str) -> Column:
    """First day of the period holding date ``d``: week (from Monday), month, quarter or year."""
    d = _col(d)
    if period == "week":
        return F.to_date(F.date_trunc("week", d))
    if period in ("month", "quarter", "year"):
        return F.trunc(d, period)
    raise ValueError(f"unknown period {period!r}; use week, month, quarter or year")
