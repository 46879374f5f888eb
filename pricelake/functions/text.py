"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space.
_WS = " \t\n\x0b\f\r"
_WS_PATTERN = r"[ \t\n\x0B\f\r]*+"
# A URL runs from its scheme to the next white space or the end of the text.
_URL = r"https?://\S*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only strips spaces)."""
    return F.trim(_col(c), F.lit(_WS))


def reads(c: Column | str, pattern: str) -> Column:
    """Whether a text is all ``pattern``, but for white space around it. Casts skip that, so it needs no trimming."""
    return _col(c).rlike(rf"\A{_WS_PATTERN}(?:{pattern}){_WS_PATTERN}\z")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = trim_ws(c)
    return F.when(t != "", t)


def normalize_symbol(c: Column | str) -> Column:
    """Ticker as the price API expects it: trimmed, upper-case, NULL when empty."""
    return F.upper(blank_to_null(c))


def redact_urls(c: Column | str) -> Column:
    """Replace every URL (which may carry an API key in its query) by ``<url>``."""
    return F.regexp_replace(_col(c), _URL, "<url>")


def file_name(path: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
