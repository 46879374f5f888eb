"""Strict numeric parsers.

Vendor feeds deliver numbers as text with defects (``None``, ``N/A``, ``x``,
``NaN``, thousand separators). Only plain numerals are accepted; anything else
becomes NULL, so a quality rule can reject the row instead of a cast failing
the job (ANSI mode) or ``NaN`` slipping through a ``> 0`` check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricelake.functions.text import reads

# Prices are exact decimals: sums and means stay exact, and there is no NaN.
PRICE_TYPE = DecimalType(18, 4)

# Optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"[+-]?[0-9]++(?:\.[0-9]++)?+"
# A whole number, possibly written with a zero fraction such as 123.0.
_WHOLE = r"[+-]?[0-9]++(?:\.0++)?+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, dtype: DecimalType = PRICE_TYPE) -> Column:
    """A plain decimal numeral as ``decimal(18,4)``; NULL for anything else."""
    return F.when(reads(c, _PLAIN_DECIMAL), _col(c).try_cast(dtype))


def parse_whole(c: Column | str) -> Column:
    """A whole number as ``bigint`` (``123.0`` counts, ``1,234`` does not); else NULL."""
    return F.when(reads(c, _WHOLE), F.substring_index(_col(c), ".", 1).try_cast("bigint"))


def size_kb(length: Column | str) -> Column:
    """Bytes as KB to one decimal place, ties to the even digit (256 -> 0.2)."""
    return F.bround(_col(length).cast("double") / F.lit(1024.0), 1)
