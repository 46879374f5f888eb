"""JSON expressions for API documents.

A document counts as a complete JSON object when the text is one object by the
JSON standard and nothing else. Truncated text, HTML, arrays, scalars, NULL, text
after the object and single quotes don't count; an object that repeats a key
does. Key presence is tested on the list of top-level keys, so ``{"Note": null}``
still has the key ``Note``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level keys of a daily-price document, as the price API names them.
SERIES_KEY = "Time Series (Daily)"
ERROR_KEY = "Error Message"
NOTE_KEY = "Note"

# Field names inside one day's entry of the series, in OHLCV order.
DAY_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A string with its quotes. Possessive, so that a text of any length is matched without recursion.
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'
# A number, and all that lies between it and the number before.
_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*+)'


_SPACE = r"[ \t\n\r]*+"
# A string without escapes, a short number, or a name.
_SIMPLE_STRING = r'"[^"\\\x00-\x1F]{0,9999}+"'
_SIMPLE = rf"{_SIMPLE_STRING}|-?(?:0|[1-9][0-9]{{0,17}}+)(?:\.[0-9]{{1,18}}+)?+|true|false|null"


def _members(value: str, name: str = _SIMPLE_STRING) -> str:
    return rf"{name}{_SPACE}:{_SPACE}(?:{value}){_SPACE}"


def _object_of(value: str) -> str:
    member = _members(value)
    return rf"\{{{_SPACE}(?:{member}(?:,{_SPACE}{member})*+)?+\}}"


# What the feeds send: an object of simple values, or of such objects down to the third level. A text that matches is one
# strict object, which costs less to see than to parse; any other text may still be one.
_PLAIN = rf"\A{_SPACE}{_object_of(f'{_SIMPLE}|{_object_of(f"{_SIMPLE}|{_object_of(_SIMPLE)}")}')}{_SPACE}\z"


# A document as the price API sends it: a series of days whose values are all in quotes, beside simple values and objects of such.
_DAY = _object_of(rf"{_SIMPLE_STRING}|null")
_SERIES_NAME = rf'"{re.escape(SERIES_KEY)}"'
_DOCUMENT_MEMBER = rf"(?:{_members(_object_of(_DAY), _SERIES_NAME)}|(?!{_SERIES_NAME}){_members(f'{_SIMPLE}|{_object_of(_SIMPLE)}')})"
_QUOTED_SERIES = rf"\A{_SPACE}\{{{_SPACE}{_DOCUMENT_MEMBER}(?:,{_SPACE}{_DOCUMENT_MEMBER})*+\}}{_SPACE}\z"


def has_quoted_series(doc: Column | str) -> Column:
    """True for complete daily-price documents in which every day is an object of texts; false may also be one.

    The days of such a document can be read in one go: none has a number whose digits could be lost, and none is anything but an object.
    """
    return _col(doc).rlike(_QUOTED_SERIES)


def is_plain_object(doc: Column | str) -> Column:
    """True for the complete JSON objects that a pattern can tell; false may also be one."""
    return _col(doc).rlike(_PLAIN)


def is_object(doc: Column | str) -> Column:
    """True when the text is a complete JSON object, else false."""
    text = _col(doc)
    return F.when(is_plain_object(text), True).otherwise(_strict_keys(text).isNotNull())


def object_keys(doc: Column | str) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not a complete object."""
    text = _col(doc)
    return F.when(is_plain_object(text), F.json_object_keys(text)).otherwise(_strict_keys(text))


def _strict_keys(text: Column) -> Column:
    """The keys of any complete object, by parsing it."""
    # A text that closes the brackets around it early can't be an element of an array and a member of an object too.
    in_array = F.concat(F.lit("["), text, F.lit("]"))
    in_object = F.concat(F.lit('[{"":'), text, F.lit("}]"))
    # The parser also takes single quotes and control characters in strings: what is left without proper strings shows them.
    strict = ~F.regexp_replace(text, _STRING, "").rlike("['\"]")
    return F.when((F.json_array_length(in_array) == 1) & (F.json_array_length(in_object) == 1) & strict, F.json_object_keys(text))


def numbers_as_text(doc: Column | str) -> Column:
    """A JSON text with each number in quotes, so that parsing gives it exactly as written (``10.50``, ``1E3``)."""
    return F.regexp_replace(_col(doc), _NUMBER, '$1"$2"')


def has_key(keys: Column, key: str) -> Column:
    """True when ``key`` is among ``keys`` (exact, case-sensitive)."""
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def series_length(series: Column) -> Column:
    """Number of days in a parsed series map; 0 when absent."""
    return F.coalesce(F.size(series), F.lit(0))


def encode_payload(c: Column | str) -> Column:
    """Serialise a struct or map as indented JSON, as documents are landed."""
    return F.to_json(_col(c), {"pretty": "true"})
