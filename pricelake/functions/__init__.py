"""Column expressions shared by the jobs: text cleaning, strict parsers, JSON
helpers, dates and periods. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from pricelake.functions.text import (
    blank_to_null,
    file_name,
    normalize_symbol,
    redact_urls,
    trim_ws,
)
from pricelake.functions.numbers import parse_decimal, parse_whole, size_kb, PRICE_TYPE
from pricelake.functions.dates import (
    ingest_stamp,
    landing_path,
    parse_iso_date,
    parse_quote_instant,
    parse_tick_instant,
    period_start,
    utc_date,
)
from pricelake.functions.json import is_object, object_keys, has_key, numbers_as_text, series_length, encode_payload

__all__ = [
    "PRICE_TYPE",
    "blank_to_null",
    "encode_payload",
    "file_name",
    "has_key",
    "ingest_stamp",
    "is_object",
    "landing_path",
    "normalize_symbol",
    "numbers_as_text",
    "object_keys",
    "parse_decimal",
    "parse_iso_date",
    "parse_quote_instant",
    "parse_tick_instant",
    "parse_whole",
    "period_start",
    "redact_urls",
    "series_length",
    "size_kb",
    "trim_ws",
    "utc_date",
]
