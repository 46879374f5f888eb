"""Daily-price documents: flatten a document into one row per day entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import is_object, numbers_as_text
from pricelake.functions.json import DAY_FIELDS, SERIES_KEY, has_quoted_series

_SERIES_SCHEMA = f"struct<`{SERIES_KEY}`: map<string, string>>"


def _series_texts() -> Column:
    """The series of a document as a map from key to the entry's JSON text."""
    return F.from_json(numbers_as_text("payload"), _SERIES_SCHEMA).getField(SERIES_KEY)


def day_entries(docs: DataFrame) -> DataFrame:
    """One row per document and per key of its ``Time Series (Daily)`` object: the key and the entry's JSON text.

    Numbers in ``entry`` are quoted, so that they keep their digits. The explode is
    a narrow operation: the rows of a document stay in the task that read it.
    """
    return docs.where(is_object("payload")).select(
        "symbol", "ingest_ts", "source_path", F.explode(_series_texts()).alias("date_key", "entry"))


def flatten_daily_series(docs: DataFrame, field_map: dict[str, str] | None = None) -> DataFrame:
    """One raw text row per document and per key of its ``Time Series (Daily)`` object.

    ``docs`` has ``symbol``, ``ingest_ts``, ``source_path`` and ``payload``.
    Documents that are not complete JSON objects, or whose series is missing,
    empty or not an object, give no row. Day values stay text, exactly as
    written; a missing field is NULL. ``field_map`` renames the fields read
    inside a day entry (our OHLCV name -> the document's field name).
    """
    fm = {**DAY_FIELDS, **(field_map or {})}
    day_schema = "struct<" + ", ".join(f"`{src}`: string" for src in fm.values()) + ">"
    quoted = F.from_json("payload", f"struct<`{SERIES_KEY}`: map<string, {day_schema}>>").getField(SERIES_KEY)
    # Of other documents, each day is parsed by itself, so that a strange one spoils no other.
    other = F.transform_values(_series_texts(), lambda _, entry: F.from_json(entry, day_schema))
    series = F.when(has_quoted_series("payload"), quoted).when(is_object("payload"), other)
    days = docs.select("symbol", "ingest_ts", "source_path", F.explode(series).alias("date_key", "_d"))
    day = F.col("_d")
    return days.select(
        "symbol",
        "date_key",
        *[day.getField(fm[name]).alias(name) for name in DAY_FIELDS],
        "ingest_ts",
        "source_path",
    )
