"""Decoders for the two JSON feeds: polled quote snapshots and broker ticks.

Both keep every input row and add typed columns plus ``well_formed`` (the body
is a complete JSON object). Rules and deduplication are applied downstream, so
the same decoder serves the batch jobs, the streams and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.once import evaluate_once
from pricelake.functions import (
    blank_to_null,
    is_object,
    parse_decimal,
    parse_quote_instant,
    parse_tick_instant,
    parse_whole,
)

# Our column name -> the feed's JSON field name, for a quote snapshot and a tick event.
QUOTE_FIELDS = {"symbol": "symbol", "quote_ts": "quote_ts", "price": "price", "volume": "volume"}
TICK_FIELDS = {"event_id": "event_id", "symbol": "symbol", "event_ts": "event_ts", "price": "price",
               "volume": "volume"}


def _text_schema(field_map: dict[str, str]) -> str:
    """Every mapped field read as raw JSON text."""
    return "struct<" + ", ".join(f"`{src}`: string" for src in field_map.values()) + ">"


def decode_quotes(snapshots: DataFrame, body: str = "body", field_map: dict[str, str] | None = None) -> DataFrame:
    """Typed quote columns next to the input columns.

    Adds ``well_formed``, ``symbol``, ``quote_ts``, ``price`` and ``volume``;
    typed columns are NULL for a body that is not a complete JSON object.
    """
    fm = {**QUOTE_FIELDS, **(field_map or {})}
    parsed = evaluate_once(snapshots, is_object(body).alias("well_formed"),
                           F.from_json(F.col(body), _text_schema(fm)).alias("_q"))
    ok = F.col("well_formed")
    q = F.col("_q")
    typed = evaluate_once(
        parsed,
        F.when(ok, blank_to_null(q.getField(fm["symbol"]))).alias("symbol"),
        F.when(ok, parse_quote_instant(q.getField(fm["quote_ts"]))).alias("quote_ts"),
        F.when(ok, parse_decimal(q.getField(fm["price"]))).alias("price"),
        F.when(ok, parse_whole(q.getField(fm["volume"]))).alias("volume"),
    )
    return typed.drop("_q")


def decode_ticks(messages: DataFrame, value: str = "value", field_map: dict[str, str] | None = None) -> DataFrame:
    """Typed tick columns next to the input columns (the message key is ignored).

    Adds ``well_formed``, ``event_id``, ``symbol``, ``event_ts``, ``price`` and
    ``volume``. A price may be a JSON number or a string holding a plain
    numeral.
    """
    fm = {**TICK_FIELDS, **(field_map or {})}
    # A price that is a JSON number is read from a variant: as a string field it would turn to text such as 5.0E-4.
    price = F.try_variant_get(F.try_parse_json(value), f"$['{fm['price']}']", "string")
    parsed = evaluate_once(messages, is_object(value).alias("well_formed"),
                           F.from_json(F.col(value), _text_schema(fm)).alias("_t"), price.alias("_price"))
    ok = F.col("well_formed")
    t = F.col("_t")
    typed = evaluate_once(
        parsed,
        F.when(ok, parse_whole(t.getField(fm["event_id"]))).alias("event_id"),
        F.when(ok, blank_to_null(t.getField(fm["symbol"]))).alias("symbol"),
        F.when(ok, parse_tick_instant(t.getField(fm["event_ts"]))).alias("event_ts"),
        F.when(ok, parse_decimal(F.col("_price"))).alias("price"),
        F.when(ok, parse_whole(t.getField(fm["volume"]))).alias("volume"),
    )
    return typed.drop("_t", "_price")
