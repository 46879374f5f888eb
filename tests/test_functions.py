import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.functions import (
    landing_path,
    normalize_symbol,
    parse_decimal,
    parse_iso_date,
    parse_quote_instant,
    parse_tick_instant,
    parse_whole,
    redact_urls,
    size_kb,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_decimal_accepts_plain_numerals_only(spark):
    got = _one(spark, parse_decimal, ["10.5", " 7 ", "-1", "+2.25", "x", "N/A", "NaN", "", None, "1e5", "1,234", "5."])
    assert got == [Decimal("10.5000"), Decimal("7.0000"), Decimal("-1.0000"), Decimal("2.2500"),
                   None, None, None, None, None, None, None, None]


def test_parse_whole_counts_zero_fractions(spark):
    got = _one(spark, parse_whole, ["123", "123.0", "123.50", "1,234", "\"9\"", " 42\t", "-5", None])
    assert got == [123, 123, None, None, None, 42, -5, None]


def test_parse_iso_date_rejects_impossible_and_foreign_dates(spark):
    got = _one(spark, parse_iso_date, ["2024-02-29", "2024-02-30", "15/03/2022", "2024", "2024-1-05", None, "0000-01-05"])
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_instants_are_utc(spark):
    ticks = _one(spark, parse_tick_instant, ["2024-12-02T19:55:11.443411Z", "2024-12-02T19:55:11Z",
                                             "2024-12-02 19:55:11", "2024-12-02T19:55:11+01:00"])
    assert ticks == [dt.datetime(2024, 12, 2, 19, 55, 11, 443411), dt.datetime(2024, 12, 2, 19, 55, 11), None, None]
    quotes = _one(spark, parse_quote_instant, ["2024-12-05T10:05:00Z", "2024-12-05 10:05:00+00:00",
                                               "2024-12-05 10:05:00+01:00", "2024-12-05T10:05:00.5Z"])
    assert quotes == [dt.datetime(2024, 12, 5, 10, 5), dt.datetime(2024, 12, 5, 10, 5), None, None]


def test_size_kb_rounds_ties_to_even(spark):
    assert _one(spark, size_kb, [256, 768, 1075, 0], "bigint") == [0.2, 0.8, 1.0, 0.0]


def test_normalize_symbol(spark):
    assert _one(spark, normalize_symbol, [" aapl\t", "\nBbb.ls ", "   ", "", None]) == ["AAPL", "BBB.LS", None, None, None]


def test_redact_urls_removes_keys(spark):
    # A made-up error text carrying a request URL with a demo key.
    text = "502 Server Error for url: https://prices.example.invalid/q?symbol=X&apikey=DEMO123 (retry)"
    assert _one(spark, redact_urls, [text]) == ["502 Server Error for url: <url> (retry)"]


def test_landing_path(spark):
    df = spark.createDataFrame([("C_C", dt.datetime(2024, 1, 5, 18, 0, 0, 123456))], "s string, ts timestamp")
    assert df.select(landing_path("s", "ts")).first()[0] == "stocks/ingest_date=2024-01-05/C_C_20240105_180000.json"


def test_cast_columns_and_null_policy(spark):
    from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

    from pricelake.operators.cleaning import cast_columns, handle_nulls

    raw = spark.createDataFrame([(" a ", "2024-01-02", "1.5", "10"), ("a", "2024-01-03", "x", "1.0"),
                                 ("", "2024-02-30", "2", None)], "symbol string, d string, close string, volume string")
    schema = StructType([StructField("symbol", StringType()), StructField("d", DateType()),
                         StructField("close", DecimalType(18, 4)), StructField("volume", LongType())])
    typed = cast_columns(raw, schema)
    assert [tuple(r) for r in typed.collect()] == [
        ("a", dt.date(2024, 1, 2), Decimal("1.5000"), 10), ("a", dt.date(2024, 1, 3), None, 1), (None, None, Decimal("2.0000"), None)]
    cleaned = handle_nulls(typed, {"d": "drop", "close": "carry"}, keys=("symbol",), order_by="d")
    assert [r.close for r in cleaned.orderBy("d").collect()] == [Decimal("1.5000"), Decimal("1.5000")]
    filled = handle_nulls(typed, {"volume": 0})
    assert sorted(r.volume for r in filled.collect()) == [0, 1, 10]


def test_field_maps(spark):
    from pricelake.sources.feeds import decode_ticks

    # A made-up message from a feed that names its fields differently.
    msg = spark.createDataFrame([('{"id": 7, "sym": "AAA", "ts": "2024-01-05T10:00:00Z", "px": 1.5, "qty": 3}',)],
                                "value string")
    row = decode_ticks(msg, field_map={"event_id": "id", "symbol": "sym", "event_ts": "ts", "price": "px",
                                       "volume": "qty"}).first()
    assert (row.event_id, row.symbol, row.price, row.volume) == (7, "AAA", Decimal("1.5000"), 3)
