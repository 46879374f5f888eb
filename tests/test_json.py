"""JSON bodies and prices as the feeds may send them; all made up for the tests."""

import pytest
from pyspark.sql import functions as F

from pricelake.functions import is_object, numbers_as_text, object_keys
from pricelake.functions.json import is_plain_object
from pricelake.operators.documents import flatten_daily_series
from pricelake.sources.feeds import decode_ticks
from pricelake.sources.landing import read_landing_folder


@pytest.mark.parametrize("body, whole", [
    ('{"a": 1}', True), ('{"a": 1} trailing', False), ('{"a":1}{"b":2}', False), ("{'Note':'x'}", False),
    ('{"a":1},{"b":2}', False), ("[1]", False), (None, False), ('{"a":1}]', False), ('{"a":1}] x', False),
    ('{"a":1}],[2', False), ('{"a":1}}', False), ('{"a":1},"b":2', False), ('{"a":01}', False), ('{"a":"x\ny"}', False),
    ('{"a":"it\'s \\\\"}', True), ('{"a":1,"a":2}', True), (' {\n} ', True), ("", False), ('{"a":' + "[" * 50 + "]" * 50 + "}", True),
    ('{"a":"' + "x\\n" * 200_000 + '"}', True)])
def test_only_one_strict_object_counts(spark, body, whole):
    row = spark.createDataFrame([(body,)], "body string").select(object_keys("body").isNotNull().alias("ok")).first()
    assert row.ok is whole


@pytest.mark.parametrize("body, plain", [
    ('{"a": {"b": {"c": "x", "d": -1.5}}, "e": null}', True), (' {\n} ', True), ('{"a":1,"a":2}', True), ('{"a":1} {"b":2}', False),
    ('{"a":01}', False), ('{"a":1,}', False), ('{"a":"x\ny"}', False), ('{"a":tru}', False), ("[1]", False), (None, False)])
def test_plain_objects_are_told_without_parsing(spark, body, plain):
    df = spark.createDataFrame([(body,)], "body string")
    row = df.select(is_object("body").alias("whole"), is_plain_object("body").alias("plain")).first()
    assert (row.whole, bool(row.plain)) == (plain, plain)


def test_numbers_are_read_as_written(spark):
    body = '{"a": 10.50, "b": 1E3, "c": -0.0, "d": "5: 6, [7]", "e": [1, 2.0], "f": null, "g": "q\\\\", "h": 12345678901234567890.10}'
    fields = F.from_json(numbers_as_text("body"), "map<string, string>")
    row = spark.createDataFrame([(body,)], "body string").select(fields.alias("f")).first()
    assert row.f == {"a": "10.50", "b": "1E3", "c": "-0.0", "d": "5: 6, [7]", "e": '["1","2.0"]', "f": None, "g": "q\\",
                     "h": "12345678901234567890.10"}


def test_day_entries_keep_their_digits(spark):
    payload = '{"Time Series (Daily)": {"2024-12-02": {"1. open": 10.50, "2. high": "11", "5. volume": 1E3}}}'
    docs = spark.createDataFrame([("A", None, "p", payload)], "symbol string, ingest_ts timestamp, source_path string, payload string")
    row = flatten_daily_series(docs).first()
    assert (row.open, row.high, row.low, row.volume) == ("10.50", "11", None, "1E3")


def test_number_prices_keep_their_digits(spark):
    values = [f'{{"event_id": 1, "symbol": "A", "event_ts": "2024-12-02T15:00:00Z", "price": {p}, "volume": 1}}'
              for p in ("0.0005", "12345678.5", '"7.25"', "null")]
    rows = decode_ticks(spark.createDataFrame([(v,) for v in values], "value string")).select(F.col("price").cast("string"))
    assert [r.price for r in rows.collect()] == ["0.0005", "12345678.5000", "7.2500", None]


def test_landed_file_names_are_read_as_written(spark, scratch):
    import os

    root = scratch.split(":", 1)[-1] + "/stocks"
    os.makedirs(f"{root}/ingest_date=2024-12-02")
    name = "ingest_date=2024-12-02/^GSPC+A_20241202_210000.json"
    with open(f"{root}/{name}", "w") as file:
        file.write("{}")
    assert [r.path for r in read_landing_folder(spark, root).collect()] == [name]
