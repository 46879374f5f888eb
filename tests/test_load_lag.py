"""Files landed but not loaded, on a small made-up log."""

import datetime as dt

from pricelake.sources.landing import load_lag


def test_load_lag(spark):
    at = lambda minute: dt.datetime(2024, 12, 2, 10, minute)
    day, other = dt.date(2024, 12, 2), dt.date(2024, 12, 3)
    inventory = spark.createDataFrame(
        [("a", day, at(0), at(30)), ("b", day, at(5), at(30)), ("c", day, at(7), at(30)), ("d", other, at(9), at(30))],
        "path string, ingest_date date, modified_at timestamp, as_of timestamp")
    loads = spark.createDataFrame(
        [("a", at(10)), ("a", at(11)), ("b", None), ("d", at(12)), ("gone", at(12))], "path string, committed_at timestamp")
    rows = load_lag(inventory, loads).orderBy("ingest_date").collect()
    assert [tuple(r) for r in rows] == [(day, 3, 2, at(5), 25 * 60), (other, 1, 0, None, None)]
