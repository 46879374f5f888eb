"""Bar versions, watchlist indexes and the call schedule on small made-up inputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pricelake.operators import coverage, metrics
from pricelake.operators import responses as R
from pricelake.plans import jobs
from pricelake.plans.lake import Lake
from pricelake.sources import RawTables

DAY = dt.date(2024, 1, 5)


def at(hour):
    return dt.datetime(2024, 1, 6, hour)


def test_bar_versions(spark):
    # Delivery times and closes of one bar: unknown time, a repeat, two at once, and a return to an old value.
    deliveries = [(None, 10), (at(1), 10), (at(2), 11), (at(2), 12), (at(3), 12), (at(4), 10)]
    rows = [("AAA", DAY, 1, 1, 1, close, 5, time) for time, close in reversed(deliveries)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open int, high int, low int, close int, "
                                       "volume long, ingest_ts timestamp")
    found = {(r.valid_from, r.valid_to, r.close) for r in coverage.bar_versions(bars).collect()}
    assert found == {(None, at(2), 10), (at(2), at(4), 12), (at(4), None, 10)}


def test_current_versions_are_the_latest_bars(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    current = jobs.bar_version_history(spark, base).where("valid_to is null")
    bars = Lake(spark, base).vendor_candidates.select("symbol", "trade_date").distinct()
    assert current.count() == bars.count() == current.select("symbol", "trade_date").distinct().count()


def test_watchlist_index(spark):
    entries = spark.createDataFrame([("a", "X"), ("a", "Y"), ("b", "Y"), ("c", "Z")], "list_name string, symbol string")
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    returns = spark.createDataFrame(
        [("X", days[0], None), ("X", days[1], 0.1), ("Y", days[1], 0.3), ("X", days[2], -0.5)],
        "symbol string, trade_date date, daily_return double")
    found = metrics.watchlist_index(entries, returns).withColumn("index_level", F.round("index_level", 6))
    assert {(r.list_name, r.trade_date, r.n_members, r.index_level) for r in found.collect()} == {
        ("a", days[1], 2, 120.0), ("a", days[2], 1, 60.0), ("b", days[1], 1, 130.0)}


def test_call_schedule(spark):
    watchlist = spark.createDataFrame([(s,) for s in ("new", "old", "OLD ", "late", "bad", "", None)], "symbol string")
    classified = spark.createDataFrame(
        [("OLD", at(1), "ok", 3), ("LATE", at(2), "ok", 3), ("LATE", at(3), "ok", 0), ("BAD", at(1), "ok", 3),
         ("BAD", at(4), "api_error", 0), ("OTHER", at(1), "ok", 3)],
        "symbol string, fetched_at timestamp, status string, n_days int")
    found = R.call_schedule(watchlist, classified, calls_per_day=2).collect()
    assert {(r.symbol, r.last_data_at, r.call_day, r.call_no) for r in found} == {
        ("NEW", None, 1, 1), ("OLD", at(1), 1, 2), ("LATE", at(2), 2, 1), ("BAD", at(1), 2, 2)}


def test_landed_files_arrive_at_the_time_in_their_name(spark, tmp_path):
    names = ["AAA_20241119_235959.json", "AAA_20241120_000001.json", "notes.txt"]
    rows = [(f"stocks/ingest_date=2024-11-19/{name}", dt.datetime(2024, 11, 20, 1)) for name in names]
    spark.createDataFrame(rows, "path string, modified_at timestamp").write.parquet(f"{tmp_path}/landing_files.parquet")
    before = RawTables(spark, str(tmp_path), before="2024-11-20 00:00:00").landing_files
    since = RawTables(spark, str(tmp_path), since="2024-11-20 00:00:00").landing_files
    assert [r.path for r in before.collect()] == [rows[0][0]]
    assert {r.path for r in since.collect()} == {rows[1][0], rows[2][0]}
