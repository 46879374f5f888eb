"""Bronze loads, quote files, published tables, the live board and the account of all records, on made-up rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pricelake.plans import corrections, reconciliation
from pricelake.plans.lake import Lake
from pricelake.sources.published import attach, publish
from pricelake.streaming import board, feeds, ticks


def _local(path):
    return path.split(":", 1)[-1]


def _message(offset, symbol, second, price, event_id=None, enqueued=None):
    at = f"2024-12-02T15:00:{second:02d}"
    value = json.dumps({"event_id": event_id or offset, "symbol": symbol, "event_ts": f"{at}Z", "price": price, "volume": 1})
    return (0, offset, dt.datetime.fromisoformat(enqueued or at), symbol, value)


def test_bronze_load_goes_on_after_a_stop(spark, scratch):
    """Records of files that arrive between runs, odd ones included, are stored once and as received."""
    raw, root = f"{scratch}/raw", f"{scratch}/bronze"
    at = dt.datetime(2024, 12, 2, 23, 59)

    def deliver(n):
        spark.createDataFrame([(f"h{n}.csv", k, line, at) for k, line in enumerate(["symbol,close\r", "", ' "A" ,1'], 1)],
                              feeds.LINE_SCHEMA).write.mode("append").parquet(f"{raw}/history_lines.parquet")
        spark.createDataFrame([(f"q{n}.json", at, body) for body in ["{bad"]], "file_path string, received_at timestamp, body string") \
            .write.mode("append").parquet(f"{raw}/quote_snapshots.parquet")
        spark.createDataFrame([(0, n, at, None, None)], ticks.MESSAGE_SCHEMA).write.mode("append").parquet(f"{raw}/tick_messages.parquet")

    for new in ([1, 2], [], [3]):
        for n in new:
            deliver(n)
        for query in feeds.load_feeds(spark, raw, root, files_per_batch=1):
            query.awaitTermination()
    found = feeds.read_records(spark, root).collect()
    assert len(found) == len(set(found)) == 15
    lines = {r.record_no: r.payload for r in found if r.source_path == "h2.csv"}
    assert lines == {1: "symbol,close\r", 2: "", 3: ' "A" ,1'} and {str(r.ingest_date) for r in found} == {"2024-12-02"}


QUOTES = {"a/X_1.json": '{\n "symbol": " X ",\n "price": 10.50, "other": 1}', "a/X_1_retry1.json": '{"symbol":"X","volume":1E3}',
          "b/^Y+_2.json": '{"symbol": "Y"', "b/blank.json": "\n", "b/Z_retry12.json": "{}[]", "b/_skip.json": "{}", ".hidden.json": "{}"}


def test_published_tables_are_replaced_and_found_again(spark, scratch):
    def table(*closes):
        return spark.createDataFrame([("A", dt.date(2024, 1 + k, 1), c) for k, c in enumerate(closes)],
                                     "symbol string, trade_date date, close int")

    publish(table(1, 2, 3), "trial.bars", scratch, "trade_date")
    publish(table(7), "trial.bars", scratch, "trade_date")
    assert [r.close for r in spark.sql("SELECT close FROM trial.bars").collect()] == [7]
    spark.sql("DROP VIEW trial.bars")  # as in a session that has no lasting catalog
    table(9).write.parquet(f"{scratch}/trial/bars/version=3")
    os.remove(_local(f"{scratch}/trial/bars/version=3/_SUCCESS"))  # a version that was never finished
    assert attach(spark, scratch) == ["trial.bars"]
    assert [r.close for r in spark.sql("SELECT close FROM trial.bars WHERE trade_month = '2024-01'").collect()] == [7]


@pytest.mark.parametrize("per_batch", [1, 10])
def test_board_does_not_depend_on_batches_or_order(spark, scratch, per_batch):
    messages = [_message(3, "A", 30, 12.5), _message(1, "A", 10, 10.0), _message(4, "A", 30, 99.0, event_id=3, enqueued="2024-12-02T16:00:00"),
                _message(2, "B", 20, 5.0), _message(5, "C", 1, 1.0), _message(6, "A", 40, -1.0)]
    for k, message in enumerate(messages):
        spark.createDataFrame([message], ticks.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    watchlist = spark.createDataFrame([("l", " a "), ("l", "A"), ("m", "A"), ("l", "B"), ("l", "D"), ("l", None)], "list_name string, symbol string")
    bars = spark.createDataFrame([("A", dt.date(2024, 11, 29), 10), ("A", dt.date(2024, 11, 28), 8), ("A", dt.date(2024, 12, 2), 50)],
                                 "symbol string, trade_date date, close int").withColumn("close", F.col("close").cast("decimal(18,4)"))
    topic = ticks.from_files(spark, f"{scratch}/topic", files_per_batch=per_batch)
    for _ in range(2):  # the second run has nothing new
        board.watch(topic, watchlist, bars, f"{scratch}/board", f"{scratch}/ck").awaitTermination()
    found = {(r.list_name, r.symbol): (float(r.last_price), r.prev_close and float(r.prev_close), r.change)
             for r in board.read_board(spark, f"{scratch}/board").collect()}
    assert found == {("l", "A"): (12.5, 10.0, 0.25), ("m", "A"): (12.5, 10.0, 0.25), ("l", "B"): (5.0, None, None)}


def test_a_lost_record_fails_by_the_name_of_its_feed(spark, data_dir, scratch):
    lake = Lake(spark, os.path.join(data_dir, "sf0.001"))
    quotes = next(feed for feed in reconciliation.feeds(lake) if feed.name == "quotes")
    name, *counts = reconciliation.account(spark, quotes, f"{scratch}/whole")
    assert name == "quotes" and counts[0] == sum(counts[1:]) > 0
    choose = quotes.choose
    lossy = reconciliation.Feed(**{**vars(quotes), "choose": lambda df: choose(df.where("symbol is null or price < 66"))})
    with pytest.raises(reconciliation.LostRecords, match="quotes"):
        reconciliation.account(spark, lossy, f"{scratch}/lossy")


def test_corrections_read_only_what_has_arrived_since(spark, data_dir, scratch):
    """The averages over all inputs, taken up in three batches, one of them twice."""
    base = os.path.join(data_dir, "sf0.001")
    cuts = [None, "2024-11-10 00:00:00", "2024-12-10 00:00:00", None]
    for k in (0, 1, 1, 2):
        corrections.take_up(spark, scratch, Lake(spark, base, since=cuts[k], before=cuts[k + 1]), str(k))
    found = corrections.read_averages(spark, scratch)
    want = Lake(spark, base).moving_averages("bars").select(*found.columns)
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0
