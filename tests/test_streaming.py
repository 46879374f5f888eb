"""Streaming jobs on a small made-up tick feed, one file per micro-batch.

One symbol on 2024-01-05, price equal to the event id, volume 1. The first
file repeats event 1; event 3 at 10:30 moves the watermark; event 5 arrives
at 10:40 for 10:01 and is late.
"""

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.streaming import corrections, quotes, ticks

TICKS = ("event_id bigint, symbol string, event_ts timestamp, price decimal(18,4), volume bigint, "
         "enqueued_at timestamp, topic_partition int, topic_offset bigint")

FILES = [
    [(1, "10:00:00", "10:00:01"), (1, "10:00:00", "10:00:02"), (2, "10:04:00", "10:04:01")],
    [(3, "10:30:00", "10:30:01")],
    [(4, "10:31:00", "10:31:01")],
    [(5, "10:01:00", "10:40:00")],
]


def _feed(spark, folder, files):
    offset = 0
    for i, events in enumerate(files):
        rows = []
        for event_id, ts, enq in events:
            value = json.dumps({"event_id": event_id, "symbol": "AAA", "event_ts": f"2024-01-05T{ts}Z",
                                "price": event_id, "volume": 1})
            rows.append((0, offset, dt.datetime.fromisoformat(f"2024-01-05T{enq}"), "AAA", value))
            offset += 1
        path = f"{folder}/f{i}"
        spark.createDataFrame(rows, ticks.MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000 + i, 1_000 + i))


def _local(path):
    return path.split(":", 1)[-1]


def test_silver_stream_and_window_bars(spark, scratch):
    root = _local(scratch)
    _feed(spark, f"{root}/feed", FILES)
    ticks.silver(ticks.from_files(spark, f"{root}/feed"), f"{root}/out", f"{root}/ck").awaitTermination()
    kept = sorted(r.event_id for r in ticks.read_kept(spark, f"{root}/out").collect())
    assert kept == [1, 2, 3, 4]
    late = ticks.read_late(spark, f"{root}/out").collect()
    assert [(r.event_id, r.lateness_us) for r in late] == [(5, 20 * 60 * 1_000_000)]
    ticks.bars(ticks.kept_stream(spark, f"{root}/out"), "5 minutes", f"{root}/bars", f"{root}/ckb").awaitTermination()
    bars = spark.read.parquet(f"{root}/bars").collect()
    assert len(bars) == 1
    b = bars[0]
    assert (b.w.start, b.open, b.close, b.n_ticks) == (dt.datetime(2024, 1, 5, 10, 0), 1, 2, 2)


def test_restart_adds_no_rows(spark, scratch):
    root = _local(scratch)
    _feed(spark, f"{root}/feed", FILES[:2])
    ticks.silver(ticks.from_files(spark, f"{root}/feed"), f"{root}/out", f"{root}/ck").awaitTermination()
    _feed(spark, f"{root}/feed2", FILES[2:])
    os.rename(f"{root}/feed2/f0", f"{root}/feed/f2")
    os.rename(f"{root}/feed2/f1", f"{root}/feed/f3")
    ticks.silver(ticks.from_files(spark, f"{root}/feed"), f"{root}/out", f"{root}/ck").awaitTermination()
    ticks.silver(ticks.from_files(spark, f"{root}/feed"), f"{root}/out", f"{root}/ck").awaitTermination()
    assert sorted(r.event_id for r in ticks.read_kept(spark, f"{root}/out").collect()) == [1, 2, 3, 4]


def test_result_does_not_depend_on_batching(spark, scratch):
    root = _local(scratch)
    _feed(spark, f"{root}/one", [sum(FILES, [])])
    ticks.silver(ticks.from_files(spark, f"{root}/one"), f"{root}/out", f"{root}/ck").awaitTermination()
    assert sorted(r.event_id for r in ticks.read_kept(spark, f"{root}/out").collect()) == [1, 2, 3, 4]
    assert [r.event_id for r in ticks.read_late(spark, f"{root}/out").collect()] == [5]


def test_a_minute_split_over_two_batches_keeps_each_event_once(spark, scratch):
    root = _local(scratch)
    _feed(spark, f"{root}/feed", [
        [(1, "10:00:00", "10:30:01"), (2, "10:30:00", "10:30:02")],
        [(1, "10:00:00", "10:30:03")],
    ])
    ticks.silver(ticks.from_files(spark, f"{root}/feed"), f"{root}/out", f"{root}/ck").awaitTermination()
    assert sorted(r.event_id for r in ticks.read_kept(spark, f"{root}/out").collect()) == [1, 2]


def test_a_batch_that_runs_again_leaves_its_silver_files(spark, scratch):
    root = _local(scratch)
    _feed(spark, f"{root}/feed", FILES[:1])
    batch = spark.read.schema(ticks.MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/feed")
    step = ticks.SilverTicks(f"{root}/out")
    step(batch, 0)
    before = sorted(os.listdir(f"{root}/out/silver/batch_id=0"))
    step(batch, 0)
    assert sorted(os.listdir(f"{root}/out/silver/batch_id=0")) == before


def test_quote_upsert_survives_a_lost_partition(spark, scratch):
    root = _local(scratch)
    body = json.dumps({"symbol": "AAA", "quote_ts": "2024-12-02T15:00:00Z", "price": "10", "volume": "5"})
    later = json.dumps({"symbol": "AAA", "quote_ts": "2024-12-02T15:05:00Z", "price": "11", "volume": "6"})
    step = quotes.UpsertQuotes(f"{root}/table", f"{root}/bad")
    rows = [[(f"q/{k}.json", dt.datetime(2024, 12, 2, 15, 5 * k + 1), b)] for k, b in enumerate([body, later])]
    for k, batch in enumerate(rows):
        step(spark.createDataFrame(batch, quotes.SNAPSHOT_SCHEMA), k)
    # As if the second batch had stopped after the old files of the day were deleted.
    os.rename(f"{root}/table/quote_date=2024-12-02", f"{root}/gone")
    step(spark.createDataFrame(rows[1], quotes.SNAPSHOT_SCHEMA), 1)
    assert [float(r.price) for r in quotes.read_silver_quotes(spark, f"{root}/table").orderBy("quote_ts").collect()] == [10, 11]


def test_late_ticks_correct_their_closed_day_once(spark, scratch):
    """Days: the 5th closes without event 5, the 8th is closed by the 9th, which stays open."""
    def tick(event_id, symbol, ts, enqueued):
        value = json.dumps({"event_id": event_id, "symbol": symbol, "event_ts": f"2024-01-{ts}Z", "price": event_id, "volume": 1})
        return (0, event_id, dt.datetime.fromisoformat(f"2024-01-{enqueued}"), symbol, value)

    messages = [tick(1, "AAA", "05T10:00:00", "05T10:00:01"), tick(2, "AAA", "08T10:00:00", "08T10:00:01"),
                tick(5, "AAA", "05T11:00:00", "08T10:30:00"), tick(6, "BBB", "05T11:00:00", "08T10:30:01"),
                tick(7, "AAA", "09T10:00:00", "09T10:00:01"), tick(8, "AAA", "09T09:00:00", "09T10:30:00")]
    root = _local(scratch)
    spark.createDataFrame(messages, ticks.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/feed")
    ticks.silver(ticks.from_files(spark, f"{root}/feed"), f"{root}/out", f"{root}/ck").awaitTermination()
    ticks.bars(ticks.kept_stream(spark, f"{root}/out"), "1 day", f"{root}/bars", f"{root}/ckb").awaitTermination()
    streamed = spark.read.parquet(f"{root}/bars").withColumn("trade_date", F.to_date("w.start"))

    def run(name):
        found = corrections.correct_daily_bars(spark, f"{root}/out", streamed, f"{root}/daily", name)
        return sorted((r.symbol, r.trade_date.day, int(r.close), r.n_ticks, r.streamed_n_ticks) for r in found.collect())

    first = [("AAA", 5, 5, 2, 1), ("BBB", 5, 6, 1, None)]
    assert run("one") == first
    assert run("two") == []
    assert run("one") == first
    bars = corrections.read_daily_bars(spark, f"{root}/daily").collect()
    assert sorted((r.symbol, r.trade_date.day, int(r.close)) for r in bars) == [("AAA", 5, 5), ("AAA", 8, 2), ("BBB", 5, 6)]


def test_a_bar_whose_only_tick_came_first_with_another_day_is_withdrawn(spark):
    late = spark.createDataFrame([(1, "AAA", dt.datetime(2024, 1, 4, 9), Decimal(10), 1, dt.datetime(2024, 1, 5, 10), 0, 1)], TICKS)
    kept = spark.createDataFrame([(1, "AAA", dt.datetime(2024, 1, 5, 10), Decimal(10), 1, dt.datetime(2024, 1, 5, 11), 0, 2)], TICKS)
    bars = spark.createDataFrame([("AAA", dt.date(2024, 1, 5), *[Decimal(10)] * 4, 1, 1)], corrections.BAR_SCHEMA)
    found = corrections.corrections(bars, kept, late, F.lit("2024-01-09").cast("timestamp"))
    assert sorted((r.trade_date.day, r.n_ticks, r.streamed_n_ticks) for r in found.collect()) == [(4, 1, None), (5, None, 1)]
