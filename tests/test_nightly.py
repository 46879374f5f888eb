"""The nightly run over small made-up feeds, stopped and taken up again."""

import datetime as dt
import json
import os

import pytest

from pricelake.plans import corrections, nightly
from pricelake.sources.raw import ARRIVAL_COLUMNS, table_path

HEADER = "symbol,trade_date,open,high,low,close,volume"


def _bar(day, close):
    return f"AAA,{day},{close},{close},{close},{close},100"


def _tables(spark, data_dir, folder):
    """Three nights: two bars and a bad one; a revised bar and a trade; the revision once more."""
    lines = {1: [HEADER, _bar("2024-02-28", 10), _bar("2024-02-29", 20), _bar("2024-02-27", -1)],
             2: [HEADER, _bar("2024-02-28", 12)], 4: [HEADER, _bar("2024-02-28", 12)]}
    trade = {"event_id": 1, "symbol": "BBB", "event_ts": "2024-03-01T15:00:00Z", "price": 5, "volume": 1}
    rows = {"history_lines": [{"file_path": f"history/AAA_daily_2024030{day}.csv", "file_modified_at": dt.datetime(2024, 3, day, 20),
                               "line_no": k + 1, "line": line} for day, of in lines.items() for k, line in enumerate(of)],
            "tick_messages": [{"topic_partition": 0, "topic_offset": 1, "enqueued_at": dt.datetime(2024, 3, 2, 9), "key": "BBB",
                               "value": json.dumps(trade)}]}
    for feed in ARRIVAL_COLUMNS:
        schema = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), feed)).schema
        values = [tuple(row.get(c) for c in schema.names) for row in rows.get(feed, [])]
        spark.createDataFrame(values, schema).write.parquet(table_path(folder, feed))


def test_a_night_that_stopped_is_finished_and_no_night_repeated(spark, data_dir, scratch, monkeypatch):
    _tables(spark, data_dir, f"{scratch}/raw")
    refresh = corrections.refresh_moving_averages

    def stops(spark, table, changed, bars, update):
        if update == "2024-03-02":  # the daily bars are replaced, the averages aren't
            raise KeyboardInterrupt
        refresh(spark, table, changed, bars, update)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(corrections, "refresh_moving_averages", stops)
        nightly.refresh_nights(spark, f"{scratch}/raw", f"{scratch}/lake")
    assert nightly.refresh_nights(spark, f"{scratch}/raw", f"{scratch}/lake") == ["2024-03-02", "2024-03-04"]
    assert nightly.refresh_nights(spark, f"{scratch}/raw", f"{scratch}/lake") == []

    log = [(r.arrival_date.day, *r[1:5], str(r.last_trade_date)) for r in nightly.read_log(spark, f"{scratch}/lake").orderBy("arrival_date").collect()]
    assert log == [(1, 4, 2, 0, 2, "2024-02-29"), (2, 3, 1, 1, 3, "2024-03-01"), (4, 2, 0, 0, 0, "2024-03-01")]
    averages = {(r.symbol, r.trade_date.day): r.ma_7 for r in corrections.read_averages(spark, f"{scratch}/lake").collect()}
    assert averages == {("AAA", 28): 12.0, ("AAA", 29): 16.0, ("BBB", 1): 5.0}
    bad = spark.read.parquet(f"{scratch}/lake/quarantine/bars").collect()
    assert [(str(r.trade_date), str(r.batch_id)) for r in bad] == [("2024-02-27", "2024-03-01")]
