"""A live board of the watched stocks: latest trade price and change against the last vendor close.

Every micro-batch of the tick topic updates the board. It holds one row per
watchlist entry whose stock has traded, whatever the order, size or repetition of
the batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.dedup import keep_latest
from pricelake.operators.metrics import simple_return
from pricelake.operators.responses import watchlist_entries
from pricelake.operators.silver import ticks_passing
from pricelake.sources.sinks import file_system, write_once
from pricelake.streaming.slots import start

BOARD = "list_name string, symbol string, last_ts timestamp, last_price decimal(18,4), prev_close decimal(18,4), change double"
LATEST = ("symbol string, event_ts timestamp, event_id bigint, price decimal(18,4), enqueued_at timestamp, "
          "topic_partition int, topic_offset bigint")


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """Each symbol's tick with the greatest (event_ts, event_id); of its deliveries, the first."""
    first_delivery = [-F.unix_micros("enqueued_at"), -F.col("topic_partition"), -F.col("topic_offset")]
    return keep_latest(ticks, ["symbol"], ["event_ts", "event_id", *first_delivery])


class UpdateBoard:
    """The micro-batch step: merges a batch's latest ticks into the stored ones and writes the board anew.

    ``entries`` are the distinct watchlist entries and ``closes`` the vendor closes
    (symbol, trade_date, close) of watched stocks. What is written per batch has a row
    per watched stock or entry. The folders of the batch before the last are deleted
    if this query wrote them.
    """

    def __init__(self, root: str, entries: DataFrame, closes: DataFrame):
        self.root, self.entries, self.closes = root, entries, closes
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        watched = self.entries.select("symbol").distinct()
        ticks = ticks_passing(batch).join(watched, "symbol", "left_semi").select(*[f.split()[0] for f in LATEST.split(", ")])
        if batch_id:
            ticks = ticks.unionByName(spark.read.schema(LATEST).parquet(f"{self.root}/latest/batch_id={batch_id - 1}"))
        self.write(latest_ticks(ticks), "latest", batch_id)
        latest = spark.read.schema(LATEST).parquet(f"{self.root}/latest/batch_id={batch_id}")
        before = (latest.join(self.closes, "symbol").where(F.col("trade_date") < F.to_date("event_ts"))
                  .groupBy("symbol").agg(F.max_by("close", "trade_date").alias("prev_close")))
        self.write(self.entries.join(latest, "symbol").join(before, "symbol", "left").select(
            "list_name", "symbol", F.col("event_ts").alias("last_ts"), F.col("price").alias("last_price"), "prev_close",
            simple_return(F.col("price"), F.col("prev_close")).alias("change")), "board", batch_id)
        while len(self.written) > 4:
            fs, old = file_system(spark, self.written.pop(0))
            fs.delete(old, True)

    def write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        if write_once(rows.coalesce(1), f"{self.root}/{name}", batch_id):
            self.written.append(f"{self.root}/{name}/batch_id={batch_id}")


def watch(messages: DataFrame, watchlist: DataFrame, bars: DataFrame, root: str, checkpoint: str,
          every: str | None = None) -> StreamingQuery:
    """Keep the board under ``root`` up to date with the tick topic.

    The watchlist and the closes of its stocks are stored as they are at the start;
    restart the query to take up new ones.
    """
    spark = messages.sparkSession
    entries = watchlist_entries(watchlist)
    closes = bars.join(entries.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "trade_date", "close")
    step = UpdateBoard(root, _kept(entries, spark, root), _kept(closes, spark, root))
    return start(messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint), every)


def _kept(df: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/start/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The board after the last finished batch; empty before the first."""
    fs, batches = file_system(spark, f"{root}/board/batch_id=*")
    done = [int(status.getPath().getName().partition("=")[2]) for status in fs.globStatus(batches) or []]
    if not done:
        return spark.createDataFrame([], BOARD)
    return spark.read.schema(BOARD).parquet(f"{root}/board/batch_id={max(done)}")
