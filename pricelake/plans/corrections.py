"""Gold daily bars and moving averages that follow late and revised arrivals.

The state under one folder is what has arrived so far: vendor bars, ticks and
quotes, one folder per batch of arrivals, and the gold tables built from them. A
new batch changes only days of stocks it has rows for. Their bars are put together
again from the stored rows of those days, and only the averages within reach of a
changed bar are computed anew. Raw inputs of earlier batches are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import silver as S
from pricelake.operators.bars import BAR_COLUMNS, OHLCV, daily_metrics_from_quotes, daily_metrics_from_ticks, unify_sources
from pricelake.operators.dedup import keep_latest
from pricelake.plans.incremental import (
    AVERAGE_SCHEMA,
    BAR_SCHEMA,
    MERGED_BAR_COLUMNS,
    bar_winner_order,
    finish_updates,
    is_applied,
    months_of,
    read_months,
    refresh_moving_averages,
    replace_months,
)
from pricelake.plans.lake import Lake
from pricelake.sources.raw import PARSED_FEEDS
from pricelake.sources.sinks import MONTH_COLUMN, file_system, with_month, write_once

KEY = ["symbol", "trade_date"]
TICK_SCHEMA = ("event_id bigint, symbol string, event_ts timestamp, price decimal(18,4), volume bigint, "
               "enqueued_at timestamp, topic_partition int, topic_offset bigint, trade_date date")
QUOTE_SCHEMA = ("symbol string, quote_ts timestamp, price decimal(18,4), volume bigint, received_at timestamp, "
                "file_path string, trade_date date")
DAILY_SCHEMA = ("symbol string, trade_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
                "close decimal(18,4), volume bigint")
CHANGE_SCHEMA = (f"{DAILY_SCHEMA}, {MONTH_COLUMN} string, before struct<open: decimal(18,4), high: decimal(18,4), "
                 "low: decimal(18,4), close: decimal(18,4), volume: bigint>")


def _arrived(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    fs, path = file_system(spark, folder)
    return spark.read.schema(schema).parquet(folder) if fs.exists(path) else spark.createDataFrame([], schema)


def take_up(spark: SparkSession, root: str, arrivals: Lake, batch: str, feeds: frozenset[str] = PARSED_FEEDS) -> None:
    """Store a batch of arrivals and bring the gold tables under ``root`` up to date with them.

    ``feeds`` names the raw tables that have rows in the batch. Taking up a batch
    again changes nothing, so a batch that stopped is just repeated.
    """
    if is_applied(spark, f"{root}/averages", batch):
        return
    if feeds - {"tick_messages", "quote_snapshots"}:
        bars = arrivals.vendor_candidates.select(*MERGED_BAR_COLUMNS)
        write_once(keep_latest(bars, KEY, bar_winner_order()), f"{root}/bars", batch)
    if "tick_messages" in feeds:
        ticks = S.first_ticks(arrivals.raw.tick_messages).withColumn("trade_date", F.to_date("event_ts"))
        # An event that an earlier batch delivered stays there, also if its copy says another time.
        known = _arrived(spark, f"{root}/ticks", f"{TICK_SCHEMA}, batch_id string").where(F.col("batch_id") != batch).select("event_id")
        write_once(ticks.join(known, "event_id", "left_anti"), f"{root}/ticks", batch)
    if "quote_snapshots" in feeds:
        quotes = S.latest_quotes(arrivals.raw.quote_snapshots).withColumn("trade_date", F.to_date("quote_ts"))
        write_once(quotes, f"{root}/quotes", batch)

    def new(name: str, schema: str) -> DataFrame:
        return _arrived(spark, f"{root}/{name}/batch_id={batch}", schema).select(*KEY)

    def of(name: str, schema: str) -> DataFrame:
        """All rows that have arrived for the days of stocks in the batch."""
        return _arrived(spark, f"{root}/{name}", schema).join(touched, KEY, "left_semi")

    touched = new("bars", BAR_SCHEMA).union(new("ticks", TICK_SCHEMA)).union(new("quotes", QUOTE_SCHEMA)).distinct()
    vendor = keep_latest(of("bars", BAR_SCHEMA), KEY, bar_winner_order())
    latest_quotes = keep_latest(of("quotes", QUOTE_SCHEMA), ["symbol", "quote_ts"], ["received_at", "file_path"])
    fresh = unify_sources(vendor.where("source = 'api'"), vendor.where("source = 'csv'"),
                          daily_metrics_from_ticks(of("ticks", TICK_SCHEMA)), daily_metrics_from_quotes(latest_quotes))
    _refresh(spark, root, with_month(fresh.select(*BAR_COLUMNS)), months_of(with_month(touched)), batch)


def _refresh(spark: SparkSession, root: str, fresh: DataFrame, months: list[str], batch: str) -> None:
    """Put ``fresh`` bars into the stored daily bars, then refresh the averages that a changed close reaches.

    Each bar is first stored beside the one it replaces, so a batch that is repeated
    after a stop still knows what it changes.
    """
    daily, averages = f"{root}/daily", f"{root}/averages"
    finish_updates(spark, daily)
    stored = read_months(spark, daily, months, DAILY_SCHEMA)
    write_once(fresh.join(stored.select(*KEY, F.struct(*OHLCV).alias("before")), KEY, "left"), f"{daily}_changes", batch)
    updates = spark.read.schema(CHANGE_SCHEMA).parquet(f"{daily}_changes/batch_id={batch}")
    fresh = updates.drop("before")
    replace_months(spark, daily, stored.join(fresh, KEY, "left_anti").unionByName(fresh), batch)
    changed = updates.where(F.col("before").isNull() | ~F.col("before.close").eqNullSafe(F.col("close"))).select(*KEY)
    bars = read_daily(spark, root).join(changed.select("symbol").distinct(), "symbol", "left_semi")
    refresh_moving_averages(spark, averages, changed, bars, batch)


def changes(spark: SparkSession, root: str, batch: str) -> tuple[DataFrame, DataFrame]:
    """What a batch touched: daily bars, each with the values ``before``, and the keys of averages that are new or differ."""
    return (spark.read.schema(CHANGE_SCHEMA).parquet(f"{root}/daily_changes/batch_id={batch}"),
            spark.read.parquet(f"{root}/averages_changes/batch_id={batch}"))


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The gold daily bars over all that has been taken up."""
    return _arrived(spark, f"{root}/daily", DAILY_SCHEMA).drop(MONTH_COLUMN)


def read_averages(spark: SparkSession, root: str) -> DataFrame:
    """The gold moving averages over all that has been taken up."""
    return _arrived(spark, f"{root}/averages", AVERAGE_SCHEMA).drop(MONTH_COLUMN)
