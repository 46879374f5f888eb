"""Coverage, gap filling and reconciliation of daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelake.operators.dedup import keep_latest
from pricelake.operators.silver import BAR_VALUE_ORDER


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Every date on which any symbol has a bar.

    Its size is bounded by the number of days the data spans (about 260 a
    year), not by the number of bars.
    """
    return bars.select("trade_date").distinct()


def carry_forward_closes(bars: DataFrame) -> DataFrame:
    """Each symbol's close on every calendar date from its first to its last bar.

    A date without a bar takes the latest earlier close (``filled``). Each
    symbol's span is expanded with ``sequence`` and kept to trading dates by an
    equi-join with the calendar; the carry is a window by symbol.
    """
    spans = bars.groupBy("symbol").agg(F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last"))
    days = spans.select("symbol", F.explode(F.sequence("_first", "_last")).alias("trade_date"))
    grid = days.join(trading_calendar(bars), "trade_date", "left_semi")
    with_close = grid.join(bars.select("symbol", "trade_date", "close"), ["symbol", "trade_date"], "left")
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return with_close.select(
        "symbol", "trade_date",
        F.last("close", ignorenulls=True).over(w).alias("close"),
        F.col("close").isNull().alias("filled"),
    )


def symbol_history_coverage(bars: DataFrame, years: int = 5) -> DataFrame:
    """Per symbol: span of its bars, bar count, trading dates missing inside the span,
    and whether the history reaches back ``years`` from the latest date of all bars.

    Missing dates are counted from calendar positions: the trading dates
    between a symbol's first and last bar are the difference of their positions
    in the calendar, plus one. The work is one row per symbol; only the
    calendar (one row per trading date) is numbered, and its latest date found,
    by one window over all of it.
    """
    whole = Window.partitionBy()
    calendar = trading_calendar(bars).select(
        "trade_date", F.row_number().over(whole.orderBy("trade_date")).alias("_pos"),
        F.max("trade_date").over(whole).alias("_newest"))
    spans = bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    first = calendar.select(F.col("trade_date").alias("first_date"), F.col("_pos").alias("_p0"), "_newest")
    last = calendar.select(F.col("trade_date").alias("last_date"), F.col("_pos").alias("_p1"))
    return spans.join(first, "first_date").join(last, "last_date").select(
        "symbol", "first_date", "last_date", "n_bars",
        (F.col("_p1") - F.col("_p0") + 1 - F.col("n_bars")).cast("bigint").alias("n_missing"),
        (F.col("first_date") <= F.add_months(F.col("_newest"), -12 * years)).alias("full_five_years"),
    )


def bar_source_coverage(unified: DataFrame) -> DataFrame:
    """Per trading date and feed: how many symbols' bars come from that feed, and their share."""
    counts = unified.groupBy("trade_date", "source").agg(F.count(F.lit(1)).alias("n_symbols"))
    total = F.sum("n_symbols").over(Window.partitionBy("trade_date"))
    return counts.select("trade_date", "source", "n_symbols",
                         (F.col("n_symbols") / total).cast("double").alias("share"))


def vendor_feed_reconciliation(api_bars: DataFrame, csv_bars: DataFrame) -> DataFrame:
    """Stock-days delivered by both vendor feeds, with their close and volume side by side."""
    cols = ("open", "high", "low", "close", "volume")
    a = api_bars.select("symbol", "trade_date", *[F.col(c).alias(f"api_{c}") for c in cols])
    c = csv_bars.select("symbol", "trade_date", *[F.col(c).alias(f"csv_{c}") for c in cols])
    j = a.join(c, ["symbol", "trade_date"])
    same = F.lit(True)
    for col in cols:
        same = same & F.col(f"api_{col}").eqNullSafe(F.col(f"csv_{col}"))
    return j.select(
        "symbol", "trade_date", "api_close", "csv_close", "api_volume", "csv_volume",
        (F.col("api_close") - F.col("csv_close")).alias("close_diff"),
        same.alias("same_bar"),
    )


def feed_divergence(tick_bars: DataFrame, quote_bars: DataFrame) -> DataFrame:
    """Stock-days with bars from both live feeds, ticks against quotes.

    Quote volume is the poller's running total at its last slot, so a volume
    gap is expected; a close gap shows the two feeds disagreeing on the day's
    last price.
    """
    t = tick_bars.select("symbol", "trade_date", F.col("close").alias("tick_close"),
                         F.col("volume").alias("tick_volume"))
    q = quote_bars.select("symbol", "trade_date", F.col("close").alias("quote_close"),
                          F.col("volume").alias("quote_volume"))
    return t.join(q, ["symbol", "trade_date"]).select(
        "symbol", "trade_date", "tick_close", "quote_close",
        (F.col("tick_close") - F.col("quote_close")).alias("close_diff"),
        F.try_divide(F.col("tick_close") - F.col("quote_close"), F.col("quote_close")).cast("double")
        .alias("close_diff_pct"),
        "tick_volume", "quote_volume")


def revised_bars(candidates: DataFrame) -> DataFrame:
    """Stock-days whose vendor deliveries carry more than one distinct bar.

    ``candidates`` are passing vendor bars before deduplication. Two aggregation
    levels: distinct versions per stock-day first (combined map-side), then
    the count of versions, the ingestion span and the winning close.
    """
    ohlcv = ["open", "high", "low", "close", "volume"]
    versions = candidates.groupBy("symbol", "trade_date", *ohlcv).agg(
        F.min("ingest_ts").alias("first_ts"), F.max("ingest_ts").alias("last_ts"))
    winner = F.max(F.struct(F.col("last_ts"), *[F.col(c) for c in BAR_VALUE_ORDER]))
    per_day = versions.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("first_ts").alias("first_ingest_ts"),
        F.max("last_ts").alias("last_ingest_ts"),
        winner.getField("close").alias("kept_close"),
    )
    return per_day.where(F.col("n_versions") >= 2)


def latest_per_symbol(df: DataFrame) -> DataFrame:
    """Each symbol's row with the greatest ``trade_date``."""
    return keep_latest(df, ["symbol"], ["trade_date"])


def bar_versions(candidates: DataFrame) -> DataFrame:
    """Every version of each bar with the time from and until which it was the latest.

    ``candidates`` are checked bars before deduplication. Of bars delivered at
    the same time, the one with the greatest (close, volume, open, high, low)
    counts. A delivery that changes no value starts no version. ``valid_to`` is
    null for the current version, ``valid_from`` for one without a known time.
    """
    values = F.struct("close", "volume", "open", "high", "low")
    states = candidates.groupBy("symbol", "trade_date", "ingest_ts").agg(F.max(values).alias("bar"))
    by_time = Window.partitionBy("symbol", "trade_date").orderBy(F.col("ingest_ts").asc_nulls_first())
    changed = states.withColumn("_before", F.lag("bar").over(by_time)).where(~F.col("bar").eqNullSafe(F.col("_before")))
    return changed.withColumn("valid_to", F.lead("ingest_ts").over(by_time)).select(
        "symbol", "trade_date", F.col("ingest_ts").alias("valid_from"), "valid_to",
        "bar.open", "bar.high", "bar.low", "bar.close", "bar.volume")
