"""Daily bars: built from ticks or quotes, unified across feeds, and trimmed.

Bars are keyed by (symbol, trade_date). Building them from ticks or quotes is
a grouped aggregate with partial (map-side) aggregation, so a heavily traded
symbol is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelake.functions import utc_date
from pricelake.operators.dedup import keep_latest
from pricelake.operators.silver import BAR_VALUE_ORDER

OHLCV = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("symbol", "trade_date", *OHLCV)


def daily_metrics_from_ticks(ticks: DataFrame) -> DataFrame:
    """Daily OHLCV per symbol from silver ticks.

    Open and close are the prices of the first and last tick by
    (event_ts, event_id); volume is summed.
    """
    seq = F.struct("event_ts", "event_id")
    return ticks.groupBy("symbol", utc_date("event_ts").alias("trade_date")).agg(
        F.min_by("price", seq).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", seq).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def daily_metrics_from_quotes(quotes: DataFrame) -> DataFrame:
    """Daily OHLCV per symbol from silver quotes.

    Quote volume is the day's running total, so the day's volume is the one of
    the last quote, never a sum.
    """
    return quotes.groupBy("symbol", utc_date("quote_ts").alias("trade_date")).agg(
        F.min_by("price", "quote_ts").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "quote_ts").alias("close"),
        F.max_by("volume", "quote_ts").alias("volume"),
        F.count(F.lit(1)).alias("n_quotes"),
    )


def daily_metrics(df: DataFrame, kind: str) -> DataFrame:
    """Daily OHLCV per symbol from silver ``ticks`` or ``quotes``; vendor ``bars`` pass through."""
    if kind == "ticks":
        return daily_metrics_from_ticks(df)
    if kind == "quotes":
        return daily_metrics_from_quotes(df)
    if kind == "bars":
        return df.select(*BAR_COLUMNS)
    raise ValueError(f"unknown kind {kind!r}; use ticks, quotes or bars")


def unify_sources(api_bars: DataFrame | None = None, history_bars: DataFrame | None = None,
                  tick_bars: DataFrame | None = None, quote_bars: DataFrame | None = None) -> DataFrame:
    """One bar per (symbol, trade_date) across the batch, micro-batch and streaming feeds.

    Vendor bars (API documents, history CSV) win over bars built from ticks,
    which win over bars built from quotes. Between vendor bars the latest
    ``ingest_ts`` wins, then the greatest (close, volume, open, high, low),
    then ``api`` before ``csv``.
    """
    parts = []
    for df, source in ((api_bars, "api"), (history_bars, "csv")):
        if df is not None:
            parts.append(df.select(*BAR_COLUMNS, "ingest_ts", F.lit(source).alias("source")))
    for df, source in ((tick_bars, "ticks"), (quote_bars, "quotes")):
        if df is not None:
            parts.append(df.select(*BAR_COLUMNS, F.lit(None).cast("timestamp").alias("ingest_ts"),
                                   F.lit(source).alias("source")))
    if not parts:
        raise ValueError("no feed given")
    candidates = parts[0]
    for p in parts[1:]:
        candidates = candidates.unionByName(p)
    rank = F.when(F.col("source").isin("api", "csv"), 3).when(F.col("source") == "ticks", 2).otherwise(1)
    order = [rank, F.col("ingest_ts"), *[F.col(c) for c in BAR_VALUE_ORDER], F.col("source") == "api"]
    return keep_latest(candidates, ["symbol", "trade_date"], order).select(*BAR_COLUMNS, "source")


def latest_bars(bars: DataFrame, n: int = 100) -> DataFrame:
    """Each symbol's ``n`` most recent bars, ranked 1 for the latest.

    The rank filter is planned as a per-partition group limit before the
    window, so at most ``n`` rows per symbol reach the final sort.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    ranked = bars.select("symbol", "trade_date", "close", "volume", "source",
                         F.row_number().over(w).alias("bar_rank"))
    return ranked.where(F.col("bar_rank") <= n)


def latest_bars_full(bars: DataFrame, n: int) -> DataFrame:
    """Each symbol's ``n`` most recent bars with all their columns (a per-symbol group limit)."""
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    return bars.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def history_window(bars: DataFrame, years: int = 5, as_of=None) -> DataFrame:
    """Bars in the span ``(as_of - years, as_of]``, months counted on the calendar.

    Without ``as_of``, the greatest trade date of ``bars`` is used, evaluated as
    a scalar subquery rather than collected to the Spark driver.
    """
    if as_of is None:
        as_of_col = bars.select(F.max("trade_date")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("date")
    return bars.where((F.col("trade_date") <= as_of_col)
                      & (F.col("trade_date") > F.add_months(as_of_col, -12 * years)))
