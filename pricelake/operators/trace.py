"""Joins between derived rows and the raw records around them: lineage, gaps, and the quotes behind trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ("open", "high", "low", "close", "volume")
KEY = ["symbol", "trade_date"]


def bar_lineage(bars: DataFrame, vendor: DataFrame, ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per raw record behind each daily bar: symbol, trade_date, source, source_path, record_no.

    ``bars`` are the unified bars. ``vendor`` has all passing vendor bars with their
    source, ingest_ts, source_path and line_no; ``ticks`` and ``quotes`` the kept
    ticks and quotes with their place in the topic and their file. A vendor bar
    comes from the records that were delivered last and have its values.
    """
    last = Window.partitionBy(*KEY)
    latest = vendor.withColumn("_last", F.max("ingest_ts").over(last)).where(F.col("ingest_ts").eqNullSafe(F.col("_last")))
    records = latest.select(*KEY, "source", *BAR_VALUES, "source_path", F.coalesce("line_no", F.lit(1)).cast("bigint").alias("record_no"))
    from_vendor = bars.join(records, [*KEY, "source", *BAR_VALUES])

    def built(source: str, time: str, path: str, number: F.Column) -> DataFrame:
        rows = ticks if source == "ticks" else quotes
        parts = rows.select("symbol", F.to_date(time).alias("trade_date"), F.col(path).cast("string").alias("source_path"),
                            number.cast("bigint").alias("record_no"))
        return bars.where(F.col("source") == source).join(parts, KEY)

    columns = [*KEY, "source", "source_path", "record_no"]
    return (from_vendor.select(*columns).distinct()
            .unionByName(built("ticks", "event_ts", "topic_partition", F.col("topic_offset")).select(*columns))
            .unionByName(built("quotes", "quote_ts", "file_path", F.lit(1)).select(*columns)))


def missing_bars(symbols: DataFrame, daily: DataFrame, years: int = 5, recent: int = 100) -> DataFrame:
    """The trading days without a bar of each symbol, counted by the feed that can fill them.

    The calendar is every day on which any stock has a bar, ``years`` back from the
    last. Its last ``recent`` days can come from the API, earlier ones from history
    files. Gaps are found between neighbouring bars, so no symbol is paired with
    every day.
    """
    last = daily.agg(F.max("trade_date").alias("_last"))  # one row
    dates = daily.select("trade_date").distinct().join(last).where(F.col("trade_date") > F.add_months("_last", -12 * years))
    # One row per trading day of the span, so a single task can number them.
    days = dates.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day"))
    size = days.agg(F.coalesce(F.max("day"), F.lit(0)).alias("size"))
    present = daily.join(symbols, "symbol", "left_semi").join(days, "trade_date").select("symbol", "day")
    ends = symbols.select("symbol").join(size).select("symbol", F.explode(F.array(F.lit(0), F.col("size") + 1)).alias("day"))
    before = F.lag("day").over(Window.partitionBy("symbol").orderBy("day"))
    gaps = present.union(ends).select("symbol", (before + 1).alias("start"), (F.col("day") - 1).alias("end")).where("start <= end").join(size)
    edge = F.greatest(F.col("size") - recent, F.lit(0))  # the last day that only history files have
    parts = F.array(F.struct(F.lit("csv").alias("feed"), F.col("start").alias("first"), F.least("end", edge).alias("last")),
                    F.struct(F.lit("api").alias("feed"), F.greatest("start", edge + 1).alias("first"), F.col("end").alias("last")))
    counts = (gaps.select("symbol", F.inline(parts)).where("first <= last").groupBy("symbol", "feed")
              .agg(F.sum(F.col("last") - F.col("first") + 1).cast("bigint").alias("n_missing"), F.min("first").alias("first"),
                   F.max("last").alias("last")))
    return (counts.join(days.select(F.col("day").alias("first"), F.col("trade_date").alias("first_missing")), "first")
            .join(days.select(F.col("day").alias("last"), F.col("trade_date").alias("last_missing")), "last")
            .select("symbol", "feed", "n_missing", "first_missing", "last_missing"))


def with_latest_quote(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each tick with the newest quote of its symbol that had been received by then.

    ``quotes`` has symbol, quote_ts, price, received_at and file_path. Ticks and
    quotes of a symbol and day are put in the order of time and the newest quote so
    far is carried along. What earlier days have left is one quote per symbol and
    day, so no task holds more than one day of a stock.
    """
    quote = F.struct("quote_ts", "received_at", "file_path", F.col("price").alias("quote_price"))
    received = quotes.select("symbol", F.col("received_at").alias("_at"), quote.alias("_quote"))
    none = F.lit(None).cast(received.schema["_quote"].dataType)
    tick = F.struct("event_id", "event_ts", "price")
    both = (received.withColumn("_tick", F.lit(None).cast(ticks.select(tick.alias("t")).schema["t"].dataType))
            .unionByName(ticks.select("symbol", F.col("event_ts").alias("_at"), none.alias("_quote"), tick.alias("_tick")))
            .withColumn("_day", F.to_date("_at")))
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (both.groupBy("symbol", "_day").agg(F.max("_quote").alias("_newest"))
            .select("symbol", "_day", F.max("_newest").over(earlier).alias("_left")))
    # Rows of the same instant count as one: a quote received with a trade is known to it.
    so_far = Window.partitionBy("symbol", "_day").orderBy("_at")
    known = both.withColumn("_known", F.max("_quote").over(so_far)).where("_tick is not null").join(days, ["symbol", "_day"])
    q = F.greatest("_known", "_left")
    return known.select("_tick.*", "symbol", q.alias("q")).select(
        "event_id", "symbol", "event_ts", "price", "q.quote_ts", "q.quote_price",
        (F.unix_micros("event_ts") - F.unix_micros("q.quote_ts")).alias("quote_age_us"),
        (F.col("price") - F.col("q.quote_price")).alias("price_gap"))
