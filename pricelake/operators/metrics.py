"""Gold analytics over daily bars: returns, moving averages, volatility,
average volume and comparisons between stocks.

Every rolling metric is a window partitioned by ``symbol`` and ordered by
``trade_date``. After daily aggregation a symbol holds one row per trading
day, so a window partition is bounded by the length of the history, never by
trading activity. Metrics that share a window spec are computed in one
projection, which Catalyst plans as one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelake.functions import period_start


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def exact_mean(total: Column, n: Column) -> Column:
    """Exact decimal sum divided by the count, as double."""
    return F.try_divide(total, n.cast("decimal(20,0)")).cast("double")


def simple_return(close: Column, prev_close: Column) -> Column:
    """close / prev_close - 1, computed on decimals and given as double."""
    return (F.try_divide(close, prev_close) - F.lit(1)).cast("double")


def daily_returns(daily: DataFrame) -> DataFrame:
    """Return of each bar against the symbol's previous bar, whatever the gap."""
    prev = F.lag("close").over(_by_symbol())
    return daily.select("symbol", "trade_date", "close", prev.alias("prev_close")).withColumn(
        "daily_return", simple_return(F.col("close"), F.col("prev_close")))


def moving_averages(daily: DataFrame, windows: tuple[int, ...] = (7, 30), unit: str = "bars",
                    keep: tuple[str, ...] = ("close",)) -> DataFrame:
    """Trailing means of ``close`` including the current bar, and how many bars each used.

    ``unit="bars"`` counts bars (short windows at a symbol's start are averaged
    as they are); ``unit="calendar"`` counts calendar days, days without a bar
    counting for nothing. ``keep`` names the columns of ``daily`` to pass through.
    """
    cols = []
    for n in windows:
        if unit == "bars":
            w = _by_symbol().rowsBetween(1 - n, 0)
        elif unit == "calendar":
            w = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date")).rangeBetween(1 - n, 0)
        else:
            raise ValueError(f"unknown unit {unit!r}; use bars or calendar")
        total = F.sum("close").over(w)
        count = F.count("close").over(w)
        cols += [exact_mean(total, count).alias(f"ma_{n}"), count.cast("int").alias(f"n_{n}")]
    ordered = [c for n in windows for c in (f"ma_{n}",)] + [f"n_{n}" for n in windows]
    return daily.select("symbol", "trade_date", *keep, *cols).select("symbol", "trade_date", *keep, *ordered)


def daily_volatility(daily: DataFrame, window: int = 30) -> DataFrame:
    """Sample deviation of the last ``window`` returns, and the day's range relative to close.

    Not annualised. Returns are taken first, then the rolling deviation runs on
    the same partitioning, so the plan has a single exchange.
    """
    w = _by_symbol()
    with_ret = daily.select(
        "symbol", "trade_date", "high", "low", "close",
        simple_return(F.col("close"), F.lag("close").over(w)).alias("daily_return"))
    vol = F.stddev_samp("daily_return").over(w.rowsBetween(1 - window, 0))
    return with_ret.select(
        "symbol", "trade_date", vol.alias("volatility"),
        F.try_divide(F.col("high") - F.col("low"), F.col("close")).cast("double").alias("range_pct"))


def daily_analytics(daily: DataFrame, windows: tuple[int, ...] = (7, 30), vol_window: int = 30) -> DataFrame:
    """Close, return, moving averages and volatility of every bar in one pass."""
    w = _by_symbol()
    base = daily.select(
        "symbol", "trade_date", "close",
        simple_return(F.col("close"), F.lag("close").over(w)).alias("daily_return"),
        *[exact_mean(F.sum("close").over(w.rowsBetween(1 - n, 0)),
                     F.count("close").over(w.rowsBetween(1 - n, 0))).alias(f"ma_{n}") for n in windows],
    )
    return base.withColumn("volatility", F.stddev_samp("daily_return").over(w.rowsBetween(1 - vol_window, 0)))


def period_volatility(returns: DataFrame, period: str = "month") -> DataFrame:
    """Sample deviation of close and of daily return per symbol and period.

    Returns are computed before grouping, so a period's first return is against
    the previous period's last close.
    """
    return returns.groupBy("symbol", period_start("trade_date", period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.stddev_samp(F.col("close").cast("double")).alias("stddev_close"),
        F.stddev_samp("daily_return").alias("stddev_return"),
    )


def average_volume(daily: DataFrame, period: str = "month") -> DataFrame:
    """Mean daily volume per symbol and period, over days that have a bar."""
    return daily.groupBy("symbol", period_start("trade_date", period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.avg(F.col("volume").cast("double")).alias("avg_volume"),
    )


def comparison(daily: DataFrame, period: str = "month") -> DataFrame:
    """All stocks side by side per period: return, volatility and volume, ranked by return.

    Daily returns are computed in the same window pass that carries close and
    volume (a period's first return is against the previous period's last
    close), then one aggregate per (period, symbol). The period return is the
    last close over the first close, minus one; ranks are computed on values
    rounded to 6 decimals, equal values sharing a rank.
    """
    with_ret = daily.select(
        "symbol", "trade_date", "close", "volume",
        simple_return(F.col("close"), F.lag("close").over(_by_symbol())).alias("daily_return"))
    per = with_ret.groupBy(period_start("trade_date", period).alias("period_start"), "symbol").agg(
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.stddev_samp("daily_return").alias("stddev_return"),
        F.avg(F.col("volume").cast("double")).alias("avg_volume"),
    )
    ranked = per.select(
        "period_start", "symbol",
        simple_return(F.col("last_close"), F.col("first_close")).alias("period_return"),
        "stddev_return", "avg_volume")
    w = Window.partitionBy("period_start").orderBy(F.round("period_return", 6).desc())
    return ranked.withColumn("return_rank", F.rank().over(w).cast("int"))


def comparison_pairs(pairs: DataFrame, returns: DataFrame) -> DataFrame:
    """Correlation of daily returns for each pair, over the dates both have a return.

    ``pairs`` has ``symbol_a`` and ``symbol_b``. The returns of each side are
    joined by equi-joins: first on ``symbol_a``, then on (``symbol_b``,
    ``trade_date``), so the work grows with pairs times days and never with all
    symbol pairs. Pairs without common days keep ``n_days = 0``.
    """
    r = returns.where(F.col("daily_return").isNotNull()).select("symbol", "trade_date", "daily_return")
    a = r.select(F.col("symbol").alias("symbol_a"), "trade_date", F.col("daily_return").alias("x"))
    b = r.select(F.col("symbol").alias("symbol_b"), "trade_date", F.col("daily_return").alias("y"))
    both = pairs.join(a, "symbol_a").join(b, ["symbol_b", "trade_date"])
    stats = both.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    out = pairs.join(stats, ["symbol_a", "symbol_b"], "left")
    corr = F.when(F.col("n_days") >= 2, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return out.select(
        "symbol_a", "symbol_b",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
        corr.alias("correlation"))


def watchlist_pairs(entries: DataFrame) -> DataFrame:
    """Distinct symbol pairs sharing a list, ``symbol_a < symbol_b``.

    A list holds at most a few dozen entries, so the pairs of one list are
    bounded by the list's size, whatever the size of the data.
    """
    a = entries.select("list_name", F.col("symbol").alias("symbol_a"))
    b = entries.select("list_name", F.col("symbol").alias("symbol_b"))
    return (a.join(b, "list_name").where(F.col("symbol_a") < F.col("symbol_b"))
            .select("symbol_a", "symbol_b").distinct())


def watchlist_index(entries: DataFrame, returns: DataFrame) -> DataFrame:
    """Each list's equally weighted mean return per day, and its index level, which starts from 100.

    ``entries`` has distinct (list_name, symbol). Days on which no member has a
    return give no row. The running product sees one row per list and day.
    """
    daily = (entries.join(returns.where("daily_return is not null").select("symbol", "trade_date", "daily_return"), "symbol")
             .groupBy("list_name", "trade_date")
             .agg(F.count(F.lit(1)).alias("n_members"), F.avg("daily_return").alias("mean_return")))
    so_far = Window.partitionBy("list_name").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("index_level", 100 * F.product(1 + F.col("mean_return")).over(so_far))


def drawdowns(daily: DataFrame) -> DataFrame:
    """Each symbol's deepest fall of the close from a peak, and when the peak was reached again.

    Of equal falls the first counts, of equal peaks the latest. All but
    ``max_drawdown`` is null if no bar closed below an earlier one; without
    recovery yet, only ``recovery_date`` is.
    """
    so_far = _by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    peaks = daily.select("symbol", "trade_date", "close", F.max(F.struct("close", "trade_date")).over(so_far).alias("peak"))
    fall = F.try_divide(F.col("close"), F.col("peak.close")) - 1
    falls = peaks.select("symbol", "trade_date", "close", F.struct(fall.alias("fall"), "trade_date", "peak").alias("at"))
    deepest = falls.withColumn("low", F.min("at").over(Window.partitionBy("symbol")))
    regained = (F.col("trade_date") > F.col("low.trade_date")) & (F.col("close") >= F.col("low.peak.close"))
    found = deepest.groupBy("symbol").agg(F.first("low").alias("low"), F.min(F.when(regained, F.col("trade_date"))).alias("regained"))
    fell = F.col("low.fall") < 0
    return found.select("symbol", F.col("low.fall").cast("double").alias("max_drawdown"),
                        F.when(fell, F.col("low.peak.trade_date")).alias("peak_date"),
                        F.when(fell, F.col("low.peak.close")).alias("peak_close"),
                        F.when(fell, F.col("low.trade_date")).alias("trough_date"),
                        F.when(fell, F.col("regained")).alias("recovery_date"))
