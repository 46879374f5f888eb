"""The flow as a scheduler runs it: each night takes up what arrived that day.

A night stores its failing records in quarantine, brings the stored silver and gold
tables up to date (see :mod:`pricelake.plans.corrections`) and then writes its line
in the log, which marks it as finished. A run that stopped goes on with the night it
was in; finished nights are never repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelake.operators import silver as S
from pricelake.operators.bars import OHLCV
from pricelake.plans import corrections
from pricelake.plans.lake import Lake
from pricelake.sources.landing import is_visible
from pricelake.sources.raw import ARRIVAL_COLUMNS, RawTables, arrival_time
from pricelake.sources.sinks import file_system, write_once

LOG_COLUMNS = ("arrival_date", "n_records", "n_new_bars", "n_changed_bars", "n_averages_changed", "last_trade_date")


def arrivals(raw: RawTables) -> DataFrame:
    """Rows that arrived per ``arrival_date`` and ``feed``. Hidden landed files don't count; those without a stamp have no date."""
    def of(feed: str) -> DataFrame:
        rows = raw.read(feed)
        rows = rows.where(is_visible(F.col("path"))) if feed == "landing_files" else rows
        return (rows.groupBy(F.to_date(arrival_time(feed)).alias("arrival_date")).agg(F.count(F.lit(1)).alias("n_records"))
                .withColumn("feed", F.lit(feed)))

    return reduce(DataFrame.unionByName, map(of, ARRIVAL_COLUMNS))


def _quarantine(lake: Lake, root: str, night: str, feeds: frozenset[str]) -> None:
    """Store the night's failing records with the rules they fail."""
    if feeds - {"tick_messages", "quote_snapshots"}:
        write_once(lake.checked_vendor_bars.where(F.size("failed_rules") > 0), f"{root}/quarantine/bars", night)
    if "tick_messages" in feeds:
        write_once(S.quarantine_ticks(lake.raw.tick_messages), f"{root}/quarantine/ticks", night)
    if "quote_snapshots" in feeds:
        write_once(S.quarantine_quotes(lake.raw.quote_snapshots), f"{root}/quarantine/quotes", night)


def refresh_nights(spark: SparkSession, base: str, root: str, until: str | None = None) -> list[str]:
    """Take up every date of arrival that isn't finished yet, oldest first; returns those dates.

    ``until`` is the last date to take up. Give it where rows of today may still come
    in, since a finished date is not looked at again. Landed files without a stamp
    belong to the first date. One row per date and feed reaches the Spark driver.
    """
    counts = arrivals(RawTables(spark, base)).collect()
    dates = sorted({str(r.arrival_date) for r in counts if r.arrival_date})
    taken = []
    for k, night in enumerate(dates):
        fs, line = file_system(spark, f"{root}/log/batch_id={night}")
        if fs.exists(line) or (until and night > until):
            continue
        own = [r for r in counts if str(r.arrival_date) == night or (k == 0 and r.arrival_date is None)]
        feeds = frozenset(r.feed for r in own)
        following = f"{dates[k + 1]} 00:00:00" if k + 1 < len(dates) else None
        lake = Lake(spark, base, since=f"{night} 00:00:00" if k else None, before=following, unstamped=k == 0)
        _quarantine(lake, root, night, feeds)
        corrections.take_up(spark, root, lake, night, feeds)
        bars, averages = corrections.changes(spark, root, night)
        report = bars.agg(F.count_if(F.col("before").isNull()).alias("n_new_bars"),
                          F.count_if(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.struct(*OHLCV))).alias("n_changed_bars"),
                          F.max("trade_date").alias("last_bar"))
        report = report.join(averages.agg(F.count(F.lit(1)).alias("n_averages_changed")))  # one row each
        write_once(report.withColumn("n_records", F.lit(sum(r.n_records for r in own)).cast("bigint")), f"{root}/log", night)
        taken.append(night)
    return taken


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """What each finished night changed, and the last trading day known after it."""
    nights = Window.orderBy("arrival_date")  # one row per night
    log = spark.read.parquet(f"{root}/log").withColumn("arrival_date", F.col("batch_id").cast("date"))
    return log.withColumn("last_trade_date", F.max("last_bar").over(nights)).select(*LOG_COLUMNS)
