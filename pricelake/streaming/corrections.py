"""Correct the streamed daily bars with the ticks that came too late for them.

The stream closes a day once and never opens it again, so a tick that arrives later
is missing from its bar. This batch job puts it in. It reads the late ticks and the
kept ticks of the days they belong to, never the topic.

The stored table holds the bars as published, by month. A row without values stands
for a streamed bar whose only ticks turned out to belong to another day; readers
skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.bars import daily_metrics_from_ticks
from pricelake.operators.dedup import keep_first
from pricelake.plans.incremental import finish_updates, months_of, read_months, replace_months
from pricelake.sources.sinks import MONTH_COLUMN, file_system, with_month, write_once
from pricelake.streaming.slots import final_watermark
from pricelake.streaming.ticks import DELIVERY_ORDER, KEPT_COLUMNS, TICK_WATERMARK, read_late

KEY = ["symbol", "trade_date"]
VALUES = ("open", "high", "low", "close", "volume", "n_ticks")
BAR_SCHEMA = ("symbol string, trade_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
              "close decimal(18,4), volume bigint, n_ticks bigint")
CORRECTION_COLUMNS = (*KEY, *VALUES, "streamed_close", "streamed_volume", "streamed_n_ticks")


def _stored(spark: SparkSession, table: str) -> DataFrame:
    fs, path = file_system(spark, table)
    return spark.read.schema(BAR_SCHEMA).parquet(table) if fs.exists(path) else spark.createDataFrame([], BAR_SCHEMA)


def _put(spark: SparkSession, table: str, bars: DataFrame) -> None:
    """Put ``bars`` in place of those with the same key; other months stay as they are."""
    fresh = with_month(bars.select(*KEY, *VALUES))
    kept = read_months(spark, table, months_of(fresh), BAR_SCHEMA).join(fresh, KEY, "left_anti")
    replace_months(spark, table, kept.unionByName(fresh))


def touched_ticks(kept: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(days of stocks that late ticks can change, the ticks that count on them).

    Of an event with late and kept deliveries, the first one counts, as in batch.
    Its deliveries may name different times, so the days of all of them are touched.
    """
    day = F.to_date("event_ts").alias("trade_date")
    columns = [*KEPT_COLUMNS, *DELIVERY_ORDER]
    events = late.select("event_id").distinct()
    deliveries = late.select(*columns).unionByName(kept.select(*columns).join(events, "event_id", "left_semi"))
    days = deliveries.select("symbol", day).distinct()
    counted = kept.select(*columns).join(events, "event_id", "left_anti").unionByName(keep_first(deliveries, ["event_id"], DELIVERY_ORDER))
    return days, counted.withColumn("trade_date", F.to_date("event_ts")).join(days, KEY, "left_semi").drop("trade_date")


def corrections(bars: DataFrame, kept: DataFrame, late: DataFrame, watermark: Column) -> DataFrame:
    """Bars of closed days that differ once late ticks are counted, beside the ``bars`` as they stand.

    A day is closed if it ended at or before ``watermark``. A bar that shouldn't be
    there at all is listed without values. Bars that are right give no row.
    """
    days, counted = touched_ticks(kept, late)
    closed = F.date_add("trade_date", 1).cast("timestamp") <= watermark
    complete = daily_metrics_from_ticks(counted).select(*KEY, F.struct(*VALUES).alias("_complete"))
    standing = bars.where("n_ticks is not null").join(days, KEY, "left_semi").select(*KEY, F.struct(*VALUES).alias("_bar"))
    return (complete.join(standing, KEY, "full_outer").where(closed & ~F.col("_complete").eqNullSafe(F.col("_bar")))
            .select(*KEY, *[F.col(f"_complete.{c}").alias(c) for c in VALUES],
                    *[F.col(f"_bar.{c}").alias(f"streamed_{c}") for c in ("close", "volume", "n_ticks")]))


def correct_daily_bars(spark: SparkSession, ticks: str, streamed: DataFrame, table: str, run: str) -> DataFrame:
    """Bring the stored ``table`` up to date with the stream and its late ticks; returns what was corrected.

    ``ticks`` is the folder of the silver tick stream, ``streamed`` the daily bars it
    has closed so far. Bars that the table lacks are added first. The corrections are
    kept under the table's name, by ``run``, before they are applied, so a run that
    stopped can be repeated under its name; a later run finds nothing more to correct
    unless other ticks have come in.
    """
    finish_updates(spark, table)
    _put(spark, table, streamed.join(_stored(spark, table), KEY, "left_anti"))
    kept = spark.read.parquet(f"{ticks}/silver")
    found = corrections(_stored(spark, table), kept, read_late(spark, ticks), final_watermark(spark, ticks, TICK_WATERMARK))
    write_once(found, f"{table}_corrections", run)
    found = spark.read.parquet(f"{table}_corrections/batch_id={run}")
    _put(spark, table, found)
    return found.select(*CORRECTION_COLUMNS)


def read_daily_bars(spark: SparkSession, table: str) -> DataFrame:
    """The daily bars of the tick stream as corrected so far."""
    return _stored(spark, table).where("n_ticks is not null").drop(MONTH_COLUMN)
