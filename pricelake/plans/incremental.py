"""Incremental maintenance of stored tables: upserts of daily vendor bars into
silver, and refreshes of gold moving averages after late corrections.

Stored tables are Parquet, partitioned by month of ``trade_date``. An update reads
only the months it touches, stores their new rows beside the table, and only then
replaces the months. If it stops halfway, the next update first finishes it from
the stored rows. Beside a table ``t`` lie ``t_merged``, the rows of an update under
way, and ``t_applied``, an empty file for each update that was finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelake.operators import metrics as M
from pricelake.operators.dedup import keep_latest
from pricelake.operators.silver import BAR_VALUE_ORDER
from pricelake.session import run_dir
from pricelake.sources.sinks import MONTH_COLUMN, file_system, with_month, write_once

MERGED_BAR_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume", "source", "ingest_ts")
BAR_SCHEMA = ("symbol string, trade_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
              "close decimal(18,4), volume bigint, source string, ingest_ts timestamp")


def bar_winner_order() -> list:
    """A stored bar is replaced only by a later delivery, then greater values, then ``api`` over ``csv``."""
    return [F.col("ingest_ts"), *[F.col(c) for c in BAR_VALUE_ORDER], F.col("source") == "api"]


def is_applied(spark: SparkSession, table: str, update: str) -> bool:
    """Whether an update of the table was finished."""
    fs, mark = file_system(spark, f"{table}_applied/{update}")
    return fs.exists(mark)


def _put_in_place(spark: SparkSession, table: str, update: str) -> None:
    rows = spark.read.parquet(f"{table}_merged/batch_id={update}")
    rows.write.mode("overwrite").partitionBy(MONTH_COLUMN).option("partitionOverwriteMode", "dynamic").parquet(table)
    fs, mark = file_system(spark, f"{table}_applied/{update}")
    fs.create(mark).close()


def finish_updates(spark: SparkSession, table: str) -> None:
    """Finish an update of the table that stopped while it replaced months."""
    fs, stored = file_system(spark, f"{table}_merged/batch_id=*")
    for status in fs.globStatus(stored) or []:
        update = status.getPath().getName().removeprefix("batch_id=")
        if not is_applied(spark, table, update):
            _put_in_place(spark, table, update)


def replace_months(spark: SparkSession, table: str, rows: DataFrame, update: str | None = None) -> None:
    """Replace the months present in ``rows``, which hold the months' full new content."""
    update = update or uuid.uuid4().hex
    written = write_once(rows, f"{table}_merged", update)
    _put_in_place(spark, table, update)
    if written:
        fs, merged = file_system(spark, f"{table}_merged/batch_id={update}")
        fs.delete(merged, True)


def months_of(rows: DataFrame) -> list[str]:
    """The months in ``rows``, at most as many as the history is long."""
    return [r[0] for r in rows.select(MONTH_COLUMN).distinct().collect()]


def read_months(spark: SparkSession, table: str, months: list[str], schema: str) -> DataFrame:
    """The rows of some months of a stored table, none if the table doesn't exist yet."""
    fs, path = file_system(spark, table)
    if not fs.exists(path):
        return spark.createDataFrame([], f"{schema}, {MONTH_COLUMN} string")
    return spark.read.schema(f"{schema}, {MONTH_COLUMN} string").parquet(table).where(F.col(MONTH_COLUMN).isin(months))


def upsert_bars(spark: SparkSession, table: str, incoming: DataFrame, update: str | None = None,
                months: list[str] | None = None) -> None:
    """Upsert passing vendor bars into the stored silver bars table by (symbol, trade_date)."""
    finish_updates(spark, table)
    inc = with_month(incoming.select(*MERGED_BAR_COLUMNS))
    stored = read_months(spark, table, months_of(inc) if months is None else months, BAR_SCHEMA)
    merged = keep_latest(stored.unionByName(inc), ["symbol", "trade_date"], bar_winner_order())
    replace_months(spark, table, merged.select(*MERGED_BAR_COLUMNS, MONTH_COLUMN), update)


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    """The stored silver bars; none if no batch had any."""
    fs, path = file_system(spark, table)
    rows = spark.read.schema(BAR_SCHEMA).parquet(table) if fs.exists(path) else spark.createDataFrame([], BAR_SCHEMA)
    return rows.drop(MONTH_COLUMN)


def apply_daily_batches(spark: SparkSession, table: str, checked: DataFrame, quarantine: str) -> list[str]:
    """Apply each ingestion day's checked bars to the table, oldest first; returns the days applied.

    ``checked`` has the silver bar columns and ``failed_rules``. Rows that fail go to
    the ``quarantine`` folder of their day. A day is applied again only if its rows
    have changed since, so a run after a stop goes on where that one ended, and a
    nightly run adds its own day. A batch is a day's rows; what reaches the Spark
    driver is one row per day.
    """
    staged_path = f"{run_dir(spark, 'bar_batches')}/staged"
    checked.withColumn("_day", F.to_date("ingest_ts").cast("string")).write.partitionBy("_day").parquet(staged_path)
    staged = spark.read.schema(checked.schema.add("_day", "string")).parquet(staged_path)
    failing = F.size("failed_rules") > 0
    content = F.sum(F.xxhash64(*checked.columns).cast("decimal(38,0)"))
    month = F.date_format("trade_date", "yyyy-MM")
    days = (staged.groupBy("_day").agg(F.count(F.lit(1)).alias("n"), F.sha2(content.cast("string"), 256).alias("content"),
                                       F.count_if(failing).alias("failing"), F.collect_set(F.when(~failing, month)).alias("months"))
            .orderBy(F.col("_day").asc_nulls_first()).collect())
    applied = []
    for day in days:
        update = f"{day['_day']}-{day['n']}-{day['content'][:16]}"
        if is_applied(spark, table, update):
            continue
        rows = staged.where(F.col("_day").eqNullSafe(F.lit(day["_day"]))).drop("_day")
        if day["failing"]:
            rows.where(failing).write.mode("overwrite").parquet(f"{quarantine}/ingest_date={day['_day']}")
        upsert_bars(spark, table, rows.where(~failing), update, day["months"])
        applied.append(day["_day"])
    return applied


# --- late corrections of gold moving averages -----------------------------------------

def changed_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """(symbol, trade_date) whose close differs between two versions of the daily bars, or that are new."""
    b = before.select("symbol", "trade_date", F.col("close").alias("_b"))
    a = after.select("symbol", "trade_date", F.col("close").alias("_a"))
    j = a.join(b, ["symbol", "trade_date"], "full_outer")
    return j.where(~F.col("_a").eqNullSafe(F.col("_b"))).select("symbol", "trade_date")


def affected_rows(daily: DataFrame, changed: DataFrame, reach: int = 30) -> DataFrame:
    """Rows of ``daily`` whose trailing ``reach``-bar window holds a changed bar.

    Only symbols with a change are read; for each bar, the index of the last
    changed bar at or before it comes from a running maximum over the symbol's
    bars, so a row is affected when it lies fewer than ``reach`` bars after a
    change.
    """
    syms = changed.select("symbol").distinct()
    own = daily.join(syms, "symbol", "left_semi")
    flagged = own.join(changed.withColumn("_chg", F.lit(True)), ["symbol", "trade_date"], "left")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    idx = flagged.withColumn("_i", F.row_number().over(w))
    last = F.max(F.when(F.col("_chg"), F.col("_i"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return idx.withColumn("_last", last).where(
        F.col("_last").isNotNull() & (F.col("_i") - F.col("_last") < reach)).select("symbol", "trade_date")


AVERAGE_SCHEMA = "symbol string, trade_date date, close decimal(18,4), ma_7 double, ma_30 double, n_7 int, n_30 int"


def refresh_moving_averages(spark: SparkSession, table: str, changed: DataFrame, bars: DataFrame, update: str | None = None) -> None:
    """Bring a stored moving-average table up to date with ``changed`` bars (symbol, trade_date).

    ``bars`` has all daily bars of the symbols that changed; other symbols' rows are
    carried over. The months that hold affected rows are replaced whole. The rows that
    are new or differ from the stored ones are first written to ``<table>_changes``,
    by ``update``.
    """
    finish_updates(spark, table)
    update = update or uuid.uuid4().hex
    key, values = ["symbol", "trade_date"], ["close", "ma_7", "ma_30", "n_7", "n_30"]
    affected = affected_rows(bars, changed)
    again = M.moving_averages(bars, (7, 30), "bars").join(affected, key, "left_semi")
    write_once(with_month(again), f"{table}_again", update)
    fresh = spark.read.schema(f"{AVERAGE_SCHEMA}, {MONTH_COLUMN} string").parquet(f"{table}_again/batch_id={update}")
    stored = read_months(spark, table, months_of(fresh), AVERAGE_SCHEMA)
    old = stored.select(*key, F.struct(*values).alias("_old"))
    write_once(fresh.join(old, key, "left").where(~F.struct(*values).eqNullSafe(F.col("_old"))).select(*key), f"{table}_changes", update)
    replace_months(spark, table, stored.join(fresh, key, "left_anti").unionByName(fresh), update)
