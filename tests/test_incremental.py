"""Upserts into stored silver bars and refreshes of stored moving averages."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.operators import metrics as M
from pricelake.plans import incremental
from pricelake.plans.incremental import (
    MERGED_BAR_COLUMNS,
    apply_daily_batches,
    read_bars,
    refresh_moving_averages,
    replace_months,
    upsert_bars,
)
from pricelake.sources.sinks import MONTH_COLUMN, with_month, write_layer

SCHEMA = ("symbol string, trade_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
          "close decimal(18,4), volume bigint, source string, ingest_ts timestamp")


def _bar(sym, day, close, ingest_day, source="api", volume=100):
    c = Decimal(close)
    return (sym, day, c, c, c, c, volume, source, dt.datetime(2024, 3, ingest_day, 18))


def _local(path):
    return path.split(":", 1)[-1]


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.read.parquet(table).select(*MERGED_BAR_COLUMNS).collect())


def test_upsert_keeps_winners_and_is_idempotent(spark, scratch):
    table = f"{scratch}/silver_bars"
    jan2, feb1 = dt.date(2024, 1, 2), dt.date(2024, 2, 1)
    first = spark.createDataFrame([_bar("AAA", jan2, 10, 1), _bar("AAA", feb1, 20, 1, "csv")], SCHEMA)
    upsert_bars(spark, table, first)
    later = spark.createDataFrame([_bar("AAA", jan2, 11, 2), _bar("AAA", feb1, 20, 1, "api")], SCHEMA)
    upsert_bars(spark, table, later)
    after = _rows(spark, table)
    upsert_bars(spark, table, later)
    assert _rows(spark, table) == after
    got = {(r[0], r[1]): (r[5], r[7]) for r in after}
    assert got[("AAA", jan2)] == (Decimal("11.0000"), "api")
    assert got[("AAA", feb1)] == (Decimal("20.0000"), "api")
    older = spark.createDataFrame([_bar("AAA", jan2, 99, 1)], SCHEMA)
    upsert_bars(spark, table, older)
    assert _rows(spark, table) == after


def _daily(spark, rows):
    return spark.createDataFrame(
        [(s, d, Decimal(c), Decimal(c), Decimal(c), Decimal(c), 1) for s, d, c in rows],
        "symbol string, trade_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
        "close decimal(18,4), volume bigint")


def test_refresh_equals_recompute_and_leaves_other_months(spark, scratch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    before_rows = [("AAA", d, 10 + i) for i, d in enumerate(days)] + [("BBB", d, 50) for d in days]
    after_rows = [("AAA", d, 10 + i + (5 if d == dt.date(2024, 2, 10) else 0)) for i, d in enumerate(days)]
    after_rows += [("BBB", d, 50) for d in days]
    before, after = _daily(spark, before_rows), _daily(spark, after_rows)
    table = f"{scratch}/gold_ma"
    write_layer(with_month(M.moving_averages(before)), table, [MONTH_COLUMN])
    jan = _local(f"{table}/{MONTH_COLUMN}=2024-01")
    jan_files = {f: os.path.getmtime(os.path.join(jan, f)) for f in os.listdir(jan)}
    changed = spark.createDataFrame([("AAA", dt.date(2024, 2, 10))], "symbol string, trade_date date")
    refresh_moving_averages(spark, table, changed, after.where("symbol = 'AAA'"))
    got = sorted(tuple(r) for r in spark.read.parquet(table).drop(MONTH_COLUMN).collect())
    want = sorted(tuple(r) for r in M.moving_averages(after).collect())
    assert got == want
    assert {f: os.path.getmtime(os.path.join(jan, f)) for f in os.listdir(jan)} == jan_files
    assert spark.read.parquet(table).where(F.col("symbol") == "BBB").count() == len(days)


def _checked(spark, rows):
    """Bars with their failed rules; the last value of a row is one failed rule or None."""
    df = spark.createDataFrame([(*bar, [rule] if rule else []) for bar, rule in rows], f"{SCHEMA}, failed_rules array<string>")
    return df


def test_a_run_that_lost_a_month_halfway_is_repaired(spark, scratch, monkeypatch):
    table, days = f"{scratch}/silver_bars", [dt.date(2024, 1, 2), dt.date(2024, 2, 1)]
    first = [(_bar("AAA", d, 10, 1), None) for d in days]
    second = [(_bar("BBB", d, 20, 2), None) for d in days]
    apply_daily_batches(spark, table, _checked(spark, first), f"{scratch}/bad")

    def stops(spark, table, update):
        """As if Spark had stopped after it deleted the old files of January."""
        os.rename(_local(f"{table}/{MONTH_COLUMN}=2024-01"), _local(f"{scratch}/gone"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_put_in_place", stops)
        try:
            apply_daily_batches(spark, table, _checked(spark, first + second), f"{scratch}/bad")
        except KeyboardInterrupt:
            pass
    assert read_bars(spark, table).count() == 1
    # The next run brings more rows of the same day.
    more = [*first, *second, (_bar("CCC", days[0], 30, 2), None)]
    assert apply_daily_batches(spark, table, _checked(spark, more), f"{scratch}/bad") == ["2024-03-02"]
    assert sorted((r.symbol, r.trade_date) for r in read_bars(spark, table).collect()) == sorted((b[0], b[1]) for b, _ in more)


def test_applied_days_are_skipped_and_failing_rows_kept_apart(spark, scratch):
    table, jan2 = f"{scratch}/silver_bars", dt.date(2024, 1, 2)
    rows = [(_bar("AAA", jan2, 10, 1), None), (_bar("AAA", jan2, -1, 2), "price_positive"), (_bar("BBB", jan2, 5, 3), None)]
    assert apply_daily_batches(spark, table, _checked(spark, rows), f"{scratch}/bad") == [f"2024-03-0{d}" for d in (1, 2, 3)]
    assert apply_daily_batches(spark, table, _checked(spark, rows), f"{scratch}/bad") == []
    assert {(r.symbol, int(r.close)) for r in read_bars(spark, table).collect()} == {("AAA", 10), ("BBB", 5)}
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert [(r.symbol, str(r.ingest_date), r.failed_rules) for r in bad] == [("AAA", "2024-03-02", ["price_positive"])]


def test_an_update_leaves_no_working_files(spark, scratch):
    table = f"{scratch}/t"
    replace_months(spark, table, spark.createDataFrame([(1, "2024-01")], f"n int, {MONTH_COLUMN} string"))
    assert os.listdir(_local(f"{table}_merged")) == [] and len(os.listdir(_local(f"{table}_applied"))) >= 1
