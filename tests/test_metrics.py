"""Gold metrics on a small hand-made set of daily bars.

Dates are 2, 3, 4, 5, 8, 9, 10 and 11 January 2024 (a weekend in between).
AAA closes 10..17 with volume 100..800; BBB is flat at 20 and misses the 4th;
CCC closes 20, 22, .. 34 (the same returns as AAA); DDD has one bar.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake.operators import metrics as M
from pricelake.operators.coverage import carry_forward_closes, symbol_history_coverage

DATES = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10, 11)]


def _bars(spark):
    rows = []
    for i, d in enumerate(DATES):
        rows.append(("AAA", d, 10 + i, 100 * (i + 1)))
        if d.day != 4:
            rows.append(("BBB", d, 20, 50))
        rows.append(("CCC", d, 20 + 2 * i, 10))
    rows.append(("DDD", dt.date(2024, 1, 11), 5, 1))
    out = [(s, d, Decimal(c) - Decimal("0.5"), Decimal(c) + 1, Decimal(c) - 1, Decimal(c), v) for s, d, c, v in rows]
    return spark.createDataFrame(out, "symbol string, trade_date date, open decimal(18,4), high decimal(18,4), "
                                      "low decimal(18,4), close decimal(18,4), volume bigint")


def _on(df, day=11):
    return {r.symbol: r for r in df.where(f"trade_date = '2024-01-{day:02d}'").collect()}


def test_moving_averages(spark):
    bars = _bars(spark)
    by_bars = _on(M.moving_averages(bars, (7, 30), "bars"))
    by_days = _on(M.moving_averages(bars, (7, 30), "calendar"))
    assert {s: r.ma_7 for s, r in by_bars.items()} == {"AAA": 14, "BBB": 20, "CCC": 28, "DDD": 5}
    assert {s: r.ma_30 for s, r in by_bars.items()} == {"AAA": 13.5, "BBB": 20, "CCC": 27, "DDD": 5}
    assert {s: r.ma_7 for s, r in by_days.items()} == {"AAA": 15, "BBB": 20, "CCC": 30, "DDD": 5}
    assert by_bars["AAA"].n_7 == 7 and by_days["AAA"].n_7 == 5


def test_returns_and_volatility(spark):
    bars = _bars(spark)
    ret = _on(M.daily_returns(bars))
    assert ret["AAA"].daily_return == pytest.approx(0.0625)
    assert ret["DDD"].daily_return is None
    vol = _on(M.daily_volatility(bars))
    assert vol["AAA"].volatility == pytest.approx(0.013462, abs=1e-6)
    assert vol["BBB"].volatility == 0 and vol["DDD"].volatility is None
    assert vol["CCC"].range_pct == pytest.approx(0.058824, abs=1e-6)
    assert vol["DDD"].range_pct == pytest.approx(0.4)


def test_later_bars_never_change_earlier_averages(spark):
    bars = _bars(spark)
    full = {(r.symbol, r.trade_date): r for r in M.moving_averages(bars).collect()}
    cut = {(r.symbol, r.trade_date): r for r in M.moving_averages(bars.where("trade_date <= '2024-01-05'")).collect()}
    assert all(full[k] == v for k, v in cut.items())


def test_period_statistics(spark):
    bars = _bars(spark)
    returns = M.daily_returns(bars)
    vol = {r.symbol: r for r in M.period_volatility(returns, "month").collect()}
    assert vol["AAA"].stddev_close == pytest.approx(2.449490, abs=1e-6)
    assert vol["CCC"].stddev_return == pytest.approx(0.013462, abs=1e-6)
    assert vol["DDD"].stddev_close is None
    weekly = {(r.symbol, r.period_start): r.avg_volume for r in M.average_volume(bars, "week").collect()}
    assert weekly[("AAA", dt.date(2024, 1, 1))] == 250 and weekly[("AAA", dt.date(2024, 1, 8))] == 650
    cmp_ = {r.symbol: r for r in M.comparison(bars, "month").collect()}
    assert cmp_["AAA"].period_return == pytest.approx(0.7) and cmp_["DDD"].period_return == 0
    assert cmp_["AAA"].return_rank == cmp_["CCC"].return_rank == 1
    assert cmp_["BBB"].return_rank == cmp_["DDD"].return_rank == 3


def test_pairs(spark):
    bars = _bars(spark)
    entries = spark.createDataFrame([("l1", s) for s in ("AAA", "BBB", "CCC", "DDD")] + [("l2", "AAA"), ("l2", "CCC")],
                                    "list_name string, symbol string")
    got = {(r.symbol_a, r.symbol_b): r for r in
           M.comparison_pairs(M.watchlist_pairs(entries), M.daily_returns(bars)).collect()}
    assert len(got) == 6
    assert got[("AAA", "CCC")].correlation == pytest.approx(1.0) and got[("AAA", "CCC")].n_days == 7
    assert got[("AAA", "BBB")].correlation is None and got[("AAA", "BBB")].n_days == 6
    assert got[("AAA", "DDD")].n_days == 0


def test_carry_forward_and_coverage(spark):
    bars = _bars(spark)
    filled = [r for r in carry_forward_closes(bars).collect() if r.filled]
    assert [(r.symbol, r.trade_date, r.close) for r in filled] == [("BBB", dt.date(2024, 1, 4), Decimal("20.0000"))]
    cov = {r.symbol: r for r in symbol_history_coverage(bars).collect()}
    assert cov["BBB"].n_missing == 1 and cov["AAA"].n_missing == 0 and cov["DDD"].n_bars == 1


def test_bar_helpers(spark):
    from pricelake.operators.bars import daily_metrics, history_window, latest_bars

    bars = _bars(spark)
    assert daily_metrics(bars, "bars").count() == bars.count()
    ranked = latest_bars(bars.withColumn("source", F.lit("api")), 2).where("symbol = 'AAA'").collect()
    assert sorted((r.bar_rank, r.trade_date.day) for r in ranked) == [(1, 11), (2, 10)]
    eom = spark.createDataFrame([("X", dt.date(2019, 2, 28)), ("X", dt.date(2019, 3, 1)), ("X", dt.date(2024, 2, 29))],
                                "symbol string, trade_date date")
    kept = sorted(r.trade_date for r in history_window(eom, years=5).collect())
    assert kept == [dt.date(2019, 3, 1), dt.date(2024, 2, 29)]
