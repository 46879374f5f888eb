"""Quality rules and deduplication, with properties checked by Hypothesis."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.functions import parse_decimal, parse_iso_date, parse_whole
from pricelake.operators.dedup import keep_latest
from pricelake.operators.quality import apply_expectations, expectation_report, price_rules
from pricelake.operators.silver import dedup_bars

DIRTY = [
    ("AAA", "2024-01-02", "10", "100", dt.datetime(2024, 1, 5, 18)),
    ("AAA", "2024-01-02", "10.5", "100", dt.datetime(2024, 1, 6, 18)),
    ("AAA", "2024-01-02", "-1", "100", dt.datetime(2024, 1, 7, 18)),
    ("AAA", "2024-01-03", "0", "100", dt.datetime(2024, 1, 5, 18)),
    ("AAA", "2024-01-04", "NaN", "100", dt.datetime(2024, 1, 5, 18)),
    ("AAA", "2024-01-05", "11", None, dt.datetime(2024, 1, 5, 18)),
    (None, "2024-01-05", "x", "100", dt.datetime(2024, 1, 5, 18)),
    ("BBB", "2024-01-05", "20", "0", dt.datetime(2024, 1, 5, 18)),
    ("BBB", "2024-02-30", "20", "100.0", dt.datetime(2024, 1, 5, 18)),
]


def _typed(spark):
    raw = spark.createDataFrame(DIRTY, "symbol string, trade_date string, price string, volume string, "
                                       "ingest_ts timestamp")
    return raw.select("symbol", parse_iso_date("trade_date").alias("trade_date"),
                      parse_decimal("price").alias("price"), parse_whole("volume").alias("volume"), "ingest_ts")


def test_dirty_rows(spark):
    typed = _typed(spark)
    dated = typed.where(F.col("trade_date").isNotNull())
    assert typed.count() - dated.count() == 1
    kept, quarantined = apply_expectations(dated, price_rules("price"))
    assert kept.count() == 3 and quarantined.count() == 5
    rules = {r.rule: r.n_failed for r in expectation_report(dated, price_rules("price")).collect()}
    assert rules == {"price_positive": 4, "volume_present": 1, "symbol_present": 1}
    latest = keep_latest(kept, ["symbol", "trade_date"], ["ingest_ts", "price"])
    got = {(r.symbol, r.trade_date): r.price for r in latest.collect()}
    assert got == {("AAA", dt.date(2024, 1, 2)): Decimal("10.5000"), ("BBB", dt.date(2024, 1, 5)): Decimal("20.0000")}


def test_fail_action_raises(spark):
    import pytest

    dated = _typed(spark).where(F.col("trade_date").isNotNull())
    kept, _ = apply_expectations(dated, price_rules("price"), action="fail")
    with pytest.raises(Exception):
        kept.collect()


prices = st.one_of(st.none(), st.decimals(min_value=-5, max_value=50, places=2, allow_nan=False))
rows = st.lists(st.tuples(st.sampled_from(["AAA", "BBB", None]), st.integers(1, 4), prices,
                          st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)), max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_split_accounts_for_every_row_and_dedup_is_idempotent(spark, data):
    bars = [(s, dt.date(2024, 1, d), p, p, p, p, v, dt.datetime(2024, 1, 10, h)) for s, d, p, v, h in data]
    df = spark.createDataFrame(bars, "symbol string, trade_date date, open decimal(18,4), high decimal(18,4), "
                                     "low decimal(18,4), close decimal(18,4), volume bigint, ingest_ts timestamp")
    kept, quarantined = apply_expectations(df, price_rules("open", "high", "low", "close"))
    assert kept.count() + quarantined.count() == len(bars)
    once = dedup_bars(kept)
    twice = dedup_bars(once)
    shuffled = dedup_bars(kept.orderBy(F.rand(7)))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())
    assert once.count() == kept.select("symbol", "trade_date").distinct().count()


def test_warn_keeps_every_row(spark):
    dated = _typed(spark).where(F.col("trade_date").isNotNull())
    kept, quarantined = apply_expectations(dated, price_rules("price"), action="warn")
    assert kept.count() == dated.count() and quarantined.count() == 5


def test_bar_values_are_parsed_once(spark):
    from pricelake.operators.silver import PRICE_COLUMNS, api_bars_passing

    flat = spark.createDataFrame([], "symbol string, date_key string, open string, high string, low string, close string, "
                                     "volume string, ingest_ts timestamp, source_path string")
    plan = api_bars_passing(flat)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == len(PRICE_COLUMNS) + 2  # and the date and the volume
