"""End-to-end flows: the whole medallion refresh and the publication of layers.

Each layer is read back from storage before the next one is built, so a
failure at any step restarts from the last stored layer, and the lineage of
each stage is cut at the layer boundary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import metrics as M
from pricelake.operators import quality as Q
from pricelake.operators import silver as S
from pricelake.operators.bars import BAR_COLUMNS, daily_metrics_from_quotes, daily_metrics_from_ticks, unify_sources
from pricelake.operators.dedup import keep_latest
from pricelake.operators.documents import flatten_daily_series
from pricelake.plans.incremental import MERGED_BAR_COLUMNS, bar_winner_order
from pricelake.plans.lake import Lake
from pricelake.sources.published import publish as publish_table
from pricelake.sources.sinks import MONTH_COLUMN, with_month, write_layer


def _store(spark: SparkSession, df: DataFrame, path: str, month_of: str | None = None,
           partition_by: list[str] | None = None) -> DataFrame:
    if month_of:
        write_layer(with_month(df, month_of), path, [MONTH_COLUMN])
    else:
        write_layer(df, path, partition_by)
    stored = spark.read.parquet(path)
    return stored.drop(MONTH_COLUMN) if month_of else stored


def publish(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Expose stored tables to SQL clients as views and report their row counts.

    The counts are one aggregate per table, unioned; nothing but counts reaches
    the Spark driver.
    """
    counts = []
    for name, path in tables.items():
        df = spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# The tables that SQL clients find, and the column that dates their rows.
PUBLISHED = {
    "silver.bars": "trade_date", "silver.quotes": "quote_ts", "silver.ticks": "event_ts",
    "gold.daily_metrics": "trade_date", "gold.moving_averages": "trade_date",
    "gold.volatility": "period_start", "gold.comparison": "period_start",
}


def publish_tables(spark: SparkSession, lake: Lake, warehouse: str) -> None:
    """Publish silver and gold under the names in ``PUBLISHED``; each raw feed is parsed once.

    Gold is built from the published silver tables.
    """
    def put(name: str, df: DataFrame) -> DataFrame:
        return publish_table(df, name, warehouse, PUBLISHED[name]).drop(MONTH_COLUMN)

    bars = put("silver.bars", keep_latest(lake.vendor_candidates.select(*MERGED_BAR_COLUMNS), ["symbol", "trade_date"], bar_winner_order()))
    quotes, ticks = put("silver.quotes", lake.quotes), put("silver.ticks", lake.ticks)
    unified = unify_sources(bars.where("source = 'api'"), bars.where("source = 'csv'"),
                            daily_metrics_from_ticks(ticks), daily_metrics_from_quotes(quotes))
    daily = put("gold.daily_metrics", unified.select(*BAR_COLUMNS))
    put("gold.moving_averages", M.moving_averages(daily, (7, 30), "bars"))
    put("gold.volatility", M.period_volatility(M.daily_returns(daily), "month"))
    put("gold.comparison", M.comparison(daily, "month"))


def published_contents(spark: SparkSession) -> DataFrame:
    """What each published table holds, found by its name: rows, symbols, first and last date."""
    reports = [spark.table(name).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("symbol").alias("n_symbols"),
                                     F.to_date(F.min(date)).alias("first_date"), F.to_date(F.max(date)).alias("last_date"))
               .select(F.lit(name).alias("table_name"), "*") for name, date in PUBLISHED.items()]
    return reduce(DataFrame.unionByName, reports)


def published_months(spark: SparkSession) -> DataFrame:
    """Rows and symbols of each published table per month, its partitions."""
    reports = [spark.table(name).groupBy(MONTH_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("symbol").alias("n_symbols"))
               .select(F.lit(name).alias("table_name"), "*") for name in PUBLISHED]
    return reduce(DataFrame.unionByName, reports)


def medallion_refresh(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Run the whole flow once: landing -> bronze -> silver (checked) -> four gold tables -> views.

    Returns one row per stored table with its row count.
    """
    lake = Lake(spark, base)
    tables: dict[str, str] = {}

    # Bronze: landed documents and accepted responses, untouched, by ingestion date.
    bronze = lake.landed_bronze.select("source", "symbol", "ingest_ts", "source_path", "payload", "ingest_date") \
        .unionByName(lake.accepted.select(F.lit("api").alias("source"), "symbol", "ingest_ts",
                                          F.col("landing_path").alias("source_path"), "payload", "ingest_date"))
    tables["bronze"] = f"{root}/bronze"
    bronze = _store(spark, bronze, tables["bronze"], partition_by=["ingest_date"])

    # Silver, with quarantine and rule counts per feed. The checked rows are stored first, so each feed is parsed once.
    def checked(feed: str, df: DataFrame) -> DataFrame:
        return _store(spark, df, f"{root}/checked/{feed}")

    api = checked("api", S.api_bar_candidates(flatten_daily_series(bronze)))
    history = checked("csv", S.history_candidates(lake.raw.history_lines))
    quotes = checked("quotes", S.quote_candidates(lake.raw.quote_snapshots).drop("body"))
    ticks = checked("ticks", S.tick_candidates(lake.raw.tick_messages).drop("key", "value"))
    reports = (Q.expectation_report(api, S.bar_rules()).withColumn("feed", F.lit("api"))
               .unionByName(Q.expectation_report(S.checked_history(history), S.bar_rules()).withColumn("feed", F.lit("csv")))
               .unionByName(Q.expectation_report(S.checked_quotes(quotes), S.point_rules()).withColumn("feed", F.lit("quotes")))
               .unionByName(Q.expectation_report(S.checked_ticks(ticks), S.point_rules()).withColumn("feed", F.lit("ticks"))))
    tables["expectations"] = f"{root}/expectations"
    write_layer(reports, tables["expectations"])
    quarantined = {"quarantine_api_bars": api.where(F.size("failed_rules") > 0), "quarantine_history": S.failing_history(history),
                   "quarantine_quotes": S.failing_quotes(quotes), "quarantine_ticks": S.failing_ticks(ticks)}
    for name, df in quarantined.items():
        tables[name] = f"{root}/{name}"
        write_layer(df, tables[name])

    silver = {
        "silver_api_bars": (S.silver_bars(S.passing_api_bars(api)), "trade_date"),
        "silver_history_bars": (S.silver_bars(S.passing_history_bars(history)), "trade_date"),
        "silver_quotes": (S.silver_quote_rows(S.newest_quotes(quotes)).withColumn("quote_date", F.to_date("quote_ts")), "quote_date"),
        "silver_ticks": (S.silver_tick_rows(S.earliest_ticks(ticks)).withColumn("event_date", F.to_date("event_ts")), "event_date"),
    }
    stored = {}
    for name, (df, date_col) in silver.items():
        tables[name] = f"{root}/{name}"
        stored[name] = _store(spark, df, tables[name], month_of=date_col)

    # Gold from stored silver.
    daily = unify_sources(stored["silver_api_bars"], stored["silver_history_bars"],
                          daily_metrics_from_ticks(stored["silver_ticks"]),
                          daily_metrics_from_quotes(stored["silver_quotes"])).select(*BAR_COLUMNS)
    tables["gold_daily_metrics"] = f"{root}/gold_daily_metrics"
    daily = _store(spark, daily, tables["gold_daily_metrics"], month_of="trade_date")
    returns = M.daily_returns(daily)
    gold = {
        "gold_moving_averages": (M.moving_averages(daily, (7, 30), "bars"), "trade_date"),
        "gold_volatility": (M.period_volatility(returns, "month"), "period_start"),
        "gold_comparison": (M.comparison(daily, "month"), "period_start"),
    }
    for name, (df, date_col) in gold.items():
        tables[name] = f"{root}/{name}"
        _store(spark, df, tables[name], month_of=date_col)
    return publish(spark, tables)
