"""Runnable jobs of the lake. Each takes a session and the folder holding the
raw tables, and returns its result as a DataFrame.

Jobs whose result is a stored table (bronze, silver, gold) write it under a
fresh run folder in the shared folder of the session (``spark.checkpoint.dir``)
and return the table as read back, so the result is what a SQL client sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import bars as B
from pricelake.operators import coverage as C
from pricelake.operators import metrics as M
from pricelake.operators import profile
from pricelake.operators import quality as Q
from pricelake.operators import responses as R
from pricelake.operators import silver as S
from pricelake.operators import trace
from pricelake.operators.dedup import keep_latest
from pricelake.operators.documents import day_entries
from pricelake.plans import corrections, flows, reconciliation
from pricelake.plans.incremental import MERGED_BAR_COLUMNS, apply_daily_batches, bar_winner_order, read_bars
from pricelake.plans.lake import Lake
from pricelake.session import lasting_dir, run_dir, use_utc
from pricelake.sources import parse_history_lines, partition_listing
from pricelake.sources.history import HISTORY_FIELDS
from pricelake.sources.landing import load_lag
from pricelake.sources.raw import read_raw, table_path
from pricelake.sources.sinks import MONTH_COLUMN, land_raw, read_layer, with_month, write_layer
from pricelake.streaming import board, feeds
from pricelake.streaming.ticks import MESSAGE_SCHEMA

GOLD_MA_COLUMNS = ("symbol", "trade_date", "close", "ma_7", "ma_30", "n_7", "n_30")


def _stored(spark: SparkSession, job: str, df: DataFrame, columns, month_of: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table of this run and read it back in its published column order."""
    path = f"{run_dir(spark, job)}/{job}"
    if month_of:
        write_layer(with_month(df, month_of), path, [MONTH_COLUMN])
    else:
        write_layer(df, path, partition_by)
    return read_layer(spark, path, list(columns))


def _lake_with_bars(spark: SparkSession, base: str, job: str) -> Lake:
    """A lake whose daily bars are stored, for a job that reads them more than once: the feeds are parsed for the first reading only."""
    lake = Lake(spark, base)
    lake.daily = _stored(spark, job, lake.daily, B.BAR_COLUMNS)
    return lake


# --- API ingestion ------------------------------------------------------------------

def request_plan(spark: SparkSession, base: str) -> DataFrame:
    return R.request_plan(Lake(spark, base).raw.watchlist)


def classify_responses(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).classified.select(
        "run_id", "symbol", "fetched_at", "http_status", "status", "n_days", "message")


def rejected_responses(spark: SparkSession, base: str) -> DataFrame:
    return R.rejected_responses(Lake(spark, base).classified)


def ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.ingest_summary(Lake(spark, base).classified)


def symbol_coverage(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return R.symbol_coverage(lake.raw.watchlist, lake.classified)


def response_status_daily(spark: SparkSession, base: str) -> DataFrame:
    return R.response_status_daily(Lake(spark, base).classified)


BRONZE_RUN_COLUMNS = ("run_id", "symbol", "ingest_ts", "ingest_date", "landing_path", "source", "n_days", "payload")


def bronze_ingest_run(spark: SparkSession, base: str) -> DataFrame:
    """Land accepted responses untouched under their ingestion date; store rejects and run summaries.

    The landing table is append-only and partitioned by ``ingest_date``. No URL
    or key is stored: rejects keep a redacted reason, and the request URL is
    never a column.
    """
    lake = Lake(spark, base)
    root = run_dir(spark, "bronze_ingest_run")
    land_raw(lake.accepted, f"{root}/landing")
    write_layer(R.rejected_responses(lake.classified), f"{root}/rejects", mode="append")
    write_layer(R.ingest_summary(lake.classified), f"{root}/summary", mode="append")
    return read_layer(spark, f"{root}/landing", BRONZE_RUN_COLUMNS)


# --- landing folder and bronze ------------------------------------------------------

def landing_inventory(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).inventory


def landed_partition_listing(spark: SparkSession, base: str) -> DataFrame:
    return partition_listing(Lake(spark, base).inventory)


BRONZE_COLUMNS = ("source", "symbol", "ingest_ts", "source_path", "payload", "ingest_date")


def bronze_load_lag(spark: SparkSession, base: str) -> DataFrame:
    """Landed files that the bronze table lacks, per landing partition, as of the last event of either log."""
    files, loads = read_raw(spark, base, "landing_files"), read_raw(spark, base, "bronze_loads")
    events = files.select(F.col("modified_at").alias("t")).union(loads.select("started_at")).union(loads.select("committed_at"))
    as_of = events.agg(F.max("t").alias("as_of"))  # one row
    return load_lag(Lake(spark, base).inventory.join(as_of), loads)


def read_landing_batch(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild bronze from the whole landing folder, overwriting the partitions it covers."""
    lake = Lake(spark, base)
    return _stored(spark, "bronze", lake.landed_bronze, BRONZE_COLUMNS, partition_by=["ingest_date"])


def flatten_daily_series(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).flat


def infer_bronze_schema(spark: SparkSession, base: str) -> DataFrame:
    """The schema of the raw records each feed delivers, merged over all its records.

    Records are parsed as variants and their schemas merged by an aggregate, so
    inference is distributed like any other aggregation. A daily-price
    document keys its series by date, which would make one field per date, so
    its schema is reported as the metadata object plus a map of day entries,
    the entry schema merged over all entries. The vendor history has no types:
    its record is the header's columns as text.
    """
    lake = Lake(spark, base)

    def keys(df: DataFrame, col: str) -> DataFrame:
        """The distinct top-level keys of all records, in one row."""
        each = df.where(F.try_parse_json(col).isNotNull()).select(F.explode(F.json_object_keys(col)).alias("key"))
        return each.distinct().agg(F.array_sort(F.collect_list("key")).alias("top_level_keys"))

    v = F.try_parse_json("payload")
    days = F.map_values(F.from_json(
        "payload", "struct<`Time Series (Daily)`: map<string, string>>").getField("Time Series (Daily)"))
    day = (lake.documents.select(F.explode(days).alias("day"))
           .agg(F.schema_of_variant_agg(F.try_parse_json("day")).alias("_day")))
    api = (lake.documents.where(v.isNotNull())
           .agg(F.count(F.lit(1)).alias("n_records"),
                F.schema_of_variant_agg(F.variant_get(v, '$["Meta Data"]', "variant")).alias("_meta"))
           .join(day).join(keys(lake.documents, "payload"))  # one row each
           .select(F.lit("api").alias("source"), "n_records", "top_level_keys",
                   F.format_string("OBJECT<`Meta Data`: %s, `Time Series (Daily)`: MAP<STRING, %s>>",
                                   "_meta", "_day").alias("record_schema")))

    def flat(df: DataFrame, col: str, source: str) -> DataFrame:
        rv = F.try_parse_json(col)
        return (df.where(rv.isNotNull())
                .agg(F.count(F.lit(1)).alias("n_records"),
                     F.schema_of_variant_agg(rv).alias("record_schema"))
                .join(keys(df, col))  # one row each
                .select(F.lit(source).alias("source"), "n_records", "top_level_keys", "record_schema"))

    lines = lake.raw.history_lines
    names = F.split(F.regexp_replace("line", r"^\x{FEFF}|\r$", ""), ",")
    header = (lines.where("line_no = 1").select(F.explode(names).alias("name")).distinct()
              .agg(F.array_sort(F.collect_list("name")).alias("top_level_keys")))
    fields = F.array_join(F.transform("top_level_keys", lambda name: F.concat(name, F.lit(": STRING"))), ", ")
    history = (lines.where("line_no > 1").agg(F.count(F.lit(1)).alias("n_records")).join(header)
               .select(F.lit("history").alias("source"), "n_records", "top_level_keys",
                       F.concat(F.lit("OBJECT<"), fields, F.lit(">")).alias("record_schema")))

    return (api.unionByName(flat(lake.raw.quote_snapshots, "body", "quotes"))
            .unionByName(flat(lake.raw.tick_messages, "value", "ticks"))
            .unionByName(history))


# --- silver -------------------------------------------------------------------------

def silver_api_bars(spark: SparkSession, base: str) -> DataFrame:
    """Silver bars from API documents; failing rows are quarantined and counted per rule."""
    lake = Lake(spark, base)
    root = run_dir(spark, "silver_api_bars")
    candidates = S.api_bar_candidates(lake.flat)
    write_layer(candidates, f"{root}/checked")
    checked = read_layer(spark, f"{root}/checked")
    write_layer(checked.where(F.size("failed_rules") > 0), f"{root}/quarantine")
    write_layer(Q.expectation_report(checked, S.bar_rules()), f"{root}/expectations")
    passing = checked.where(F.size("failed_rules") == 0).select(
        "symbol", "trade_date", *S.PRICE_COLUMNS, "volume", "ingest_ts", F.lit("api").alias("source"))
    silver = S._stamp(S.dedup_bars(passing)).select(*S.SILVER_BAR_COLUMNS)
    write_layer(with_month(silver), f"{root}/silver_bars", [MONTH_COLUMN])
    return read_layer(spark, f"{root}/silver_bars", S.SILVER_BAR_COLUMNS)


def read_history_csv(spark: SparkSession, base: str) -> DataFrame:
    return parse_history_lines(Lake(spark, base).raw.history_lines)


def silver_history_bars(spark: SparkSession, base: str) -> DataFrame:
    """Backfill silver bars from the history files, partitioned by month of trade date."""
    lake = Lake(spark, base)
    root = run_dir(spark, "silver_history_bars")
    write_layer(S.history_candidates(lake.raw.history_lines), f"{root}/checked")
    checked = read_layer(spark, f"{root}/checked")
    quarantined = checked.where(F.col("corrupt_record").isNotNull()
                                | (F.col("trade_date").isNotNull() & (F.size("failed_rules") > 0)))
    write_layer(quarantined, f"{root}/quarantine")
    rule_rows = checked.where(F.col("corrupt_record").isNull() & F.col("trade_date").isNotNull())
    write_layer(Q.expectation_report(rule_rows, S.bar_rules()), f"{root}/expectations")
    passing = rule_rows.where(F.size("failed_rules") == 0).select(
        "symbol", "trade_date", *S.PRICE_COLUMNS, "volume",
        F.col("file_modified_at").alias("ingest_ts"), F.lit("csv").alias("source"))
    silver = S._stamp(S.dedup_bars(passing)).select(*S.SILVER_BAR_COLUMNS)
    write_layer(with_month(silver), f"{root}/silver_bars", [MONTH_COLUMN])
    return read_layer(spark, f"{root}/silver_bars", S.SILVER_BAR_COLUMNS)


def quarantine_history(spark: SparkSession, base: str) -> DataFrame:
    return S.quarantine_history(Lake(spark, base).raw.history_lines)


def expectation_report_history(spark: SparkSession, base: str) -> DataFrame:
    return Q.expectation_report(S.history_checked(Lake(spark, base).raw.history_lines), S.bar_rules())


def history_window(spark: SparkSession, base: str) -> DataFrame:
    bars = Lake(spark, base).history_bars
    return B.history_window(bars, years=5).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "source", "ingest_ts")


SILVER_QUOTE_COLUMNS = ("symbol", "quote_ts", "price", "volume", "ingest_ts", "processed_timestamp")


def silver_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Silver quotes; unparsable and failing files are quarantined."""
    lake = Lake(spark, base)
    root = run_dir(spark, "silver_quotes")
    write_layer(S.quarantine_quotes(lake.raw.quote_snapshots), f"{root}/quarantine")
    write_layer(lake.quotes, f"{root}/silver_quotes")
    return read_layer(spark, f"{root}/silver_quotes", SILVER_QUOTE_COLUMNS)


def quarantine_quotes(spark: SparkSession, base: str) -> DataFrame:
    return S.quarantine_quotes(Lake(spark, base).raw.quote_snapshots)


def expectation_report_quotes(spark: SparkSession, base: str) -> DataFrame:
    return Q.expectation_report(S.quotes_checked(Lake(spark, base).raw.quote_snapshots), S.point_rules())


SILVER_TICK_COLUMNS = ("event_id", "symbol", "event_ts", "price", "volume", "ingest_ts", "processed_timestamp")


def silver_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Silver ticks in batch; unparsable and failing messages are quarantined."""
    lake = Lake(spark, base)
    root = run_dir(spark, "silver_ticks")
    write_layer(S.quarantine_ticks(lake.raw.tick_messages), f"{root}/quarantine")
    write_layer(lake.ticks, f"{root}/silver_ticks")
    return read_layer(spark, f"{root}/silver_ticks", SILVER_TICK_COLUMNS)


def quarantine_ticks(spark: SparkSession, base: str) -> DataFrame:
    return S.quarantine_ticks(Lake(spark, base).raw.tick_messages)


def expectation_report_ticks(spark: SparkSession, base: str) -> DataFrame:
    return Q.expectation_report(S.ticks_checked(Lake(spark, base).raw.tick_messages), S.point_rules())


# --- daily bars ---------------------------------------------------------------------

def daily_metrics_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).tick_bars


def daily_metrics_from_quotes(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).quote_bars


def tick_daily_moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """Daily OHLCV from the trade ticks with 7- and 30-bar moving averages."""
    bars = Lake(spark, base).tick_bars
    values = tuple(c for c in B.BAR_COLUMNS if c not in ("symbol", "trade_date"))
    return M.moving_averages(bars, (7, 30), "bars", keep=values).select(*B.BAR_COLUMNS, "ma_7", "ma_30", "n_7", "n_30")


def unified_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).unified


def latest_bars(spark: SparkSession, base: str) -> DataFrame:
    return B.latest_bars(Lake(spark, base).unified, 100)


def revised_bars(spark: SparkSession, base: str) -> DataFrame:
    return C.revised_bars(Lake(spark, base).vendor_candidates)


def vendor_feed_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return C.vendor_feed_reconciliation(lake.api_bars, lake.history_bars)


def bar_source_coverage(spark: SparkSession, base: str) -> DataFrame:
    return C.bar_source_coverage(Lake(spark, base).unified)


# --- gold ---------------------------------------------------------------------------

def gold_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The gold daily OHLCV table, partitioned by month; a rerun replaces it."""
    return _stored(spark, "gold_daily_metrics", Lake(spark, base).daily, B.BAR_COLUMNS, month_of="trade_date")


def gold_daily_returns(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).returns


def gold_moving_averages(spark: SparkSession, base: str) -> DataFrame:
    ma = Lake(spark, base).moving_averages("bars")
    return _stored(spark, "gold_moving_averages", ma, GOLD_MA_COLUMNS, month_of="trade_date")


def gold_moving_averages_calendar(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).moving_averages("calendar")


def gold_daily_volatility(spark: SparkSession, base: str) -> DataFrame:
    vol = Lake(spark, base).volatility
    return _stored(spark, "gold_daily_volatility", vol,
                   ("symbol", "trade_date", "volatility", "range_pct"), month_of="trade_date")


PERIOD_VOL_COLUMNS = ("symbol", "period_start", "n_bars", "stddev_close", "stddev_return")


def gold_volatility_monthly(spark: SparkSession, base: str) -> DataFrame:
    vol = Lake(spark, base).period_volatility("month")
    return _stored(spark, "gold_volatility", vol, PERIOD_VOL_COLUMNS, month_of="period_start")


def gold_volatility_weekly(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).period_volatility("week")


def gold_average_volume_monthly(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).average_volume("month")


def gold_average_volume_weekly(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).average_volume("week")


COMPARISON_COLUMNS = ("period_start", "symbol", "period_return", "stddev_return", "avg_volume", "return_rank")


def gold_comparison_monthly(spark: SparkSession, base: str) -> DataFrame:
    cmp_ = Lake(spark, base).comparison("month")
    return _stored(spark, "gold_comparison", cmp_, COMPARISON_COLUMNS, partition_by=["period_start"])


def gold_comparison_weekly(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).comparison("week")


def gold_comparison_yearly(spark: SparkSession, base: str) -> DataFrame:
    return Lake(spark, base).comparison("year")


def gold_comparison_pairs(spark: SparkSession, base: str) -> DataFrame:
    return _lake_with_bars(spark, base, "gold_comparison_pairs").pairs


def carry_forward_closes(spark: SparkSession, base: str) -> DataFrame:
    return _lake_with_bars(spark, base, "carry_forward_closes").carry_forward


def symbol_history_coverage(spark: SparkSession, base: str) -> DataFrame:
    return C.symbol_history_coverage(_lake_with_bars(spark, base, "symbol_history_coverage").daily)


def watchlist_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Every watchlist entry with its stock's latest close, return, averages and volatility."""
    lake = Lake(spark, base)
    # The latest row needs at most 31 bars: 30 returns for the volatility, each against a previous close.
    recent = B.latest_bars_full(lake.daily, 31)
    latest = C.latest_per_symbol(M.daily_analytics(recent))
    entries = R.watchlist_entries(lake.raw.watchlist)
    return entries.join(latest, "symbol", "left").select(
        "list_name", "symbol", F.col("trade_date").alias("last_date"),
        "close", "daily_return", "ma_7", "ma_30", "volatility")


# --- incremental maintenance and whole flows -----------------------------------------

# Inputs that arrived before this instant make the first state of the late-correction refresh.
CORRECTION_CUTOFF = "2024-11-20 00:00:00"


def silver_bars_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """Upsert each ingestion day's vendor bars into the stored silver bars table, oldest day first."""
    root = run_dir(spark, "silver_bars_incremental_merge")
    apply_daily_batches(spark, f"{root}/silver_bars", Lake(spark, base).checked_vendor_bars, f"{root}/quarantine")
    return read_bars(spark, f"{root}/silver_bars").select(*MERGED_BAR_COLUMNS)


def gold_late_correction_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Moving averages as of the cutoff, brought up to date with what has arrived since."""
    root = run_dir(spark, "gold_late_correction_refresh")
    corrections.take_up(spark, root, Lake(spark, base, before=CORRECTION_CUTOFF), "first")
    corrections.take_up(spark, root, Lake(spark, base, since=CORRECTION_CUTOFF), "corrections")
    return corrections.read_averages(spark, root).select(*GOLD_MA_COLUMNS)


def published_warehouse(spark: SparkSession) -> str:
    """The folder of the tables published for SQL clients; later sessions attach it."""
    return f"{lasting_dir(spark)}/pricelake/published"


def published_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish the silver and gold tables under fixed names and report what each one holds."""
    flows.publish_tables(spark, Lake(spark, base), published_warehouse(spark))
    return flows.published_contents(spark)


def publish_layers(spark: SparkSession, base: str) -> DataFrame:
    """Publish the silver and gold tables, partitioned by month, and report every partition."""
    flows.publish_tables(spark, Lake(spark, base), published_warehouse(spark))
    return flows.published_months(spark)


def bronze_feeds_load(spark: SparkSession, base: str) -> DataFrame:
    """Load history lines, quote files and broker events into raw bronze tables, each record once."""
    use_utc(spark)
    root = run_dir(spark, "bronze_feeds_load")
    for query in feeds.load_feeds(spark, base, root):
        query.awaitTermination()
    return feeds.read_records(spark, root)


def stream_watchlist_board(spark: SparkSession, base: str) -> DataFrame:
    """The latest price of each watched stock from the tick stream, against its last vendor close."""
    lake = Lake(spark, base)
    root = run_dir(spark, "stream_watchlist_board")
    bars = keep_latest(lake.vendor_candidates.select(*MERGED_BAR_COLUMNS), ["symbol", "trade_date"], bar_winner_order())
    messages = feeds.stream_table(spark, table_path(base, "tick_messages"), MESSAGE_SCHEMA)
    board.watch(messages, lake.raw.watchlist, bars, root, f"{root}/checkpoint").awaitTermination()
    return board.read_board(spark, root)


def layer_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Where every raw record of each feed went; fails, naming the feed, if the counts don't add up."""
    return reconciliation.layer_reconciliation(spark, Lake(spark, base), run_dir(spark, "layer_reconciliation"))


def raw_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every field of the four raw feeds: what its values look like and the type that fits."""
    lake = Lake(spark, base)
    lines = parse_history_lines(lake.raw.history_lines).where("corrupt_record is null")
    return (profile.field_profile(profile.json_fields(day_entries(lake.documents), "entry"), "api")
            .unionByName(profile.field_profile(profile.column_fields(lines, HISTORY_FIELDS), "csv"))
            .unionByName(profile.field_profile(profile.json_fields(lake.raw.quote_snapshots, "body"), "quotes"))
            .unionByName(profile.field_profile(profile.json_fields(lake.raw.tick_messages, "value"), "ticks")))


def medallion_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run landing -> bronze -> silver -> gold once and publish the tables."""
    return flows.medallion_refresh(spark, base, run_dir(spark, "medallion_refresh"))


API_QUARANTINE_COLUMNS = ("source_path", "date_key", "symbol", "trade_date", "open", "high", "low", "close",
                          "volume", "ingest_ts", "failed_rules")


def quarantine_api_bars(spark: SparkSession, base: str) -> DataFrame:
    """Day entries of API documents that fail a quality rule, with the rules they fail."""
    flat = Lake(spark, base).flat.withColumn("_key", F.col("date_key"))
    return (S.api_bar_candidates(flat).where(F.size("failed_rules") > 0)
            .withColumnRenamed("_key", "date_key").select(*API_QUARANTINE_COLUMNS))


def expectation_report_api_bars(spark: SparkSession, base: str) -> DataFrame:
    """Passes and failures of each quality rule over the dated day entries of API documents."""
    return Q.expectation_report(S.api_bar_candidates(Lake(spark, base).flat), S.bar_rules())


def gold_volatility_quarterly(spark: SparkSession, base: str) -> DataFrame:
    """Standard deviation of each stock's close and daily return per calendar quarter."""
    return Lake(spark, base).period_volatility("quarter")


def api_run_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per ingestion run: calls made, time span and gaps between consecutive calls."""
    return R.run_latency(Lake(spark, base).raw.api_responses)


def stale_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quote files that served a slot no newer than the symbol's previous file."""
    return S.stale_quotes(Lake(spark, base).raw.quote_snapshots)


def quote_tick_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars built from ticks against those built from quotes, where both exist."""
    lake = Lake(spark, base)
    return C.feed_divergence(lake.tick_bars, lake.quote_bars)


def quota_call_schedule(spark: SparkSession, base: str) -> DataFrame:
    """The watchlist's API requests spread over days of 25 calls, longest-unserved symbols first."""
    lake = Lake(spark, base)
    return R.call_schedule(lake.raw.watchlist, lake.classified)


def watchlist_daily_index(spark: SparkSession, base: str) -> DataFrame:
    """Daily return and index level of each watchlist, its members weighted equally."""
    lake = Lake(spark, base)
    return M.watchlist_index(R.watchlist_entries(lake.raw.watchlist), lake.returns)


def bar_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each vendor bar with the time it was valid, to reproduce any past state."""
    return C.bar_versions(Lake(spark, base).vendor_candidates)


def gold_drawdowns(spark: SparkSession, base: str) -> DataFrame:
    """Each stock's deepest fall from a peak over its whole history, and when it recovered."""
    return M.drawdowns(Lake(spark, base).daily)


def ticks_with_latest_quote(spark: SparkSession, base: str) -> DataFrame:
    """Every trade beside the newest polled quote known at that moment, to see how far polling lags."""
    lake = Lake(spark, base)
    return trace.with_latest_quote(lake.ticks, S.quotes_passing(lake.raw.quote_snapshots))


def backfill_plan(spark: SparkSession, base: str) -> DataFrame:
    """The daily bars that watched stocks lack within five years, by the feed that can fill them."""
    lake = _lake_with_bars(spark, base, "backfill_plan")
    return trace.missing_bars(R.watchlist_symbols(lake.raw.watchlist), lake.daily)


def bar_lineage(spark: SparkSession, base: str) -> DataFrame:
    """The raw records behind every daily bar, to follow a wrong number to its source."""
    lake = Lake(spark, base)
    return trace.bar_lineage(lake.unified, lake.checked_vendor_bars.where(F.size("failed_rules") == 0),
                             S.first_ticks(lake.raw.tick_messages), S.latest_quotes(lake.raw.quote_snapshots))
