"""The lake's flow as one lazily built graph of DataFrames.

raw feeds -> bronze (landed documents, accepted responses) -> flattened day
entries -> silver (API bars, history bars, quotes, ticks) -> daily bars per
feed -> unified daily bars -> gold metrics.

Each layer is a DataFrame defined once and reused by every job that needs it;
nothing runs until a job writes or returns a result, so each job's plan is
pruned to the columns and feeds it actually reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import bars as B
from pricelake.operators import coverage as C
from pricelake.operators import metrics as M
from pricelake.operators import responses as R
from pricelake.operators import silver as S
from pricelake.operators.documents import flatten_daily_series
from pricelake.sources import RawTables, bronze_rows, landing_inventory


class Lake:
    """All layers of the lake over the raw tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str, processed_at=None, before=None, since=None, unstamped=None):
        self.spark = spark
        self.raw = RawTables(spark, base, before=before, since=since, unstamped=unstamped)
        self.processed_at = processed_at

    # --- ingestion and bronze -----------------------------------------------------

    @cached_property
    def classified(self) -> DataFrame:
        return R.classify_responses(self.raw.api_responses)

    @cached_property
    def accepted(self) -> DataFrame:
        return R.accepted_for_landing(self.classified)

    @cached_property
    def inventory(self) -> DataFrame:
        return landing_inventory(self.raw.landing_files)

    @cached_property
    def landed_bronze(self) -> DataFrame:
        return bronze_rows(self.raw.landing_files)

    @cached_property
    def documents(self) -> DataFrame:
        """Every daily-price document: landed files and accepted fetched responses."""
        landed = self.landed_bronze.select("symbol", "ingest_ts", "source_path", "payload")
        fetched = self.accepted.select("symbol", "ingest_ts", F.col("landing_path").alias("source_path"), "payload")
        return landed.unionByName(fetched)

    @cached_property
    def flat(self) -> DataFrame:
        return flatten_daily_series(self.documents)

    # --- silver -------------------------------------------------------------------

    @cached_property
    def api_bars(self) -> DataFrame:
        return S.silver_api_bars(self.flat, self.processed_at)

    @cached_property
    def history_bars(self) -> DataFrame:
        return S.silver_history_bars(self.raw.history_lines, self.processed_at)

    @cached_property
    def quotes(self) -> DataFrame:
        return S.silver_quotes(self.raw.quote_snapshots, self.processed_at)

    @cached_property
    def ticks(self) -> DataFrame:
        return S.silver_ticks(self.raw.tick_messages, self.processed_at)

    @cached_property
    def vendor_candidates(self) -> DataFrame:
        """Passing vendor bars of both feeds before deduplication."""
        return S.api_bars_passing(self.flat).unionByName(S.history_bars_passing(self.raw.history_lines))

    @cached_property
    def checked_vendor_bars(self) -> DataFrame:
        """Vendor bars of both feeds with their failed rules, corrupt CSV lines included, before deduplication."""
        values = ("symbol", "trade_date", *S.PRICE_COLUMNS, "volume", "failed_rules")
        api = S.api_bar_candidates(self.flat).select(
            *values, "ingest_ts", F.lit("api").alias("source"), "source_path",
            F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("corrupt_record"))
        csv = S.history_candidates(self.raw.history_lines).where("corrupt_record is not null or trade_date is not null").select(
            *values, F.col("file_modified_at").alias("ingest_ts"), F.lit("csv").alias("source"),
            F.col("file_path").alias("source_path"), "line_no", "corrupt_record")
        return api.unionByName(csv)

    # --- daily bars ---------------------------------------------------------------

    @cached_property
    def tick_bars(self) -> DataFrame:
        return B.daily_metrics_from_ticks(self.ticks)

    @cached_property
    def quote_bars(self) -> DataFrame:
        return B.daily_metrics_from_quotes(self.quotes)

    @cached_property
    def unified(self) -> DataFrame:
        return B.unify_sources(self.api_bars, self.history_bars, self.tick_bars, self.quote_bars)

    @cached_property
    def daily(self) -> DataFrame:
        """The gold daily metrics: one OHLCV bar per symbol and day, values as delivered."""
        return self.unified.select(*B.BAR_COLUMNS)

    # --- gold ---------------------------------------------------------------------

    @cached_property
    def returns(self) -> DataFrame:
        return M.daily_returns(self.daily)

    def moving_averages(self, unit: str = "bars") -> DataFrame:
        return M.moving_averages(self.daily, (7, 30), unit)

    @cached_property
    def volatility(self) -> DataFrame:
        return M.daily_volatility(self.daily)

    def period_volatility(self, period: str) -> DataFrame:
        return M.period_volatility(self.returns, period)

    def average_volume(self, period: str) -> DataFrame:
        return M.average_volume(self.daily, period)

    def comparison(self, period: str) -> DataFrame:
        return M.comparison(self.daily, period)

    @cached_property
    def pairs(self) -> DataFrame:
        return M.comparison_pairs(M.watchlist_pairs(R.watchlist_entries(self.raw.watchlist)), self.returns)

    @cached_property
    def carry_forward(self) -> DataFrame:
        return C.carry_forward_closes(self.daily)
