"""Operators on the daily-price API: request planning, response classification,
rejects, run summaries and symbol coverage.

The price API answers one request per symbol with a JSON document. A response
can fail at several levels (no answer, an HTTP error, a body that is not a
JSON object, an error or rate-limit message), and a failing symbol must never
stop the others, so every outcome is a row with a ``status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelake.functions import has_key, landing_path, normalize_symbol, object_keys, redact_urls
from pricelake.functions.json import ERROR_KEY, NOTE_KEY, SERIES_KEY
from pricelake.functions.once import evaluate_once
from pricelake.operators.dedup import keep_first

DAILY_FUNCTION = "TIME_SERIES_DAILY"
COMPACT = "compact"

# Response outcomes.
OK = "ok"
TRANSPORT_ERROR = "transport_error"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
API_ERROR = "api_error"
RATE_LIMITED = "rate_limited"

# The parts of a document the classifier reads. The series is a map of raw
# JSON texts so that any object counts its days, whatever its entries hold.
_CLASSIFY_SCHEMA = f"struct<`{SERIES_KEY}`: map<string, string>, `{ERROR_KEY}`: string, `{NOTE_KEY}`: string>"


def watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct normalized symbols of all lists (trimmed, upper-case, empty dropped)."""
    s = normalize_symbol(F.col("symbol"))
    return watchlist.select(s.alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def watchlist_entries(watchlist: DataFrame) -> DataFrame:
    """Distinct (list_name, normalized symbol) entries."""
    s = normalize_symbol(F.col("symbol"))
    return (watchlist.select("list_name", s.alias("symbol"))
            .where(F.col("symbol").isNotNull()).distinct())


def request_plan(watchlist: DataFrame, function: str = DAILY_FUNCTION, outputsize: str = COMPACT) -> DataFrame:
    """One daily-price request per distinct symbol on any list."""
    return watchlist_symbols(watchlist).select(
        "symbol", F.lit(function).alias("function"), F.lit(outputsize).alias("outputsize"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``n_days`` and ``message`` to every response row.

    The first matching rule wins: no HTTP status, a 4xx/5xx status, a body that
    is not a complete JSON object, an ``Error Message`` key, a ``Note`` key, a
    series that is not an object; otherwise ``ok``. Key tests are on presence,
    whatever the value.
    """
    keys = object_keys(F.col("payload"))
    doc = F.from_json(F.col("payload"), _CLASSIFY_SCHEMA)
    with_doc = evaluate_once(responses, keys.alias("_keys"), doc.alias("_doc"))
    k = F.col("_keys")
    series = F.col("_doc").getField(SERIES_KEY)
    status = (
        F.when(F.col("http_status").isNull(), F.lit(TRANSPORT_ERROR))
        .when(F.col("http_status").between(400, 599), F.lit(HTTP_ERROR))
        .when(k.isNull(), F.lit(MALFORMED))
        .when(has_key(k, ERROR_KEY), F.lit(API_ERROR))
        .when(has_key(k, NOTE_KEY), F.lit(RATE_LIMITED))
        .when(has_key(k, SERIES_KEY) & series.isNull(), F.lit(MALFORMED))
        .otherwise(F.lit(OK))
    )
    out = with_doc.withColumn("status", status)
    return out.select(
        *[c for c in responses.columns],
        "status",
        F.when(F.col("status") == OK, F.coalesce(F.size(series), F.lit(0))).otherwise(F.lit(0))
        .cast("int").alias("n_days"),
        F.when(F.col("status") == API_ERROR, F.col("_doc").getField(ERROR_KEY))
        .when(F.col("status") == RATE_LIMITED, F.col("_doc").getField(NOTE_KEY))
        .alias("message"),
    )


def split_responses(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): a failed symbol is set aside and does not stop the rest."""
    ok = F.col("status") == OK
    return classified.where(ok), classified.where(~ok)


def rejected_responses(classified: DataFrame) -> DataFrame:
    """Failed calls with a reason, never carrying a URL or API key."""
    reason = (
        F.when(F.col("status").isin(API_ERROR, RATE_LIMITED), F.col("message"))
        .when(F.col("status").isin(TRANSPORT_ERROR, HTTP_ERROR), redact_urls(F.col("error")))
    )
    return classified.where(F.col("status") != OK).select(
        "run_id", "symbol", "fetched_at", "http_status", "status",
        redact_urls(reason).alias("reason"),
    )


def accepted_for_landing(classified: DataFrame, root: str = "stocks") -> DataFrame:
    """Accepted responses as rows to land: the body untouched, its path and date from ``fetched_at``."""
    return classified.where(F.col("status") == OK).select(
        "run_id",
        "symbol",
        F.col("fetched_at").alias("ingest_ts"),
        F.to_date("fetched_at").alias("ingest_date"),
        landing_path(F.col("symbol"), F.col("fetched_at"), root).alias("landing_path"),
        F.lit("api").alias("source"),
        "n_days",
        "payload",
    )


def ingest_summary(classified: DataFrame, root: str = "stocks") -> DataFrame:
    """One row per run: calls, saved documents and their paths, failed symbols.

    Two aggregation levels: per (run, symbol), then per run. A run's arrays are
    bounded by the symbols it requested.
    """
    ok = F.col("status") == OK
    per_symbol = classified.groupBy("run_id", "symbol").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("n_ok"),
        F.collect_set(F.when(ok, landing_path(F.col("symbol"), F.col("fetched_at"), root))).alias("paths"),
    )
    per_run = per_symbol.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n").alias("n_requests"),
        F.sum("n_ok").alias("n_saved"),
        F.flatten(F.collect_list("paths")).alias("paths"),
        F.collect_set(F.when(F.col("n_ok") == 0, F.col("symbol"))).alias("failed"),
    )
    return per_run.select(
        "run_id",
        "started_at",
        "ended_at",
        F.col("n_requests").cast("bigint").alias("n_requests"),
        F.col("n_saved").cast("bigint").alias("n_saved"),
        (F.col("n_requests") - F.col("n_saved")).cast("bigint").alias("n_failed"),
        F.array_sort(F.array_distinct("paths")).alias("saved_paths"),
        F.array_sort("failed").alias("failed_symbols"),
    )


def response_status_daily(classified: DataFrame) -> DataFrame:
    """Outcomes per UTC fetch date: responses, distinct symbols and runs."""
    return classified.groupBy(F.to_date("fetched_at").alias("fetch_date"), "status").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.count_distinct("run_id").alias("n_runs"),
    )


def symbol_coverage(watchlist: DataFrame, classified: DataFrame) -> DataFrame:
    """For each watchlist symbol, the outcome of its latest response.

    Ties on the latest time prefer ``ok``, then the alphabetically first status.
    """
    latest = keep_first(
        classified.select("symbol", "fetched_at", "status", "n_days"),
        ["symbol"],
        [-F.unix_micros("fetched_at"), F.when(F.col("status") == OK, 0).otherwise(1), F.col("status")],
    )
    symbols = watchlist_symbols(watchlist)
    joined = symbols.join(latest, "symbol", "left")
    return joined.select(
        "symbol",
        F.col("status").alias("latest_status"),
        F.col("fetched_at").alias("latest_fetched_at"),
        F.col("n_days").cast("int").alias("n_days"),
        F.coalesce((F.col("status") == OK) & (F.col("n_days") > 0), F.lit(False)).alias("has_data"),
    )


def call_schedule(watchlist: DataFrame, classified: DataFrame, calls_per_day: int = 25) -> DataFrame:
    """The day and place of each watchlist symbol's next request under a daily quota.

    Symbols without data come first, then those whose data is oldest. Symbols
    that the API rejected last time come after all others, so they don't use
    up the quota. The ranking holds one row per watched symbol, already
    aggregated from the responses.
    """
    latest = F.min(F.struct(-F.unix_micros("fetched_at"), F.when(F.col("status") == OK, 0).otherwise(1), "status"))
    served = classified.groupBy("symbol").agg(
        F.max(F.when((F.col("status") == OK) & (F.col("n_days") > 0), F.col("fetched_at"))).alias("last_data_at"),
        (latest["status"] == API_ERROR).alias("rejected"))
    order = Window.orderBy(F.coalesce("rejected", F.lit(False)), F.col("last_data_at").asc_nulls_first(), "symbol")
    place = F.row_number().over(order) - 1
    return (watchlist_symbols(watchlist).join(served, "symbol", "left").withColumn("_place", place)
            .select("symbol", "last_data_at",
                    (F.floor(F.col("_place") / calls_per_day) + 1).cast("int").alias("call_day"),
                    (F.col("_place") % calls_per_day + 1).cast("int").alias("call_no")))


def run_latency(responses: DataFrame) -> DataFrame:
    """Per ingestion run: calls, span, and the gaps between consecutive calls.

    Runs call the API one request after another, so the gaps show how the
    serial loop paces itself against the source's quota. The window holds one
    run's calls, bounded by the symbols it requested.
    """
    w = Window.partitionBy("run_id").orderBy("fetched_at")
    gaps = responses.select(
        "run_id", "fetched_at",
        (F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(w))).alias("_gap_us"))
    return gaps.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        ((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / 1e6).alias("duration_s"),
        (F.max("_gap_us") / 1e6).alias("max_gap_s"),
        (F.avg("_gap_us") / 1e6).alias("avg_gap_s"),
    )
