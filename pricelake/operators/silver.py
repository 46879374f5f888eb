"""Silver tables: typed, checked and deduplicated rows of each feed.

The order is the same for every feed: type (unparsable values become NULL),
drop rows without their time key, check the quality rules (failing rows go to
quarantine, never to silver), then deduplicate. Checking before deduplicating
stops a bad re-delivery from displacing a good row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelake.functions import blank_to_null, parse_decimal, parse_iso_date, parse_whole
from pricelake.functions.once import evaluate_once
from pricelake.operators.cleaning import stamp_processed
from pricelake.operators.dedup import keep_first, keep_latest
from pricelake.operators.quality import failed_rules, price_rules
from pricelake.sources.feeds import decode_quotes, decode_ticks
from pricelake.sources.history import parse_history_lines

PRICE_COLUMNS = ("open", "high", "low", "close")


def bar_rules():
    """Rules of a daily bar: all four prices positive, volume and symbol present."""
    return price_rules(*PRICE_COLUMNS)


def point_rules():
    """Rules of a quote or tick: price positive, volume and symbol present."""
    return price_rules("price")


WELL_FORMED = "well_formed"

# Tie-break between two versions of a bar delivered at the same time.
BAR_VALUE_ORDER = ("close", "volume", "open", "high", "low")

SILVER_BAR_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume",
                      "source", "ingest_ts", "processed_timestamp")


def type_bars(raw: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Text bar fields to types: a real ``yyyy-MM-dd`` date, plain decimal prices, whole volume."""
    typed = {
        "symbol": blank_to_null("symbol"),
        "trade_date": parse_iso_date(date_col),
        **{c: parse_decimal(c) for c in PRICE_COLUMNS},
        "volume": parse_whole("volume"),
    }
    # Rules and filters use each value several times.
    parsed = evaluate_once(raw, F.struct(*[value.alias(c) for c, value in typed.items()]).alias("_typed"))
    return parsed.select(*[c for c in raw.columns if c not in (*typed, date_col)],
                         *[F.col(f"_typed.{c}").alias(c) for c in typed])


def _stamp(df: DataFrame, processed_at=None) -> DataFrame:
    return stamp_processed(df, processed_at)


def dedup_bars(candidates: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): latest ``ingest_ts``, then greatest (close, volume, open, high, low)."""
    return keep_latest(candidates, ["symbol", "trade_date"], ["ingest_ts", *BAR_VALUE_ORDER])


def silver_bars(passing: DataFrame, processed_at=None) -> DataFrame:
    """Deduplicated silver bars from the passing bars of a feed."""
    return _stamp(dedup_bars(passing), processed_at).select(*SILVER_BAR_COLUMNS)


# --- API documents -----------------------------------------------------------------

def api_bar_candidates(flat: DataFrame) -> DataFrame:
    """Typed day entries of API documents with a real date, and their failed rules."""
    typed = type_bars(flat, date_col="date_key").where(F.col("trade_date").isNotNull())
    return typed.withColumn("failed_rules", failed_rules(bar_rules()))


def api_bars_passing(flat: DataFrame) -> DataFrame:
    return passing_api_bars(api_bar_candidates(flat))


def passing_api_bars(candidates: DataFrame) -> DataFrame:
    return (candidates.where(F.size("failed_rules") == 0)
            .select("symbol", "trade_date", *PRICE_COLUMNS, "volume", "ingest_ts",
                    F.lit("api").alias("source")))


def silver_api_bars(flat: DataFrame, processed_at=None) -> DataFrame:
    """Deduplicated daily bars from flattened API documents (landed and fetched)."""
    return silver_bars(api_bars_passing(flat), processed_at)


def quarantine_api_bars(flat: DataFrame) -> DataFrame:
    c = api_bar_candidates(flat)
    return c.where(F.size("failed_rules") > 0)


# --- Vendor history CSV ------------------------------------------------------------

def history_candidates(lines: DataFrame) -> DataFrame:
    """Typed data lines (well formed or not) with their failed rules.

    Corrupt lines fail ``well_formed`` only and carry no typed values; other
    lines list the price, volume and symbol rules they fail.
    """
    parsed = parse_history_lines(lines)
    typed = type_bars(parsed)
    corrupt = F.col("corrupt_record").isNotNull()
    out = typed.select(
        "file_path", "line_no", "file_modified_at", "corrupt_record",
        *[F.when(~corrupt, F.col(c)).alias(c) for c in ("symbol", "trade_date", *PRICE_COLUMNS, "volume")],
    )
    return out.withColumn(
        "failed_rules",
        F.when(corrupt, F.array(F.lit(WELL_FORMED))).otherwise(failed_rules(bar_rules())),
    )


def history_checked(lines: DataFrame) -> DataFrame:
    return checked_history(history_candidates(lines))


def checked_history(candidates: DataFrame) -> DataFrame:
    """Lines that are checked by the rules: well formed with a real trade date."""
    return candidates.where(F.col("corrupt_record").isNull() & F.col("trade_date").isNotNull())


def history_bars_passing(lines: DataFrame) -> DataFrame:
    return passing_history_bars(history_candidates(lines))


def passing_history_bars(candidates: DataFrame) -> DataFrame:
    return (checked_history(candidates).where(F.size("failed_rules") == 0)
            .select("symbol", "trade_date", *PRICE_COLUMNS, "volume",
                    F.col("file_modified_at").alias("ingest_ts"), F.lit("csv").alias("source")))


def silver_history_bars(lines: DataFrame, processed_at=None) -> DataFrame:
    """Deduplicated daily bars from vendor history lines; the latest file wins."""
    return silver_bars(history_bars_passing(lines), processed_at)


def quarantine_history(lines: DataFrame) -> DataFrame:
    return failing_history(history_candidates(lines))


def failing_history(candidates: DataFrame) -> DataFrame:
    """Corrupt lines and checked lines failing a rule, with the rules they fail."""
    keep = F.col("corrupt_record").isNotNull() | (
        F.col("trade_date").isNotNull() & (F.size("failed_rules") > 0))
    return candidates.where(keep).select(
        "file_path", "line_no", "symbol", "trade_date", *PRICE_COLUMNS, "volume", "failed_rules")


# --- Quote snapshots ---------------------------------------------------------------

def quote_candidates(snapshots: DataFrame) -> DataFrame:
    d = decode_quotes(snapshots)
    return d.withColumn(
        "failed_rules",
        F.when(~F.col(WELL_FORMED), F.array(F.lit(WELL_FORMED))).otherwise(failed_rules(point_rules())),
    )


def quotes_checked(snapshots: DataFrame) -> DataFrame:
    return checked_quotes(quote_candidates(snapshots))


def checked_quotes(candidates: DataFrame) -> DataFrame:
    """Well-formed quote files with a slot time: the rows the rules apply to."""
    return candidates.where(F.col(WELL_FORMED) & F.col("quote_ts").isNotNull())


def quotes_passing(snapshots: DataFrame) -> DataFrame:
    return quotes_checked(snapshots).where(F.size("failed_rules") == 0)


def latest_quotes(snapshots: DataFrame) -> DataFrame:
    return newest_quotes(quote_candidates(snapshots))


def newest_quotes(candidates: DataFrame) -> DataFrame:
    """One quote per (symbol, quote_ts), with its file: latest ``received_at``, then greatest ``file_path``."""
    passing = checked_quotes(candidates).where(F.size("failed_rules") == 0).select("symbol", "quote_ts", "price", "volume", "received_at", "file_path")
    return keep_latest(passing, ["symbol", "quote_ts"], ["received_at", "file_path"])


def silver_quotes(snapshots: DataFrame, processed_at=None) -> DataFrame:
    return silver_quote_rows(latest_quotes(snapshots), processed_at)


def silver_quote_rows(quotes: DataFrame, processed_at=None) -> DataFrame:
    """The latest quotes as silver rows."""
    return _stamp(quotes, processed_at).select(
        "symbol", "quote_ts", "price", "volume", F.col("received_at").alias("ingest_ts"), "processed_timestamp")


def quarantine_quotes(snapshots: DataFrame) -> DataFrame:
    return failing_quotes(quote_candidates(snapshots))


def failing_quotes(candidates: DataFrame) -> DataFrame:
    keep = ~F.col(WELL_FORMED) | (F.col("quote_ts").isNotNull() & (F.size("failed_rules") > 0))
    return candidates.where(keep).select("file_path", "symbol", "quote_ts", "price", "volume", "failed_rules")


# --- Broker ticks ------------------------------------------------------------------

def tick_candidates(messages: DataFrame) -> DataFrame:
    d = decode_ticks(messages)
    return d.withColumn(
        "failed_rules",
        F.when(~F.col(WELL_FORMED), F.array(F.lit(WELL_FORMED))).otherwise(failed_rules(point_rules())),
    )


def ticks_checked(messages: DataFrame) -> DataFrame:
    return checked_ticks(tick_candidates(messages))


def checked_ticks(candidates: DataFrame) -> DataFrame:
    """Well-formed messages with an event id and time: the rows the rules apply to."""
    return candidates.where(
        F.col(WELL_FORMED) & F.col("event_id").isNotNull() & F.col("event_ts").isNotNull())


def ticks_passing(messages: DataFrame) -> DataFrame:
    return ticks_checked(messages).where(F.size("failed_rules") == 0)


def first_ticks(messages: DataFrame) -> DataFrame:
    return earliest_ticks(tick_candidates(messages))


def earliest_ticks(candidates: DataFrame) -> DataFrame:
    """One tick per ``event_id``, with its place in the topic: the first delivery by (enqueued_at, partition, offset)."""
    passing = checked_ticks(candidates).where(F.size("failed_rules") == 0).select(
        "event_id", "symbol", "event_ts", "price", "volume", "enqueued_at", "topic_partition", "topic_offset")
    return keep_first(passing, ["event_id"], ["enqueued_at", "topic_partition", "topic_offset"])


def silver_ticks(messages: DataFrame, processed_at=None) -> DataFrame:
    return silver_tick_rows(first_ticks(messages), processed_at)


def silver_tick_rows(ticks: DataFrame, processed_at=None) -> DataFrame:
    """The first delivery of each tick as a silver row."""
    return _stamp(ticks, processed_at).select(
        "event_id", "symbol", "event_ts", "price", "volume",
        F.col("enqueued_at").alias("ingest_ts"), "processed_timestamp")


def quarantine_ticks(messages: DataFrame) -> DataFrame:
    return failing_ticks(tick_candidates(messages))


def failing_ticks(candidates: DataFrame) -> DataFrame:
    keep = ~F.col(WELL_FORMED) | (
        F.col("event_id").isNotNull() & F.col("event_ts").isNotNull() & (F.size("failed_rules") > 0))
    return candidates.where(keep).select(
        "topic_partition", "topic_offset", "event_id", "symbol", "event_ts", "price", "volume", "failed_rules")


def stale_quotes(snapshots: DataFrame) -> DataFrame:
    """Checked quote files whose slot time is not newer than the previous file of the same symbol.

    Files of a symbol are ordered by arrival (then path); a poll that returns
    the same or an older slot than the one before it served a stale quote
    (retried deliveries included). A task sorts one symbol's polls of one day; the
    first of them follows the last of the symbol's day before.
    """
    quote, arrival = F.struct("file_path", "quote_ts"), ["received_at", "file_path"]
    checked = (quotes_checked(snapshots).where(F.col("symbol").isNotNull())
               .select("file_path", "symbol", "quote_ts", "received_at", F.to_date("received_at").alias("_day")))
    last = checked.groupBy("symbol", "_day").agg(F.max_by(quote, F.struct(*arrival)).alias("_last"))
    earlier = last.select("symbol", "_day", F.lag("_last").over(Window.partitionBy("symbol").orderBy("_day")).alias("_earlier"))
    previous = F.coalesce(F.lag(quote).over(Window.partitionBy("symbol", "_day").orderBy(*arrival)), "_earlier")
    return (checked.join(earlier, ["symbol", "_day"], "left").withColumn("_previous", previous)
            .where(F.col("quote_ts") <= F.col("_previous.quote_ts"))
            .select("file_path", "symbol", "quote_ts", "received_at", F.col("_previous.file_path").alias("prev_file_path"),
                    F.col("_previous.quote_ts").alias("prev_quote_ts")))
