"""An account of every raw record between bronze and silver.

Counts are observed while the tables are written: raw records as they are read,
each outcome as the checked rows are stored, silver rows as they leave the
deduplication. So a record that any step loses or adds upsets the balance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import silver as S
from pricelake.operators.dedup import keep_first, keep_latest
from pricelake.operators.quality import failed_rules
from pricelake.plans.lake import Lake
from pricelake.sources.history import parse_history_lines

ACCOUNT = "feed string, n_records bigint, n_silver bigint, n_quarantined bigint, n_dropped bigint, n_duplicates bigint"


class LostRecords(RuntimeError):
    """The counts of a feed don't add up."""


@dataclass(frozen=True)
class Feed:
    """How a feed's raw records become silver rows.

    ``check`` types every record and adds ``failed_rules``, dropping none;
    ``unreadable`` tells records that fail parsing, ``timeless`` those without their
    time or id; ``choose`` deduplicates and counts the ``copies`` of each row.
    """

    name: str
    records: DataFrame
    check: callable
    unreadable: Column
    timeless: Column
    choose: callable


def feeds(lake: Lake) -> list[Feed]:
    """The four feeds of the lake."""
    def checked_bars(typed: DataFrame) -> DataFrame:
        return typed.withColumn("failed_rules", failed_rules(S.bar_rules()))

    def latest_bars(rows: DataFrame) -> DataFrame:
        return keep_latest(rows, ["symbol", "trade_date"], ["ingest_ts", *S.BAR_VALUE_ORDER], "copies")

    no_date, ill_formed = F.col("trade_date").isNull(), ~F.col(S.WELL_FORMED)
    return [
        Feed("api", lake.flat, lambda df: checked_bars(S.type_bars(df, date_col="date_key")), F.lit(False), no_date, latest_bars),
        Feed("csv", parse_history_lines(lake.raw.history_lines).withColumnRenamed("file_modified_at", "ingest_ts"),
             lambda df: checked_bars(S.type_bars(df)), F.col("corrupt_record").isNotNull(), no_date, latest_bars),
        Feed("quotes", lake.raw.quote_snapshots, S.quote_candidates, ill_formed, F.col("quote_ts").isNull(),
             lambda df: keep_latest(df, ["symbol", "quote_ts"], ["received_at", "file_path"], "copies")),
        Feed("ticks", lake.raw.tick_messages, S.tick_candidates, ill_formed, F.col("event_id").isNull() | F.col("event_ts").isNull(),
             lambda df: keep_first(df, ["event_id"], ["enqueued_at", "topic_partition", "topic_offset"], "copies")),
    ]


def account(spark: SparkSession, feed: Feed, root: str) -> tuple:
    """Store a feed's checked and silver rows under ``root`` and count them; fails if a record is unaccounted for."""
    read, sorted_out, kept = (Observation(f"{feed.name}_{step}") for step in ("read", "checked", "silver"))
    outcome = (F.when(feed.unreadable, "quarantined").when(feed.timeless, "dropped")
               .when(F.size("failed_rules") > 0, "quarantined").otherwise("passing"))
    checked = feed.check(feed.records.observe(read, F.count(F.lit(1)).alias("n"))).withColumn("outcome", outcome)
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in ("quarantined", "dropped")]
    checked.observe(sorted_out, *counts).write.parquet(f"{root}/{feed.name}/checked")
    passing = spark.read.parquet(f"{root}/{feed.name}/checked").where("outcome = 'passing'").drop("outcome", "failed_rules")
    silver = feed.choose(passing).observe(kept, F.count(F.lit(1)).alias("n"), F.sum(F.col("copies") - 1).alias("others"))
    silver.write.parquet(f"{root}/{feed.name}/silver")
    found = (read.get["n"], kept.get["n"], sorted_out.get["quarantined"], sorted_out.get["dropped"], kept.get["others"] or 0)
    if found[0] != sum(found[1:]):
        raise LostRecords(f"{feed.name}: {found[0]} records, but {found[1]} in silver, {found[2]} in quarantine, "
                          f"{found[3]} dropped and {found[4]} duplicates")
    return (feed.name, *found)


def layer_reconciliation(spark: SparkSession, lake: Lake, root: str) -> DataFrame:
    """One row per feed: its records, and how many reached silver, quarantine, or neither and why."""
    return spark.createDataFrame([account(spark, feed, root) for feed in feeds(lake)], ACCOUNT)
